"""Reports on the star schema and on the source tables.

A warehouse is any mapping from table name to DataFrame: a stored snapshot or a derived view.
"""
