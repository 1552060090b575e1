"""Load plans that build the star schema from the source tables and keep it up to date."""
