"""Structured Streaming jobs that incrementally update stored tables.

Each job takes streaming DataFrames and a ``TableStore`` and returns a ``DataStreamWriter``, so the
caller chooses the source and the trigger. Attempts can arrive months late and device clocks can run ahead,
so no job uses an event-time watermark: it would silently drop rows that must be counted.
"""
