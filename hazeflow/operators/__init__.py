"""Reusable DataFrame operators: flattening, pivots, calendars, checks and sinks."""
