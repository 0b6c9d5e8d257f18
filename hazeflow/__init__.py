"""hazeflow: Spark jobs that turn public-API JSON into a checked star schema.

The library ingests landed HTTP responses for population indicators and air
quality readings into an append-only raw table, flattens and pivots the JSON
payloads, derives deterministic surrogate keys, builds calendar dimensions,
maintains dimensions by keyed upsert, replaces facts, and checks every mart
against its declared contract.  Everything is expressed with DataFrames so
that Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
