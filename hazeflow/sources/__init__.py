"""Readers of the stored tables, landed responses and request manifests."""
