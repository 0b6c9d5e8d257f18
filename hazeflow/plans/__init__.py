"""Marts, end-to-end loads and reports composed from the operators."""
