"""Operators for preparing text corpora: similarity joins, mixing, filters,
extraction, archives and scans, each on DataFrames."""
