"""Form, market, breeding and rating reports computed from results.

Each report takes typed runs: either `TypedArchive.runs()`, or raw runs with only the parsing transforms it needs,
as in `hoofprint.analysis.queries`. A run *wins* if its place is 1, so dead heats count as full wins.
"""
