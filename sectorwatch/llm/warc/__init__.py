"""Web archives (WARC 1.1, ISO 28500) with payload deduplication.

``files`` reads and writes archives as DataFrames of records. ``revisits`` replaces duplicate payloads
with revisit records and resolves those records back to their originals.
"""
