"""Structured Streaming jobs that keep tables current as inputs arrive.

Every job reads a folder with a file source, so each arriving file is
processed once and progress lives in the query's checkpoint location.  Each
micro-batch writes its output into a folder named after its batch id with
overwrite, so a batch that is replayed after a failure rewrites the same
files instead of adding copies.  The stored tables are upsert logs; their
readers pick the current row per key.
"""
