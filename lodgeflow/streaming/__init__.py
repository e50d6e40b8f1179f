"""Structured Streaming jobs over landed snapshot files.

Files are read as they land (oldest first, a bounded number per trigger).
Each micro-batch is appended to a durable row table, keyed by batch id so a
replay after a restart overwrites rather than duplicates it; then only the
snapshot dates the batch touched are recomputed with the batch operators and
their output partitions replaced. Rules that need a whole file, such as
keeping the lowest line of equal rows, therefore stay exact when a file's
rows arrive over several increments or a file lands late.
"""
