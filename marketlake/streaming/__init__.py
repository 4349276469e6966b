"""Structured Streaming jobs over landed poll files and workbooks.

Each stream reads newly landed Parquet files and hands every micro-batch to a
``foreachBatch`` function. Results do not depend on how the input is split into
batches, in which order files arrive, or on restarts. A restarted stream handles
its last batch again, perhaps after some of its tables were written. So every
write replaces whole groups of rows, and what a repeated batch needs to find is
written before what it changes.
"""
