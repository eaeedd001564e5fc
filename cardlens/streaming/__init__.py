"""Structured Streaming jobs. Each run processes the files that have arrived since the previous run and then stops.

Some jobs update a result incrementally. They accept arbitrarily late and out-of-order rows, so they set no watermark.
Others emit a final result once a deadline passes: `feeds` supplies their rows in time order, and `clock` lets Spark
evict finalized state. State is stored in RocksDB rather than on the heap, and all results are plain Parquet.
"""
