"""Structured Streaming versions of the lake's jobs.

These jobs do not use watermarks: late data is never dropped, and results are independent of micro-batch
boundaries. State therefore grows with the number of keys and is stored off-heap in RocksDB.
"""
