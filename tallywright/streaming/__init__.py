"""Structured Streaming queries that incrementally update tables.

None of them uses a watermark, so late rows are always processed and late duplicates are always
detected. Their state is therefore unbounded and is stored in RocksDB.
"""
