"""Structured Streaming jobs that incrementally update stored tables.

Readings can arrive days late and must not be dropped, so no watermark can safely close a window, and Spark's
state store would have to retain the full history. These jobs keep their state in tables instead. Each micro-batch
reads only the affected partitions. Row-level tables buffer it as a batch of changes and are compacted
periodically; aggregate tables rewrite the affected partitions.
"""
