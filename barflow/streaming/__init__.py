"""Structured Streaming jobs that incrementally update tables from a feed.

Records can arrive days late and must still be processed, so no job uses a watermark. Without one, a
state store holding every bar would grow unbounded. These jobs instead keep their state in tables
partitioned by date and ticker bucket, and a micro-batch reads and rewrites only the partitions it
affects.

Spark replays an interrupted micro-batch on restart. Every job is therefore idempotent, and its
result is independent of row order and batch boundaries.
"""
