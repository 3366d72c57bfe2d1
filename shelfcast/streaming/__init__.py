"""Streaming jobs that incrementally update stored tables.

Order lines and requests can arrive months late and must never be dropped, so no watermark could
ever evict rows from Spark's state store. The jobs keep their state in tables instead, partitioned
by time where possible, and each micro-batch reads and rewrites only the affected partitions.
"""
