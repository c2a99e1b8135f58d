"""Structured Streaming jobs that update tables incrementally with exactly-once semantics.

Charger data can arrive days late and no row may be dropped, so there is no watermark at which Spark could
evict state. To avoid an unbounded state store, these jobs keep their state in the output tables:
each micro-batch is pre-aggregated and merged into the affected partitions.
"""
