"""Structured Streaming jobs that maintain tables incrementally.

Access logs can arrive arbitrarily out of order: rows come days late, and gateways with an unset clock log
timestamps in 1970. A watermark would drop those rows, and without one the state store would grow unbounded, so
the jobs keep their state in their output tables. Each micro-batch is aggregated and merged into the affected
partitions exactly once, so every table reflects all rows processed so far.

A job's `grain` sets the partition granularity. Hourly partitions, the default, limit how much a live stream
rewrites per batch. Daily partitions produce fewer, larger files and suit batches that already span several days.
"""
