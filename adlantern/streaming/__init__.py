"""Streaming jobs that incrementally update result tables as export files arrive.

Each call processes the files that arrived since the previous call and returns the updated result.
Rows may be days late, duplicated or restated, and none may be dropped, so watermarks cannot be used
to evict state. State is instead kept in tables partitioned by week or by key hash: each micro-batch
upserts its rows and recomputes only the affected partitions. Every step is idempotent, so a batch
that Spark replays after a restart neither loses nor duplicates rows.
"""
