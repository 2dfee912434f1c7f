"""Structured Streaming jobs over directories of Parquet files.

Plant data arrives hours late, sometimes with timestamps that are off by years, and none of it may
be dropped. That rules out watermarks, and without one Spark's state store would grow unbounded.
State that grows over time is therefore kept in time-partitioned tables, and each micro-batch reads
only the partitions it affects. Micro-batches are idempotent, so a restart neither loses nor
duplicates data.

Each job has a `start_*` function for production and a `run_*` function that replays a stored table
through it.
"""
