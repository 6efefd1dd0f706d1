"""Structured Streaming jobs that incrementally update stored tables as feed files arrive.

Accounting tables must not drop late-arriving rows, so no job uses a watermark. Without one, Spark's state store
would grow without bound on the executors, so the jobs persist their state in Parquet instead
and read back only the arrival dates affected by each micro-batch.
"""
