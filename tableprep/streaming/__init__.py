"""Structured Streaming versions of the data preparation jobs.

Each job has a builder, which takes any streaming DataFrame and returns an unstarted ``StreamJob``,
and a ``(spark, data_dir)`` entry point that backfills the job from a stored table.
"""
