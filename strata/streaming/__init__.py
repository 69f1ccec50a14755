"""Structured Streaming jobs with exactly-once results across restarts."""

from strata.streaming.changelog import (
    latest_rows,
    run_changelog,
    shifted_seconds,
    shifted_time,
    state_partitions,
    stream_table,
    unshifted_seconds,
    unshifted_time,
)

__all__ = ["latest_rows", "run_changelog", "shifted_seconds", "shifted_time", "state_partitions", "stream_table",
           "unshifted_seconds", "unshifted_time"]
