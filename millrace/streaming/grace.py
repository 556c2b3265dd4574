"""Allowed lateness for windowed jobs, independent of how a backlog is split into micro-batches.

The watermark advances after every batch, so reading a backlog file by file would drop rows that a single
batch keeps. The data watermark is therefore held back while input is rate-limited. Once the backlog is
processed, one heartbeat row (a tick) with its latest timestamp closes the same windows a single batch would.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from millrace.sinks.folders import LoadFolder, load_name
from millrace.storage import StoragePath

DROPPED_LATE = "dropped_late"

_BACKLOG_WATERMARK_DELAY = "4000000 days"


class GracePeriod:
    """Grace period for a job's `state` directory. `held` delays the watermark for a rate-limited backlog."""

    def __init__(self, spark: SparkSession, state: str, seconds: int, held: bool):
        self._spark = spark
        self._state = state
        self._seconds = seconds
        self._held = held
        self._ticks = LoadFolder(spark, f"{state}/ticks", "closes timestamp")
        self._newest: list[int] = []

    def apply(self, df: DataFrame, window_seconds: int) -> DataFrame:
        """Set the watermark on `closes`, the end time of each row's window, and count late rows."""
        # The latest window ends one full window length after the start of the stream's current slide.
        delay = f"{window_seconds + self._seconds} seconds"
        late_count = F.count_if(F.unix_millis("closes") <= self._closed_until()).alias(
            "rows"
        )
        observed_df = df.observe(
            DROPPED_LATE, late_count, F.max(F.unix_micros("closes")).alias("newest")
        )
        # Heartbeat rows advance the watermark and are then filtered out.
        heartbeat_df = (
            self._ticks.stream().withWatermark("closes", delay).filter("closes IS NULL")
        )
        events_df = observed_df.withWatermark(
            "closes", _BACKLOG_WATERMARK_DELAY if self._held else delay
        )
        return events_df.unionByName(heartbeat_df, allowMissingColumns=True)

    def note(self, progress: StreamingQueryProgress) -> None:
        """Track the latest window end across the batches of a rate-limited backlog."""
        metrics = progress.observedMetrics.get(DROPPED_LATE)
        if self._held and metrics and metrics["newest"] is not None:
            self._newest = [max([metrics["newest"], *self._newest])]

    def tick(self) -> bool:
        """Write a heartbeat to close a rate-limited backlog's windows. Return whether one was written."""
        if not self._newest:
            return False
        window_end = F.timestamp_micros(F.lit(self._newest.pop())).alias("closes")
        return bool(
            self._ticks.append(
                self._spark.range(1, numPartitions=1).select(window_end), load_name()
            )
        )

    def _closed_until(self) -> int:
        """Return the watermark committed by previous runs, in epoch milliseconds."""
        commits = StoragePath(self._spark, f"{self._state}/checkpoint/commits")
        latest = max(commits, key=int, default=None)
        return (
            json.loads(commits.read_text(latest).splitlines()[1])[
                "nextBatchWatermarkMs"
            ]
            if latest
            else 0
        )
