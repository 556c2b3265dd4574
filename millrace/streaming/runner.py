"""Start, monitor and gracefully stop streaming queries.

Each job checkpoints its progress in a `state` directory and resumes from it when restarted with the same
directory. An interrupted batch is replayed with the same rows and the same load name.
"""

from __future__ import annotations

import json
import logging
import threading
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from millrace.session import session_settings
from millrace.sources.folders import BatchLimit
from millrace.storage import StoragePath, temporary_scratch
from millrace.streaming.grace import DROPPED_LATE, GracePeriod
from millrace.streaming.settings import NO_DATA_BATCHES_KEY, stream_settings

log = logging.getLogger(__name__)

# Row counts by metric name for one job run.
Report = dict[str, int]
# Takes a micro-batch and its load name, and returns counts for the report.
BatchHandler = Callable[[DataFrame, str], Mapping[str, int]]

_POLL_SECONDS = 0.2
_PROGRESS_SECONDS = 5

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Run:
    """Trigger and stop settings for a stream. By default it processes all available input and stops."""

    # Keep running, polling for new input at this trigger interval in seconds.
    interval: float | None = None
    # Stop after this many seconds, once the in-flight batch is committed.
    seconds: float | None = None
    # Stop when this event is set, once the in-flight batch is committed.
    stop: threading.Event | None = None
    # Maximum number of input files per batch.
    files_per_batch: int | None = None
    # Maximum number of broker records per batch.
    records_per_batch: int | None = None

    @property
    def pace(self) -> BatchLimit:
        """Batch size limits for a job whose result does not depend on batch order."""
        return BatchLimit(self.files_per_batch, self.records_per_batch)

    @property
    def pace_in_order(self) -> BatchLimit:
        """Batch size limits that preserve per-partition order. Rejects file limits: files are unordered."""
        if self.files_per_batch:
            raise ValueError(
                "this job depends on the order of its input, so it cannot take it file by file"
            )
        return self.pace

    def grace(
        self, spark: SparkSession, state: str, seconds: int | None
    ) -> GracePeriod | None:
        """Return a windowed job's grace period for this run, or None if its windows never close."""
        if seconds is None:
            return None
        if any(self.pace) and self.interval is not None:
            raise ValueError(
                "windows stay open while input is paced, so pace the backlog and then follow it"
            )
        return GracePeriod(spark, state, seconds, held=any(self.pace))

    def is_over(self, elapsed: float) -> bool:
        """Return whether the run has timed out after `elapsed` seconds or a stop was requested."""
        timed_out = self.seconds is not None and elapsed >= self.seconds
        return timed_out or (self.stop is not None and self.stop.is_set())


BACKLOG = Run()


def observe_row_count(rows: DataFrame, name: str) -> DataFrame:
    """Report the row count at this point as the observed metric `name`, without an extra scan."""
    return rows.observe(name, F.expr("count(*) AS rows"))


def append_stream(
    rows: DataFrame,
    output_path: str,
    state: str,
    run: Run,
    partition_by: Sequence[str] = (),
    grace: GracePeriod | None = None,
) -> Report:
    """Append a stream to a Parquet directory exactly once, using Spark's built-in file sink.

    The report contains the totals of the stream's `observe_row_count` metrics.
    """
    writer = (
        rows.writeStream.format("parquet")
        .option("path", output_path)
        .partitionBy(*partition_by)
    )
    return _run_stream(
        lambda: _start(rows.sparkSession, writer, state, run, empty_batches=True),
        run,
        grace,
    )


class _BatchDispatcher:
    """Passes each micro-batch and its load name to a handler, and sums the returned counts.

    The load name combines the checkpoint's query ID with the batch ID. A replayed batch reuses its name,
    while a stream writing to the same outputs from a new checkpoint is not mistaken for a replay.
    """

    def __init__(self, spark: SparkSession, handle: BatchHandler, state: str):
        self._handle = handle
        self._state = StoragePath(spark, state)
        self._report = Counter()
        self._handling = threading.Lock()

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._handling, temporary_scratch():
            query_id = json.loads(self._state.read_text("checkpoint/metadata"))["id"]
            counts = self._handle(batch_df, f"batch-{query_id[:8]}-{batch_id:010d}")
            log.info("batch %d of %s: %s", batch_id, self._state.path, counts)
            self._report.update(counts)

    def report(self) -> Report:
        # Stopping the query does not interrupt Python, so a batch that just started may still be writing.
        with self._handling:
            return dict(self._report)


def for_each_batch(
    rows: DataFrame,
    handle: BatchHandler,
    state: str,
    run: Run,
    output_mode: str = "append",
    until: Callable[[], bool] = lambda: False,
    grace: GracePeriod | None = None,
) -> Report:
    """Call `handle` on each micro-batch and sum the counts. Scratch data is deleted after each batch."""
    spark = rows.sparkSession
    dispatcher = _BatchDispatcher(spark, handle, state)
    writer = rows.writeStream.outputMode(output_mode).foreachBatch(dispatcher)
    # No-data batches emit nothing in update mode, and the next batch with data evicts expired state anyway.
    empty_batches = output_mode != "update"
    observed_counts = _run_stream(
        lambda: _start(spark, writer, state, run, empty_batches), run, grace, until
    )
    return dispatcher.report() | observed_counts


@contextmanager
def side_stream(
    rows: DataFrame, handle: BatchHandler, state: str, run: Run
) -> Iterator[Callable[[], None]]:
    """Process a side input alongside the main stream. Yield a function that blocks until it has caught up.

    Backlog runs process the side input first. Long-running jobs run it as a concurrent streaming query.
    """
    if run.interval is None:
        for_each_batch(rows, handle, state, BACKLOG)
        yield lambda: None
        return

    def catch_up() -> None:
        # Wait twice, since the poll in progress may have started before the input arrived.
        for _ in range(2):
            query.processAllAvailable()

    dispatcher = _BatchDispatcher(rows.sparkSession, handle, state)
    side_run = Run(interval=min(run.interval, 1))
    query = _start(
        rows.sparkSession,
        rows.writeStream.foreachBatch(dispatcher),
        state,
        side_run,
        False,
    )
    try:
        yield catch_up
    finally:
        query.stop()
        dispatcher.report()


def _run_stream(
    start_query: Callable[[], StreamingQuery],
    run: Run,
    grace: GracePeriod | None,
    until: Callable[[], bool] = lambda: False,
) -> Report:
    """Run a stream until it stops, and sum its `observe_row_count` metrics and late-row counts."""
    report = Counter()

    def record_progress(progress: StreamingQueryProgress) -> None:
        counts = {name: row["rows"] for name, row in progress.observedMetrics.items()}
        if "watermark" in progress.eventTime:
            # Spark's metric covers windows that closed during this run, but counts groups rather than rows.
            dropped_groups = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            counts[DROPPED_LATE] = max(counts.get(DROPPED_LATE, 0), dropped_groups)
        if counts:
            log.info("batch %d of stream %s: %s", progress.batchId, progress.id, counts)
            report.update(counts)
        if grace:
            grace.note(progress)

    while (
        _monitor_query(start_query(), run, until, record_progress)
        and grace
        and grace.tick()
    ):
        log.info("the backlog is worked off, so its windows may close")
    return dict(report)


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    state: str,
    run: Run,
    empty_batches: bool,
) -> StreamingQuery:
    checkpoint = StoragePath(spark, f"{state}/checkpoint")
    if run.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(run.interval * 1000)} milliseconds"
        )

    # A query copies the session's settings at startup, so the overrides are only needed while it starts.
    with _query_start_lock:
        settings = stream_settings(spark, checkpoint)
        with session_settings(
            spark, settings | {NO_DATA_BATCHES_KEY: str(empty_batches)}
        ):
            return writer.option("checkpointLocation", checkpoint.path).start()


def _monitor_query(
    query: StreamingQuery,
    run: Run,
    until: Callable[[], bool],
    on_progress: Callable[[StreamingQueryProgress], None],
) -> bool:
    """Call `on_progress` for each completed batch. Return whether the query terminated on its own."""
    started_at, last_batch_id = time.monotonic(), -1
    last_reported_at = started_at

    def report_new_batches() -> None:
        nonlocal last_batch_id
        for progress in query.recentProgress:
            if "addBatch" in progress.durationMs and progress.batchId > last_batch_id:
                on_progress(progress)
                last_batch_id = progress.batchId

    try:
        while not (terminated := query.awaitTermination(_POLL_SECONDS)):
            now = time.monotonic()
            if now - last_reported_at >= _PROGRESS_SECONDS:
                report_new_batches()
                last_reported_at = now
            if run.is_over(now - started_at) or until():
                _await_commit(query)
                break
    finally:
        query.stop()
    report_new_batches()
    return terminated


def _await_commit(query: StreamingQuery) -> None:
    """Block until the in-flight batch, if any, has been committed."""

    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    initial_timestamp = get_progress_timestamp()
    while (
        not query.status["message"].startswith("Waiting")
        and get_progress_timestamp() == initial_timestamp
    ):
        if query.awaitTermination(_POLL_SECONDS):
            return
