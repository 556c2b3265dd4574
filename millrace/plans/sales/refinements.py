"""Sales summary changelog: running totals per category and minute, emitted after every sale."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.frames import materialize
from millrace.functions.times import MINUTE, floor_time
from millrace.operators.changelog import latest_per_key, filter_new_rows
from millrace.operators.ordered import SegmentedWindow, row_number, running_sum
from millrace.operators.ranking import prune_to_log_start, top_n
from millrace.operators.skew import SharedSample, lookup_join
from millrace.plans.catalog import job, query
from millrace.plans.sales.summary import SUMMARY_KEY, SUMMARY_TOPIC
from millrace.sinks.folders import LoadFolder, read_output
from millrace.sources.datasets import LOG_ORDER, POSITION_COLUMNS, SALES_TOPIC
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch

# `sales` is a running count per window, so the row with the highest value holds the window's current totals.
REFINEMENTS_SCHEMA = """log_partition int, log_offset bigint, category string, window_start timestamp,
    total_quantity bigint, total_revenue double, sales bigint"""
PUSHED_CHANGES_SCHEMA = f"change_no int, {REFINEMENTS_SCHEMA}"
PUSH_LIMIT = 100


def _stream_windowed_sales(spark: SparkSession, source: str, run: Run) -> DataFrame:
    sales = SALES_TOPIC.stream(spark, source, run.pace_in_order).filter(
        "category IS NOT NULL"
    )
    window_start = floor_time("log_time", MINUTE).alias("window_start")
    return sales.select(
        *POSITION_COLUMNS, "category", window_start, "quantity", "price"
    )


def with_running_totals(
    sales: DataFrame, published: DataFrame, like: DataFrame
) -> DataFrame:
    """Add running totals to each new sale, continuing from the latest `published` totals for its window.

    `like` is a cheap-to-compute DataFrame with the same distribution as `sales`, used for sampling.
    """
    total_exprs = {
        "total_quantity": running_sum(F.col("quantity")),
        "total_revenue": running_sum(F.col("price")),
        "sales": row_number(),
    }
    history = published.select(*SUMMARY_KEY, F.struct(*total_exprs).alias("opening"))
    previous_totals = latest_per_key(history, SUMMARY_KEY, ["opening.sales"])
    sample = SharedSample(like.select(*SUMMARY_KEY, *LOG_ORDER))
    batch_totals = SegmentedWindow(sample, SUMMARY_KEY, LOG_ORDER).scan(
        sales, **total_exprs
    )
    cumulative_cols = (
        (F.zeroifnull(f"opening.{name}") + F.col(name)).alias(name)
        for name in total_exprs
    )
    return lookup_join(
        batch_totals, previous_totals, SUMMARY_KEY, "left", sample
    ).select(*sales.columns, *cumulative_cols)


@job
def publish_sales_refinements(
    spark: SparkSession, source: str, output: str, state: str, run: Run = BACKLOG
) -> Report:
    """Publish the running totals per category and minute after every sale.

    The output topic also serves as the job's state for running totals and deduplication.
    """
    topic = LoadFolder(spark, output, REFINEMENTS_SCHEMA, along="window_start")

    def publish_batch(batch: DataFrame, load: str) -> Report:
        published = topic.near(batch)
        new_sales = filter_new_rows(batch, published, POSITION_COLUMNS)
        return {
            "changes": topic.append(
                with_running_totals(new_sales, published, like=batch), load
            )
        }

    return for_each_batch(
        _stream_windowed_sales(spark, source, run), publish_batch, state, run
    )


@query
def sales_summary_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute summary changelog: one row per sale, with window totals up to and including it."""
    scratch_dir = create_scratch_dir(spark)
    publish_sales_refinements(
        spark,
        SALES_TOPIC.path(data_dir),
        scratch_dir / SUMMARY_TOPIC,
        scratch_dir / "state",
    )
    return read_output(spark, scratch_dir / SUMMARY_TOPIC, REFINEMENTS_SCHEMA).drop(
        "sales"
    )


@job
def push_sales_changes(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    limit: int = PUSH_LIMIT,
    subscriber: Callable[[Row], object] | None = None,
    run: Run = BACKLOG,
) -> Report:
    """Push each micro-batch's summary changes to a subscriber, and stop the stream after `limit` changes.

    The changes are also written to `output`. A batch replayed after a restart is redelivered with the same
    change numbers.
    """
    sink = LoadFolder(spark, output, PUSHED_CHANGES_SCHEMA)
    delivered_count = sink.read().count() if sink.loads() else 0

    def push_batch(batch: DataFrame, load: str) -> Report:
        nonlocal delivered_count
        appended_count = 0
        if delivered_count < limit:
            published = sink.read()
            candidates = materialize(prune_to_log_start(batch, limit).distinct())
            next_sales = top_n(
                filter_new_rows(candidates, published, POSITION_COLUMNS),
                LOG_ORDER,
                limit - delivered_count,
            )
            changes = with_running_totals(
                next_sales, published, like=next_sales
            ).withColumn("change_no", F.col("place") + delivered_count)
            appended_count = sink.append(changes, load)
        if subscriber:
            for change in (
                sink.read(load).drop("sales").orderBy("change_no").take(limit)
            ):
                subscriber(change)
        delivered_count += appended_count
        return {"changes": appended_count}

    sales = _stream_windowed_sales(spark, source, run)
    return for_each_batch(
        sales, push_batch, state, run, until=lambda: delivered_count >= limit
    )


@query
def sales_summary_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 changes delivered to a subscriber of the per-minute summary."""
    scratch_dir = create_scratch_dir(spark)
    push_sales_changes(
        spark,
        SALES_TOPIC.path(data_dir),
        scratch_dir / "changes",
        scratch_dir / "state",
    )
    return read_output(spark, scratch_dir / "changes", PUSHED_CHANGES_SCHEMA).drop(
        *POSITION_COLUMNS, "sales"
    )
