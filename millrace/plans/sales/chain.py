"""End-to-end sales pipeline: load the till feed into a table, export it to a topic and aggregate it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.catalog import job, query
from millrace.plans.sales.export import EXPORT_TOPIC, EXPORTED_SALES, as_records
from millrace.plans.sales.ingest import load_till_feed
from millrace.plans.sales.summary import SUMMARY_TABLE, minute_summary, summary_table
from millrace.sinks.folders import LoadFolder
from millrace.sinks.tables import FolderTable
from millrace.sources.datasets import SALES_TABLE, TRANSACTION_FEED
from millrace.storage import create_scratch_dir
from millrace.streaming.changes import publish_changes
from millrace.streaming.runner import BACKLOG, Report, Run

EXACT_SUMMARY_SCHEMA = """category string, total_quantity bigint, total_revenue decimal(20,2),
    window_start timestamp, window_end timestamp"""


@job
def export_new_loads(spark: SparkSession, table: str, topic: str) -> Report:
    """Export the loads of a folder-backed sales table that are not yet in the sales topic.

    Unlike timestamp-based polling, this also picks up late-arriving sales with old timestamps.
    """
    sales = FolderTable(spark, table).storage()
    topic_sink = LoadFolder(spark, topic, EXPORTED_SALES)
    pending = sorted(set(sales.loads()) - set(topic_sink.loads()))
    return {
        "exported": sum(
            topic_sink.append(as_records(sales.read(load_id)), load_id)
            for load_id in pending
        )
    }


@job
def summarise_exported_sales(
    spark: SparkSession,
    topic: str,
    table: str,
    state: str,
    event_time: str = "inserted_at",
    grace_seconds: int | None = None,
    run: Run = BACKLOG,
) -> Report:
    """Maintain a per-minute summary of an exported sales topic, exact to the cent.

    `event_time` is inserted_at for the sale time or poll_time for the export time. By default, windows
    never close.
    """
    sales = LoadFolder(spark, topic, EXPORTED_SALES).stream()
    grace = run.grace(spark, state, grace_seconds)
    # A decimal(10,2) round-trips through a double without loss, so casting back gives exact sums.
    summary = minute_summary(
        sales, event_time, grace, revenue="CAST(price AS decimal(10,2))"
    )
    return publish_changes(
        summary,
        state,
        run,
        table=summary_table(spark, table, EXACT_SUMMARY_SCHEMA),
        grace=grace,
    )


@job
def run_sales_chain(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    event_time: str = "inserted_at",
    run: Run = BACKLOG,
) -> Report:
    """Load the till feed into the sales table, export the table to the sales topic, and summarise the topic.

    Each stage tracks its own progress, so a rerun resumes where an interrupted run stopped.
    """
    if run.interval is not None:
        raise ValueError(
            "the stages run one after the other, so schedule the chain instead"
        )
    topic_path = f"{output}/{EXPORT_TOPIC}"
    summary_path = f"{output}/{SUMMARY_TABLE}"
    return (
        load_till_feed(
            spark, source, output, f"{output}/quarantine", f"{state}/load", run
        )
        | export_new_loads(spark, f"{output}/{SALES_TABLE.name}", topic_path)
        | summarise_exported_sales(
            spark, topic_path, summary_path, f"{state}/summary", event_time, run=run
        )
    )


@query
def sales_round_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the till feed through the sales pipeline and return the per-minute summary, exact to the cent."""
    scratch_dir = create_scratch_dir(spark)
    source = TRANSACTION_FEED.path(data_dir)
    run_sales_chain(spark, source, scratch_dir.path, scratch_dir / "state")
    return summary_table(
        spark, scratch_dir / SUMMARY_TABLE, EXACT_SUMMARY_SCHEMA
    ).read()
