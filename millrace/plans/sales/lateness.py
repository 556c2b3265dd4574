"""Late-arriving sales: drop records whose one-minute window has closed, measure the loss, and backfill them.

These summaries group by record key, which the export sets to the category.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import null_unless, total
from millrace.functions.times import DAY, HOUR, MINUTE, floor_time
from millrace.operators.changelog import records
from millrace.operators.extents import ValueRange
from millrace.operators.lateness import get_window_start_offsets, flag_late
from millrace.plans.catalog import job, query
from millrace.plans.sales.summary import SUMMARY_KEY, SUMMARY_TOPIC
from millrace.sinks.folders import LoadFolder, load_name
from millrace.sinks.keyed import KeyedTable
from millrace.sources.datasets import POSITION_COLUMNS, SALES_TOPIC
from millrace.storage import create_scratch_dir
from millrace.streaming.changes import ChangelogTopic
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch

GRACE_PERIODS = (0, 10, MINUTE, 10 * MINUTE, HOUR, DAY)

_WINDOW_OFFSETS_SCHEMA = "log_partition int, log_time timestamp, log_offset bigint"


def _select_keyed_sales(sales: DataFrame) -> DataFrame:
    return sales.filter("record_key IS NOT NULL").select(
        *POSITION_COLUMNS,
        "log_time",
        F.col("record_key").alias("category"),
        floor_time("log_time", MINUTE).alias("window_start"),
        "quantity",
        "price",
    )


def strict_summary_topic(spark: SparkSession, path: str) -> ChangelogTopic:
    """Return the changelog topic for the zero-grace summary. Window bounds are epoch milliseconds."""
    schema = """category string, total_quantity bigint, total_sales double, window_start bigint,
        window_end bigint"""
    return ChangelogTopic(spark, path, schema, SUMMARY_KEY, along="window_start")


def _update_running_totals(flagged_sales: DataFrame, published: DataFrame) -> DataFrame:
    """Add on-time sales to the `published` totals, and count `accepted` and `dropped` sales per window."""
    is_on_time = ~F.col("late")
    increments = flagged_sales.select(
        "category",
        F.unix_millis("window_start").alias("window_start"),
        null_unless("quantity", is_on_time).alias("total_quantity"),
        null_unless("price", is_on_time).alias("total_sales"),
        "late",
    )
    windows = increments.unionByName(published, allowMissingColumns=True).groupBy(
        *SUMMARY_KEY
    )
    return windows.agg(
        total("total_quantity").alias("total_quantity"),
        total("total_sales").alias("total_sales"),
        (F.col("window_start") + MINUTE * 1000).alias("window_end"),
        F.count_if(is_on_time).alias("accepted"),
        F.count_if("late").alias("dropped"),
    )


@job
def publish_strict_summary(
    spark: SparkSession, source: str, output: str, state: str, run: Run = BACKLOG
) -> Report:
    """Publish updated totals per key and minute, dropping and counting sales whose window has closed.

    The offset at which each partition reached each minute is persisted, so whether a row is late does not
    depend on which micro-batch delivers it.
    """
    topic = strict_summary_topic(spark, output)
    window_offsets = LoadFolder(
        spark, f"{state}/clock", _WINDOW_OFFSETS_SCHEMA, along="log_time"
    )

    def publish_batch(batch: DataFrame, load: str) -> Report:
        window_offsets.append(get_window_start_offsets(batch, MINUTE), load)
        time_range = window_offsets.extent(load)
        observation = Observation()
        if load in topic or not time_range:
            return {}
        flagged_sales = flag_late(
            batch, MINUTE, clock=window_offsets.within(time_range.onwards()), late=0
        )
        affected_keys = batch.select(
            "category", F.unix_millis("window_start").alias("window_start")
        )
        published = topic.last_published(
            ValueRange(time_range.least // 1000, time_range.greatest // 1000),
            affected_keys,
        )
        windows = _update_running_totals(flagged_sales, published).observe(
            observation, total("dropped").alias("dropped_late")
        )
        return {
            "written": topic.merge(windows.filter("accepted > 0"), load),
            **observation.get,
        }

    sales = _select_keyed_sales(SALES_TOPIC.stream(spark, source, run.pace_in_order))
    return for_each_batch(sales, publish_batch, state, run)


@query
def sales_summary_no_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published totals per key and minute, excluding sales that arrived after window close."""
    scratch_dir = create_scratch_dir(spark)
    publish_strict_summary(
        spark,
        SALES_TOPIC.path(data_dir),
        scratch_dir / SUMMARY_TOPIC,
        scratch_dir / "state",
    )
    return strict_summary_topic(spark, scratch_dir / SUMMARY_TOPIC).last_published()


def compute_drops_by_grace(
    sales: DataFrame, grace_periods: Iterable[int] = GRACE_PERIODS
) -> DataFrame:
    """Compute the dropped records, affected windows and lost revenue for each `grace_seconds` value."""
    grace_by_flag = {f"late_{seconds}": seconds for seconds in grace_periods}

    def aggregate_window_loss(late: str) -> Column:
        revenue = F.sum(null_unless("price", F.col(late)))
        return F.struct(
            F.count_if(late).alias("records"), revenue.alias("revenue")
        ).alias(late)

    def aggregate_total_loss(late: str) -> Column:
        return F.struct(
            F.lit(grace_by_flag[late]).alias("grace_seconds"),
            total(f"{late}.records").alias("dropped_records"),
            F.count_if(F.col(f"{late}.records") > 0).alias("windows_affected"),
            total(f"{late}.revenue").alias("lost_revenue"),
        )

    # A record that is on time under the shortest grace period is also on time under every longer one.
    late_sales = flag_late(_select_keyed_sales(sales), MINUTE, **grace_by_flag).filter(
        min(grace_by_flag, key=grace_by_flag.get)
    )
    deduplicated = records(late_sales, *SUMMARY_KEY, "price", *grace_by_flag)
    window_losses = deduplicated.groupBy(*SUMMARY_KEY).agg(
        *map(aggregate_window_loss, grace_by_flag)
    )
    return window_losses.agg(
        F.array(*map(aggregate_total_loss, grace_by_flag)).alias("losses")
    ).select(F.inline("losses"))


@query
def grace_period_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropped sales, affected windows and lost revenue for grace periods from zero to one day."""
    return compute_drops_by_grace(SALES_TOPIC.load(spark, data_dir))


def summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of sales totals per key and minute that late sales are merged into."""
    return KeyedTable(
        spark,
        path,
        "category string, window_start timestamp, total_sales double",
        SUMMARY_KEY,
    )


def _late_sales_folder(spark: SparkSession, path: str) -> LoadFolder:
    schema = """log_partition int, log_offset bigint, log_time timestamp, category string,
        window_start timestamp, quantity int, price double"""
    return LoadFolder(spark, path, schema)


def _join_window_totals(sales: DataFrame, summary: DataFrame) -> DataFrame:
    """Count and sum `sales` per window, then left join the existing total from `summary`."""
    increments = sales.groupBy(*SUMMARY_KEY).agg(
        F.count("*").alias("added_rows"), total("price").alias("added")
    )
    return increments.join(
        summary.withColumnRenamed("total_sales", "sales_before"),
        list(SUMMARY_KEY),
        "left",
    )


def _merge_sales_into_summary(summary: KeyedTable, sales: DataFrame, load: str) -> int:
    windows = _join_window_totals(sales, summary.read(before=load))
    new_total = F.zeroifnull("sales_before") + F.col("added")
    return summary.merge(windows.withColumn("total_sales", new_total), load)


@job
def split_late_sales(
    spark: SparkSession, source: str, summary: str, late: str, load: str
) -> Report:
    """Merge the on-time sales in a range of the log into the summary table, and stage late ones for backfill.

    Each range needs a unique `load` name; reusing a name is a no-op.
    """
    load = load_name(load)
    flagged_sales = flag_late(
        _select_keyed_sales(SALES_TOPIC.read(spark, source)), MINUTE, late=0
    )
    return {
        "windows": _merge_sales_into_summary(
            summary_table(spark, summary),
            flagged_sales.filter("NOT late"),
            f"timely-{load}",
        ),
        "late": _late_sales_folder(spark, late).append(
            flagged_sales.filter("late"), load
        ),
    }


@job
def backfill_late_sales(spark: SparkSession, summary: str, late: str) -> Report:
    """Merge staged late sales into the summary table, applying each load exactly once."""
    table = summary_table(spark, summary)
    late_folder = _late_sales_folder(spark, late)
    pending_loads = [
        load for load in late_folder.loads() if f"late-{load}" not in table
    ]
    return {
        "corrected": sum(
            _merge_sales_into_summary(table, late_folder.read(load), f"late-{load}")
            for load in pending_loads
        )
    }


def backfill_corrections(
    spark: SparkSession, summary: str, late: str, load: str
) -> DataFrame:
    """Return the windows corrected by one load of late sales, with their pre-backfill and current totals."""
    table = summary_table(spark, summary)
    corrected = _join_window_totals(
        _late_sales_folder(spark, late).read(load), table.read(before=f"late-{load}")
    )
    return corrected.join(table.read(), list(SUMMARY_KEY)).selectExpr(
        *SUMMARY_KEY,
        "added_rows AS late_rows",
        "sales_before",
        "total_sales AS sales_after",
    )


@query
def late_sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections made by backfilling late sales into a zero-grace summary table."""
    scratch_dir = create_scratch_dir(spark)
    load = "backlog"
    split_late_sales(
        spark,
        SALES_TOPIC.path(data_dir),
        scratch_dir / "summary",
        scratch_dir / "late",
        load,
    )
    backfill_late_sales(spark, scratch_dir / "summary", scratch_dir / "late")
    return backfill_corrections(
        spark, scratch_dir / "summary", scratch_dir / "late", load
    )
