"""Route the telemetry stream to high- and low-temperature topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import null_unless, total
from millrace.plans.catalog import job, query
from millrace.sinks.folders import LoadFolder, append_split, read_output
from millrace.sources.datasets import POSITION_COLUMNS, TELEMETRY
from millrace.storage import StoragePath, create_scratch_dir
from millrace.streaming.runner import (
    BACKLOG,
    Report,
    Run,
    append_stream,
    observe_row_count,
    for_each_batch,
)

# Readings at or above this threshold belong in the high topic, and those below it in the low topic.
HIGH_TEMPERATURE = 30
HIGH_TOPIC = "temperature-telemetry-high-temperature"
LOW_TOPIC = "temperature-telemetry-low-temperature"

BRANCHES = ("high", "low", "dropped")
BRANCH_COUNTS_SCHEMA = (
    "branch string, row_count bigint, min_temperature int, max_temperature int"
)


@job
def forward_high_temperatures(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    limit: int = HIGH_TEMPERATURE,
    run: Run = BACKLOG,
) -> Report:
    """Forward readings at or above a temperature threshold and report input and output row counts."""
    readings = observe_row_count(TELEMETRY.stream(spark, source, run.pace), "incoming")
    high_readings = readings.filter(F.col("temperature") >= limit)
    return append_stream(
        observe_row_count(high_readings, "outgoing"), output, state, run
    )


@query
def high_temperature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-temperature topic, which contains every delivered reading of 30 degrees or more."""
    scratch_dir = create_scratch_dir(spark)
    forward_high_temperatures(
        spark, TELEMETRY.path(data_dir), scratch_dir / HIGH_TOPIC, scratch_dir / "state"
    )
    messages = read_output(spark, scratch_dir / HIGH_TOPIC, TELEMETRY.schema)
    return messages.select("record_key", "id", "temperature", "log_time")


@job
def publish_low_temperatures(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    limit: int = HIGH_TEMPERATURE,
    run: Run = BACKLOG,
) -> Report:
    """Publish every device update below a temperature threshold.

    This is the low-temperature table's changelog without tombstones: no update or retraction is emitted when a
    key reaches the threshold or is deleted. Updates are independent, so the job needs no keyed state.
    """
    updates = TELEMETRY.stream(spark, source, run.pace)
    low_updates = updates.filter("record_key IS NOT NULL AND id IS NOT NULL").filter(
        F.col("temperature") < limit
    )
    return append_stream(
        observe_row_count(low_updates, "published"), output, state, run
    )


@query
def low_temperature_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-temperature topic: keyed updates below 30 degrees, with their source partition and offset."""
    scratch_dir = create_scratch_dir(spark)
    publish_low_temperatures(
        spark, TELEMETRY.path(data_dir), scratch_dir / LOW_TOPIC, scratch_dir / "state"
    )
    messages = read_output(spark, scratch_dir / LOW_TOPIC, TELEMETRY.schema)
    return messages.select(
        "record_key", "id", "temperature", "log_time", *POSITION_COLUMNS
    )


def _branch_stats_expr(
    branch: str, count_col: str, min_col: str, max_col: str
) -> Column:
    """Build an aggregate struct of a branch's row count and temperature range, even if the branch is empty."""
    in_branch = F.col("branch") == branch
    return F.struct(
        F.lit(branch).alias("branch"),
        total(null_unless(count_col, in_branch)).alias("row_count"),
        F.min(null_unless(min_col, in_branch)).alias("min_temperature"),
        F.max(null_unless(max_col, in_branch)).alias("max_temperature"),
    )


@job
def fan_out_temperatures(
    spark: SparkSession,
    source: str,
    high: str,
    low: str,
    counts: str,
    state: str,
    limit: int = HIGH_TEMPERATURE,
    run: Run = BACKLOG,
) -> Report:
    """Write the high and low topics from a single read and record per-branch metrics for each batch.

    Metrics are observed during the write and saved as one JSON file per batch in the `counts` directory.
    """
    topics = {
        "high": LoadFolder(spark, high, TELEMETRY.schema),
        "low": LoadFolder(spark, low, TELEMETRY.schema),
    }
    counts_dir = StoragePath(spark, counts)
    branch_stats = [
        _branch_stats_expr(branch, "one", "temperature", "temperature")
        for branch in BRANCHES
    ]
    metrics = [
        F.concat_ws("\n", *map(F.to_json, branch_stats)).alias("lines"),
        *(
            stats["row_count"].alias(branch)
            for branch, stats in zip(BRANCHES, branch_stats)
        ),
    ]

    def route_batch(batch: DataFrame, load_id: str) -> Report:
        if f"{load_id}.json" in counts_dir:
            return {}
        observation = Observation()
        observed_batch = (
            batch.withColumn("one", F.lit(1)).observe(observation, *metrics).drop("one")
        )
        append_split(observed_batch, "branch", topics, load_id)
        report = observation.get
        counts_dir.write_text(f"{load_id}.json", report.pop("lines"))
        return report

    is_low = (F.col("temperature") < limit) & F.isnotnull("record_key")
    branch = (
        F.when(F.col("temperature") >= limit, "high")
        .when(is_low, "low")
        .otherwise("dropped")
    )
    readings = TELEMETRY.stream(spark, source, run.pace)
    return for_each_batch(
        readings.withColumn("branch", branch), route_batch, state, run
    )


def compute_branch_totals(spark: SparkSession, counts: str) -> DataFrame:
    """Aggregate the per-batch metrics into one row per branch, including empty branches."""
    batch_stats = read_output(spark, counts, BRANCH_COUNTS_SCHEMA, file_format="json")
    totals = (
        _branch_stats_expr(branch, "row_count", "min_temperature", "max_temperature")
        for branch in BRANCHES
    )
    return batch_stats.agg(F.array(*totals).alias("tallies")).select(
        F.inline("tallies")
    )


@query
def telemetry_fanout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and temperature ranges for the high, low and dropped branches, covering all input rows."""
    scratch_dir = create_scratch_dir(spark)
    source = TELEMETRY.path(data_dir)
    fan_out_temperatures(
        spark,
        source,
        scratch_dir / HIGH_TOPIC,
        scratch_dir / LOW_TOPIC,
        scratch_dir / "counts",
        scratch_dir / "state",
    )
    return compute_branch_totals(spark, scratch_dir / "counts")
