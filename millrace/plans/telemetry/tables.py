"""Materialize the telemetry topic as a table with one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ordered import SegmentedWindow, previous
from millrace.plans.catalog import job, query
from millrace.plans.telemetry.filters import HIGH_TEMPERATURE
from millrace.sinks.keyed import KeyedTable
from millrace.sources.datasets import LOG_ORDER, POSITION_COLUMNS, TELEMETRY
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch


def reading_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `keep_latest_readings`."""
    return KeyedTable(spark, path, TELEMETRY.schema, ["record_key"], version=LOG_ORDER)


@job
def keep_latest_readings(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    condition: str = "true",
    run: Run = BACKLOG,
) -> Report:
    """Upsert each key's latest record in log order into a table, provided it satisfies a SQL condition.

    The condition is not an input filter: a record that fails it acts as a tombstone and deletes its key.
    """
    table = reading_table(spark, output)
    keep_condition = F.isnotnull("id") & F.expr(condition)

    def upsert_batch(batch: DataFrame, load_id: str) -> Report:
        return {"written": table.merge(batch, load_id, keep_when=keep_condition)}

    updates = TELEMETRY.stream(spark, source, run.pace).filter("record_key IS NOT NULL")
    return for_each_batch(updates, upsert_batch, state, run)


def _get_latest_readings(
    spark: SparkSession, data_dir: str, condition: str
) -> DataFrame:
    scratch_dir = create_scratch_dir(spark)
    keep_latest_readings(
        spark,
        TELEMETRY.path(data_dir),
        scratch_dir / "readings",
        scratch_dir / "state",
        condition,
    )
    return reading_table(spark, scratch_dir / "readings").read()


@query
def latest_reading_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each key, excluding deleted keys."""
    latest = _get_latest_readings(spark, data_dir, "true")
    return latest.select(
        "record_key", "id", "temperature", "humidity", "log_time", "log_offset"
    )


@query
def low_temperature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose latest reading is below 30 degrees."""
    latest = _get_latest_readings(spark, data_dir, f"temperature < {HIGH_TEMPERATURE}")
    return latest.select("record_key", "id", "temperature", "log_time")


def find_table_transitions(telemetry: DataFrame, condition: Column) -> DataFrame:
    """Return the records at which a key `entered` or `left` the table of latest readings matching `condition`."""
    is_member = (F.isnotnull("id") & condition).eqNullSafe(True).alias("is_member")
    keyed = telemetry.filter("record_key IS NOT NULL")
    updates = keyed.select(
        *POSITION_COLUMNS, "record_key", "log_time", "temperature", is_member
    )
    log_order_window = SegmentedWindow(updates, ["record_key"], LOG_ORDER)
    with_previous = log_order_window.scan(
        updates, was_member=previous(F.col("is_member"))
    )
    transitions = with_previous.filter("is_member != coalesce(was_member, false)")
    change_type = F.when(F.col("is_member"), "entered").otherwise("left")
    return transitions.select(
        *POSITION_COLUMNS,
        "record_key",
        "log_time",
        "temperature",
        change_type.alias("change"),
    )


@query
def low_temperature_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each key entered and left the low-temperature table, which its changelog does not capture."""
    return find_table_transitions(
        TELEMETRY.load(spark, data_dir), F.col("temperature") < HIGH_TEMPERATURE
    )
