"""Detect patterns in device readings: temperature jumps, overheating episodes and the hottest devices per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import is_known_empty
from millrace.functions.numbers import null_unless
from millrace.functions.times import MINUTE, floor_time, utc_date
from millrace.operators.ordered import SegmentedWindow, previous, running_sum
from millrace.operators.ranking import top_n_per_group
from millrace.operators.skew import SampleSource, SharedSample, lookup_join
from millrace.plans.catalog import job, query
from millrace.plans.telemetry.filters import HIGH_TEMPERATURE
from millrace.plans.telemetry.windows import select_keyed_readings
from millrace.sinks.folders import LoadFolder, Quarantine, read_output
from millrace.sinks.keyed import KeyedTable
from millrace.sources.datasets import TELEMETRY, TIME_ORDER
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch

JUMP_THRESHOLD_DEGREES = 10
JUMPS_SCHEMA = """log_partition int, log_offset bigint, record_key string, log_time timestamp,
    previous_temperature int, temperature int, jump bigint"""

# Offsets order the readings of a key only within one partition.
_SERIES_KEYS = ("record_key", "log_partition")
_LAST_READINGS_SCHEMA = (
    "record_key string, log_partition int, log_offset bigint, temperature int"
)
_READINGS_SCHEMA = f"{_LAST_READINGS_SCHEMA}, log_time timestamp"


def _join_last_readings(
    readings: DataFrame, last_readings: DataFrame, sample: SampleSource
) -> DataFrame:
    lookup = last_readings.select(
        *_SERIES_KEYS, F.struct("log_offset", "temperature").alias("known")
    )
    return lookup_join(readings, lookup, _SERIES_KEYS, "left", sample)


def _build_shared_sample(readings: DataFrame) -> SharedSample:
    return SharedSample(readings.select(*_SERIES_KEYS, "log_offset"))


def with_jumps(
    readings: DataFrame, last_readings: DataFrame, sample: SampleSource | None = None
) -> DataFrame:
    """Return the records after their series' last stored offset, adding `previous_temperature` and `jump`."""
    sample = _build_shared_sample(readings) if sample is None else sample
    new_readings = _join_last_readings(readings, last_readings, sample).filter(
        "known IS NULL OR log_offset > known.log_offset"
    )
    offset_window = SegmentedWindow(sample, _SERIES_KEYS, ["log_offset"])
    with_previous = offset_window.scan(
        new_readings, earlier=previous(F.col("temperature"))
    )
    prev_temperature = F.coalesce("earlier", "known.temperature")
    jump = F.col("temperature").cast("bigint") - prev_temperature
    return with_previous.select(
        *readings.columns,
        prev_temperature.alias("previous_temperature"),
        jump.alias("jump"),
    )


@job
def alert_on_jumps(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    degrees: int = JUMP_THRESHOLD_DEGREES,
    run: Run = BACKLOG,
) -> Report:
    """Alert on temperature jumps between consecutive readings with the same key and partition.

    The latest reading per key and partition is persisted across batches. A row with a lower offset is either
    redelivered or out of order. It can no longer be evaluated, so it is counted and quarantined in the
    `out_of_order` directory under `state`.
    """
    alerts = LoadFolder(spark, output, JUMPS_SCHEMA)
    quarantine = Quarantine(spark, f"{state}/out_of_order", _READINGS_SCHEMA)
    state_table = KeyedTable(
        spark,
        f"{state}/readings",
        _LAST_READINGS_SCHEMA,
        _SERIES_KEYS,
        version=["log_offset"],
    )

    def detect_jumps(batch: DataFrame, load_id: str) -> Report:
        last_readings = state_table.lookup(batch.select(*_SERIES_KEYS), before=load_id)
        sample = _build_shared_sample(batch)
        jumps = with_jumps(batch, last_readings, sample).filter(
            F.abs("jump") >= degrees
        )
        report = {"alerts": alerts.append(jumps, load_id)}
        if not is_known_empty(last_readings):
            out_of_order = _join_last_readings(batch, last_readings, sample).filter(
                "log_offset < known.log_offset"
            )
            report["out_of_order"] = quarantine.append(
                out_of_order.withColumn("reason", F.lit("out_of_order")), load_id
            )
        state_table.merge(batch, load_id)
        return report

    readings = select_keyed_readings(TELEMETRY.stream(spark, source, run.pace_in_order))
    return for_each_batch(readings, detect_jumps, state, run)


@query
def temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that differ from the device's previous reading by 10 degrees or more."""
    scratch_dir = create_scratch_dir(spark)
    alert_on_jumps(
        spark, TELEMETRY.path(data_dir), scratch_dir / "jumps", scratch_dir / "state"
    )
    return read_output(spark, scratch_dir / "jumps", JUMPS_SCHEMA)


def find_heat_episodes(
    telemetry: DataFrame, limit: int = HIGH_TEMPERATURE
) -> DataFrame:
    """Group each key's consecutive readings at or above `limit` into chronologically numbered episodes."""
    readings = select_keyed_readings(telemetry)
    is_hot = F.col("temperature") >= limit
    time_window = SegmentedWindow(readings, ["record_key"], TIME_ORDER)
    # Keep only hot readings and the recovery reading that ends each episode.
    episode_rows = time_window.scan(readings, was_hot=previous(is_hot)).filter(
        is_hot | F.col("was_hot")
    )
    numbered = time_window.scan(
        episode_rows, episode_no=running_sum(F.when(F.col("was_hot"), 0).otherwise(1))
    )
    return numbered.groupBy("record_key", "episode_no").agg(
        F.min("log_time").alias("started_at"),
        F.max(null_unless("log_time", is_hot)).alias("last_hot_at"),
        F.max(null_unless("log_time", ~is_hot)).alias("recovered_at"),
        F.count_if(is_hot).alias("readings"),
        F.max("temperature").alias("peak_temperature"),
    )


@query
def overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's episodes of consecutive high readings, with peak temperature and recovery time."""
    return find_heat_episodes(TELEMETRY.load(spark, data_dir))


def get_hottest_devices(
    telemetry: DataFrame, top_n: int = 10, limit: int = HIGH_TEMPERATURE
) -> DataFrame:
    """Return the `top_n` keys per UTC day, ranked by the number of minutes with a reading at or above `limit`."""
    hot_readings = select_keyed_readings(telemetry).filter(
        F.col("temperature") >= limit
    )
    minute_peaks = hot_readings.groupBy(
        "record_key", floor_time("log_time", MINUTE).alias("minute")
    ).agg(F.max("temperature").alias("peak"))
    daily_stats = minute_peaks.groupBy(
        utc_date("minute").alias("log_date"), "record_key"
    ).agg(
        F.count("*").cast("int").alias("hot_minutes"),
        F.max("peak").alias("peak_temperature"),
    )
    order_by = [F.desc("hot_minutes"), F.desc("peak_temperature"), "record_key"]
    ranked = top_n_per_group(daily_stats, ["log_date"], order_by, top_n)
    return ranked.select(
        "log_date", "place", "record_key", "hot_minutes", "peak_temperature"
    )


@query
def hottest_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 keys per UTC day by number of minutes at 30 degrees or more."""
    return get_hottest_devices(TELEMETRY.load(spark, data_dir))
