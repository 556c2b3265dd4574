"""Schemaless keyed JSON lines: profile their fields and validate them as typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import cached, materialize
from millrace.functions.json_text import (
    distinct_members,
    has_value,
    integer_value,
    json_members,
    last_member,
)
from millrace.functions.messages import split_keyed_line
from millrace.plans.catalog import job, query
from millrace.sinks.folders import (
    LoadFolder,
    Quarantine,
    accepted,
    load_name,
    read_output,
)
from millrace.sources.datasets import CONSOLE_LINES
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import Report

LINE_READINGS_SCHEMA = "line_id bigint, record_key string, id bigint, temperature int"
BAD_LINES_SCHEMA = "line_id bigint, record_key string, line_text string"


def _with_json_members(lines: DataFrame) -> DataFrame:
    key, value = split_keyed_line("line_text")
    return lines.withColumns({"record_key": key, "members": json_members(value)})


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse the key, id and temperature from each line, and set `reason` if it is not a valid reading."""
    extracted = _with_json_members(lines).withColumns(
        {
            f"{name}_member": last_member("members", name)
            for name in ("id", "temperature")
        }
    )
    typed = extracted.withColumns(
        {
            "id": integer_value("id_member", "bigint"),
            "temperature": integer_value("temperature_member", "int"),
        }
    )
    reason = (
        F.when(F.isnull("record_key"), "no_separator")
        .when(F.isnull("members"), "malformed")
        .when(
            ~has_value("id_member") | ~has_value("temperature_member"), "missing_field"
        )
        .when(F.isnull("id") | F.isnull("temperature"), "wrong_type")
    )
    return typed.select(
        *lines.columns, "record_key", "id", "temperature", reason.alias("reason")
    )


@job
def decode_json_lines(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> Report:
    """Decode keyed JSON lines into a typed table of readings, and quarantine invalid lines.

    Subsequent runs append only lines with a new `line_id`.
    """
    load = load_name()
    readings_sink = LoadFolder(spark, output, LINE_READINGS_SCHEMA, along="line_id")
    quarantine_sink = Quarantine(spark, quarantine, BAD_LINES_SCHEMA, along="line_id")
    with cached(decode_lines(CONSOLE_LINES.read(spark, source))) as lines:
        return {
            "decoded": readings_sink.append_new(accepted(lines), ["line_id"], load),
            "quarantined": quarantine_sink.append_new(
                lines.filter("reason IS NOT NULL"), ["line_id"], load
            ),
        }


@query
def json_decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every console line, either as a typed reading or with its quarantine reason."""
    scratch_dir = create_scratch_dir(spark)
    decode_json_lines(
        spark,
        CONSOLE_LINES.path(data_dir),
        scratch_dir / "readings",
        scratch_dir / "quarantine",
    )
    valid_readings = read_output(
        spark, scratch_dir / "readings", LINE_READINGS_SCHEMA
    ).withColumn("reason", F.lit("ok"))
    quarantined = Quarantine(spark, scratch_dir / "quarantine", BAD_LINES_SCHEMA).read()
    all_lines = valid_readings.unionByName(quarantined, allowMissingColumns=True)
    return all_lines.select(
        "line_id", "record_key", F.col("reason").alias("status"), "id", "temperature"
    )


def profile_members(lines: DataFrame) -> DataFrame:
    """Compute the line count, share of objects and first line id per top-level member name and JSON type."""
    # Append a null sentinel member to each object so that members and objects are counted in a single pass.
    member = F.explode(F.array_append(distinct_members("members"), None)).alias(
        "member"
    )
    counts = materialize(
        _with_json_members(lines)
        .select("line_id", member)
        .groupBy(
            F.col("member.name").alias("member_name"),
            F.col("member.kind").alias("json_type"),
        )
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
    object_count = (
        counts.filter("member_name IS NULL").agg(F.max("line_count")).scalar()
    )
    share = (F.col("line_count") / object_count).alias("object_share")
    member_counts = counts.filter("member_name IS NOT NULL")
    return member_counts.select(
        "member_name", "json_type", "line_count", share, "first_line_id"
    )


@query
def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top-level member name and JSON type in the lines, with the number of objects containing it."""
    return profile_members(CONSOLE_LINES.load(spark, data_dir))
