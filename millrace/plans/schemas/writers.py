"""Contract-based writes: strict schema enforcement, schema evolution, and quarantine of invalid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import null_unless
from millrace.functions.times import local_time_from_millis
from millrace.operators.contracts import Contract
from millrace.plans.catalog import job, query
from millrace.sinks.folders import (
    LoadFolder,
    Quarantine,
    accepted,
    load_name,
    read_output,
)
from millrace.sinks.tables import open_table
from millrace.sources.datasets import POSITION_COLUMNS, SENSOR_READINGS, TELEMETRY
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import Report

# The fields of a temperature reading in each schema version.
TELEMETRY_VERSIONS = {
    1: "id bigint NOT NULL, temperature int NOT NULL",
    2: "id bigint NOT NULL, temperature int NOT NULL, humidity int",
    3: "id bigint NOT NULL, temperature int NOT NULL, humidity int, read_at timestamp_ntz",
}
SENSOR_READING_SCHEMA = """
    sensor_id string NOT NULL,
    measured_at timestamp NOT NULL,
    temperature float NOT NULL,
    humidity float NOT NULL,
    soil_fertility float NOT NULL"""

_SOURCE_POSITION_SCHEMA = "log_partition int NOT NULL, log_offset bigint NOT NULL"


def to_versioned_readings(telemetry: DataFrame) -> DataFrame:
    """Null out fields that are not in each reading's schema version, and convert `read_at` to a local timestamp."""
    version = F.col("schema_version")
    return telemetry.withColumns(
        {
            "humidity": null_unless("humidity", version >= 2),
            "read_at": F.when(version >= 3, local_time_from_millis("read_at")),
        }
    )


@job
def write_approved_telemetry(
    spark: SparkSession,
    source: str,
    tables: str,
    quarantine: str,
    table: str = TELEMETRY.name,
    approved_versions: Sequence[int] = (1, 2),
    load: str | None = None,
) -> Report:
    """Write valid readings of approved schema versions to a fixed-schema table, and quarantine the rest.

    `tables` is a directory of tables or a JDBC URL. The table has the fields of the latest approved version,
    plus each row's source partition, offset and schema version.
    """
    load = load_name(load)
    fields = TELEMETRY_VERSIONS[max(approved_versions)]
    contract = Contract.parse(
        f"{_SOURCE_POSITION_SCHEMA}, schema_version int NOT NULL, {fields}"
    )
    target = open_table(spark, tables, table).admit(contract, evolve=False)
    is_approved = F.isnotnull("schema_version") & F.col("schema_version").isin(
        *approved_versions
    )
    reason = (
        F.when(F.isnull("id"), "no_value")
        .when(~is_approved, "unknown_schema")
        .when(F.isnull("temperature"), "missing_temperature")
    )
    validated = TELEMETRY.read(spark, source).withColumn("reason", reason)
    return {
        "written": target.append(
            contract.project(to_versioned_readings(accepted(validated))), load
        ),
        "refused": Quarantine(spark, quarantine, TELEMETRY.schema).set_aside(
            validated, load
        ),
    }


@query
def telemetry_strict_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its write outcome when only schema versions 1 and 2 are approved."""
    scratch = create_scratch_dir(spark)
    write_approved_telemetry(
        spark, TELEMETRY.path(data_dir), scratch / "tables", scratch / "quarantine"
    )
    written = (
        open_table(spark, scratch / "tables", TELEMETRY.name)
        .read()
        .withColumn("reason", F.lit("written"))
    )
    quarantined = (
        Quarantine(spark, scratch / "quarantine", TELEMETRY.schema)
        .read()
        .drop("humidity")
    )
    combined = written.unionByName(
        quarantined, allowMissingColumns=True
    ).withColumnRenamed("reason", "outcome")
    return combined.select(
        *POSITION_COLUMNS, "schema_version", "outcome", "id", "temperature", "humidity"
    )


@job
def load_telemetry_version(
    spark: SparkSession,
    source: str,
    tables: str,
    version: int,
    table: str = TELEMETRY.name,
    load: str | None = None,
) -> Report:
    """Append the complete readings of one schema version, creating the table or evolving its schema as needed.

    `tables` is a directory of tables or a JDBC URL.
    """
    contract = Contract.parse(
        f"{_SOURCE_POSITION_SCHEMA}, {TELEMETRY_VERSIONS[version]}"
    )
    target = open_table(spark, tables, table).admit(contract)
    readings = TELEMETRY.read(spark, source).filter(F.col("schema_version") == version)
    complete = readings.filter("id IS NOT NULL AND temperature IS NOT NULL")
    return {
        "inserted": target.append(
            contract.project(to_versioned_readings(complete)), load_name(load)
        )
    }


@query
def telemetry_table_auto_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three schema versions into one table in order and return its rows."""
    tables = create_scratch_dir(spark).path
    for version in TELEMETRY_VERSIONS:
        load_telemetry_version(spark, TELEMETRY.path(data_dir), tables, version)
    return open_table(spark, tables, TELEMETRY.name).read()


@job
def conform_field_readings(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    load: str | None = None,
) -> Report:
    """Write sensor readings that have every required field to a table, and quarantine the rest.

    The input schema is inferred from the files, so that a missing column or a type change fails the job.
    A quarantined row's `reason` lists its null fields.
    """
    load = load_name(load)
    contract = Contract.parse(SENSOR_READING_SCHEMA)
    readings = spark.read.parquet(source)
    contract.check(readings)
    validated = readings.withColumn("reason", contract.missing_fields())
    return {
        "conforming": LoadFolder(spark, table, SENSOR_READINGS.schema).append(
            accepted(validated), load
        ),
        "quarantined": Quarantine(spark, quarantine, SENSOR_READINGS.schema).set_aside(
            validated, load
        ),
    }


@query
def sensor_contract_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sensor reading with a `conforms` flag and any missing required fields."""
    scratch = create_scratch_dir(spark)
    conform_field_readings(
        spark,
        SENSOR_READINGS.path(data_dir),
        scratch / "readings",
        scratch / "quarantine",
    )
    conforming = read_output(
        spark, scratch / "readings", SENSOR_READINGS.schema
    ).withColumn("reason", F.lit(""))
    combined = conforming.unionByName(
        Quarantine(spark, scratch / "quarantine", SENSOR_READINGS.schema).read()
    )
    fields = Contract.parse(SENSOR_READING_SCHEMA).names
    return combined.selectExpr(
        *POSITION_COLUMNS,
        *fields,
        "reason = '' AS conforms",
        "reason AS missing_fields",
    )
