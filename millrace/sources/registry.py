"""Read the schema registry as a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.functions.avro_schema import parse_schema
from millrace.operators.changelog import latest_per_key
from millrace.sources.datasets import SCHEMA_VERSIONS

# A topic's value schemas are registered under the topic name plus this suffix.
SUBJECT_SUFFIX = "-value"


def subject_for_topic(topic: str | Column) -> Column:
    """Return the registry subject for each value in the `topic` column."""
    return F.concat(topic, F.lit(SUBJECT_SUFFIX))


def valid_schemas(versions: DataFrame) -> DataFrame:
    """Return schema_id, subject, version_no, fingerprint, layout and fields for each valid flat record schema."""
    parsed = versions.withColumn("parsed", parse_schema("schema_text"))
    return parsed.filter("parsed.layout IS NOT NULL").select(
        "schema_id", "subject", "version_no", "parsed.*"
    )


def load_registered_schemas(spark: SparkSession, path: str) -> DataFrame:
    """Load the valid schemas currently in the registry table at `path`."""
    return valid_schemas(SCHEMA_VERSIONS.read(spark, path))


def latest_versions(schemas: DataFrame) -> DataFrame:
    """Return the latest schema version for each subject."""
    return latest_per_key(schemas, ["subject"], ["version_no", "schema_id"])


def latest_version(schemas: DataFrame, subject: str) -> Row | None:
    """Return the subject's latest schema version, or None if it has no versions."""
    versions = schemas.filter(F.col("subject") == subject)
    return versions.orderBy(F.desc("version_no"), F.desc("schema_id")).first()


def earliest_version(schemas: DataFrame, subject: str) -> Row | None:
    """Return the subject's earliest schema version, or None if it has no versions."""
    return (
        schemas.filter(F.col("subject") == subject)
        .orderBy("version_no", "schema_id")
        .first()
    )
