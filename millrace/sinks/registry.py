"""Register a job's writer schemas in a folder-backed schema registry."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millrace.functions.avro_schema import describe_schema
from millrace.functions.messages import MAX_SCHEMA_ID
from millrace.operators.contracts import Contract
from millrace.operators.typed_records import schema_of_columns
from millrace.sinks.folders import LoadFolder, load_name
from millrace.sources.datasets import SCHEMA_VERSIONS
from millrace.sources.registry import SUBJECT_SUFFIX


def copy_registry(spark: SparkSession, source_path: str, target_path: str) -> str:
    """Seed a registry folder from another registry, unless it is already seeded, and return its path."""
    LoadFolder(spark, target_path, SCHEMA_VERSIONS.schema).append(
        SCHEMA_VERSIONS.read(spark, source_path), "opening"
    )
    return target_path


def register_topic(
    spark: SparkSession,
    registry_path: str,
    topic: str,
    record_name: str,
    contract: Contract,
) -> None:
    """Register the contract's record schema as the next version of the topic's subject, unless already registered."""
    folder = LoadFolder(spark, registry_path, SCHEMA_VERSIONS.schema)
    subject = topic + SUBJECT_SUFFIX
    schema_text = schema_of_columns(record_name, contract)
    versions = folder.read()
    subject_versions = versions.filter(F.col("subject") == subject).collect()
    if describe_schema(schema_text) in (
        describe_schema(version.schema_text) for version in subject_versions
    ):
        return
    used_ids = versions.select("schema_id")
    base_ids = used_ids.union(spark.range(1)).filter(F.col("schema_id") < MAX_SCHEMA_ID)
    new_version = (
        base_ids.select((F.col("schema_id") + 1).alias("schema_id"))
        .subtract(used_ids)
        .agg(
            F.max("schema_id").alias("schema_id"),
            F.lit(subject).alias("subject"),
            F.lit(
                max((version.version_no for version in subject_versions), default=0) + 1
            ).alias("version_no"),
            F.lit(schema_text).alias("schema_text"),
        )
    )
    folder.append(new_version, load_name())
