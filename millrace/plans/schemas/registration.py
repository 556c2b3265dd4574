"""Register schemas proposed by producers in the registry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import materialize
from millrace.operators.ordered import SegmentedWindow, row_number
from millrace.plans.catalog import job, query
from millrace.plans.schemas.compatibility import evaluate_proposals
from millrace.sinks.folders import LoadFolder, load_name
from millrace.sinks.registry import copy_registry
from millrace.sources.datasets import SCHEMA_PROPOSALS, SCHEMA_VERSIONS
from millrace.sources.registry import valid_schemas
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import Report


def assign_next_versions(proposals: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the first eligible proposal per subject, with its newly assigned schema_id and version_no."""
    eligible = evaluate_proposals(proposals, valid_schemas(versions)).filter(
        "outcome = 'registered'"
    )
    first_per_subject = eligible.groupBy("subject").agg(
        F.min("proposal_id").alias("proposal_id")
    )
    # Invalid registry rows are unusable, but their schema ids and version numbers remain reserved.
    max_versions = versions.groupBy("subject").agg(
        F.max("version_no").alias("last_version")
    )
    max_schema_id = F.zeroifnull(versions.agg(F.max("schema_id")).scalar())
    selected = materialize(
        first_per_subject.join(max_versions, "subject", "left").withColumn(
            "last_id", max_schema_id
        )
    )
    numbered = SegmentedWindow(selected, ["last_id"], ["proposal_id"]).scan(
        selected, number=row_number()
    )
    return proposals.join(numbered, ["proposal_id", "subject"]).select(
        (F.col("last_id") + F.col("number")).alias("schema_id"),
        "subject",
        (F.zeroifnull("last_version") + 1).alias("version_no"),
        "schema_text",
    )


@job
def register_schemas(spark: SparkSession, proposals: str, registry: str) -> Report:
    """Append each subject's first eligible proposal to a registry folder as its next version.

    A new version changes the compatibility baseline for the subject's other proposals, so they are
    re-evaluated on the next run. A schema that is already registered is never added twice.
    """
    versions = LoadFolder(spark, registry, SCHEMA_VERSIONS.schema)
    new_versions = assign_next_versions(
        SCHEMA_PROPOSALS.read(spark, proposals), versions.read()
    )
    return {"registered": versions.append(new_versions, load_name())}


@query
def schema_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the registry with each subject's first eligible proposal registered."""
    registry = copy_registry(
        spark, SCHEMA_VERSIONS.path(data_dir), create_scratch_dir(spark).path
    )
    register_schemas(spark, SCHEMA_PROPOSALS.path(data_dir), registry)
    return SCHEMA_VERSIONS.read(spark, registry)
