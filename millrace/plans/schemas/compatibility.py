"""Check proposed schemas for compatibility with the registry, and report which registered schemas are in use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.frames import materialize
from millrace.functions.avro_schema import (
    added_fields_without_default,
    parse_schema,
    fields_with_incompatible_types,
)
from millrace.functions.messages import extract_schema_id
from millrace.functions.numbers import null_unless
from millrace.functions.times import utc_date
from millrace.operators.changelog import records
from millrace.operators.skew import lookup_join
from millrace.plans.catalog import query
from millrace.sources.datasets import MESSAGES, SCHEMA_PROPOSALS, SCHEMA_VERSIONS
from millrace.sources.registry import (
    latest_versions,
    load_registered_schemas,
    subject_for_topic,
)

_SCHEMA_TEXT_KEYS = ["subject", "digest"]


def _evaluate_distinct_schemas(
    proposals: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run `evaluate` on each distinct subject and schema (parsed as `proposed`), and join the results back.

    Producers repeatedly submit the same few schemas, so each is parsed and compared only once.
    """
    hashed_proposals = proposals.fillna({"schema_text": ""}).withColumn(
        "digest", F.sha2("schema_text", 256)
    )
    distinct_schemas = hashed_proposals.select(
        *_SCHEMA_TEXT_KEYS, "schema_text"
    ).distinct()
    results = evaluate(
        distinct_schemas.select(
            *_SCHEMA_TEXT_KEYS, parse_schema("schema_text").alias("proposed")
        )
    )
    return lookup_join(
        hashed_proposals.drop("schema_text"), materialize(results), _SCHEMA_TEXT_KEYS
    ).drop("digest")


def _check_against_latest(proposed_schemas: DataFrame, schemas: DataFrame) -> DataFrame:
    latest = latest_versions(schemas).selectExpr(
        "subject", "version_no AS latest_version", "fields"
    )
    compared = lookup_join(proposed_schemas, latest, ["subject"], "left").withColumns(
        {
            "missing_defaults": F.concat_ws(
                ",", added_fields_without_default("proposed.fields", "fields")
            ),
            "type_conflicts": F.concat_ws(
                ",", fields_with_incompatible_types("proposed.fields", "fields")
            ),
        }
    )
    verdict = (
        F.when(F.isnull("proposed.fields"), "invalid")
        .when(F.isnull("latest_version"), "new_subject")
        .when(F.concat("missing_defaults", "type_conflicts") == "", "compatible")
        .otherwise("incompatible")
    )
    return compared.select("*", "proposed.fingerprint", verdict.alias("verdict")).drop(
        "proposed", "fields"
    )


def compare_with_latest(proposals: DataFrame, schemas: DataFrame) -> DataFrame:
    """Check each proposal for backward compatibility with its subject's latest version, listing any violations.

    `verdict` is invalid, new_subject, compatible or incompatible. The registry is not modified, so proposals
    do not affect each other.
    """
    return _evaluate_distinct_schemas(
        proposals,
        lambda proposed_schemas: _check_against_latest(proposed_schemas, schemas),
    )


@query
def schema_backward_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each proposal is backward compatible, listing missing defaults and type conflicts."""
    schemas = load_registered_schemas(spark, SCHEMA_VERSIONS.path(data_dir))
    compared = compare_with_latest(SCHEMA_PROPOSALS.load(spark, data_dir), schemas)
    checked_version = null_unless(
        "latest_version", F.col("verdict") != "invalid"
    ).alias("checked_version")
    return compared.select(
        "proposal_id", "verdict", checked_version, "missing_defaults", "type_conflicts"
    )


def check_compatibility_levels(proposals: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return the valid proposals with a flag for each compatibility level. A new subject passes all levels.

    Backward means the proposed schema can read data written with the latest version; forward is the reverse.
    The transitive levels apply the same checks to every version.
    """

    def can_read(reader_fields: str, writer_fields: str) -> Column:
        violations = F.concat(
            added_fields_without_default(reader_fields, writer_fields),
            fields_with_incompatible_types(reader_fields, writer_fields),
        )
        return F.isnull("version_no") | (F.size(violations) == 0)

    def check_against_all_versions(proposed_schemas: DataFrame) -> DataFrame:
        valid_proposals = proposed_schemas.filter("proposed.fields IS NOT NULL")
        version_checks = lookup_join(
            valid_proposals, schemas, ["subject"], "left"
        ).select(
            *_SCHEMA_TEXT_KEYS,
            F.zeroifnull("version_no").alias("version_no"),
            can_read("proposed.fields", "fields").alias("reads_version"),
            can_read("fields", "proposed.fields").alias("read_by_version"),
        )
        return version_checks.groupBy(*_SCHEMA_TEXT_KEYS).agg(
            F.max_by("reads_version", "version_no").alias("backward"),
            F.max_by("read_by_version", "version_no").alias("forward"),
            F.bool_and("reads_version").alias("backward_transitive"),
            F.bool_and("read_by_version").alias("forward_transitive"),
        )

    return _evaluate_distinct_schemas(proposals, check_against_all_versions)


@query
def schema_compatibility_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the compatibility levels each valid proposal passes, to assess the impact of a stricter level."""
    schemas = load_registered_schemas(spark, SCHEMA_VERSIONS.path(data_dir))
    levels = check_compatibility_levels(SCHEMA_PROPOSALS.load(spark, data_dir), schemas)
    return levels.drop("subject", "auto_register")


def evaluate_proposals(proposals: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return each proposal's `outcome` and the `version_no` its producer may write with, if any.

    A registered schema is always accepted. A new one requires auto-registration and backward compatibility.
    """

    def check_against_registry(proposed_schemas: DataFrame) -> DataFrame:
        known_versions = schemas.groupBy("subject", "fingerprint").agg(
            F.min("version_no").alias("known_version")
        )
        return _check_against_latest(proposed_schemas, schemas).join(
            known_versions, ["subject", "fingerprint"], "left"
        )

    outcome = (
        F.when(F.col("verdict") == "invalid", "invalid")
        .when(F.isnotnull("known_version"), "known")
        .when(F.expr("auto_register IS NOT TRUE"), "not_found")
        .when(F.col("verdict") == "incompatible", "incompatible")
        .otherwise("registered")
    )
    new_version = F.when(outcome == "registered", F.zeroifnull("latest_version") + 1)
    version_no = F.coalesce("known_version", new_version)
    evaluated = _evaluate_distinct_schemas(proposals, check_against_registry)
    return evaluated.select(
        "proposal_id",
        "subject",
        outcome.alias("outcome"),
        version_no.alias("version_no"),
    )


@query
def schema_write_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each producer may write, using a registered schema or by registering a compatible one."""
    schemas = load_registered_schemas(spark, SCHEMA_VERSIONS.path(data_dir))
    return evaluate_proposals(SCHEMA_PROPOSALS.load(spark, data_dir), schemas).drop(
        "subject"
    )


def compute_schema_usage(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute the record count, `day_share` and registry status (`standing`) per topic, UTC day and schema id."""
    framed = messages.withColumn("schema_id", extract_schema_id("payload")).filter(
        "schema_id IS NOT NULL"
    )
    deduplicated = records(
        framed, "topic", utc_date("log_time").alias("log_date"), "schema_id"
    )
    usage = deduplicated.groupBy("topic", "log_date", "schema_id").agg(
        F.count("*").alias("records")
    )
    latest_version = (
        F.max("version_no").over(Window.partitionBy("subject")).alias("latest_version")
    )
    registry = versions.select("schema_id", "subject", "version_no", latest_version)
    registry_status = (
        F.when(F.isnull("subject"), "unknown")
        .when(F.col("subject") != subject_for_topic("topic"), "foreign")
        .when(F.col("version_no") == F.col("latest_version"), "latest")
        .otherwise("outdated")
    )
    daily_record_count = F.sum("records").over(Window.partitionBy("topic", "log_date"))
    return usage.join(registry, "schema_id", "left").select(
        "topic",
        "log_date",
        "schema_id",
        "subject",
        "version_no",
        registry_status.alias("standing"),
        "records",
        (F.col("records") / daily_record_count).alias("day_share"),
    )


@query
def schema_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schema's share and status (latest, outdated, foreign or unknown) per topic and UTC day."""
    return compute_schema_usage(
        MESSAGES.load(spark, data_dir), SCHEMA_VERSIONS.load(spark, data_dir)
    )
