"""Load the users topic into tables, either as is or with epoch milliseconds converted to timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import instant_from_millis
from millrace.operators.contracts import Contract
from millrace.operators.transforms import (
    TOPIC_PLACEHOLDER,
    millis_to_timestamp,
    table_name,
)
from millrace.plans.catalog import job, query
from millrace.sinks.folders import Quarantine, accepted
from millrace.sinks.tables import open_table
from millrace.sources.datasets import USER_RECORDS
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch

USERS_TOPIC = "users"
USER_RECORD_SCHEMA = """
    registertime bigint NOT NULL,
    userid string NOT NULL,
    regionid string NOT NULL,
    gender string NOT NULL"""
TYPED_TABLE_TEMPLATE = "${topic}_v2"


@job
def sink_users(
    spark: SparkSession,
    source: str,
    tables: str,
    quarantine: str,
    state: str,
    name_template: str = TOPIC_PLACEHOLDER,
    timestamp_fields: Sequence[str] = (),
    new_fields: Sequence[str] = (),
    auto_create: bool = True,
    auto_evolve: bool = True,
    run: Run = BACKLOG,
) -> Report:
    """Insert user records into a table, creating it and evolving its schema as needed.

    `tables` is a directory of tables or a JDBC URL. `new_fields` declares fields added to the record schema,
    such as "email string". `timestamp_fields` are converted from epoch milliseconds before writing. Schema
    evolution never changes a column's type, so this conversion requires a separate table.
    """
    dataset = replace(
        USER_RECORDS, schema=", ".join([USER_RECORDS.schema, *new_fields])
    )
    source_contract = Contract.parse(", ".join([USER_RECORD_SCHEMA, *new_fields]))
    target_contract = source_contract.retyped(
        dict.fromkeys(timestamp_fields, "timestamp")
    )
    table = open_table(spark, tables, table_name(name_template, USERS_TOPIC))
    table.admit(target_contract, auto_create, auto_evolve)
    quarantine_sink = Quarantine(spark, quarantine, dataset.schema)
    timestamp_errors = (
        F.when(
            F.isnotnull(name) & instant_from_millis(name).isNull(), f"invalid_{name}"
        )
        for name in timestamp_fields
    )
    reject_reason = F.coalesce(source_contract.violation(), *timestamp_errors)

    def insert_batch(batch: DataFrame, load: str) -> Report:
        converted = reduce(millis_to_timestamp, timestamp_fields, accepted(batch))
        return {
            "inserted": table.append(converted, load),
            "rejected": quarantine_sink.set_aside(batch, load),
        }

    validated = dataset.stream(spark, source, run.pace).withColumn(
        "reason", reject_reason
    )
    return for_each_batch(validated, insert_batch, state, run)


@query
def users_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid user records into `users` and return the table, with registertime in epoch milliseconds."""
    scratch_dir = create_scratch_dir(spark)
    sink_users(
        spark,
        USER_RECORDS.path(data_dir),
        scratch_dir / "tables",
        scratch_dir / "quarantine",
        scratch_dir / "state",
    )
    return open_table(spark, scratch_dir / "tables", USERS_TOPIC).read()


@query
def users_to_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid user records into `users_v2` and return the table, with registertime as a timestamp."""
    scratch_dir = create_scratch_dir(spark)
    name = table_name(TYPED_TABLE_TEMPLATE, USERS_TOPIC)
    sink_users(
        spark,
        USER_RECORDS.path(data_dir),
        scratch_dir / "tables",
        scratch_dir / "quarantine",
        scratch_dir / "state",
        name_template=TYPED_TABLE_TEMPLATE,
        timestamp_fields=["registertime"],
    )
    return (
        open_table(spark, scratch_dir / "tables", name)
        .read()
        .select(F.lit(name).alias("table_name"), "*")
    )
