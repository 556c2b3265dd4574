"""Serialization and deserialization of Avro messages framed with a schema registry ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millrace.functions.avro_binary import ReaderField, decode_avro, encode_avro
from millrace.functions.messages import build_frame, extract_frame, extract_body
from millrace.operators.skew import lookup_join


def _writer_columns(schema_id: Column, layout: Column) -> list[Column]:
    return [build_frame(schema_id).alias("_frame"), layout.alias("_layout")]


def decode_messages(
    messages_df: DataFrame,
    schemas_df: DataFrame,
    reader_fields: Sequence[ReaderField],
    names: Sequence[str] = (),
) -> DataFrame:
    """Decode each message, adding `status`, `writer_version` and a `record` struct of the reader fields.

    The schema ID in each frame selects the writer schema from `schemas_df`, and fields are matched by name.
    The status is deleted (null payload), bad_frame, unknown_schema, incompatible (the writer schema cannot
    supply the reader fields), corrupt or ok. `record` is null unless the status is ok. Invalid payloads never
    fail the job.

    `names` optionally renames the fields of `record` by position.
    """
    version = F.col("version_no").alias("writer_version")
    writers_df = schemas_df.select(
        version, *_writer_columns(F.col("schema_id"), F.col("layout"))
    )
    joined_df = lookup_join(
        messages_df.withColumn("_frame", extract_frame("payload")),
        writers_df,
        ["_frame"],
        "left",
    )
    body = F.when(F.isnotnull("_layout"), extract_body("payload"))

    values, has_invalid_utf8 = [], F.lit(False)
    for index, field in enumerate(reader_fields):
        value = F.col(f"_read.field_{index}")
        if field.type == "string":
            value = value.cast("string")
            has_invalid_utf8 |= ~F.is_valid_utf8(value)
        values.append(value.alias(names[index] if names else field.name))
    status = (
        F.when(F.isnull("payload"), "deleted")
        .when(F.isnull("_frame"), "bad_frame")
        .when(F.isnull("_layout"), "unknown_schema")
        .when((F.col("_read.status") == "ok") & has_invalid_utf8, "corrupt")
        .otherwise(F.col("_read.status"))
    )
    decoded_df = joined_df.withColumn(
        "_read", decode_avro("_layout", body, reader_fields)
    ).withColumn("status", status)
    record = F.when(F.col("status") == "ok", F.struct(*values))
    return decoded_df.select(
        *messages_df.columns, "status", "writer_version", record.alias("record")
    )


def get_undecodable_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the messages to quarantine with their failure `reason`. Tombstones are excluded."""
    return decoded_df.filter("status NOT IN ('ok', 'deleted')").withColumnRenamed(
        "status", "reason"
    )


def _encode_payloads(df: DataFrame, record: Column) -> DataFrame:
    """Encode `record`, replacing the writer schema columns of `df` with `payload` and `reason`."""
    encoded_df = df.withColumn(
        "payload", F.concat("_frame", encode_avro("_layout", record))
    )
    reason = F.when(F.isnull("_frame"), "unknown_schema").when(
        F.isnull("payload"), "does_not_fit"
    )
    return encoded_df.withColumn("reason", reason).drop("_frame", "_layout")


def encode_messages(
    df: DataFrame, writers: DataFrame, on: Sequence[str], record: Column
) -> DataFrame:
    """Encode the `record` struct as a framed `payload`, or set a failure `reason`.

    Each row's writer schema is looked up in `writers`, a subset of the registered schemas, using the join
    keys `on`. The reason is unknown_schema or does_not_fit.
    """
    schemas_df = writers.select(
        *on, *_writer_columns(F.col("schema_id"), F.col("layout"))
    )
    return _encode_payloads(lookup_join(df, schemas_df, on, "left"), record)


def encode_with_schema(
    df: DataFrame, writer_schema: Row | None, record: Column
) -> DataFrame:
    """Encode like `encode_messages`, using one registered schema (None if unknown) for every row."""
    schema_id = F.lit(writer_schema and writer_schema.schema_id).cast("bigint")
    layout = F.lit(writer_schema and writer_schema.layout).cast("string")
    return _encode_payloads(df.select("*", *_writer_columns(schema_id, layout)), record)
