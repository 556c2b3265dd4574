"""Batch and streaming readers for files and folders with an explicit schema."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.frames import materialize, empty_dataframe
from millrace.storage import StoragePath

# Partition column that holds the load name in append-only folders.
LOAD_COLUMN = "_load"


class BatchLimit(NamedTuple):
    """Maximum micro-batch size: files for a folder source, or records for a Kafka source."""

    files: int | None = None
    records: int | None = None


def _select_declared_columns(df: DataFrame, schema: str) -> DataFrame:
    """Restore the schema's column order and drop undeclared partition columns."""
    columns = StructType.fromDDL(schema).names
    return df if df.columns == columns else df.select(*columns)


def read_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read all subfolders, or those listed in `only`, with `schema`. Columns missing from a file are null."""
    if only is None:
        return _select_declared_columns(
            spark.read.load(path, file_format, schema), schema
        )
    if not only:
        return empty_dataframe(spark, schema)
    paths = [f"{path}/{subfolder}" for subfolder in only]
    return _select_declared_columns(
        spark.read.load(paths, file_format, schema, basePath=path), schema
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `line_text` rows, with a sequential `line_id` ordered by file path and then by line."""
    split_keys = ["file_path", "file_block_start"]
    row_id = F.monotonically_increasing_id().alias("no")
    # Materialize the ids because they depend on the file splits, which may change between reads.
    lines = materialize(
        spark.read.text(path).select(
            "value", row_id, *(f"_metadata.{name}" for name in split_keys)
        )
    )
    # Ids are consecutive within a split, so the global sort needs only one row per split.
    split_stats = lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("no").alias("last_no")
    )
    id_offset = F.sum("lines").over(Window.orderBy(*split_keys)) - F.col("last_no")
    lines_with_offset = lines.join(
        materialize(split_stats.select(*split_keys, id_offset.alias("shift"))),
        split_keys,
    )
    return lines_with_offset.selectExpr("no + shift AS line_id", "value AS line_text")


def stream_folder(
    spark: SparkSession, path: str, schema: str, batch_limit: BatchLimit = BatchLimit()
) -> DataFrame:
    """Stream the Parquet files at `path`, oldest first. By default, all new files form one micro-batch."""
    if StoragePath(spark, path).is_file():
        # The file source accepts only folders and globs, so use a glob that matches just this file.
        parent, slash, name = re.sub(r"([*?\[\]{},\\])", r"\\\1", path).rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    # A partition column that appears after the stream starts must already be in the schema.
    reader = spark.readStream.schema(f"{schema}, {LOAD_COLUMN} string")
    if batch_limit.files:
        reader = reader.option("maxFilesPerTrigger", batch_limit.files)
    return _select_declared_columns(reader.parquet(path).drop(LOAD_COLUMN), schema)
