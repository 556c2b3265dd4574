"""Helpers for adding result columns alongside arbitrary input columns, and for materializing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import materialize
from millrace.session import session_settings
from millrace.storage import create_scratch_dir, temporary_scratch

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids. Null ids sort last."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("digest"),
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prevent_inlining(column: Column) -> Column:
    """Mark an integer column as nondeterministic so Spark does not inline it into each downstream filter."""
    return column.bitwiseOR(F.spark_partition_id().bitwiseAND(0))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct goes through a generator (`explode`) so that downstream filters do not re-evaluate it.
    """
    temp_column = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_column, F.explode(F.array(fields)))
    return (
        with_struct.drop(*with_struct.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch and immediately clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def store_compressed(df: DataFrame) -> DataFrame:
    """Like `stored`, but with stronger compression (zstd) for text that stays on disk while other jobs run."""
    path = create_scratch_dir(df.sparkSession).path
    write_parquet(df, path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write `df` to a new Parquet directory and clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression=compression)


@contextmanager
def keeping(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `stored` whose results outlive the block. The block's other scratch data is deleted."""
    output_dir = create_scratch_dir(spark)
    counter = count()

    def materialize_result(df: DataFrame) -> DataFrame:
        path = output_dir / str(next(counter))
        write_parquet(df, path)
        return spark.read.schema(df.schema).parquet(path)

    with temporary_scratch():
        yield materialize_result
