"""DataFrame helpers for materialization, caching and size estimation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.session import get_conf_bytes
from millrace.storage import NO_SUCCESS_MARKER_OPTIONS, create_scratch_dir, write_rows


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch directory and read them back.

    This truncates the lineage, tolerates executor loss, and gives the optimizer accurate size statistics.
    """
    path = create_scratch_dir(rows.sparkSession).path
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_if_nonempty(rows: DataFrame) -> DataFrame | None:
    """Materialize `rows`, or return None if empty, so that a loop can terminate without an extra scan."""
    path = create_scratch_dir(rows.sparkSession).path
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path)
        if write_rows(rows, path)
        else None
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized out."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS blank) WHERE false"
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to choose broadcast joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_known_empty(rows: DataFrame) -> bool:
    """Return whether the optimized plan proves `rows` is empty, e.g. when derived from `empty_dataframe`."""
    return rows._jdf.queryExecution().optimizedPlan().maxRows().contains(0)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return estimated_bytes(rows) <= max(threshold, 0)


def with_size_stats(aggregated_df: DataFrame) -> DataFrame:
    """Materialize an aggregate unless broadcastable, since Spark estimates it to be as large as its input."""
    return (
        aggregated_df if is_broadcastable(aggregated_df) else materialize(aggregated_df)
    )
