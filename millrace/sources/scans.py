"""Full and incremental scans of Parquet datasets and JDBC tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.database import Database, is_database
from millrace.sources.datasets import Dataset
from millrace.storage import VersionedJsonStore


def scan_table(
    spark: SparkSession,
    location: str,
    table: Dataset,
    time_column: str,
    since: int | None = None,
    until: int | None = None,
) -> DataFrame:
    """Read rows where `since` <= `time_column` < `until`. Both bounds are optional and in epoch microseconds.

    The range filter is pushed down to the source. JDBC tables are read in parallel, partitioned on `time_column`.
    """
    in_range = F.lit(True)
    if since is not None:
        in_range &= F.col(time_column) >= F.timestamp_micros(F.lit(since))
    if until is not None:
        in_range &= F.col(time_column) < F.timestamp_micros(F.lit(until))
    if not is_database(location):
        return table.read(spark, location).filter(in_range)
    return Database(spark, location).read_in_slices(table.name, time_column, in_range)


def advance_high_water_mark(
    spark: SparkSession,
    state_dir: str,
    until: int,
    export: Callable[[int | None, int], int],
) -> int:
    """Call `export(mark, until)` from the stored high-water mark, advance the mark, and return the exported row count.

    Ranges are half-open, so rows with the same timestamp are never split or skipped. The upper bound is saved
    before the export and the mark advances only afterwards. An interrupted range is therefore retried with the
    same bounds, even if `until` has since increased, so `export` can detect the retry.
    """
    state_store = VersionedJsonStore(spark, f"{state_dir}/marks")
    checkpoint = state_store.latest() or {"mark": None, "planned": None}
    mark, rows_exported = checkpoint["mark"], 0
    for upper_bound in (checkpoint["planned"], until):
        if upper_bound is not None and (mark is None or upper_bound > mark):
            state_store.append({"mark": mark, "planned": upper_bound})
            rows_exported += export(mark, upper_bound)
            state_store.append({"mark": upper_bound, "planned": None})
            mark = upper_bound
    return rows_exported
