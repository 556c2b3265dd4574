"""Full snapshots of the sales table, partitioned by day and validated with control totals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import utc_date
from millrace.plans.catalog import job, query
from millrace.sinks.folders import load_name, read_output
from millrace.sources.database import is_database
from millrace.sources.datasets import SALES_TABLE
from millrace.sources.scans import scan_table
from millrace.storage import VersionedJsonStore, create_scratch_dir, write_rows
from millrace.streaming.runner import Report

DATED_SALES_SCHEMA = f"{SALES_TABLE.schema}, sale_date date"
CONTROL_TOTALS_SCHEMA = """sale_date date, row_count bigint, transaction_ids bigint, total_quantity bigint,
    total_price decimal(20,2), first_inserted timestamp, last_inserted timestamp"""


class SnapshotMismatchError(RuntimeError):
    """Raised when a snapshot's control totals do not match those of its source."""


def compute_control_totals(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute totals per sale_date that detect missing, duplicated or modified rows, plus any `extra_aggs`."""
    return sales.groupBy("sale_date").agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("price").alias("total_price"),
        F.min("inserted_at").alias("first_inserted"),
        F.max("inserted_at").alias("last_inserted"),
        F.bit_xor(F.xxhash64(*sorted(sales.columns))).alias("checksum"),
        *extra_aggs,
    )


def _current_snapshot_path(spark: SparkSession, output: str, table: str) -> str:
    snapshot_name = VersionedJsonStore(spark, f"{output}/{table}/_current").latest()
    if snapshot_name is None:
        raise FileNotFoundError(f"there is no snapshot of {table} in {output}")
    return f"{output}/{table}/{snapshot_name}"


def read_snapshot(
    spark: SparkSession, output: str, table: str = SALES_TABLE.name
) -> DataFrame:
    """Read the rows of a table's current snapshot."""
    return read_output(
        spark,
        f"{_current_snapshot_path(spark, output, table)}/rows",
        DATED_SALES_SCHEMA,
    )


def read_control_totals(
    spark: SparkSession, output: str, table: str = SALES_TABLE.name
) -> DataFrame:
    """Read the control totals computed from the current snapshot's files during validation."""
    return read_output(
        spark,
        f"{_current_snapshot_path(spark, output, table)}/totals",
        CONTROL_TOTALS_SCHEMA,
    )


@job
def snapshot_sales(
    spark: SparkSession,
    source: str,
    output: str,
    table: str = SALES_TABLE.name,
    allowed_tables: Sequence[str] = (SALES_TABLE.name,),
) -> Report:
    """Write a snapshot of a sales table, partitioned by day, and mark it as current once validated.

    A pointer swap replaces the previous snapshot, so readers never see a partial or invalid one.
    """
    if table not in allowed_tables:
        raise PermissionError(
            f"table {table} is not among the allowed: {', '.join(allowed_tables)}"
        )
    sales = scan_table(spark, source, replace(SALES_TABLE, name=table), "inserted_at")
    dated_sales = sales.withColumn("sale_date", utc_date("inserted_at"))
    snapshot_name = load_name()
    snapshot_path = f"{output}/{table}/{snapshot_name}"
    # Database reads are already partitioned by time range.
    partitioned = (
        dated_sales
        if is_database(source)
        else dated_sales.repartitionByRange("inserted_at", "transaction_id")
    )
    copied_count = write_rows(partitioned, f"{snapshot_path}/rows", ["sale_date"])
    # The checksum already covers the ids, so only run the distinct count (an extra shuffle) on the snapshot.
    id_count = F.count_distinct("transaction_id").alias("transaction_ids")
    write_rows(
        compute_control_totals(
            read_output(spark, f"{snapshot_path}/rows", DATED_SALES_SCHEMA), id_count
        ),
        f"{snapshot_path}/totals",
    )

    source_totals = compute_control_totals(dated_sales)
    combined_totals = source_totals.union(
        read_output(spark, f"{snapshot_path}/totals", source_totals.schema.toDDL())
    )
    mismatch = (
        combined_totals.groupBy(*combined_totals.columns)
        .count()
        .filter("count != 2")
        .first()
    )
    if mismatch:
        raise SnapshotMismatchError(
            f"the copy of {table} differs from its source on {mismatch.sale_date}"
        )
    VersionedJsonStore(spark, f"{output}/{table}/_current").append(snapshot_name)
    return {"copied": copied_count}


@query
def sales_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals per UTC day from a validated snapshot of the sales table."""
    output = create_scratch_dir(spark).path
    snapshot_sales(spark, SALES_TABLE.path(data_dir), output)
    return read_control_totals(spark, output)
