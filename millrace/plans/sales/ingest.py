"""Ingest the till feed into the sales table and reconcile the two."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import to_cents
from millrace.functions.times import floor_time
from millrace.operators.changelog import earliest_per_key, filter_new_rows
from millrace.operators.contracts import Contract
from millrace.plans.catalog import job, query
from millrace.sinks.folders import Quarantine, accepted
from millrace.sinks.tables import Table, open_table
from millrace.sources.datasets import SALES_TABLE, TRANSACTION_FEED
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch

# Sales table schema and primary key. inserted_at defaults to the sale's log time, truncated to the second.
SALES_TABLE_DDL = """
    transaction_id varchar(50) NOT NULL,
    product_id varchar(50) NOT NULL,
    category varchar(100) NOT NULL,
    quantity int NOT NULL,
    price decimal(10,2) NOT NULL,
    inserted_at timestamp NOT NULL"""
PRIMARY_KEY = ("transaction_id", "inserted_at")


def sales_table(spark: SparkSession, tables: str) -> Table:
    """Open the sales table in a folder of tables or a database, creating it if it does not exist."""
    table = open_table(spark, tables, SALES_TABLE.name, along="inserted_at")
    return table.admit(Contract.parse(SALES_TABLE_DDL, PRIMARY_KEY), evolve=False)


def to_table_rows(feed: DataFrame) -> DataFrame:
    """Cast price to the table's type and add the default inserted_at. The raw price is kept as till_price."""
    return feed.withColumnRenamed("price", "till_price").withColumns(
        {"price": to_cents("till_price"), "inserted_at": floor_time("log_time", 1)}
    )


def _deduplicate_by_primary_key(df: DataFrame) -> DataFrame:
    return earliest_per_key(df.drop("till_price", "log_time"), PRIMARY_KEY)


@job
def load_till_feed(
    spark: SparkSession,
    source: str,
    tables: str,
    quarantine: str,
    state: str,
    run: Run = BACKLOG,
) -> Report:
    """Insert valid till transactions into the sales table and quarantine invalid ones.

    `tables` is a folder of tables or a JDBC URL. Existing rows are never updated, and new rows are
    deduplicated by primary key, keeping the first in log order.
    """
    sales = sales_table(spark, tables)
    quarantine_sink = Quarantine(spark, quarantine, TRANSACTION_FEED.schema)
    price_violation = F.when(
        F.isnotnull("till_price") & F.isnull("price"), "invalid_price"
    )
    reason = F.coalesce(price_violation, Contract.parse(SALES_TABLE_DDL).violation())

    def insert_batch(batch: DataFrame, load_id: str) -> Report:
        new_rows = filter_new_rows(
            _deduplicate_by_primary_key(accepted(batch)), sales.near(batch), PRIMARY_KEY
        )
        raw_rows = batch.withColumn("price", F.col("till_price"))
        return {
            "inserted": sales.append(new_rows, load_id),
            "rejected": quarantine_sink.set_aside(raw_rows, load_id),
        }

    validated = to_table_rows(
        TRANSACTION_FEED.stream(spark, source, run.pace_in_order)
    ).withColumn("reason", reason)
    return for_each_batch(validated, insert_batch, state, run)


@query
def sales_feed_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the till feed into a copy of the sales table and return the result."""
    scratch_dir = create_scratch_dir(spark)
    sales = sales_table(spark, scratch_dir / "tables")
    sales.append(SALES_TABLE.load(spark, data_dir), "opening")
    load_till_feed(
        spark,
        TRANSACTION_FEED.path(data_dir),
        scratch_dir / "tables",
        scratch_dir / "quarantine",
        scratch_dir / "state",
    )
    return sales.read()


def reconcile(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the reconciliation `status`, feed price and table price per primary key since the feed began."""
    feed_rows = to_table_rows(feed.filter("transaction_id IS NOT NULL"))
    since_feed_start = sales.filter(
        F.col("inserted_at") >= feed_rows.agg(F.min("inserted_at")).scalar()
    )
    sale = F.struct("product_id", "category", "quantity", "price")
    feed_sales = _deduplicate_by_primary_key(feed_rows).select(
        *PRIMARY_KEY, sale.alias("sent")
    )
    table_sales = since_feed_start.select(*PRIMARY_KEY, sale.alias("stored"))
    # The table has no nulls, so a null in the feed makes the structs differ.
    status = (
        F.when(F.isnull("stored"), "missing_in_table")
        .when(F.isnull("sent"), "missing_in_feed")
        .when(F.col("sent") == F.col("stored"), "equal")
        .otherwise("differs")
    )
    return feed_sales.join(table_sales, list(PRIMARY_KEY), "full").select(
        *PRIMARY_KEY,
        status.alias("status"),
        F.col("sent.price").alias("feed_price"),
        F.col("stored.price").alias("table_price"),
    )


@query
def feed_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sale since the feed began is present and identical in the feed and the table."""
    return reconcile(
        TRANSACTION_FEED.load(spark, data_dir), SALES_TABLE.load(spark, data_dir)
    )
