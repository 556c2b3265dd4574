"""Load and poll an existing sales table using its externally defined schema and constraints."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import materialize
from millrace.functions.times import epoch_micros
from millrace.operators.changelog import earliest_per_key, filter_new_rows
from millrace.operators.contracts import CURRENT_TIMESTAMP_SQL, Contract
from millrace.plans.catalog import job, query
from millrace.plans.sales.export import (
    EXPORT_TOPIC,
    EXPORTED_SALES,
    export_sales,
    when_all_is_due,
)
from millrace.plans.sales.ingest import SALES_TABLE_DDL
from millrace.sinks.folders import Quarantine, accepted, read_output
from millrace.sinks.tables import open_table
from millrace.sources.datasets import POSITION_COLUMNS, SALES_TABLE, TRANSACTION_FEED
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch

TIME_COLUMN = "timestamp"
FIRST_POLL_TIME = datetime(2025, 6, 9, tzinfo=UTC)

# Columns supplied by the till feed.
_RECORD_COLUMNS = ("transaction_id", "product_id", "category", "quantity", "price")


@job
def load_existing_table(
    spark: SparkSession,
    source: str,
    tables: str,
    quarantine: str,
    state: str,
    name: str = SALES_TABLE.name,
    time_column: str = TIME_COLUMN,
    now: datetime | None = None,
    run: Run = BACKLOG,
) -> Report:
    """Insert till transactions into an existing table and quarantine rows that violate its constraints.

    `tables` is a folder of tables or a JDBC URL. Required columns, lengths, the price type and the primary
    key come from the table definition. Only the till columns are inserted, so `time_column` gets its default:
    a database uses its own clock, and a folder-backed table uses `now` (by default the current time). On a
    key conflict the existing row is kept, and among new rows the first in log order is inserted.
    """
    table = open_table(spark, tables, name, along=time_column)
    quarantine_sink = Quarantine(spark, quarantine, TRANSACTION_FEED.schema)
    definition = table.definition
    feed_contract = Contract(
        tuple(field for field in definition.fields if field.name in _RECORD_COLUMNS)
    )
    key_columns = [
        column
        for column in definition.primary_key
        if column in (*feed_contract.names, time_column)
    ]
    (price_field,) = (field for field in feed_contract.fields if field.name == "price")
    price_violation = F.when(
        F.isnotnull("till_price") & F.isnull("price"), "invalid_price"
    )

    def insert_batch(batch: DataFrame, load_id: str) -> Report:
        insert_time = F.timestamp_micros(F.lit(epoch_micros(now or datetime.now(UTC))))
        valid_rows = accepted(batch).select(
            *POSITION_COLUMNS, *feed_contract.names, insert_time.alias(time_column)
        )
        if key_columns and len(key_columns) == len(definition.primary_key):
            existing_rows = (
                table.near(valid_rows) if time_column in key_columns else table.read()
            )
            new_rows = materialize(
                filter_new_rows(
                    earliest_per_key(valid_rows, key_columns),
                    existing_rows,
                    key_columns,
                )
            )
        else:
            new_rows = materialize(valid_rows.distinct())
        rejected_rows = filter_new_rows(batch, new_rows, POSITION_COLUMNS).fillna(
            {"reason": "key_collision"}
        )
        # Write the quarantine first, so it is already complete if a replayed batch finds its rows in the table.
        rejected_count = quarantine_sink.append(
            rejected_rows.withColumn("price", F.col("till_price")), load_id
        )
        return {
            "inserted": table.append(
                new_rows.select(*feed_contract.names), load_id, insert_time
            ),
            "rejected": rejected_count,
        }

    feed = TRANSACTION_FEED.stream(spark, source, run.pace_in_order).withColumnRenamed(
        "price", "till_price"
    )
    # Cast to double first so that rounding starts from the float's exact value.
    with_price = feed.withColumn(
        "price", F.col("till_price").cast("double").try_cast(price_field.type)
    )
    validated = with_price.withColumn(
        "reason", F.coalesce(price_violation, feed_contract.violation())
    )
    return for_each_batch(validated, insert_batch, state, run)


def build_shop_contract(time_column: str = TIME_COLUMN) -> Contract:
    """Build the shop's table contract, with `time_column` in the primary key and defaulting to the current time."""
    ddl = SALES_TABLE_DDL.replace("inserted_at", f"`{time_column}`")
    return Contract.parse(
        ddl, ["transaction_id", time_column], **{time_column: CURRENT_TIMESTAMP_SQL}
    )


@query
def existing_table_load_and_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the shop's table, load the till feed into it, poll again and return the sales topic."""
    scratch_dir = create_scratch_dir(spark)
    table = open_table(
        spark, scratch_dir.path, SALES_TABLE.name, along=TIME_COLUMN
    ).admit(build_shop_contract())
    table.append(
        SALES_TABLE.load(spark, data_dir).withColumnRenamed("inserted_at", TIME_COLUMN),
        "opening",
    )

    def poll(now: datetime) -> None:
        paths = (
            scratch_dir / SALES_TABLE.name,
            scratch_dir.path,
            scratch_dir / "exporter",
        )
        export_sales(
            spark, *paths, now, time_column=TIME_COLUMN, first_poll=FIRST_POLL_TIME
        )

    poll(FIRST_POLL_TIME)
    paths = (
        TRANSACTION_FEED.path(data_dir),
        scratch_dir.path,
        scratch_dir / "quarantine",
        scratch_dir / "loader",
    )
    load_existing_table(spark, *paths, now=FIRST_POLL_TIME)
    poll(when_all_is_due(table.read(), TIME_COLUMN))
    exported = read_output(spark, scratch_dir / EXPORT_TOPIC, EXPORTED_SALES)
    return exported.select(
        "record_key",
        *_RECORD_COLUMNS,
        F.col("inserted_at").alias("sold_at"),
        "poll_time",
    )
