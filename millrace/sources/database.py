"""Access a JDBC database as a Spark catalog. The JDBC driver must be on the classpath."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.contracts import CURRENT_TIMESTAMP_SQL, Contract, Field

# Cap JDBC parallelism, because databases limit concurrent connections regardless of cluster size.
MAX_CONNECTIONS = 64

_CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_FETCH_SIZE = 10_000
# JDBC type codes for CHAR, VARCHAR, NCHAR and NVARCHAR, and dialect-specific current timestamp expressions.
_BOUNDED_TEXT_TYPES = (1, 12, -15, -9)
_CURRENT_TIMESTAMP_EXPRS = (CURRENT_TIMESTAMP_SQL, "NOW()", "LOCALTIMESTAMP")


def is_database(location: str) -> bool:
    """Return whether the location is a JDBC URL rather than a path."""
    return location.startswith("jdbc:")


class Database:
    """A JDBC catalog. `database / name` gives a table's qualified Spark SQL name. Table names are case-sensitive."""

    def __init__(self, spark: SparkSession, url: str):
        self._spark, self._url = spark, url
        self._catalog = f"database_{hashlib.sha256(url.encode()).hexdigest()[:12]}"
        spark.conf.set(f"spark.sql.catalog.{self._catalog}", _CATALOG_CLASS)
        spark.conf.set(f"spark.sql.catalog.{self._catalog}.url", url)

    def __truediv__(self, name: str) -> str:
        return f"{self._catalog}.`{name}`"

    def __contains__(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self / name)

    def read(self, name: str, **options: object) -> DataFrame:
        """Read a table. Filters and aggregates are pushed down to the database."""
        return self._spark.read.options(fetchsize=_FETCH_SIZE, **options).table(
            self / name
        )

    def read_in_slices(
        self, name: str, partition_column: str, predicate: Column
    ) -> DataFrame:
        """Read the rows matching `predicate` in parallel, range-partitioned on a time or numeric column."""
        df = self.read(name).filter(predicate)
        lower, upper = df.agg(
            F.min(partition_column).cast("string"),
            F.max(partition_column).cast("string"),
        ).first()
        if lower is None:
            return df
        num_partitions = min(
            self._spark.sparkContext.defaultParallelism, MAX_CONNECTIONS
        )
        bounds = {
            "partitionColumn": partition_column,
            "lowerBound": lower,
            "upperBound": upper,
        }
        return self.read(name, **bounds, numPartitions=num_partitions).filter(predicate)

    def describe(self, name: str) -> Contract:
        """Build a contract from a table's metadata: types, nullability, lengths, defaults and primary key."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            table_id = (connection.getCatalog(), connection.getSchema(), name)
            metadata_columns = (
                "TABLE_NAME",
                "COLUMN_NAME",
                "IS_NULLABLE",
                "DATA_TYPE",
                "COLUMN_SIZE",
                "COLUMN_DEF",
            )
            metadata_rows = _iter_result_set(
                metadata.getColumns(*table_id, "%"), *metadata_columns
            )
            columns = {
                column: attributes
                for table, column, *attributes in metadata_rows
                if table == name
            }
            primary_key = sorted(
                _iter_result_set(
                    metadata.getPrimaryKeys(*table_id), "KEY_SEQ", "COLUMN_NAME"
                )
            )

        def build_field(column: str, dtype: str) -> Field:
            nullable, jdbc_type, size, default = columns[column]
            default = (
                CURRENT_TIMESTAMP_SQL
                if str(default).upper().startswith(_CURRENT_TIMESTAMP_EXPRS)
                else default
            )
            return Field(
                column,
                dtype,
                nullable == "NO",
                size if jdbc_type in _BOUNDED_TEXT_TYPES else None,
                default,
            )

        fields = tuple(build_field(*column) for column in self.read(name).dtypes)
        return Contract(fields, tuple(column for _, column in primary_key))

    def _connect(self):
        return self._spark._jvm.java.sql.DriverManager.getConnection(self._url)

    def transaction(self, *statements: str) -> None:
        """Execute the statements in one transaction, replacing backticks with the database's identifier quote."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            quote = connection.getMetaData().getIdentifierQuoteString()
            for statement in statements:
                connection.createStatement().executeUpdate(
                    statement.replace("`", quote)
                )
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _iter_result_set(result_set, *columns: str) -> Iterator[tuple]:
    while result_set.next():
        yield tuple(map(result_set.getObject, columns))
