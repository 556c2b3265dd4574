"""Insert-only tables in a folder or a database, with automatic creation and schema evolution."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.contracts import Contract, ContractError, Field
from millrace.operators.extents import ValueRange, is_within
from millrace.sinks.folders import LoadFolder, load_name
from millrace.sources.database import MAX_CONNECTIONS, Database, is_database
from millrace.storage import VersionedJsonStore


class Table(ABC):
    """Base class for tables defined by a contract. Rows written before a column was added read it as null."""

    def __init__(self, name: str, definition: Contract | None, along: str | None):
        self._name = name
        self._definition = definition
        self._along = along

    @property
    def exists(self) -> bool:
        return self._definition is not None

    @property
    def definition(self) -> Contract:
        if self._definition is None:
            raise ContractError(f"there is no table {self._name}")
        return self._definition

    def admit(self, record: Contract, create: bool = True, evolve: bool = True) -> Self:
        """Create or evolve the table to accept the `record` schema, or raise and leave it unchanged.

        A missing table is created if `create` is set. New optional fields are added as columns if `evolve` is set.
        """
        is_new = not self.exists
        definition = record if is_new and create else self.definition.evolve(record)
        if definition != self._definition:
            if not is_new and not evolve:
                raise ContractError(f"table {self._name} may not gain columns")
            self._define(definition)
            self._definition = definition
        return self

    @abstractmethod
    def append(self, df: DataFrame, load: str, now: Column | None = None) -> int:
        """Insert `df` atomically unless the load already exists. Return the number of rows inserted.

        Missing columns take the table's defaults. `now` supplies the current time for tables without their own clock.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows using the table's current schema."""

    @abstractmethod
    def near(self, batch: DataFrame) -> DataFrame:
        """Read the rows in the ranges of the table's `along` column that the batch covers."""

    @abstractmethod
    def _define(self, definition: Contract) -> None:
        """Create the table, or add any missing columns."""


class FolderTable(Table):
    """A table stored as a folder of Parquet loads alongside its definition."""

    def __init__(self, spark: SparkSession, path: str, along: str | None = None):
        self._spark = spark
        self._definitions = VersionedJsonStore(spark, f"{path}/_definition")
        if stored_definition := self._definitions.latest():
            fields = tuple(Field(**field) for field in stored_definition["fields"])
            stored_definition = Contract(
                fields, tuple(stored_definition["primary_key"])
            )
        super().__init__(path, stored_definition, along)
        self._storage: LoadFolder | None = None

    def append(self, df: DataFrame, load: str, now: Column | None = None) -> int:
        return self.storage().append(self.definition.project(df, now), load)

    def read(self) -> DataFrame:
        return self.storage().read()

    def near(self, batch: DataFrame) -> DataFrame:
        return self.storage().near(batch)

    def storage(self) -> LoadFolder:
        """Return the underlying `LoadFolder`, which gives access to individual loads."""
        if self._storage is None or self._storage.schema != self.definition.schema:
            self._storage = LoadFolder(
                self._spark, self._name, self.definition.schema, along=self._along
            )
        return self._storage

    def _define(self, definition: Contract) -> None:
        self._definitions.append(asdict(definition))


class DatabaseTable(Table):
    """A JDBC table with a companion ledger table that tracks committed loads.

    Tasks write a load to a staging table in parallel. A single transaction then copies it to the target table
    and records it in the ledger. A task retried after committing would duplicate its rows, so the load fails
    if the staged row count differs from the input row count. It is then safe to retry.
    """

    def __init__(
        self, spark: SparkSession, url: str, name: str, along: str | None = None
    ):
        self._spark = spark
        self._database = Database(spark, url)
        self._ledger = f"{name}_loads"
        super().__init__(
            name,
            self._database.describe(name) if name in self._database else None,
            along,
        )

    def append(self, df: DataFrame, load: str, now: Column | None = None) -> int:
        database = self._database
        staging_table = f"staged_{uuid.uuid4().hex[:16]}"
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database / self._ledger} (load_name varchar(200))"
        )
        if not database.read(self._ledger).filter(F.col("load_name") == load).isEmpty():
            return 0

        # Insert only the columns present in the input, so the database applies its defaults to the rest.
        self.definition.check(df)
        input_contract = Contract(
            tuple(field for field in self.definition.fields if field.name in df.columns)
        )
        df, columns = df.select(*input_contract.names), _quote_identifiers(
            input_contract.names
        )
        self._spark.sql(
            f"CREATE TABLE {database / staging_table} ({input_contract.schema})"
        )
        try:
            df.writeTo(database / staging_table).option(
                "numPartitions", MAX_CONNECTIONS
            ).append()
            expected_count = df.count()
            if database.read(staging_table).count() != expected_count:
                raise RuntimeError(
                    f"load {load} of {self._name} was not staged exactly once; repeat it"
                )
            database.transaction(
                f"INSERT INTO `{self._name}` ({columns}) SELECT {columns} FROM `{staging_table}`",
                f"INSERT INTO `{self._ledger}` VALUES ('{load_name(load)}')",
            )
        finally:
            self._spark.sql(f"DROP TABLE {database / staging_table}")
        return expected_count

    def read(self) -> DataFrame:
        if self._along is None:
            return self._database.read(self._name)
        return self._database.read_in_slices(self._name, self._along, F.lit(True))

    def near(self, batch: DataFrame) -> DataFrame:
        predicate = is_within(
            self._along,
            dict(batch.dtypes)[self._along],
            ValueRange.stretches(batch, self._along),
        )
        return self._database.read_in_slices(self._name, self._along, predicate)

    def _define(self, definition: Contract) -> None:
        table = self._database / self._name
        alter_clauses = []
        new_columns = Contract(
            definition.fields[len(self._definition.fields) if self.exists else 0 :]
        )
        if self.exists:
            self._spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({new_columns.ddl})")
        else:
            self._spark.sql(f"CREATE TABLE {table} ({new_columns.ddl})")
            if definition.primary_key:
                alter_clauses.append(
                    f"ADD PRIMARY KEY ({_quote_identifiers(definition.primary_key)})"
                )
        for field in new_columns.fields:
            if field.default is not None:
                alter_clauses.append(
                    f"ALTER COLUMN `{field.name}` SET DEFAULT {field.default}"
                )
        self._database.transaction(
            *(f"ALTER TABLE `{self._name}` {clause}" for clause in alter_clauses)
        )


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def open_table(
    spark: SparkSession, location: str, name: str, along: str | None = None
) -> Table:
    """Open the table `name` at `location`, which is a JDBC URL or a folder of tables."""
    if is_database(location):
        return DatabaseTable(spark, location, name, along)
    return FolderTable(spark, f"{location}/{name}", along)
