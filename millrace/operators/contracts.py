"""Data contracts: schema definition, row validation and schema evolution rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VarcharType

# Column default that resolves to the current time on the table's clock.
CURRENT_TIMESTAMP_SQL = "CURRENT_TIMESTAMP"


class ContractError(ValueError):
    """Raised when data or a schema change violates a contract."""


@dataclass(frozen=True)
class Field:
    """A column definition: name, SQL type, nullability, maximum length in characters and SQL default."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str | None = None

    @classmethod
    def of(cls, column: StructField) -> Field:
        if isinstance(column.dataType, VarcharType):
            return cls(
                column.name, "string", not column.nullable, column.dataType.length
            )
        return cls(column.name, column.dataType.simpleString(), not column.nullable)

    @property
    def ddl(self) -> str:
        sql_type = (
            self.type if self.max_length is None else f"varchar({self.max_length})"
        )
        return f"`{self.name}` {sql_type}{' NOT NULL' if self.required else ''}"


@dataclass(frozen=True)
class Contract:
    """The ordered fields of a record or table, with an optional primary key."""

    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()

    @classmethod
    def parse(
        cls, ddl: str, primary_key: Sequence[str] = (), **defaults: str
    ) -> Contract:
        """From column definitions such as `id bigint NOT NULL, name varchar(50)`, and defaults by column."""
        fields = map(Field.of, StructType.fromDDL(ddl))
        return cls(
            tuple(replace(field, default=defaults.get(field.name)) for field in fields),
            tuple(primary_key),
        )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The column definitions as DDL, including lengths and constraints."""
        return ", ".join(field.ddl for field in self.fields)

    @property
    def schema(self) -> str:
        """The storage schema as DDL, without lengths or constraints."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def retyped(self, types: Mapping[str, str]) -> Contract:
        """Return a copy of the contract with the named fields changed to the given types."""
        fields = (
            replace(field, type=types.get(field.name, field.type))
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))

    def check(self, df: DataFrame) -> None:
        """Raise `ContractError` if `df` has a type mismatch or lacks a required column with no default."""
        types = dict(df.dtypes)
        for field in self.fields:
            if field.required and field.default is None and field.name not in types:
                raise ContractError(f"required column {field.name} is missing")
            if types.get(field.name, field.type) != field.type:
                raise ContractError(
                    f"column {field.name} is {types[field.name]}, not {field.type}"
                )

    def project(self, df: DataFrame, now: Column | None = None) -> DataFrame:
        """Validate the schema of `df`, drop extra columns and fill missing ones with their defaults.

        `now`, if given, overrides the current time for `CURRENT_TIMESTAMP` defaults.
        """
        self.check(df)

        def get_default(field: Field) -> Column:
            value = (
                now
                if field.default == CURRENT_TIMESTAMP_SQL and now is not None
                else F.expr(field.default or "NULL")
            )
            return value.cast(field.type).alias(field.name)

        input_cols = set(df.columns)
        return df.select(
            *(
                field.name if field.name in input_cols else get_default(field)
                for field in self.fields
            )
        )

    def missing_fields(self) -> Column:
        """Return the comma-separated names of a row's null required fields, or null if there are none."""
        names = (
            F.when(F.isnull(field.name), field.name)
            for field in self.fields
            if field.required
        )
        return F.nullif(F.concat_ws(",", *names), F.lit(""))

    def violation(self) -> Column:
        """Return a row's first constraint violation, or null if the row is valid."""
        reasons = []
        for field in self.fields:
            if field.required:
                reasons.append(F.when(F.isnull(field.name), f"missing_{field.name}"))
            if field.max_length is not None:
                reasons.append(
                    F.when(
                        F.length(field.name) > field.max_length, f"long_{field.name}"
                    )
                )
        return F.coalesce(*reasons, F.lit(None).cast("string"))

    def evolve(self, incoming: Contract) -> Contract:
        """Return this contract extended with the new optional fields in `incoming`.

        Raises if `incoming` changes a type, adds a required field (existing rows would lack it) or drops a
        required field that has no default.
        """
        existing_fields = {field.name: field for field in self.fields}
        for field in incoming.fields:
            stored_type = existing_fields.get(field.name, field).type
            if stored_type != field.type:
                raise ContractError(
                    f"{field.name} cannot change from {stored_type} to {field.type}"
                )
            if field.name not in existing_fields and field.required:
                raise ContractError(f"new field {field.name} must be optional")
        for field in self.fields:
            if (
                field.required
                and field.default is None
                and field.name not in incoming.names
            ):
                raise ContractError(f"required field {field.name} cannot be dropped")
        new_fields = tuple(
            field for field in incoming.fields if field.name not in existing_fields
        )
        return replace(self, fields=self.fields + new_fields)
