"""Append-only folder sinks for topics, quarantines and insert-only tables."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.frames import empty_dataframe
from millrace.operators.changelog import filter_new_rows
from millrace.operators.extents import ValueRange, filter_by_ranges
from millrace.sources.folders import LOAD_COLUMN, read_folder, stream_folder
from millrace.storage import StoragePath, write_rows

_RANGE_METADATA_FILE = "_extent.json"


def load_name(name: str | None = None) -> str:
    """Validate and return the load name, or generate a unique one if none is given."""
    if name is not None and not re.fullmatch(r"[\w.-]+", name, re.ASCII):
        raise ValueError(
            f"a load name takes letters, digits, '.', '_' and '-' only, not {name!r}"
        )
    return name or f"run-{uuid.uuid4().hex}"


def read_output(
    spark: SparkSession,
    path: str,
    schema: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Read a job's output folder with `schema`, returning an empty DataFrame if there is no output yet.

    Partition paths cannot distinguish empty strings from null, so string columns in `partition_by` read null as "".
    """
    if not any(StoragePath(spark, path)):
        return empty_dataframe(spark, schema)
    return _fill_null_partition_values(
        read_folder(spark, path, schema, file_format), partition_by
    )


def _fill_null_partition_values(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    return df.fillna("", list(partition_by)) if partition_by else df


class LoadFolder:
    """An append-only folder of named loads, each committed atomically and at most once.

    Each load is a partition folder, so any Spark reader sees an ordinary dataset. Appending under an existing
    load name is a no-op, which makes micro-batch replays and job reruns idempotent.

    If `along` names a time column, each load records the min/max range of that column. `near` uses these
    ranges to read only the loads that overlap a batch, without listing the files of the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        along: str | None = None,
    ):
        self.folder = StoragePath(spark, path)
        self.schema = schema
        self._spark = spark
        self._partition_by = partition_by
        self._format = file_format
        self._along = along
        self._extents: dict[str, ValueRange] = {}
        # A folder has a single writer, so once this instance has written it can cache the load listing.
        self._is_writer, self._listed = False, None

    def __contains__(self, load: str) -> bool:
        return _load_partition_name(load) in self.folder

    def loads(self) -> list[str]:
        """Return the load names in sorted order."""
        if self._listed is None or not self._is_writer:
            self._listed = {
                name.removeprefix(_load_partition_name("")) for name in self.folder
            }
        return sorted(self._listed)

    def append(self, df: DataFrame, load: str) -> int:
        """Append `df` in the folder's schema unless the load already exists. Return the number of rows written."""
        if load in self:
            return 0
        schema = StructType.fromDDL(self.schema)
        range_observation = Observation()
        df = df.select(*schema.names).to(schema)
        if self._along:
            df = df.observe(range_observation, *ValueRange.aggregates(df, self._along))
        with self.folder.publishing(_load_partition_name(load)) as staging_path:
            rows_written = write_rows(
                df, staging_path, self._partition_by, self._format
            )
            if self._along:
                StoragePath(self._spark, staging_path).write_text(
                    _RANGE_METADATA_FILE, json.dumps(range_observation.get)
                )
        self._listed = (
            {*self._listed, load}
            if self._is_writer and self._listed is not None
            else None
        )
        self._is_writer = True
        return rows_written

    def append_new(self, df: DataFrame, keys: Sequence[str], load: str) -> int:
        """Append the rows whose `keys` are not stored yet. Rows with the same key must have the same `along` value."""
        return self.append(filter_new_rows(df, self.near(df), keys), load)

    def read(self, load: str | None = None) -> DataFrame:
        """Read all rows, or only those of the given load."""
        path = self.folder / _load_partition_name(load) if load else self.folder.path
        return read_output(
            self._spark, path, self.schema, self._partition_by, self._format
        )

    def extent(self, load: str) -> ValueRange:
        """Return a load's `along` range from its metadata file, or compute it if the file is missing."""
        if load not in self._extents:
            metadata_file = f"{_load_partition_name(load)}/{_RANGE_METADATA_FILE}"
            if metadata_file in self.folder:
                self._extents[load] = ValueRange(
                    **json.loads(self.folder.read_text(metadata_file))
                )
            else:
                self._extents[load] = ValueRange.of(self.read(load), self._along)
        return self._extents[load]

    def within(self, *ranges: ValueRange) -> DataFrame:
        """Read the rows whose `along` value falls in any of the ranges."""
        partitions = [
            _load_partition_name(load)
            for load in self.loads()
            if any(map(self.extent(load).overlaps, ranges))
        ]
        df = read_folder(
            self._spark, self.folder.path, self.schema, self._format, only=partitions
        )
        return filter_by_ranges(
            _fill_null_partition_values(df, self._partition_by), self._along, ranges
        )

    def near(self, batch: DataFrame) -> DataFrame:
        """Read the rows in the `along` ranges that the batch covers. A late row adds only its own range."""
        return (
            self.within(*ValueRange.stretches(batch, self._along))
            if self.loads()
            else self.read()
        )

    def stream(self) -> DataFrame:
        """Read a folder of Parquet loads as a stream."""
        self.folder.create()
        return stream_folder(self._spark, self.folder.path, self.schema)


def _load_partition_name(load: str) -> str:
    return f"{LOAD_COLUMN}={load}"


def append_split(
    df: DataFrame, route_column: str, outputs: Mapping[str, LoadFolder], load: str
) -> None:
    """Append each row to the output named in its `route_column`, if any, in a single pass over `df`.

    The outputs must share a schema and a file system. If the call fails between two commits, a retry
    completes the outputs that are missing the load.
    """
    staging_dir = StoragePath(
        df.sparkSession, next(iter(outputs.values())).folder.staging_path()
    )
    df.filter(F.col(route_column).isin(*outputs)).write.partitionBy(
        route_column
    ).parquet(staging_dir.path)
    for name, output in outputs.items():
        if load not in output and f"{route_column}={name}" in staging_dir:
            output.folder.publish(
                staging_dir / f"{route_column}={name}", _load_partition_name(load)
            )


class Quarantine(LoadFolder):
    """A folder for rejected input that stores the original rows plus a `reason` column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, along: str | None = None
    ):
        super().__init__(spark, path, f"{schema}, reason string", along=along)

    def set_aside(self, validated_df: DataFrame, load: str) -> int:
        """Quarantine the rows that have a rejection reason and return the number written."""
        return self.append(validated_df.filter("reason IS NOT NULL"), load)


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the `reason` column."""
    return validated_df.filter("reason IS NULL").drop("reason")
