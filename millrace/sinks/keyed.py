"""A Parquet table with upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.frames import is_known_empty, is_broadcastable, empty_dataframe
from millrace.operators.changelog import latest_per_key
from millrace.operators.skew import filter_by_batch_keys
from millrace.storage import StoragePath, write_rows


class _DeltaFolder(NamedTuple):
    """A table subfolder holding the net changes of the loads with sequence numbers `since` through `number`."""

    number: int
    since: int
    load: str

    @classmethod
    def parse(cls, name: str) -> _DeltaFolder:
        seq, start_seq, load = name.split(".", 2)
        return cls(int(seq), int(start_seq), load)

    @property
    def name(self) -> str:
        return f"{self.number:010d}.{self.since:010d}.{self.load}"


def _parts(folder: StoragePath) -> list[_DeltaFolder]:
    return sorted(map(_DeltaFolder.parse, folder))


def _live(deltas: list[_DeltaFolder]) -> list[_DeltaFolder]:
    """Return the deltas that have not been compacted into a later one, newest first."""
    active_deltas = []
    for delta in reversed(deltas):
        if not active_deltas or delta.number < active_deltas[-1].since:
            active_deltas.append(delta)
    return active_deltas


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of a keyed table that are not needed by readers or by a replay of the last load.

    A retention job may delete their contents, but must keep the folders, which record the applied loads.
    """
    folder = StoragePath(spark, path)
    previous_deltas = _parts(folder)[:-1]
    required_deltas = _live(previous_deltas)
    return [
        folder / delta.name for delta in previous_deltas if delta not in required_deltas
    ]


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key. Named loads apply atomically and at most once.

    Each load writes a delta, and readers take the latest change per key. Tiered compaction limits the number
    of folders to read: every `fan_in`-th load compacts the deltas since the last compaction, every `fan_in`-th
    compaction merges those of its tier, and so on. Over n loads a row is rewritten only log(n) times.
    Superseded folders are retained, so concurrent readers are safe and a replayed batch can read its snapshot.

    The last write wins, unless `version` names columns that order a key's changes. In that case the highest
    version wins regardless of load order, and tombstones are kept so that stale rows cannot restore a deleted key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        fan_in: int = 8,
    ):
        self._spark = spark
        self._folder = StoragePath(spark, path)
        self._keys = list(keys)
        self._version = list(version)
        self._fan_in = fan_in
        self._stored_schema = f"{schema}, _deleted boolean, _number bigint"
        self._columns = StructType.fromDDL(schema).names
        # The writer caches the list of deltas to avoid listing the folder again.
        self._written: list[_DeltaFolder] | None = None

    def __contains__(self, load: str) -> bool:
        return any(delta.load == load for delta in self._parts())

    def read(
        self, before: str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding the load `before`. Key filters are pushed down.

        `keys` holds some or all of the key columns. If given, only matching rows are merged and returned.
        """
        deltas = self._live(before)
        df = self._scan(deltas)
        if keys is not None:
            df = filter_by_batch_keys(df, keys)
        if len(deltas) > 1:
            df = self._winners(df)
        return df.filter("NOT _deleted").select(*self._columns)

    def lookup(self, keys: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows matching `keys` for a lookup join, or the whole table if that is cheaper."""
        deltas = self._live(before)
        return self.read(
            before,
            None if len(deltas) == 1 and is_broadcastable(self._scan(deltas)) else keys,
        )

    def merge(
        self, changes: DataFrame, load: str, keep_when: Column | bool = True
    ) -> int:
        """Upsert the `changes` that satisfy `keep_when`, delete the rest by key, and return the written row count.

        Without version columns, `changes` must have one row per key.
        """
        is_deleted = ~F.coalesce(F.lit(keep_when), F.lit(False))
        return self._apply(
            changes.select(*self._columns, is_deleted.alias("_deleted")), load
        )

    def replace(self, old_df: DataFrame, new_df: DataFrame, load: str) -> int:
        """Replace `old_df`, which was read from this table, with `new_df`, writing only the differences."""
        if is_known_empty(old_df):
            return self.merge(new_df, load)
        upserts = new_df.select(*self._columns, F.lit(False).alias("_deleted"))
        combined = upserts.union(old_df.select(*self._columns, F.lit(True)))
        row_counts = combined.groupBy(*self._columns).agg(
            F.bool_and("_deleted").alias("_deleted"), F.count("*").alias("_sides")
        )
        differences = row_counts.filter("_sides = 1").drop("_sides")
        return self._apply(
            latest_per_key(differences, self._keys, [~F.col("_deleted")]), load
        )

    def _parts(self) -> list[_DeltaFolder]:
        return self._written or _parts(self._folder)

    def _live(self, before: str | None) -> list[_DeltaFolder]:
        return _live(list(takewhile(lambda delta: delta.load != before, self._parts())))

    def _apply(self, changes: DataFrame, load: str) -> int:
        deltas = self._parts()
        if any(delta.load == load for delta in deltas):
            return 0
        seq = deltas[-1].number + 1 if deltas else 0
        compaction_span = 1
        while (seq + 1) % (compaction_span * self._fan_in) == 0:
            compaction_span *= self._fan_in
        deltas_to_compact = [
            delta for delta in _live(deltas) if delta.number > seq - compaction_span
        ]
        start_seq = deltas_to_compact[-1].since if deltas_to_compact else seq

        df = changes.withColumn("_number", F.lit(seq)).to(
            StructType.fromDDL(self._stored_schema)
        )
        if deltas_to_compact:
            df = df.unionByName(self._scan(deltas_to_compact))
        if deltas_to_compact or self._version:
            df = self._winners(df)
        if start_seq == 0 and not self._version:
            df = df.filter("NOT _deleted")
        delta = _DeltaFolder(seq, start_seq, load)
        with self._folder.publishing(delta.name) as staging_path:
            rows_written = write_rows(df, staging_path)
        self._written = [*deltas, delta]
        return rows_written

    def _scan(self, deltas: list[_DeltaFolder]) -> DataFrame:
        if not deltas:
            return empty_dataframe(self._spark, self._stored_schema)
        paths = [self._folder / delta.name for delta in deltas]
        return self._spark.read.schema(self._stored_schema).parquet(*paths)

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, [*self._version, "_number"])
