"""Publish streaming aggregate updates: append changes to a topic and upsert current rows into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.changelog import latest_per_key
from millrace.operators.extents import ValueRange
from millrace.operators.skew import filter_by_batch_keys
from millrace.sinks.folders import LoadFolder
from millrace.sinks.keyed import KeyedTable
from millrace.streaming.grace import GracePeriod
from millrace.streaming.runner import Report, Run, for_each_batch


class ChangelogTopic(LoadFolder):
    """A directory-backed changelog topic. For each key, a higher `revision` supersedes lower ones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        along: str | None = None,
    ):
        super().__init__(spark, path, f"{schema}, revision bigint", along=along)
        self._keys = keys

    def merge(self, changes_df: DataFrame, load: str) -> int:
        """Append changes, one row per key, as a new revision. Skip the write if the load already exists."""
        return self.append(
            changes_df.withColumn("revision", F.lit(len(self.loads()))), load
        )

    def last_published(
        self, bounds: ValueRange | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest record for each key, optionally filtered by `bounds` and `keys`."""
        df = self.read() if bounds is None else self.within(bounds)
        if keys is not None:
            df = filter_by_batch_keys(df, keys)
        if len(self.loads()) > 1:
            df = latest_per_key(df, self._keys, ["revision"]).select(*df.columns)
        return df.drop("revision")


def publish_changes(
    aggregate_df: DataFrame,
    state: str,
    run: Run,
    topic: ChangelogTopic | None = None,
    table: KeyedTable | None = None,
    grace: GracePeriod | None = None,
) -> Report:
    """Run a streaming aggregation and write each batch's updated rows to a topic, a table or both."""
    primary_sink = table if topic is None else topic

    def publish_batch(changes_df: DataFrame, load: str) -> Report:
        if load in primary_sink:
            # The previous run wrote the output but not the state. Recompute the batch to commit the state.
            changes_df.write.format("noop").mode("append").save()
        rows_written = primary_sink.merge(changes_df, load)
        if topic is not None and table is not None:
            table.merge(topic.read(load), load)
        return {"written": rows_written}

    return for_each_batch(
        aggregate_df, publish_batch, state, run, output_mode="update", grace=grace
    )
