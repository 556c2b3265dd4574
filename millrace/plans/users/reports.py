"""User reports: latest registrations and streaming counts per region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import is_known_empty, materialize, materialize_if_nonempty
from millrace.functions.times import instant_from_millis
from millrace.operators.ranking import top_n
from millrace.operators.skew import filter_by_batch_keys
from millrace.plans.catalog import job, query
from millrace.sinks.keyed import KeyedTable
from millrace.sources.datasets import LOG_ORDER, USER_RECORDS
from millrace.storage import create_scratch_dir
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch

_GROUP_KEYS = ("regionid", "gender")


def get_latest_registrations(users: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` latest rows by registertime, adding that time as a `registered_at` timestamp."""
    latest = top_n(
        users.filter("registertime IS NOT NULL"),
        [F.desc("registertime"), *LOG_ORDER],
        limit,
    )
    registered_at = instant_from_millis("registertime").alias("registered_at")
    return latest.select(
        "place", "registertime", "userid", "regionid", "gender", registered_at
    )


@query
def newest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent registrations, including the registration time as a timestamp."""
    return get_latest_registrations(USER_RECORDS.load(spark, data_dir))


def region_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the counts table maintained by `count_users_per_region`."""
    schema = (
        "regionid string, gender string, user_count bigint, newest_registertime bigint"
    )
    return KeyedTable(spark, path, schema, _GROUP_KEYS)


def _count_by_group(users: DataFrame) -> DataFrame:
    aggregates = (
        F.count("*").alias("user_count"),
        F.max("registertime").alias("newest_registertime"),
    )
    return users.groupBy(*_GROUP_KEYS).agg(*aggregates)


def _apply_count_deltas(
    stored: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Apply deltas to the stored counts, setting `is_stale` where the max registertime may have been removed."""
    max_time_col = "newest_registertime"
    combined = (
        stored.select(*_GROUP_KEYS, "user_count", F.col(max_time_col).alias("stored"))
        .unionByName(
            removed.selectExpr(
                *_GROUP_KEYS, "-user_count AS user_count", f"{max_time_col} AS left"
            ),
            True,
        )
        .unionByName(
            added.select(
                *_GROUP_KEYS, "user_count", F.col(max_time_col).alias("joined")
            ),
            True,
        )
    )
    is_stale = F.expr(
        "(max(left) = max(stored)) IS TRUE AND (max(joined) >= max(left)) IS NOT TRUE"
    )
    return combined.groupBy(*_GROUP_KEYS).agg(
        F.sum("user_count").alias("user_count"),
        F.greatest(F.max("stored"), F.max("joined")).alias(max_time_col),
        is_stale.alias("is_stale"),
    )


@job
def count_users_per_region(
    spark: SparkSession,
    source: str,
    users: str,
    counts: str,
    state: str,
    run: Run = BACKLOG,
) -> Report:
    """Maintain a table of each user's latest record and a table of user counts per region and gender.

    Counts are updated incrementally for the users in each batch. A maximum cannot be retracted, so a group is
    recomputed from the user table, but only when it loses its latest registration.
    """
    users_table = KeyedTable(
        spark, users, USER_RECORDS.schema, ["userid"], version=LOG_ORDER
    )
    counts_table = region_table(spark, counts)

    def upsert_batch(batch: DataFrame, load: str) -> Report:
        changed_count = users_table.merge(batch, load)
        user_ids = batch.select("userid")
        if is_known_empty(users_table.read(before=load)):
            return {
                "users": changed_count,
                "groups": counts_table.merge(_count_by_group(users_table.read()), load),
            }
        removed, added = (
            materialize(_count_by_group(users_table.read(before, user_ids)))
            for before in (load, None)
        )
        stored = materialize(
            counts_table.read(load, keys=removed.union(added).select(*_GROUP_KEYS))
        )
        updated = _apply_count_deltas(stored, removed, added).filter("user_count > 0")
        new_counts = updated.filter("NOT is_stale").drop("is_stale")
        if (
            stale_keys := materialize_if_nonempty(
                updated.filter("is_stale").select(*_GROUP_KEYS)
            )
        ) is not None:
            new_counts = new_counts.union(
                _count_by_group(filter_by_batch_keys(users_table.read(), stale_keys))
            )
        return {
            "users": changed_count,
            "groups": counts_table.replace(stored, new_counts, load),
        }

    updates = USER_RECORDS.stream(spark, source, run.pace).filter("userid IS NOT NULL")
    return for_each_batch(updates, upsert_batch, state, run)


@query
def users_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and latest registration per region and gender, based on each user's latest record."""
    scratch_dir = create_scratch_dir(spark)
    source = USER_RECORDS.path(data_dir)
    count_users_per_region(
        spark,
        source,
        scratch_dir / "users",
        scratch_dir / "counts",
        scratch_dir / "state",
    )
    return region_table(spark, scratch_dir / "counts").read()
