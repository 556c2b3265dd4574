"""Resume consumer groups from their committed offsets and compute consumer lag.

A group is subscribed to every topic for which it has a commit. Its position in a partition comes from its
latest commit, even if that commit rewound the offset. Without a commit, it starts at the earliest record.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.frames import materialize, materialize_if_nonempty
from millrace.functions.times import HOUR, floor_time
from millrace.operators.changelog import filter_new_rows, records
from millrace.operators.skew import lookup_join, filter_by_batch_keys
from millrace.plans.catalog import job, query
from millrace.sinks.folders import LoadFolder, load_name
from millrace.sources.broker import read_messages, stream_messages
from millrace.sources.datasets import GROUP_COMMITS, MESSAGES, POSITION_COLUMNS
from millrace.storage import StoragePath, create_scratch_dir
from millrace.streaming.runner import BACKLOG, Report, Run, for_each_batch

PARTITION_KEYS = ["topic", "log_partition"]
ASSIGNMENT_KEYS = ["group_name", *PARTITION_KEYS]

# Lag is pre-aggregated in blocks of 2 ** 12 offsets.
_BLOCK_BITS = 12
# Sentinel commit_id for a partition with no commit. It sorts before every real commit_id.
_NO_COMMIT = -(2**63)


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the next_offset and commit_id of the latest commit for each group and partition."""
    latest_offset = F.max_by("next_offset", F.struct("commit_id", "next_offset")).alias(
        "next_offset"
    )
    return commits.groupBy(*ASSIGNMENT_KEYS).agg(
        latest_offset, F.max("commit_id").alias("commit_id")
    )


def get_subscriptions(commits: DataFrame) -> DataFrame:
    """Return the distinct (group_name, topic) pairs."""
    return commits.select("group_name", "topic").distinct()


def get_unconsumed_messages(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return one row per message and subscribed group that has not consumed it, with the effective commit_id."""
    subscribed = lookup_join(messages, get_subscriptions(commits), ["topic"])
    with_offsets = lookup_join(
        subscribed, get_committed_offsets(commits), ASSIGNMENT_KEYS, "left"
    )
    unconsumed = with_offsets.filter(
        "next_offset IS NULL OR log_offset >= next_offset"
    ).drop("next_offset")
    return unconsumed.withColumn(
        "commit_id", F.coalesce("commit_id", F.lit(_NO_COMMIT))
    )


def _build_next_commits(delivered: DataFrame) -> DataFrame:
    """Build commits at each partition's last delivered offset + 1, reusing the commit_id the group resumed from."""
    next_offsets = delivered.groupBy(*ASSIGNMENT_KEYS, "commit_id").agg(
        (F.max("log_offset") + 1).alias("next_offset")
    )
    return next_offsets.withColumn("committed_at", F.current_timestamp())


def delivery_folder(spark: SparkSession, path: str) -> LoadFolder:
    """Open the output directory of `deliver_to_groups`, partitioned by group."""
    schema = f"group_name string, commit_id bigint, {MESSAGES.schema}"
    return LoadFolder(
        spark, path, schema, partition_by=["group_name"], along="log_offset"
    )


@job
def deliver_to_groups(
    spark: SparkSession,
    source: str,
    commits: str,
    output: str,
    state: str,
    run: Run = BACKLOG,
) -> Report:
    """Deliver each record once per group, starting at the group's committed offsets, then commit the new offsets.

    `commits` holds external commits and is read-only. A new external commit subscribes a group or resets its
    offset. The group then receives every record from that offset onward, including a backfill of records the
    stream has already processed. Records may arrive out of order.

    The job writes its own commits to `commits` under `state`, with the same schema. Each reuses the ID of the
    commit it resumed from, so it never takes precedence over a later external commit.
    """
    deliveries = delivery_folder(spark, output)
    job_commits = LoadFolder(spark, f"{state}/commits", GROUP_COMMITS.schema)
    applied_commits = LoadFolder(spark, f"{state}/served", GROUP_COMMITS.schema)

    def deliver_and_commit(
        messages: DataFrame, group_commits: DataFrame, load: str
    ) -> Counter:
        dedup_keys = [*ASSIGNMENT_KEYS, "commit_id", "log_offset"]
        new_rows = filter_new_rows(
            get_unconsumed_messages(messages.distinct(), group_commits),
            deliveries.near(messages),
            dedup_keys,
        )
        report = Counter(delivered=deliveries.append(new_rows, load))
        for pending_load in sorted(set(deliveries.loads()) - set(job_commits.loads())):
            report["commits"] += job_commits.append(
                _build_next_commits(deliveries.read(pending_load)), pending_load
            )
        return report

    def apply_new_commits() -> Counter:
        report = Counter()
        new_commits = materialize_if_nonempty(
            GROUP_COMMITS.read(spark, commits).subtract(applied_commits.read())
        )
        if new_commits is not None:
            if "checkpoint" in StoragePath(spark, state):
                affected_commits = filter_by_batch_keys(
                    applied_commits.read().union(new_commits),
                    get_subscriptions(new_commits),
                )
                backfill_messages = filter_by_batch_keys(
                    read_messages(spark, source), new_commits.select("topic")
                )
                report = deliver_and_commit(
                    backfill_messages, materialize(affected_commits), load_name()
                )
            applied_commits.append(new_commits, load_name())
        return report

    def deliver_batch(batch: DataFrame, load: str) -> Report:
        report = apply_new_commits()
        report.update(deliver_and_commit(batch, applied_commits.read(), load))
        return report

    report = apply_new_commits()
    report.update(
        for_each_batch(
            stream_messages(spark, source, pace=run.pace), deliver_batch, state, run
        )
    )
    return dict(report)


@query
def consumer_group_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records each consumer group receives when it resumes from its committed offsets."""
    scratch_dir = create_scratch_dir(spark)
    source = MESSAGES.path(data_dir)
    commits = GROUP_COMMITS.path(data_dir)
    deliver_to_groups(
        spark, source, commits, scratch_dir / "delivered", scratch_dir / "state"
    )
    delivered = delivery_folder(spark, scratch_dir / "delivered").read()
    return delivered.select(
        "group_name", "topic", *POSITION_COLUMNS, "record_key", "log_time"
    )


def _summarize_offset_ranges(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Aggregate records into offset ranges, each with its record count, last offset and earliest timestamp.

    Each offset block becomes one row, unless it contains a committed offset, in which case it keeps one row
    per record. Pre-aggregating avoids replicating every record for each group.
    """
    commit_blocks = get_committed_offsets(commits).select(
        *PARTITION_KEYS, F.shiftright("next_offset", _BLOCK_BITS).alias("block")
    )
    split_blocks = commit_blocks.distinct().withColumn("divided", F.lit(True))
    deduped = records(messages, "topic", "log_time").withColumn(
        "block", F.shiftright("log_offset", _BLOCK_BITS)
    )
    flagged = lookup_join(deduped, split_blocks, [*PARTITION_KEYS, "block"], "left")
    split_key = F.when(F.col("divided"), F.col("log_offset")).alias("single_record")
    return flagged.groupBy(*PARTITION_KEYS, "block", split_key).agg(
        F.count("*").alias("records"),
        F.max("log_offset").alias("log_offset"),
        F.min("log_time").alias("log_time"),
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the committed offset, log end offset, lag and oldest unread timestamp per group and partition."""
    offset_ranges = materialize(_summarize_offset_ranges(messages, commits))
    end_offsets = offset_ranges.groupBy(*PARTITION_KEYS).agg(
        (F.max("log_offset") + 1).alias("end_offset")
    )
    backlog = get_unconsumed_messages(offset_ranges, commits).groupBy(*ASSIGNMENT_KEYS)
    lags = backlog.agg(
        F.sum("records").alias("lag_records"), F.min("log_time").alias("oldest_unread")
    )
    assignments = (
        get_subscriptions(commits)
        .join(end_offsets, "topic")
        .join(get_committed_offsets(commits), ASSIGNMENT_KEYS, "full")
    )
    with_lag = assignments.join(lags, ASSIGNMENT_KEYS, "left").fillna(
        {"lag_records": 0}
    )
    return with_lag.select(
        *ASSIGNMENT_KEYS, "next_offset", "end_offset", "lag_records", "oldest_unread"
    )


@query
def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag for every partition of its subscribed topics."""
    return compute_consumer_lag(
        MESSAGES.load(spark, data_dir), GROUP_COMMITS.load(spark, data_dir)
    )


def seek_offsets(messages: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Return, per partition and non-empty time bucket, the lowest offset timestamped at or after the bucket start."""
    buckets = messages.groupBy(
        *PARTITION_KEYS, floor_time("log_time", bucket_seconds).alias("since")
    )
    latest_first = Window.partitionBy(*PARTITION_KEYS).orderBy(F.desc("since"))
    min_offsets = buckets.agg(F.min("log_offset").alias("first_offset"))
    return min_offsets.select(
        *PARTITION_KEYS,
        "since",
        F.min("first_offset").over(latest_first).alias("next_offset"),
    )


@query
def hourly_seek_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset to seek to in each partition to replay all records from each UTC hour onward."""
    return seek_offsets(MESSAGES.load(spark, data_dir))
