"""An edit-distance self-join by segment partitioning (Li, Deng, Wang and Feng, 2011), using DataFrame functions.

Each text is split into `max_edits + 1` segments. Up to `max_edits` edits leave at least one segment intact, so
a matching text of equal or slightly greater length contains it at one of a few known offsets. A *bucket* is a
blocking key made of a text length, a segment index and the segment's content. A text is *indexed* in the
buckets of its own segments and *probes* the buckets of the substrings at those offsets. Only texts that share
a bucket are compared.

A text is *unmatched* (`is_open`) until an earlier near-duplicate is found. A bucket with many unmatched texts
is *skewed* and is handled in three stages:

- Near-duplicates of a single text are resolved by comparing each with two pivots from the bucket.
- Texts generated from one template are stripped of their common prefix and suffix, and the remainders are
  partitioned again. Every matching pair still shares a bucket.
- The remaining unmatched texts are compared in tiles, so that no task gets more than two blocks of a bucket.
  Sketches filter out most pairs, and a semi join stops at each text's first match without emitting pairs.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import stored
from millrace.llm.edit_distance import (
    common_prefix_length,
    edit_distance,
    passes_sketch_filter,
    sketch,
)
from millrace.operators.skew import lookup_join
from millrace.session import estimate_shuffle_partitions

BLOCK_SIZE = 512

# Each repartition can double the row count of a bucket that it fails to split.
_MAX_REPARTITIONS = 3
# Below this bucket size, computing a sketch costs more than the comparisons it saves.
_SKETCHED_SIZE = 32


class _SegmentProbe(NamedTuple):
    """A position where a text may contain segment `segment` of a text that is `shorter_by` characters shorter."""

    shorter_by: int
    segment: int
    shift: int

    @property
    def is_own(self) -> bool:
        return self.shorter_by == self.shift == 0


def _cuts(max_edits: int) -> list[_SegmentProbe]:
    """Return all segment probes for a text, with its own segments first.

    Shifts are bounded because at least one intact segment has no more edits than segments on either side.
    """
    probes = (
        _SegmentProbe(length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    )
    return sorted(probes, key=lambda probe: not probe.is_own)


def _extent(
    length: Column, probe: _SegmentProbe, max_edits: int
) -> tuple[Column, Column]:
    """Return the zero-based offset and the width of a probe's substring, in characters."""
    indexed_length = (length - probe.shorter_by).cast("bigint")
    start, end = (
        (indexed_length * i / (max_edits + 1)).cast("int")
        for i in (probe.segment, probe.segment + 1)
    )
    return start + probe.shift, end - start


def blocking_signature(
    text: Column, length: Column, max_edits: int, within: Column | None = None
) -> Column:
    """Return a text's bucket keys, one per probe. If given, `within` must be equal for texts to share a bucket."""

    def bucket_key(probe: _SegmentProbe) -> Column:
        offset, width = _extent(length, probe, max_edits)
        scope = [] if within is None else [within]
        return F.xxhash64(
            *scope,
            length - probe.shorter_by,
            F.lit(probe.segment),
            text.substr(offset + 1, width),
        )

    return F.array(*map(bucket_key, _cuts(max_edits)))


def find_bucket_candidates(signatures: DataFrame, max_edits: int) -> DataFrame:
    """Return the rows that share a bucket with another row, using only `buckets` and a unique bigint `row_id`.

    `buckets` is a `blocking_signature`, or null to exclude the row. Adds `sizes`, a map from each of the row's
    shared buckets to its row count.
    """
    entries = signatures.select("row_id", F.explode("buckets").alias("bucket"))
    indexed = signatures.select(
        "row_id", F.explode(F.slice("buckets", 1, max_edits + 1)).alias("bucket")
    )
    index = indexed.groupBy("bucket").agg(F.min("row_id").alias("owner"))
    hits = lookup_join(entries, index, ["bucket"]).filter("row_id != owner")
    members = stored(
        hits.select(
            "bucket", F.explode(F.array("row_id", "owner")).alias("row_id")
        ).distinct()
    )
    with_counts = lookup_join(members, members.groupBy("bucket").count(), ["bucket"])
    sizes = F.map_from_entries(F.collect_list(F.struct("bucket", "count")))
    return signatures.join(
        with_counts.groupBy("row_id").agg(sizes.alias("sizes")), "row_id"
    )


def find_near_duplicates(
    candidates: DataFrame, max_edits: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the `place` of every `line` within `max_edits` of an earlier line, possibly more than once.

    `candidates` is a materialized result of `find_bucket_candidates` with those two columns. A bucket is skewed
    if it has more than `block_size` unmatched rows. This affects performance but never the result.
    """
    texts = candidates.withColumns({"rest": F.col("line"), "is_open": F.lit(True)})
    entries = _bucket_entries(texts, max_edits)
    is_skewed = F.col("open_rows") > block_size
    if entries.filter(is_skewed).isEmpty():
        return _verify_candidates(entries, max_edits, block_size)

    pivot_matches = stored(_match_pivots(entries.filter(is_skewed), max_edits))
    unskewed_parts = []
    if not pivot_matches.isEmpty():
        entries = _update_entries(pivot_matches, texts, max_edits, block_size)
    for _ in range(_MAX_REPARTITIONS):
        skewed = entries.filter(is_skewed)
        if skewed.isEmpty():
            break
        unskewed_parts.append(entries.filter(~is_skewed))
        entries = _bucket_entries(
            stored(
                find_bucket_candidates(
                    _with_remainder_signatures(skewed, max_edits), max_edits
                )
            ),
            max_edits,
        )
    remaining = reduce(lambda a, b: a.unionByName(b), unskewed_parts, entries)
    return _verify_candidates(remaining, max_edits, block_size).union(pivot_matches)


def _bucket_entries(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Explode each text into one row per shared bucket, removing that bucket's segment from `rest`.

    `open_rows` is an upper bound on the bucket's unmatched rows. `support` is the size of the smallest bucket
    in which the text is indexed.
    """
    remainder = F.col("rest")

    def build_entry(index: int, probe: _SegmentProbe) -> Column:
        offset, width = _extent(F.col("length"), probe, max_edits)
        fields = {
            "bucket": F.col("buckets")[index],
            "is_own": F.lit(probe.is_own),
            "before": offset,
        }
        return F.struct(
            *(value.alias(name) for name, value in fields.items()), width.alias("width")
        )

    probes = F.array(
        *(build_entry(index, probe) for index, probe in enumerate(_cuts(max_edits)))
    )
    entries = candidates.withColumn("length", F.length(remainder)).select(
        "*", F.inline(probes)
    )
    without_segment = F.concat(
        F.left(remainder, "before"),
        F.substr(remainder, F.col("before") + F.col("width") + 1),
    )
    size = F.try_element_at("sizes", "bucket")
    indexed_sizes = (
        F.try_element_at("sizes", F.col("buckets")[segment])
        for segment in range(max_edits + 1)
    )
    support = F.array_min(F.array(*map(F.zeroifnull, indexed_sizes)))
    derived = {
        "size": size,
        "open_rows": size,
        "support": support,
        "rest": without_segment,
    }
    columns = (value.alias(name) for name, value in derived.items())
    return entries.select(
        "place", "line", "is_open", "bucket", "is_own", *columns
    ).filter("size > 1")


def _match_pivots(skewed: DataFrame, max_edits: int) -> DataFrame:
    """Return the distinct `place` of each text within `max_edits` of an earlier pivot in one of its buckets.

    A bucket's pivots are its earliest text and the text with the highest `support`, which is likely the original.
    """
    text = F.struct("place", "line")
    likely_original = F.min(
        F.struct((-F.col("support")).alias("rank"), text.alias("text"))
    )["text"]
    pivots = stored(
        skewed.groupBy("bucket").agg(
            F.array(likely_original, F.min(text)).alias("pivots")
        )
    )

    def matches_pivot(pivot: Column) -> Column:
        is_match = edit_distance(F.col("line"), pivot["line"], max_edits) <= max_edits
        return (pivot["place"] < F.col("place")) & is_match

    with_pivots = lookup_join(
        skewed.select("bucket", "place", "line"), pivots, ["bucket"]
    )
    by_text = with_pivots.repartition(
        estimate_shuffle_partitions(skewed.sparkSession), "place"
    ).groupBy("place", "line")
    pivots_by_text = by_text.agg(
        F.array_distinct(F.flatten(F.collect_list("pivots"))).alias("pivots")
    )
    return pivots_by_text.filter(F.exists("pivots", matches_pivot)).select("place")


def _update_entries(
    matched: DataFrame, texts: DataFrame, max_edits: int, block_size: int
) -> DataFrame:
    """Rebuild `_bucket_entries` with `is_open` false for matched texts, which stay since others may match them."""
    match_flags = matched.withColumn("is_open", F.lit(False))
    flagged = stored(
        texts.drop("is_open", "rest")
        .join(match_flags, "place", "left")
        .fillna({"is_open": True})
    )
    entries = _bucket_entries(flagged.withColumn("rest", F.col("line")), max_edits)
    large_bucket_entries = entries.filter(F.col("size") > block_size)
    counts = stored(
        large_bucket_entries.groupBy("bucket").agg(
            F.count_if("is_open").alias("open_rows")
        )
    )
    with_counts = lookup_join(entries.drop("open_rows"), counts, ["bucket"], "left")
    return with_counts.withColumn("open_rows", F.coalesce("open_rows", "size")).filter(
        "open_rows > 0"
    )


def _with_remainder_signatures(skewed: DataFrame, max_edits: int) -> DataFrame:
    """Strip each bucket's common prefix and suffix from `rest` and add a blocking signature of the remainder."""
    remainder = F.col("rest")
    reversed_remainder = F.reverse("rest")
    prefix_len = common_prefix_length(F.col("first"), F.col("last"))
    suffix_len = F.least(
        common_prefix_length(F.col("first_back"), F.col("last_back")),
        F.col("shortest") - prefix_len,
    )
    bucket_bounds = skewed.groupBy("bucket").agg(
        F.min(remainder).alias("first"),
        F.max(remainder).alias("last"),
        F.min(reversed_remainder).alias("first_back"),
        F.max(reversed_remainder).alias("last_back"),
        F.min(F.length(remainder)).alias("shortest"),
    )
    affix_lengths = stored(
        bucket_bounds.select(
            "bucket", prefix_len.alias("start"), suffix_len.alias("end")
        )
    )
    without_affixes = remainder.substr(
        F.col("start") + 1, F.length(remainder) - F.col("start") - F.col("end")
    )
    trimmed = lookup_join(skewed, affix_lengths, ["bucket"]).withColumn(
        "rest", without_affixes
    )
    buckets = blocking_signature(
        remainder, F.length(remainder), max_edits, within=F.col("bucket")
    ).alias("buckets")
    row_id = F.monotonically_increasing_id().alias("row_id")
    return stored(trimmed.select("place", "line", "is_open", "rest", buckets, row_id))


def _verify_candidates(
    entries: DataFrame, max_edits: int, block_size: int
) -> DataFrame:
    """Verify candidates in tiles, each pairing a block of a bucket's unmatched rows with a block of all its rows."""
    num_blocks = {
        "later": F.ceil(F.col("open_rows") / block_size),
        "earlier": F.ceil(F.col("size") / block_size),
    }
    join_keys = ["bucket", "later_block", "earlier_block"]
    num_partitions = estimate_shuffle_partitions(entries.sparkSession)
    line_sketch = F.when(
        F.col("size") >= _SKETCHED_SIZE, sketch(F.col("line"))
    ).otherwise(0)

    def tile_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_id = F.pmod(F.xxhash64("place"), num_blocks[side]).alias(f"{side}_block")
        other_block_ids = F.explode(
            F.sequence(F.lit(0), num_blocks[other_side] - 1)
        ).alias(f"{other_side}_block")
        columns = (
            "place",
            "line",
            "sketch",
            "is_own",
            "bucket",
            block_id,
            other_block_ids,
        )
        tiled = df.withColumn("sketch", line_sketch).select(*columns)
        # Tiles are small but CPU-intensive, so set the partition count explicitly to prevent coalescing.
        return tiled.repartition(num_partitions, *join_keys).hint("merge").alias(side)

    same_tile = [F.col(f"later.{key}") == F.col(f"earlier.{key}") for key in join_keys]
    is_candidate = F.expr(
        "(later.is_own OR earlier.is_own) AND earlier.place < later.place"
    )
    is_match = (
        edit_distance(F.col("later.line"), F.col("earlier.line"), max_edits)
        <= max_edits
    )
    passes_prefilter = passes_sketch_filter(
        F.col("later.sketch"), F.col("earlier.sketch"), max_edits
    )
    later = tile_side(entries.filter("is_open"), "later", "earlier")
    earlier = tile_side(entries, "earlier", "later")
    return later.join(
        earlier, [*same_tile, passes_prefilter, is_candidate, is_match], "left_semi"
    ).select("place")
