"""An exact edit-distance self-join with a threshold relative to line length, built from DataFrame functions.

Lines are grouped into length *classes*, and each line is split into more segments than its edit budget. An
edit changes at most one segment, so a near duplicate contains the remaining segments at about the same
*offset* from its midpoint. A *cell* is a (class, offset band) pair, and a *bucket* is the hash of a cell and
a segment. Segments are taken from the `letters` column, which encodes each character as one byte.

- Each line probes its substrings against the Bloom filter of segments for every cell in range. Only the few
  *hits* that pass the filter are shuffled.
- A line with enough segment hits is a *candidate line*. Candidate lines whose segments point to the same
  earliest line are the *members* of a *family*. The *family candidates* are the lines that hit enough of the
  members' rarest segments, and are computed once per family.
- Members are first compared with two likely family candidates, the *pivots*. Unmatched members are then
  compared with the rest in a tiled join.

Classes are processed in passes. After each pass, only the ranks that need comparing remain on disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from millrace.frames import estimated_bytes, materialize_if_nonempty
from millrace.llm.columns import prevent_inlining, keeping, stored
from millrace.llm.edit_distance import is_within
from millrace.operators.skew import SharedSample, lookup_join
from millrace.session import session_settings, estimate_shuffle_partitions

MAX_EDIT_PERCENT = 30

_LENGTH_CLASS_RATIO = 1.2
_MIN_BAND_WIDTH = 64
# A cell with up to this many segments is probed in one task. Larger cells may have their Bloom filter replicated.
_CELL_SEGMENTS = 100_000
_MAX_REPLICAS = 32
# Target number of cell splits per core, so that all cores finish at about the same time.
_TASK_WAVES = 3
_SEGMENTS_PER_TASK = 400_000
# A pass covers one class, or as many classes as fit in 1 / `_PASSES` of all segments.
_PASSES = 5
_SMALLEST_PASS = 3_000_000
# A Bloom filter consists of 64-bit words. It is built page by page and shuffled in rows of up to 32 MB.
_SEGMENTS_PER_PAGE = 64
_WORDS_PER_PAGE = 16
_ROW_WORDS = 4 << 20
# Maximum materialized bytes of hits per task for which their buckets fit in a hash table.
_HASH_JOIN_BYTES = 8 << 20
# Maximum number of 64-bit words in a broadcast bitmap of ranks. Collisions increase with the line count.
_RANK_WORDS = 1 << 19
_SKETCH_WORDS = 32
_MIN_ROUND_BYTES = 64 << 20

# With whole-stage codegen, the substrings of a piece share its Bloom filter instead of each getting a copy.
_CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.hugeMethodLimit": "65535",
}


def find_relative_near_duplicates(
    lines: DataFrame, edit_percent: int, block_size: int
) -> DataFrame:
    """Return the `rank` of every `line` that is a near duplicate of a lower-ranked line.

    The edit-distance threshold is `edit_percent` of the line's `length`. `lines` must have unique ranks and
    be materialized, ideally clustered by length. `block_size` affects performance but never the result.
    """
    lines = lines.withColumn("edits", _max_edits("length", edit_percent))
    passes = list(_plan_passes(_classes(lines, edit_percent).collect()))
    if not passes:
        return lines.select("rank").limit(0)
    pass_results = [
        _generate_candidates(lines, classes, block_size) for classes in passes
    ]
    candidate_lines, family_candidates = (
        reduce(DataFrame.unionByName, parts) for parts in zip(*pass_results)
    )
    members = stored(
        lookup_join(candidate_lines, _summarise_families(family_candidates), ["family"])
    )
    texts = stored(
        _semi_join_on_rank(
            lines, members.select("rank").union(family_candidates.select("rank"))
        )
    )

    matched_df = _match_pivots(members, texts)
    unmatched_df = stored(
        members.filter("relatives > size(pivots)").join(matched_df, "rank", "left_anti")
    )
    round_bytes = max(
        _MIN_ROUND_BYTES, *(sum(row.chars for row in classes) for classes in passes)
    )
    return reduce(
        DataFrame.union,
        _match_in_tiles(
            unmatched_df, family_candidates, texts, block_size, round_bytes
        ),
        matched_df,
    )


def _generate_candidates(
    lines: DataFrame, classes: list[Row], block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate lines in `classes` with their `family`, and the family candidates."""
    first, last = classes[0], classes[-1]
    in_length_range = F.col("length").between(
        first.shortest - first.fewest_edits, last.longest + last.most_edits
    )
    with keeping(lines.sparkSession) as keep:
        lines = stored(
            lines.filter(in_length_range).select(
                "rank", "length", "edits", _char_last_bytes().alias("letters")
            )
        )
        segments = _hash_substrings(_pieces(lines, classes, own=True), own=True)
        hits = _find_segment_hits(_pieces(lines, classes, own=False), segments, classes)
        sample = SharedSample(hits.select("bucket"))
        candidate_lines = stored(
            _select_candidate_lines(
                _find_shared_segments(segments, hits, sample), block_size
            )
        )
        return keep(candidate_lines.select("rank", "family")), keep(
            _find_family_candidates(candidate_lines, hits, sample, block_size)
        )


def _semi_join_on_rank(lines: DataFrame, ranks: DataFrame) -> DataFrame:
    """Semi-join `lines` to `ranks` on `rank`. A broadcast bitmap drops most non-matches before the shuffle."""
    slot = F.pmod(F.xxhash64(F.shiftright("rank", 6)), F.lit(_RANK_WORDS))
    bit = F.expr("shiftleft(1L, int(rank & 63))")
    bitmap = F.broadcast(
        ranks.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    )
    prefiltered_df = lines.join(
        bitmap, [slot == F.col("slot"), bit.bitwiseAND(F.col("bits")) != 0], "left_semi"
    )
    return prefiltered_df.join(ranks.select("rank").distinct(), "rank", "left_semi")


def _max_edits(length_column: str, edit_percent: int) -> Column:
    return F.expr(f"int(bigint({length_column}) * {edit_percent} div 100)")


def _char_last_bytes() -> Column:
    """Encode each character of `line` as its last byte, so substrings are compact and directly indexable.

    Different characters may map to the same byte, which can cause false positives but never false negatives.
    """
    encoded = F.col("line").cast("binary")
    length = F.col("length")
    leading_bytes_pattern = r"[\xC2-\xF4][\x80-\xBF]{0,2}(?=[\x80-\xBF])"
    last_bytes = F.encode(
        F.regexp_replace(F.decode(encoded, "ISO-8859-1"), leading_bytes_pattern, ""),
        "ISO-8859-1",
    )
    # Only malformed UTF-8 needs the padding.
    return F.when(F.length(encoded) == length, encoded).otherwise(
        F.rpad(last_bytes, length, F.lit(b" "))
    )


def _classes(lines: DataFrame, edit_percent: int) -> DataFrame:
    """Return each length class with its length range, segment `width` and band `span`."""
    class_id = F.floor(F.log(_LENGTH_CLASS_RATIO, "length")).cast("int").alias("class")
    extents = (F.min("length").alias("shortest"), F.max("length").alias("longest"))
    classes = (
        lines.filter("edits > 0")
        .groupBy(class_id)
        .agg(*extents, F.sum("length").alias("chars"))
    )
    # Use a few more than edits + 1 segments, so that a single chance hit does not make a line a candidate.
    width = F.floor(
        F.col("shortest") / (F.col("shortest") * (1.1 * edit_percent / 100) + 1.5)
    ).cast("int")
    max_edits = _max_edits("longest", edit_percent)
    span = F.greatest(4 * max_edits, F.lit(_MIN_BAND_WIDTH))
    segments = F.ceil(F.col("chars") / width)
    segments_per_cell = F.ceil(segments * F.least(span / F.col("shortest"), F.lit(1)))
    edit_bounds = {
        "fewest_edits": _max_edits("shortest", edit_percent),
        "most_edits": max_edits,
    }
    bloom_words = F.ceil(segments_per_cell / _SEGMENTS_PER_PAGE) * _WORDS_PER_PAGE
    sizes = {
        "segments": segments,
        "cell_segments": segments_per_cell,
        "sieve_words": bloom_words,
    }
    return classes.withColumns({"width": width, "span": span, **edit_bounds, **sizes})


def _plan_passes(classes: list[Row]) -> Iterator[list[Row]]:
    """Yield batches of adjacent length classes, each with a bounded fraction of all segments."""
    max_segments, batch = (
        max(sum(row.segments for row in classes) // _PASSES, _SMALLEST_PASS),
        [],
    )
    for row in sorted(classes, key=lambda row: row["class"]):
        if (
            batch
            and row.segments + sum(length_class.segments for length_class in batch)
            > max_segments
        ):
            yield batch
            batch = []
        batch.append(row)
    if batch:
        yield batch


def _reach(edits_column: str) -> Column:
    """Return the maximum offset shift of an intact segment. Each edit on either side shifts it by up to 1/2."""
    return F.shiftright(F.col(edits_column) + 1, 1)


def _pieces(lines: DataFrame, classes: list[Row], own: bool) -> DataFrame:
    """Slice each line into one `piece` per cell, covering its `own` segments or all that could be another line's."""
    length, width, span, band = map(F.col, ("length", "width", "span", "band"))
    is_member = F.expr("length BETWEEN shortest AND longest")
    in_length_range = F.expr(
        "length BETWEEN shortest - fewest_edits AND longest + most_edits"
    )
    class_filter, max_shift = (
        (is_member, F.lit(0)) if own else (in_length_range, _reach("most_edits"))
    )
    midpoint = F.shiftright(length, 1)
    bands_per_side = F.ceil(F.col("longest") / 2 / span).cast("int")
    first_start = F.greatest(midpoint + band * span - max_shift, F.lit(0))
    first_start = first_start + F.pmod(-first_start, width) if own else first_start
    last_start = F.least(midpoint + (band + 1) * span - 1 + max_shift, length - width)

    fields = (
        ", ".join(f"{value} AS `{name}`" for name, value in row.asDict().items())
        for row in classes
    )
    class_array = F.array(*(F.expr(f"struct({row})") for row in fields))
    class_lines = lines.select("*", F.inline(class_array)).filter(class_filter)
    pieces = class_lines.withColumn(
        "band", F.explode(F.sequence(-bands_per_side, bands_per_side - 1))
    ).filter(first_start <= last_start)
    return pieces.select(
        F.hash("class", "band").alias("cell"),
        *("rank", "length", "edits", "width", "sieve_words"),
        is_member.alias("is_member"),
        (first_start - midpoint).alias("start"),
        F.col("letters")
        .substr(first_start + 1, last_start - first_start + width)
        .alias("piece"),
    )


def _hash_substrings(pieces: DataFrame, own: bool) -> DataFrame:
    """Compute the `bucket`, `offset` and Bloom filter `word` of each segment if `own`, else of every substring."""
    width = F.col("width")
    starts = F.sequence(
        F.lit(1), F.length("piece") - width + 1, width if own else F.lit(1)
    )
    bucket = F.xxhash64("cell", F.col("piece").substr(F.col("at"), width))
    substrings = pieces.withColumn("at", F.explode(starts)).withColumn(
        "bucket", prevent_inlining(bucket)
    )
    word = F.shiftright(F.shiftrightunsigned("bucket", 33) * F.col("sieve_words"), 31)
    derived_columns = {"word": word, "offset": F.col("start") + F.col("at") - 1}
    return substrings.withColumns(derived_columns).drop(
        "piece", "start", "at", "sieve_words"
    )


def _bloom_mask(repeated: bool) -> Column:
    """Return a bucket's five-bit mask within its word. The `repeated` mask flags buckets with multiple segments."""
    hash_expr = "~bucket" if repeated else "bucket"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in range(0, 30, 6)
    )
    return F.expr(" | ".join(bits))


def _pack_cell_key(number: Column) -> Column:
    """Pack `cell` and a 32-bit number into one key, which is cheaper to shuffle and sort than two columns."""
    return F.shiftleft(F.col("cell").cast("bigint"), 32).bitwiseOR(number)


def _build_bloom_filters(segments: DataFrame, num_partitions: int) -> DataFrame:
    """Build each cell's Bloom filter as one or more `words` arrays, each starting at index `first_word`."""
    word = F.col("word")
    # Buckets that set the same bits of the same word count as one.
    bits = F.shiftleft(word % _WORDS_PER_PAGE, 30).bitwiseOR(
        F.col("bucket").bitwiseAND(2**30 - 1)
    )
    keyed_df = segments.select(
        _pack_cell_key(F.expr(f"word div {_WORDS_PER_PAGE}")).alias("key"),
        bits.alias("bucket"),
    )
    bucket_counts = (
        keyed_df.repartition(num_partitions, "key").groupBy("key", "bucket").count()
    )
    mask = _bloom_mask(repeated=False).bitwiseOR(
        F.when(F.col("count") > 1, _bloom_mask(repeated=True)).otherwise(0)
    )
    bucket_masks = bucket_counts.withColumns(
        {"word": F.shiftright("bucket", 30), "marks": mask}
    )
    words = (
        F.expr(f"bit_or(if(word = {index}, marks, 0))")
        for index in range(_WORDS_PER_PAGE)
    )
    page_words = bucket_masks.groupBy("key").agg(F.array(*words).alias("words"))
    pages = page_words.selectExpr(
        "int(shiftright(key, 32)) AS cell", f"key & {2**32 - 1} AS page", "words"
    )

    def zero_pad_page(page: Column, number: Column) -> Column:
        gap = page["at"] - F.zeroifnull(
            F.get("pages", number - 1)["at"] + _WORDS_PER_PAGE
        )
        padding = F.array_repeat(F.lit(0).cast("bigint"), gap.cast("int"))
        return F.when(gap > 0, F.concat(padding, page["words"])).otherwise(
            page["words"]
        )

    start = F.col("page") * _WORDS_PER_PAGE
    sorted_pages = F.sort_array(
        F.collect_list(F.struct((start % _ROW_WORDS).alias("at"), "words"))
    )
    first_word = (start - start % _ROW_WORDS).alias("first_word")
    chunks = pages.groupBy("cell", first_word).agg(sorted_pages.alias("pages"))
    return chunks.select(
        "cell",
        "first_word",
        F.flatten(F.transform("pages", zero_pad_page)).alias("words"),
    )


def _replication_factor(classes: list[Row], num_cores: int) -> int:
    """Return the number of tasks per cell. Each needs the full Bloom filter, so use just enough to keep cores busy."""
    max_cell_segments = max(row.cell_segments for row in classes)
    total_segments = sum(row.segments for row in classes)
    target_replicas = -(-_TASK_WAVES * num_cores * max_cell_segments // total_segments)
    return min(
        max_cell_segments // (_CELL_SEGMENTS + 1) + 1,
        target_replicas,
        num_cores,
        _MAX_REPLICAS,
    )


def _find_segment_hits(
    pieces: DataFrame, segments: DataFrame, members: list[Row]
) -> DataFrame:
    """Materialize every substring that matches a segment other than itself, plus a few false positives.

    A substring that recurs within a line yields one row, with its offset range in `left` and `right`.
    """
    spark = pieces.sparkSession
    num_partitions = max(
        estimate_shuffle_partitions(spark),
        sum(row.segments for row in members) // _SEGMENTS_PER_TASK,
    )
    num_replicas = _replication_factor(members, spark.sparkContext.defaultParallelism)
    salted_pieces = pieces.withColumn(
        "copy", _pack_cell_key(F.pmod(F.hash("rank"), F.lit(num_replicas)))
    )
    replica_keys = F.explode(
        F.sequence(_pack_cell_key(F.lit(0)), _pack_cell_key(F.lit(num_replicas - 1)))
    )
    replicated_filters = (
        _build_bloom_filters(segments, num_partitions)
        .withColumn("copy", replica_keys)
        .drop("cell")
    )
    # Shuffle the pieces whole, and explode them into substrings only after the join with the Bloom filters.
    salted_pieces, replicated_filters = (
        df.repartition(num_partitions, "copy")
        for df in (salted_pieces, replicated_filters)
    )
    probes = _hash_substrings(
        salted_pieces.join(replicated_filters.hint("merge"), "copy"), own=False
    )

    unset_bits = F.bitwise_not(
        F.get("words", F.col("word").bitwiseXOR(F.col("first_word")).cast("int"))
    )
    is_present, is_repeated = (
        _bloom_mask(repeated).bitwiseAND(unset_bits) == 0 for repeated in (False, True)
    )
    is_segment = F.expr("is_member AND (`offset` + shiftright(length, 1)) % width = 0")
    by_line = probes.filter(is_present & (~is_segment | is_repeated)).groupBy(
        "copy", "bucket", "rank", "length"
    )
    hits = by_line.agg(F.min("offset").alias("left"), F.max("offset").alias("right"))
    with session_settings(spark, _CODEGEN_CONF):
        return stored(hits.drop("copy"))


def _hint_hash_join_if_small(df: DataFrame, hits: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid a sort if `df` fits in memory, using `hits` as a rough upper bound on size."""
    fits_in_memory = (
        estimated_bytes(hits)
        <= estimate_shuffle_partitions(hits.sparkSession) * _HASH_JOIN_BYTES
    )
    return df.hint("shuffle_hash") if fits_in_memory else df


def _find_shared_segments(
    segments: DataFrame, hits: DataFrame, sample: SharedSample
) -> DataFrame:
    """Return segments an earlier line may contain at a nearby offset, with their bucket's `size` and `earliest`."""
    extents = _extents(*map(F.col, ("length", "length", "left", "right")))
    size = F.count("*").alias("size")
    earliest = F.min("rank").alias("earliest")
    buckets = _hint_hash_join_if_small(
        hits.groupBy("bucket").agg(size, earliest, *extents), hits
    )
    length = F.col("length")
    offset = F.col("offset")
    edits = F.col("edits")
    max_shift = _reach("edits")
    in_range = length.between(F.col("shortest") - edits, F.col("longest") + edits)
    in_range &= offset.between(F.col("left") - max_shift, F.col("right") + max_shift)
    return (
        lookup_join(segments, buckets, ["bucket"], like=sample)
        .filter("earliest < rank")
        .filter(in_range)
    )


def _extents(
    shortest: Column, longest: Column, left: Column, right: Column
) -> list[Column]:
    """Return min/max aggregates for a group's length and offset ranges."""
    lengths = [F.min(shortest).alias("shortest"), F.max(longest).alias("longest")]
    return [*lengths, F.min(left).alias("left"), F.max(right).alias("right")]


def _select_candidate_lines(shared_segments: DataFrame, block_size: int) -> DataFrame:
    """Select lines with enough segment hits, each with its `rarest` segments and a likely match as its `family`.

    A near duplicate contains at least `whole` intact segments. Fewer than that are pruned as too frequent, so
    it must contain `required` of the rest. The family is the median of the segments' earliest ranks.
    """
    min_intact = F.expr("int(length div width)") - F.col("edits")
    counted_df = shared_segments.withColumns(
        {"whole": min_intact, "hit": F.count("*").over(Window.partitionBy("rank"))}
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("size", "bucket", "offset", "earliest"))
    ).alias("rarest")
    by_line = (
        counted_df.filter("hit >= whole")
        .groupBy("rank", "length", "edits", "whole")
        .agg(sorted_segments)
    )
    frequent_count = F.size(
        F.filter("rarest", lambda segment: segment["size"] > block_size)
    )
    pruned_count = F.least(frequent_count, F.col("whole") - 1)
    hit_count = F.size("rarest")
    return by_line.select(
        *("rank", "length", "edits"),
        F.sort_array("rarest.earliest")[F.shiftright(hit_count - 1, 1)].alias("family"),
        F.slice("rarest", 1, hit_count - pruned_count).alias("rarest"),
        (F.col("whole") - pruned_count).alias("required"),
    )


def _replicate_to_tiles(
    df: DataFrame, key: str, name: str, other_name: str
) -> DataFrame:
    """Hash each row by `key` to a block on join side `name`, and replicate it to every block of `other_name`."""
    own_block = F.pmod(F.xxhash64(key), F.col(f"{name}_blocks")).alias(f"{name}_block")
    other_blocks = F.explode(
        F.sequence(F.lit(0), F.col(f"{other_name}_blocks") - 1)
    ).alias(f"{other_name}_block")
    return df.select("*", own_block, other_blocks).drop(
        "later_blocks", "earlier_blocks"
    )


def _find_family_candidates(
    candidate_lines: DataFrame, hits: DataFrame, sample: SharedSample, block_size: int
) -> DataFrame:
    """For each `family`, return the `rank` and `length` of every line that may be a near duplicate of a member.

    `support` counts the member segments that the line contains. It must reach the minimum that a match with a
    member requires, which prunes the many lines that share a single phrase with a member by chance.
    """
    segments = candidate_lines.select(
        "family", "rank", "length", "edits", "required", F.inline("rarest")
    )
    member_count = F.count("*").alias("members")
    latest = F.max("rank").alias("latest")
    required = F.min("required").alias("required")
    length = F.col("length")
    offset = F.col("offset")
    edits = F.col("edits")
    max_shift = _reach("edits")
    extents = _extents(
        length - edits, length + edits, offset - max_shift, offset + max_shift
    )
    family_buckets = stored(
        segments.groupBy("bucket", "size", "family").agg(
            member_count, latest, required, *extents
        )
    )
    hits_in_range = _join_hits_to_families(
        family_buckets, hits, sample, block_size
    ).filter(
        "rank < latest AND length BETWEEN shortest AND longest AND leftmost <= right AND left <= rightmost"
    )
    support_counts = hits_in_range.groupBy("family", "rank", "length").agg(
        F.sum("members").alias("support"), required
    )
    return support_counts.filter("support >= required").drop("required")


def _join_hits_to_families(
    family_buckets: DataFrame, hits: DataFrame, sample: SharedSample, block_size: int
) -> DataFrame:
    """Join hits to families on `bucket`, renaming each hit's offset range to `leftmost` and `rightmost`.

    Only skewed buckets, with more pairs than fit in one tile, are split into tiles.
    """
    hits = hits.withColumnsRenamed({"left": "leftmost", "right": "rightmost"})
    sizes = {"later": F.count("*"), "earlier": F.max("size")}
    block_counts = (
        F.ceil(size / block_size).alias(f"{name}_blocks")
        for name, size in sizes.items()
    )
    large_buckets = family_buckets.filter(F.col("size") > block_size)
    pair_counts = large_buckets.groupBy("bucket").agg(
        F.sum("size").alias("pairs"), *block_counts
    )
    skewed_buckets = materialize_if_nonempty(
        pair_counts.filter(F.col("pairs") > block_size**2).drop("pairs")
    )
    unskewed_buckets = (
        family_buckets
        if skewed_buckets is None
        else lookup_join(
            family_buckets, skewed_buckets, ["bucket"], "left_anti", like=sample
        )
    )
    untiled_pairs = lookup_join(
        hits, _hint_hash_join_if_small(unskewed_buckets, hits), ["bucket"], like=sample
    )
    if skewed_buckets is None:
        return untiled_pairs
    tile_keys = ["bucket", "later_block", "earlier_block"]

    def prepare_join_side(
        df: DataFrame, key: str, name: str, other_name: str
    ) -> DataFrame:
        tiled_df = _replicate_to_tiles(
            lookup_join(df, skewed_buckets, ["bucket"], like=sample),
            key,
            name,
            other_name,
        )
        return tiled_df.repartition(
            estimate_shuffle_partitions(df.sparkSession), *tile_keys
        ).hint("merge")

    tiled_pairs = prepare_join_side(family_buckets, "family", "later", "earlier").join(
        prepare_join_side(hits, "rank", "earlier", "later"), tile_keys
    )
    return untiled_pairs.union(tiled_pairs.select(untiled_pairs.columns))


def _summarise_families(family_candidates: DataFrame) -> DataFrame:
    """Return each `family` with its `pivots`, candidate count (`relatives`) and their `bytes` including sketches."""
    representative = F.min_by(
        "rank", F.struct(F.col("rank") != F.col("family"), "rank")
    )
    best_supported = F.max_by("rank", F.struct("support", -F.col("rank")))
    return family_candidates.groupBy("family").agg(
        F.array_distinct(F.array(representative, best_supported)).alias("pivots"),
        F.count("*").alias("relatives"),
        F.sum(F.col("length") + 8 * _SKETCH_WORDS).alias("bytes"),
    )


def _with_sketch(lines: DataFrame) -> DataFrame:
    """Add a `sketch` of 64-bit words, in which each character trigram flips one bit."""
    utf32_lines = lines.select(
        "rank", "length", F.encode("line", "UTF-32").alias("line")
    )
    starts = utf32_lines.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("line"), F.lit(4)))
    )
    trigram_hashes = starts.select(
        "rank", F.hash(F.col("line").substr(F.col("at"), F.lit(12))).alias("hash")
    )
    word = F.shiftright("hash", 6).bitwiseAND(_SKETCH_WORDS - 1).alias("word")
    bits = trigram_hashes.select(
        "rank", word, F.expr("shiftleft(1L, hash & 63) AS bit")
    )
    words = (
        F.expr(f"bit_xor(if(word = {index}, bit, 0))") for index in range(_SKETCH_WORDS)
    )
    return lines.join(bits.groupBy("rank").agg(F.array(*words).alias("sketch")), "rank")


def _match_pivots(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize the `rank` of each member that is a near duplicate of one of its lower-ranked `pivots`."""
    pairs = members.select(
        F.col("rank").alias("later"), F.explode("pivots").alias("earlier")
    )
    pivot_texts = texts.select(
        F.col("rank").alias("earlier"), F.col("line").alias("other")
    )
    pairs_with_text = lookup_join(
        pairs.filter("earlier < later"), pivot_texts, ["earlier"]
    )
    # Pairs are small but expensive to compare, so repartition to spread them across all tasks.
    pairs_with_text = pairs_with_text.repartition(
        estimate_shuffle_partitions(members.sparkSession), "later"
    ).hint("merge")
    is_near_duplicate = is_within(F.col("line"), F.col("other"), F.col("edits"))
    return stored(
        texts.join(
            pairs_with_text,
            [F.col("rank") == F.col("later"), is_near_duplicate],
            "left_semi",
        ).select("rank")
    )


def _match_in_tiles(
    unmatched_df: DataFrame,
    family_candidates: DataFrame,
    texts: DataFrame,
    block_size: int,
    round_bytes: int,
) -> Iterator[DataFrame]:
    """Yield, in materialized batches, the `rank` of members that match a family candidate other than their `pivots`.

    Each text is replicated once per tile, and pairs are evaluated inside the join without being emitted. Tiles
    are processed in rounds, so only about `round_bytes` of replicated text is on disk at a time.
    """
    # Comparing full lines is slow, so keep the number of members per tile small.
    later_blocks = F.ceil(F.count("*") / (block_size // 8 + 1)).alias("later_blocks")
    earlier_blocks = F.ceil(F.col("relatives") / block_size).alias("earlier_blocks")
    block_counts = stored(
        unmatched_df.groupBy("family", "bytes", earlier_blocks).agg(later_blocks)
    )
    (replicated_bytes,) = block_counts.select(
        F.sum(F.col("bytes") * F.col("later_blocks"))
    ).first()
    if not replicated_bytes:
        return
    num_rounds = -(-replicated_bytes // round_bytes)
    tile_keys = ["family", "later_block", "earlier_block"]
    combined_df = unmatched_df.select("family", "rank", "pivots").union(
        family_candidates.select("family", "rank", F.lit(None))
    )
    join_inputs = stored(
        lookup_join(combined_df, block_counts.drop("bytes"), ["family"])
    )
    sketched_texts = stored(_with_sketch(_semi_join_on_rank(texts, join_inputs)))
    sample = SharedSample(join_inputs.select("rank"))

    def prepare_join_side(name: str, other_name: str, round_index: int) -> DataFrame:
        df = join_inputs.filter(
            F.isnotnull("pivots") if name == "later" else F.isnull("pivots")
        )
        tiled_df = _replicate_to_tiles(df, "rank", name, other_name).filter(
            F.pmod(F.xxhash64(*tile_keys), F.lit(num_rounds)) == round_index
        )
        tiled_texts = lookup_join(tiled_df, sketched_texts, ["rank"], like=sample)
        return (
            tiled_texts.repartition(
                estimate_shuffle_partitions(df.sparkSession), *tile_keys
            )
            .hint("merge")
            .alias(name)
        )

    same_tile = [
        F.col(f"later.{name}") == F.col(f"earlier.{name}") for name in tile_keys
    ]
    # An edit removes at most three trigrams and adds at most three.
    hamming_terms = (
        f"bit_count(later.sketch[{index}] ^ earlier.sketch[{index}])"
        for index in range(_SKETCH_WORDS)
    )
    is_candidate = F.expr(
        "earlier.rank < later.rank AND NOT array_contains(later.pivots, earlier.rank)"
        " AND abs(earlier.length - later.length) <= later.edits"
        f" AND {' + '.join(hamming_terms)} <= 6 * later.edits"
    )
    is_near_duplicate = is_within(
        F.col("later.line"), F.col("earlier.line"), F.col("later.edits")
    )
    for round_index in range(num_rounds):
        members = prepare_join_side("later", "earlier", round_index)
        candidates = prepare_join_side("earlier", "later", round_index)
        yield stored(
            members.join(
                candidates, [*same_tile, is_candidate, is_near_duplicate], "left_semi"
            ).select("rank")
        )
