"""Test edit distance, the similarity join for near-duplicate lines, and the deduplicated output."""

from __future__ import annotations

import random

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm import line_dedup, queries, relative_join
from millrace.llm.columns import document_key, stored
from millrace.llm.edit_distance import (
    edit_distance,
    is_within,
    passes_sketch_filter,
    sketch,
)
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.operators.skew import SharedSample
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    apply_random_edits,
    collect_in_id_order,
    generate_long_text,
    create_text_df,
    generate_sentence,
)
from tests.support import add_file, assert_same_rows, create_df, collect_rows

RESULT_COLUMNS = ("clean_text", "n_lines", "n_exact_repeats", "n_near_repeats")


@pytest.mark.parametrize("threshold", [0, 1, 2, 5])
def test_banded_distance_matches_levenshtein_up_to_threshold(spark, threshold):
    rng = random.Random(threshold)
    sizes = (rng.choice([0, 1, 2, 5, 31, 33, 70]) for _ in range(600))
    texts = ["".join(rng.choices("ab é😀", k=size)) for size in sizes]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randrange(threshold + 3)))
        for text in texts
    ]
    pairs_df = create_df(spark, "a string, b string", [*pairs, (None, "")])
    actual = collect_rows(
        pairs_df.select(edit_distance(F.col("a"), F.col("b"), threshold))
    )
    expected = [min(plain.levenshtein(a, b), threshold + 1) for a, b in pairs]
    assert [distance for (distance,) in actual] == [*expected, threshold + 1]


@pytest.mark.parametrize("threshold", [0, 1, 2])
def test_sketch_filter_prunes_most_distant_pairs_without_false_negatives(
    spark, threshold
):
    rng = random.Random(threshold)
    texts = [generate_sentence(rng, 12) for _ in range(300)]
    close_pairs = [
        (True, text, apply_random_edits(rng, text, threshold))
        for text in texts + ["", "a", "😀é"] * 20
    ]
    distant_pairs = [(False, text, apply_random_edits(rng, text, 10)) for text in texts]
    pairs_df = create_df(
        spark, "is_close boolean, a string, b string", close_pairs + distant_pairs
    )
    passes_filter = passes_sketch_filter(
        sketch(F.col("a")), sketch(F.col("b")), threshold
    )
    pass_rates = dict(
        pairs_df.groupBy("is_close").agg(F.avg(passes_filter.cast("int"))).collect()
    )
    assert pass_rates[True] == 1 and pass_rates[False] < 0.05


def _group_into_documents(rng: random.Random, lines: list[str]) -> list[str]:
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]


@pytest.mark.parametrize(("max_edits", "min_chars"), [(1, 1), (2, 20), (3, 2)])
def test_dedup_with_absolute_threshold_matches_reference(spark, max_edits, min_chars):
    rng = random.Random(max_edits)
    originals = [generate_sentence(rng, rng.randrange(1, 8)) for _ in range(90)] + [
        "ab",
        "b",
        "a" * 21,
    ]
    lines = [
        apply_random_edits(rng, line, rng.randrange(max_edits + 2))
        for line in originals
        for _ in range(7)
    ]
    texts = [*_group_into_documents(rng, lines), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    expected = plain.deduplicate_lines(texts, max_edits, min_chars)
    assert sum(n_near_repeats for *_, n_near_repeats in expected) > 100
    assert (
        collect_in_id_order(
            remove_repeated_lines(create_text_df(spark, texts), max_edits, min_chars),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_finds_all_matches_in_skewed_buckets(spark_at_scale):
    rng = random.Random(5)
    footers = [
        f"Retrieved from the archive under number {rng.randrange(10**5)}."
        for _ in range(150)
    ]
    bylines = [
        f"{generate_sentence(rng, 1)} wrote in the forum for gardeners on day {day}"
        for day in range(100)
    ]
    variants = [
        apply_random_edits(rng, "One and the same sentence, typed in haste by many.", 2)
        for _ in range(100)
    ]
    texts = _group_into_documents(
        rng, footers + bylines + variants + ["On every page."] * 200
    )
    deduped_df = remove_repeated_lines(
        create_text_df(spark_at_scale, texts), block_size=8
    )
    assert collect_in_id_order(deduped_df, *RESULT_COLUMNS) == plain.deduplicate_lines(
        texts, 2, 20
    )


def test_line_resolved_by_pivot_still_matches_later_lines(spark):
    rng = random.Random(6)
    original = "One and the same sentence, typed in haste by many."
    variants = [apply_random_edits(rng, original, 2) for _ in range(200)]
    second_order_variants = [
        apply_random_edits(rng, variant, 2) for variant in variants[-12:]
    ]
    texts = [
        *variants[:5],
        original,
        *variants[5:],
        *second_order_variants,
        apply_random_edits(rng, original, 6),
    ]
    assert any(plain.levenshtein(line, original) > 2 for line in second_order_variants)
    deduped_df = remove_repeated_lines(create_text_df(spark, texts), block_size=20)
    assert collect_in_id_order(deduped_df, *RESULT_COLUMNS) == plain.deduplicate_lines(
        texts, 2, 20
    )


def test_compares_very_long_lines_in_full(spark):
    line = generate_long_text(40_000).replace("\n", " ")
    texts = [line, "x" + line[:-1], line[:-3] + "!!!"]
    assert collect_in_id_order(
        remove_repeated_lines(create_text_df(spark, texts)), "n_near_repeats"
    ) == [0, 1, 0]


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "shared\nown"),
        (5, "shared\nshared\n\nrest"),
        (5, "shared\nshared\n\nrest"),
        (6, "rest"),
    ]
    deduped_df = remove_repeated_lines(create_df(spark, TEXT_SCHEMA, rows)).select(
        "doc_id", "clean_text"
    )
    assert_same_rows(
        deduped_df,
        [(None, "own"), (5, "shared\n\nrest"), (5, "shared\n\nrest"), (6, "")],
    )


def test_query_and_stage_remove_near_duplicate_paragraphs(spark, tmp_path):
    # Synthetic paragraphs, plus copies with every fiftieth word replaced.
    rng = random.Random(7)
    originals = [generate_sentence(rng, n_words) for n_words in (60, 200, 1500)]
    copies = [
        " ".join(
            "REPLACED" if i % 50 == 25 else word for i, word in enumerate(line.split())
        )
        for line in originals
    ]
    rows = [
        (doc_id, text, None, None, len(text))
        for doc_id, text in enumerate(originals + copies)
    ]
    add_file(tmp_path, queries.DOCUMENTS, rows)
    assert collect_in_id_order(queries.line_dedup(spark, str(tmp_path)), "text") == [
        *originals,
        "",
        "",
        "",
    ]
    documents_df = queries.DOCUMENTS.load(spark, str(tmp_path))
    deduped_df = corpus_pipeline.deduplicate_lines(spark, documents_df, str(tmp_path))
    assert collect_in_id_order(deduped_df, "text") == originals


@pytest.mark.parametrize(("percent", "large"), [(5, False), (10, True)])
def test_dedup_with_relative_threshold_matches_reference(
    spark, monkeypatch, percent, large
):
    if large:
        monkeypatch.setattr(relative_join, "_CELL_SEGMENTS", 0)
        monkeypatch.setattr(relative_join, "_SMALLEST_PASS", 0)
        monkeypatch.setattr(relative_join, "_PASSES", 2)
    # Synthetic lines, edited to fall just within and just beyond their threshold.
    rng, lines = random.Random(percent), []
    for length in [*range(27, 34), *range(56, 64), *range(70, 700, 30)]:
        line, max_edits = (
            f"é😀{generate_sentence(rng, 300)}"[:length],
            length * percent // 100,
        )
        lines += [line, ("to é " * 200)[:length]]
        for n_edits in (max_edits, max_edits + 1):
            edit_positions = {
                length * (2 * segment + 1) // (2 * n_edits)
                for segment in range(n_edits)
            }
            marker = "#" if n_edits == max_edits else "%"
            lines.append(
                "".join(
                    marker if i in edit_positions else char
                    for i, char in enumerate(line)
                )
            )
            lines += [
                apply_random_edits(rng, line, n_edits),
                line[n_edits:],
                line + marker * n_edits,
            ]
    rng.shuffle(lines)
    lines = [line for line in dict.fromkeys(lines) if "\n" not in line]
    near_duplicates = plain.find_near_duplicates_by_length(lines, 2, percent)
    assert len(near_duplicates - plain.find_near_duplicates_by_length(lines, 2, 0)) > 30
    deduped_df = remove_repeated_lines(
        create_text_df(spark, lines), edit_percent=percent, block_size=16
    )
    assert collect_in_id_order(deduped_df, "n_near_repeats") == [
        int(line in near_duplicates) for line in lines
    ]


def test_skips_comparison_for_lines_sharing_only_one_phrase(spark, monkeypatch):
    # Lines of random letters. Each composite takes one tenth from each of its own ten originals.
    rng = random.Random(10)
    originals = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200)) for _ in range(100)
    ]
    composites = [
        "".join(originals[start + i][20 * i : 20 * i + 20] for i in range(10))
        for start in range(0, 100, 10)
    ]

    def guarded_is_within(line, other, threshold):
        error = F.raise_error("a patchwork was compared")
        return F.when(line.isin(composites), error).otherwise(
            is_within(line, other, threshold)
        )

    monkeypatch.setattr(relative_join, "is_within", guarded_is_within)
    lines = [*originals, *composites, apply_random_edits(rng, originals[0], 8)]
    deduped_df = remove_repeated_lines(create_text_df(spark, lines), edit_percent=5)
    assert collect_in_id_order(deduped_df, "n_near_repeats") == [0] * 110 + [1]


def _get_stage_metrics(spark) -> list:
    """Return the metrics for each stage in this thread's job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    job_ids = tracker.getJobIdsForGroup(context.getLocalProperty("spark.jobGroup.id"))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    )
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def _get_shuffle_write_rows(spark) -> int:
    """Return the total number of shuffle records written by this thread's job group."""
    return sum(stage.shuffleWriteRecords() for stage in _get_stage_metrics(spark))


@pytest.fixture
def job_group(spark, request):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_large_cells_shuffle_fewer_rows_than_characters(
    spark_at_scale, monkeypatch, job_group
):
    monkeypatch.setattr(relative_join, "_CELL_SEGMENTS", 0)
    monkeypatch.setattr(relative_join, "_ROW_WORDS", 64, raising=False)
    # Synthetic paragraphs, some of them duplicated with typos.
    rng = random.Random(8)
    originals = [generate_sentence(rng, 50) for _ in range(400)]
    lines = originals + [apply_random_edits(rng, line, 12) for line in originals[:20]]
    deduped_df = remove_repeated_lines(
        create_text_df(spark_at_scale, lines), edit_percent=5
    )
    assert collect_in_id_order(deduped_df, "n_near_repeats") == [0] * 400 + [1] * 20
    assert 0 < _get_shuffle_write_rows(spark_at_scale) < sum(map(len, lines)) / 2


def test_does_not_shuffle_candidate_pairs_of_similar_lines(spark, job_group):
    # Synthetic lines with a common prefix. Most suffixes differ too much to make them near-duplicates.
    rng = random.Random(9)
    prefix = generate_sentence(rng, 30)[:87]
    lines = [f"{prefix} {rng.randrange(10**10):010d}" for _ in range(1200)]
    near_duplicates = plain.find_near_duplicates_by_length(lines, 2, 5)
    assert 100 < len(near_duplicates) < 700
    deduped_df = remove_repeated_lines(create_text_df(spark, lines), edit_percent=5)
    assert collect_in_id_order(deduped_df, "n_near_repeats") == [
        int(line in near_duplicates) for line in lines
    ]
    assert 0 < _get_shuffle_write_rows(spark) < 150 * len(lines)


def test_is_within_matches_levenshtein_with_per_row_threshold(spark):
    rng = random.Random(11)
    pairs = [(None, "a" * 50), ("a" * 50, None)]
    for _ in range(1500):
        alphabet = rng.choice(["a", "ab", "ab é😀\0", "abcdefghijklmnopqrstuvwxyz"])
        text = "".join(
            rng.choices(alphabet, k=rng.choice([0, 1, 3, 15, 16, 17, 33, 70, 300]))
        )
        pairs.append(
            (text, apply_random_edits(rng, text[rng.randrange(3) :], rng.randrange(16)))
        )
    distance = F.coalesce(F.levenshtein("a", "b"), F.lit(1))
    thresholds = F.explode(F.sequence(F.lit(0), distance + 1)).alias("threshold")
    pairs_df = create_df(spark, "a string, b string", pairs).select("*", thresholds)
    actual = is_within(F.col("a"), F.col("b"), F.col("threshold"))
    assert (
        collect_rows(
            pairs_df.filter(
                ~actual.eqNullSafe(F.levenshtein("a", "b") <= F.col("threshold"))
            )
        )
        == []
    )


def test_long_line_comparison_avoids_quadratic_time(spark, job_group):
    # A synthetic line, with edits spread across its full length.
    line = generate_long_text(40_000).replace("\n", " ")[:100_000]
    close_line = f"#{line[:50_000]}#{line[50_000:]}#"
    distant_line = "#".join(
        line[start : start + 99] for start in range(0, len(line), 100)
    )
    pairs_df = create_df(
        spark, "a string, b string", [(line, close_line), (line, distant_line)]
    ).repartition(1)
    actual_df = pairs_df.select(
        F.length("b"), is_within(F.col("a"), F.col("b"), F.lit(200))
    )
    assert_same_rows(actual_df, [(100_003, True), (99_999, False)])
    assert 0 < sum(stage.executorCpuTime() for stage in _get_stage_metrics(spark)) < 3e9


def test_line_text_lookup_shuffles_texts_once(spark_at_scale, job_group):
    # Use random letters so that shuffle compression cannot shrink the lines.
    rng = random.Random(12)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5000)) for _ in range(100)
    ]
    texts_df = create_text_df(spark_at_scale, lines).select(
        document_key("doc_id", "text").alias("document"), "text"
    )
    actual_df = line_dedup._with_line_text(
        stored(line_dedup._rank_lines(texts_df)), texts_df, ["length"]
    )
    assert_same_rows(actual_df, [(5000, line) for line in lines])
    shuffle_bytes = sum(
        stage.shuffleWriteBytes() for stage in _get_stage_metrics(spark_at_scale)
    )
    assert 0 < shuffle_bytes < 1.5 * sum(map(len, lines))


def test_multibyte_characters_count_once_and_compare_on_all_bytes(spark):
    # Synthetic lines with edits. The characters of the three alphabets share their trailing bytes.
    rng, lines = random.Random(13), []
    for length in (60, 130, 400):
        offsets, max_edits = rng.choices(range(16), k=length), length // 20
        for base_code_point in (0x430, 0x4E30, 0x1F630):
            line = "".join(chr(base_code_point + offset) for offset in offsets)
            distant_line = line[: -max_edits - 1] + "#" * (max_edits + 1)
            dotted_line = "".join(
                "." if i % 20 == 19 else char for i, char in enumerate(line)
            )
            lines += [line, dotted_line, "%" * max_edits + line, distant_line]
    near_duplicates = plain.find_near_duplicates_by_length(lines, 2, 5)
    assert len(near_duplicates) == 18
    deduped_df = remove_repeated_lines(create_text_df(spark, lines), edit_percent=5)
    assert collect_in_id_order(deduped_df, "n_near_repeats") == [
        int(line in near_duplicates) for line in lines
    ]


def test_semi_join_shuffles_only_candidate_lines(spark_at_scale, job_group):
    # Use random letters so that shuffle compression cannot shrink the lines.
    rng = random.Random(14)
    rows = [
        (rank, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2000)))
        for rank in range(500)
    ]
    lines_df = stored(create_df(spark_at_scale, "rank bigint, line string", rows))
    ranks_df = create_df(
        spark_at_scale, "rank bigint", [(rank,) for rank, _ in rows[::21]]
    )
    assert_same_rows(relative_join._semi_join_on_rank(lines_df, ranks_df), rows[::21])
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in _get_stage_metrics(spark_at_scale))
        < 500 * 2000 / 5
    )


def test_semi_join_is_exact_despite_bitmap_collisions(spark, monkeypatch):
    monkeypatch.setattr(relative_join, "_RANK_WORDS", 1)
    lines_df = spark.range(400, numPartitions=2).select(
        F.monotonically_increasing_id().alias("rank")
    )
    ranks = [(0,), (63,), (130,), (2**33 + 5,)]
    assert_same_rows(
        relative_join._semi_join_on_rank(
            lines_df, create_df(spark, "rank bigint", ranks * 2)
        ),
        ranks,
    )


@pytest.mark.parametrize("block_size", [512, 16])
def test_reshuffles_only_hits_in_skewed_buckets(spark_at_scale, job_group, block_size):
    # 100 lines share the same 200 segments. One family requires all of them; four others require only the first.
    columns = (
        "id div 100 AS bucket",
        "id % 100 AS rank",
        "100 AS length",
        "0 AS left",
        "0 AS right",
    )
    hits_df = stored(spark_at_scale.range(20_000).selectExpr(*columns))
    required_by_family = {99: 200, 10: 1, 20: 1, 30: 1, 40: 1}
    segment_expr = "struct(100L AS size, bucket AS bucket, 0 AS `offset`)"
    probes_df = create_df(
        spark_at_scale, "rank bigint, required bigint", list(required_by_family.items())
    ).selectExpr(
        *("*", "rank AS family", "100 AS length", "5 AS edits"),
        f"transform(sequence(0L, required - 1), bucket -> {segment_expr}) AS rarest",
    )
    candidates_df = relative_join._find_family_candidates(
        probes_df, hits_df, SharedSample(hits_df.select("bucket")), block_size
    )
    expected = [
        (family, rank, 100, count)
        for family, count in required_by_family.items()
        for rank in range(family)
    ]
    assert_same_rows(candidates_df, expected)
    assert (
        0
        < _get_shuffle_write_rows(spark_at_scale)
        < (1.5 if block_size == 512 else 2.5) * 20_000
    )


def test_segment_filters_are_not_replicated_when_cells_provide_enough_parallelism(
    spark, monkeypatch, job_group
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    # Synthetic lines with a wide range of lengths.
    rng = random.Random(15)
    rows = [
        (length, length, length // 20, rng.randbytes(length))
        for length in range(200, 1000, 4)
    ]
    lines_df = stored(
        create_df(spark, "rank bigint, length int, edits int, letters binary", rows)
    )
    length_classes = relative_join._classes(lines_df, 5).collect()
    shuffle_row_counts = []
    segments_df = relative_join._hash_substrings(
        relative_join._pieces(lines_df, length_classes, own=True), own=True
    )
    for cell_segments in (10**9, 0):
        monkeypatch.setattr(relative_join, "_CELL_SEGMENTS", cell_segments)
        rows_before = _get_shuffle_write_rows(spark)
        relative_join._find_segment_hits(
            relative_join._pieces(lines_df, length_classes, own=False),
            segments_df,
            length_classes,
        )
        shuffle_row_counts.append(_get_shuffle_write_rows(spark) - rows_before)
    assert 0 < shuffle_row_counts[0] == shuffle_row_counts[1]
