"""Check every query against a SQL or Python reference, on a full dataset and an edge-case dataset."""

from __future__ import annotations

import os
import random
import zlib
from importlib import resources

import duckdb
import pyarrow.compute as pc
import pytest

from millrace.llm import queries
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_sentence
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous
from tests.support import add_file, assert_same_rows, collect_rows

DATASETS = (queries.DOCUMENTS, queries.BENCHMARK, queries.PAGES, queries.CONVERSATIONS)


@pytest.fixture(scope="module", params=["given", "awkward"])
def folder(request, data_dir, tmp_path_factory) -> str:
    if request.param == "given":
        return data_dir
    # The texts, URLs and conversation turns are synthetic.
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(1)
    texts = [text for text in EDGE_CASE_TEXTS if "<0x" not in (text or "")]
    texts += [generate_sentence(rng, 40, 4) for _ in range(20)]
    urls = [
        None,
        "",
        "x",
        "://",
        "a://COM/",
        "a://b.net/es",
        "a://net/es/?/",
        "a://Adult-X.example.org#/",
    ]
    add_file(
        corpus_dir,
        queries.DOCUMENTS,
        [(i, text, None, None, None) for i, text in enumerate(texts)],
    )
    add_file(
        corpus_dir,
        queries.DOCUMENTS,
        [(-i, text, "", "", 0) for i, text in enumerate(texts, 1)],
    )
    add_file(
        corpus_dir,
        queries.BENCHMARK,
        enumerate([*texts[:9], texts[-1][:60], "ka lo mi"]),
    )
    add_file(corpus_dir, queries.PAGES, [(i, url, None) for i, url in enumerate(urls)])
    add_file(
        corpus_dir,
        queries.CONVERSATIONS,
        [(size, turn, "user", "Hi") for size in (1, 2) for turn in range(size)],
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def tables(folder) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET threads = 2")
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for dataset in DATASETS:
        path = dataset.path(folder)
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create(dataset.name)
    return connection


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str | None]:
    return dict(
        tables.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_rules, "text_measures"),
        (queries.url_verdicts, "url_verdicts"),
        (queries.benchmark_overlap, "benchmark_hits"),
        (queries.class_model_scores, "word_frequency_scores"),
    ],
)
def test_query_matches_reference_sql(spark, folder, tables, query, statement):
    sql = (resources.files("millrace.llm") / "sql" / f"{statement}.sql").read_text(
        encoding="utf-8"
    )
    expected = tables.sql(sql).to_arrow_table()
    actual = query(spark, folder).toArrow().select(range(expected.num_columns))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, collect_rows(expected))


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    held_out_df = queries.class_model_scores(spark, data_dir).filter("held_out")
    metrics = (
        "avg(int(score > base_score))",
        "sum(score - base_score) / sum(n_tokens)",
    )
    win_rate, gain_per_token = held_out_df.selectExpr(*metrics).first()
    assert win_rate > 0.9 and 10**gain_per_token > 1.5


def test_simhash_groups(spark, folder, texts):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    component_ids = plain.find_connected_components(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in texts
    ]
    assert_same_rows(queries.simhash_groups(spark, folder), expected)


def test_line_dedup_leaves_no_duplicate_lines(spark, folder, texts):
    deduped = queries.line_dedup(spark, folder).toArrow().sort_by("doc_id")
    expected_exact = plain.deduplicate_lines(list(texts.values()), 0, min_chars=10**9)
    assert deduped["n_exact_repeats"].to_pylist() == [
        n_repeats for _, _, n_repeats, _ in expected_exact
    ]
    remaining_lines = [
        line
        for text in deduped["text"].to_pylist()
        for line in (text or "").split("\n")
        if plain.words(line)
    ]
    counts = [
        pc.sum(deduped[name]).as_py()
        for name in ("n_lines", "n_exact_repeats", "n_near_repeats")
    ]
    assert (
        len(set(remaining_lines))
        == len(remaining_lines)
        == counts[0] - counts[1] - counts[2]
    )


def test_chat_transcripts(spark, folder, tables):
    actual_df = queries.chat_transcripts(spark, folder).select(
        "conv_id", "n_turns", "n_copies", "text"
    )
    assert_same_rows(
        actual_df, plain.transcripts(tables.sql("FROM conversations").fetchall())
    )


def test_bpe_round_trip(spark, folder, texts):
    expected = [
        (doc_id, *plain.byte_pair_digests(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, folder), expected)


def test_unigram_token_counts(spark, folder, texts):
    expected = [(doc_id, plain.unigram_count(text)) for doc_id, text in texts.items()]
    assert_same_rows(
        queries.unigram_token_counts(spark, folder).select("doc_id", "n_tokens"),
        expected,
    )


def test_shuffled_shards(spark, folder, texts):
    actual = queries.shuffled_shards(spark, folder).toArrow()
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_texts.items()
    ]
    assert_same_rows(actual.drop_columns(["shard", "slot"]), expected)
    assert_shards_balanced_and_contiguous(
        collect_rows(actual.select(["shard", "slot"])), 8
    )
