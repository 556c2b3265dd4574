"""Behavior shared by all operators and pipeline stages on empty input, extra columns and duplicate rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm.bpe import BytePairCodec
from millrace.llm.chat import format_conversations
from millrace.llm.class_model import train_and_score
from millrace.llm.decontamination import mark_contamination
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.quality import evaluate_quality
from millrace.llm.queries import (
    BENCHMARK,
    BPE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    tokenizer_path,
)
from millrace.llm.sharding import shuffle_into_shards
from millrace.llm.simhash import near_duplicate_groups
from millrace.llm.token_counts import count_tokens
from millrace.llm.url_filter import evaluate_urls
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_sentence
from tests.support import create_df, get_physical_plan

SCHEMA = "doc_id bigint, text string, n_chars bigint, url string, conv_id bigint, turn bigint, role string"
# Names that collide with the operators' output or intermediate columns, and names that need quoting.
CONFLICTING_COLUMNS = """_fields best bucket classes clean_text component count DOCUMENT fields Fingerprint found
    held_out high host id item kept key line listed n_hit n_lines N_WORDS n_tokens numbers part place plan
    position reason row shard size slot token_ids word a.b `c`""".split()


def _round_trip(spark, rows, _):
    codec = BytePairCodec(spark, tokenizer_path(BPE_TOKENIZER_FILE))
    return codec.decode(codec.encode(rows))


OPERATORS = {
    "simhash": lambda spark, rows, _: near_duplicate_groups(rows),
    "lines": lambda spark, rows, _: remove_repeated_lines(rows),
    "quality": lambda spark, rows, _: evaluate_quality(rows),
    "urls": lambda spark, rows, _: evaluate_urls(
        rows, spark.sql("SELECT 'block' verdict, 'net' host, '/' path")
    ),
    "chat": lambda spark, rows, _: format_conversations(rows),
    "bpe": _round_trip,
    "overlap": lambda spark, rows, input_dir: mark_contamination(
        rows, BENCHMARK.load(spark, input_dir)
    ),
    "tokens": lambda spark, rows, _: count_tokens(
        rows, tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ),
    "shards": lambda spark, rows, _: shuffle_into_shards(rows, 3),
    "scores": lambda spark, rows, _: train_and_score(rows, F.col("doc_id") == 2)[1],
    **dict(corpus_pipeline.STAGES),
}
ROW_PRESERVING_OPERATORS = {
    "simhash",
    "lines",
    "quality",
    "urls",
    "bpe",
    "overlap",
    "tokens",
    "shards",
    "scores",
}


def _make_edge_case_rows() -> list[tuple]:
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_sentence(random.Random(seed), 20) for seed in range(3)),
    ]
    rows = [
        (doc_id, text, None, f"http://a.net/{text}", doc_id // 2, 0, "user")
        for doc_id, text in enumerate(texts)
    ]
    return [*rows, rows[-1], (None, texts[-2], *[None] * 5), (None,) * 7, (None,) * 7]


@pytest.fixture(scope="module")
def outcomes(spark, data_dir, start_cases):
    def run_operator(name: str):
        df = create_df(spark, SCHEMA, _make_edge_case_rows()).coalesce(2)
        wide_df = df.select(
            "*",
            *(
                F.create_map(F.lit("own"), F.lit(col)).alias(col)
                for col in CONFLICTING_COLUMNS
            ),
        )
        return [
            OPERATORS[name](spark, input_df, data_dir).toArrow()
            for input_df in (df, wide_df, df.limit(0))
        ]

    return start_cases(test_odd_rows_foreign_columns_and_no_rows, run_operator)


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_foreign_columns_and_no_rows(outcomes, name):
    baseline, wide, empty = outcomes[name].result()
    assert empty.num_rows == 0 and empty.schema.types == baseline.schema.types
    assert (
        baseline.num_rows == len(_make_edge_case_rows())
        if name in ROW_PRESERVING_OPERATORS
        else baseline.num_rows > 0
    )
    assert Counter(map(str, wide.select(baseline.column_names).to_pylist())) == Counter(
        map(str, baseline.to_pylist())
    )
    assert len({column.lower() for column in wide.column_names}) == wide.num_columns
    if "url" in baseline.column_names:
        for column in (
            column
            for column in CONFLICTING_COLUMNS
            if column.lower() not in baseline.column_names
        ):
            assert wide[column].to_pylist() == [[("own", column)]] * wide.num_rows


@pytest.mark.parametrize("name", ["quality", "urls", "bpe", "overlap", "tokens"])
def test_plan_has_no_shuffle_or_join(spark, data_dir, name):
    assert not re.search(
        "Exchange|Join",
        get_physical_plan(
            OPERATORS[name](
                spark, create_df(spark, SCHEMA, _make_edge_case_rows()), data_dir
            )
        ),
    )
