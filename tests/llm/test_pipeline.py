"""Test that each pipeline stage processes the previous stage's output. All documents are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from millrace.llm.columns import stored
from millrace.llm.queries import BENCHMARK, DOCUMENTS
from millrace.storage import CHECKPOINT_DIR_KEY, create_scratch_dir
from tests.llm import plain
from tests.llm.corpus import generate_long_text, create_text_df, generate_sentence
from tests.support import add_file, assert_same_rows, get_physical_plan, collect_rows


def test_drops_bad_documents_at_expected_stage_and_keeps_clean_ones(spark, tmp_path):
    rng = random.Random(1)
    clean_text, other_text, prefix, suffix, item, second_item, footer = (
        generate_sentence(rng, 30) for _ in range(7)
    )
    texts = {
        0: f"{clean_text}\n{footer}",
        1: f"Home | News | Sport\n{other_text}\n{footer[:-2]}x.",
        2: "word### " * 3 + "$$$ ".join(generate_sentence(rng, 30).split()),
        3: None,
        4: f"{clean_text}\n{footer}",
        5: other_text.replace(" ", "  "),
        6: f"{prefix} {item} {suffix}",
        7: f"{second_item} Yes.",
        8: generate_long_text(50_000),
    }
    add_file(
        tmp_path,
        DOCUMENTS,
        [(doc_id, text, None, "web", -1) for doc_id, text in texts.items()],
    )
    add_file(tmp_path, BENCHMARK, [(1, item), (2, second_item)])

    docs_df, dropped_ids = DOCUMENTS.load(spark, str(tmp_path)), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, stored(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = {row[0] for row in collect_rows(input_df)} - {
            row[0] for row in collect_rows(docs_df)
        }
    assert dropped_ids == {
        "quality_rules": {2, 3},
        "line_dedup": {4},
        "simhash_near_dedup": {5},
        "decontamination": {7},
    }

    expected_texts = {
        0: texts[0],
        1: other_text,
        6: f"{prefix} […]. {suffix}",
        8: texts[8],
    }
    assert_same_rows(
        docs_df,
        [
            (doc_id, text, None, "web", len(text))
            for doc_id, text in expected_texts.items()
        ],
    )
    token_ids = {
        doc_id: plain.byte_pair_ids(text) for doc_id, text in expected_texts.items()
    }
    expected = [
        (doc_id, len(tokens), tokens, True) for doc_id, tokens in token_ids.items()
    ]
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("documents", [0, 6])
def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, documents
):
    add_file(
        tmp_path,
        DOCUMENTS,
        [(doc_id, "text", None, None, 4) for doc_id in range(documents)],
    )
    calls, scratch_dirs = [], []

    def keep_even_ids(spark, docs, sf_dir):
        calls.append("even")
        scratch_dirs.append(create_scratch_dir(spark))
        scratch_dirs[-1].create()
        return stored(docs).filter("doc_id % 2 = 0")

    def fail_once(spark, docs, sf_dir):
        calls.append("ids")
        failing_df = spark.range(2).selectExpr(
            "if(id = 1, raise_error('stopped'), id) AS doc_id"
        )
        return failing_df if calls.count("ids") == 1 else docs.select("doc_id")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", keep_even_ids), ("ids", fail_once)]
    )
    args = (spark, str(tmp_path), str(tmp_path / "results"))
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run_pipeline(*args)
    assert_same_rows(corpus_pipeline.run_pipeline(*args), zip(range(0, documents, 2)))
    assert calls == ["even", "ids", "ids"] and not scratch_dirs[0].exists()


def test_line_dedup_retains_only_checkpoint_of_dedup_decisions(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    rng = random.Random(2)
    texts = [generate_sentence(rng, 200) for _ in range(200)]
    existing_dirs = set(checkpoint_dir.glob("millrace-*"))
    deduped_df = corpus_pipeline.deduplicate_lines(
        spark, create_text_df(spark, [*texts, texts[0][9:]]), ""
    )
    assert_same_rows(deduped_df, enumerate(texts))
    retained_files = [
        file
        for folder in set(checkpoint_dir.glob("millrace-*")) - existing_dirs
        for file in folder.rglob("*.parquet")
    ]
    assert len({file.parent for file in retained_files}) == 1
    assert (
        sum(file.stat().st_size for file in retained_files) < sum(map(len, texts)) / 10
    )


def test_near_dedup_shuffles_texts_once(spark_at_scale):
    deduped_df = corpus_pipeline.deduplicate_documents(
        spark_at_scale, create_text_df(spark_at_scale, ["a b", "A b"]), ""
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput \[\d+\]: .*(?:text|first)#.*#",
                get_physical_plan(deduped_df),
            )
        )
        == 1
    )
    assert_same_rows(deduped_df, [(0, "a b")])
