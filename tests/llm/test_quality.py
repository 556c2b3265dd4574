"""Test line-level quality rules and document-level filtering. The low-quality samples are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from millrace.llm.quality import QualityRules, evaluate_quality, first_line_violation
from millrace.llm.queries import DOCUMENTS
from tests.llm.corpus import collect_in_id_order, create_text_df, generate_sentence

EXPECTED_REJECTION_REASONS = {
    "An ordinary sentence ends well.": None,
    'She asked: "Is it over?"': None,
    "これは日本語の文です。": None,
    "A sentence that is long enough ends here. stray": None,
    "Windows ends a line in two characters.\r": None,
    "  ": None,
    "Home | About us | Contact | Jobs.": "navigation",
    "Start > Garden > Tools": "navigation",
    "« Back to top": "navigation",
    "If the sum of x > y holds for all the pairs we tried, then y > z will hold for them as well.": None,
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    "The court discussed the terms of use "
    + "and then again at length " * 10
    + "before lunch.": None,
    "A heading without an end": "punctuation",
    "Short. and then a long tail that never ends": "punctuation",
    "Version 3.14 of something": "punctuation",
    "BUY!! NOW!! CHEAP!! STUFF!!": "punctuation",
    "word### other$$$ more%%% end.": "punctuation",
}


def test_reports_first_violation_per_line(spark):
    result_df = create_text_df(spark, EXPECTED_REJECTION_REASONS).withColumn(
        "fault", first_line_violation(F.col("text"))
    )
    assert (
        dict(collect_in_id_order(result_df, "text", "fault"))
        == EXPECTED_REJECTION_REASONS
    )


def test_empty_word_lists_match_nothing(spark):
    violation = first_line_violation(
        F.col("text"), QualityRules(navigation_labels=(), boilerplate_phrases=())
    )
    result_df = create_text_df(spark, ["Home.", "All rights reserved."]).withColumn(
        "fault", violation
    )
    assert collect_in_id_order(result_df, "fault") == [None, None]


def test_removes_lines_before_applying_document_rules(spark):
    good_text = generate_sentence(random.Random(1), 30)
    short_text = "Only nine words stand in this very short text."
    half_removed, over_half_removed = (
        f"{good_text}\n{'x' * (len(good_text) + extra)}" for extra in (1, 2)
    )
    expected_by_text = {
        f"Home | News | Sport\n{good_text}\n\nAll rights reserved.": (
            f"{good_text}\n",
            True,
            None,
        ),
        half_removed: (good_text, True, None),
        over_half_removed: (good_text, False, "lost_too_much"),
        f"{good_text} {good_text}": (f"{good_text} {good_text}", False, "repetitive"),
        short_text: (short_text, False, "too_short"),
        "": ("", False, "too_short"),
        None: (None, False, "too_short"),
    }
    result_df = evaluate_quality(create_text_df(spark, expected_by_text))
    assert collect_in_id_order(result_df, "clean_text", "kept", "reason") == list(
        expected_by_text.values()
    )
    counts = collect_in_id_order(
        result_df,
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "removed_chars",
    )
    assert counts[0] == (1, 1, 0, 39)


def test_repeated_ngrams_count_each_word_once(spark):
    expected = {
        "a a a a a": 0,
        "a a a a a a": 6,
        "a b c d e x a b c d e": 10,
        "a b c d e A b c d e": 0,
    }
    assert collect_in_id_order(
        evaluate_quality(create_text_df(spark, expected)), "n_repeat_words"
    ) == list(expected.values())


def test_quality_filter_agrees_with_labels(spark, data_dir):
    labelled_df = DOCUMENTS.load(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    pass_rates_df = (
        evaluate_quality(labelled_df)
        .filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(kept)")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
