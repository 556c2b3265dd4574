"""Test the suffix automaton and contaminated passage detection, using synthetic benchmark items."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.decontamination import mark_contamination
from millrace.llm.suffix_automaton import build_automaton
from tests.llm import plain
from tests.llm.corpus import (
    ITEM_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    generate_long_text,
    create_text_df,
)
from tests.support import create_df

QUESTION = "Which river runs through the old town, and how many bridges cross it today?"


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abc", max_size=9), max_size=5), st.text("abcd", max_size=20))
def test_automaton_tracks_longest_match(items, text):
    automaton = build_automaton([item.encode() for item in items], [[3]] * len(items))
    expected = [
        max(
            (
                size
                for size in range(end + 1)
                for item in items
                if text[end - size : end] in item
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.match(text.encode())] == expected


@pytest.mark.parametrize(
    ("window", "percent", "part_bytes"),
    [(10, 100, 10_000), (6, 60, 10_000), (7, 100, 500)],
)
def test_hits_match_reference_overlap(spark, window, percent, part_bytes):
    rng = random.Random(window)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [generate_text(rng.choice([4, 5, 6, 9, 10, 11, 25])) for _ in range(30)]
    items += [items[0], "a " + items[1], None, "?!"]
    texts = [
        generate_text(rng.randrange(25)) + rng.choice(items[:30])[: rng.randrange(70)]
        for _ in range(150)
    ]
    texts += EDGE_CASE_TEXTS[:-1]
    marked_df = mark_contamination(
        create_text_df(spark, texts),
        create_text_df(spark, items, ITEM_SCHEMA),
        window,
        percent,
        part_bytes=part_bytes,
    )
    expected = [plain.overlap(text, items, window, percent) for text in texts]
    assert (
        collect_in_id_order(marked_df, "n_words", "n_hit", "item_ids", "longest_match")
        == expected
    )
    for clean_text, (n_words, n_hit, *_) in zip(
        collect_in_id_order(marked_df, "clean_text"), expected
    ):
        assert plain.overlap(clean_text, items, window, percent)[1] == 0
        assert (
            len([word for word in plain.letter_words(clean_text) if word != "…"])
            == n_words - n_hit
        )


def test_removes_only_contaminated_passage(spark):
    long_text = generate_long_text()
    expected_by_text = {
        f"Ünder it: {QUESTION.upper()} Five.": "Ünder it: […]? Five.",
        f"{long_text} {QUESTION}": f"{long_text} […]?",
        "Which river runs through the old town, and how?": "Which river runs through the old town, and how?",
        None: None,
    }
    items_df = create_df(
        spark,
        ITEM_SCHEMA,
        [(7, QUESTION), (7, QUESTION), (10, QUESTION), (None, QUESTION)],
    )
    marked_df = mark_contamination(create_text_df(spark, expected_by_text), items_df)
    actual = collect_in_id_order(marked_df, "clean_text", "item_ids")
    assert actual == list(
        zip(expected_by_text.values(), [["", "10", "7"], ["", "10", "7"], [], []])
    )


def test_empty_benchmark_yields_no_hits(spark):
    marked_df = mark_contamination(
        create_text_df(spark, [QUESTION]), create_text_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_in_id_order(marked_df, "n_words", "n_hit", "clean_text") == [
        (14, 0, QUESTION)
    ]
