"""Test exchange clustering, and check scores against a reference computed from the model's classes."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.class_model import ModelSettings, train_and_score
from millrace.llm.word_classes import END, FIXED_CLASSES, RARE, cluster_words, exchange
from millrace.storage import CHECKPOINT_DIR_KEY
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_in_id_order,
    generate_long_text,
    create_text_df,
)
from tests.support import assert_same_rows, create_df, collect_rows

SETTINGS = ModelSettings(classes=5, leading_words=18, broadcast_words=25)
PARTS_OF_SPEECH = ("article", "noun", "verb")


def _generate_texts() -> list[str | None]:
    """Return sentences that cycle through the three parts of speech, plus edge-case texts."""
    rng = random.Random(1)

    def make_sentence() -> str:
        return " ".join(
            f"{pos}{int(rng.paretovariate(0.7))}" for pos in PARTS_OF_SPEECH * 8
        )

    return [*(make_sentence() for _ in range(300)), *EDGE_CASE_TEXTS[:-1]]


def _is_held_out():
    return F.col("doc_id") % 5 == 0


@pytest.fixture(scope="module")
def trained(spark_at_scale):
    return train_and_score(
        create_text_df(spark_at_scale, _generate_texts()), _is_held_out(), SETTINGS
    )


def _log_likelihood(bigrams: np.ndarray, assignments: np.ndarray) -> float:
    pair_counts = Counter()
    for (a, b), count in np.ndenumerate(bigrams):
        pair_counts[assignments[a], assignments[b]] += count
    totals = np.bincount(assignments, bigrams.sum(axis=1))
    return sum(
        count * math.log(count / totals[a] / totals[b])
        for (a, b), count in pair_counts.items()
        if count
    )


def test_exchange_converges_to_local_optimum():
    tokens = np.random.default_rng(1).zipf(1.3, 3000) % 14
    bigrams = np.zeros((14, 14), int)
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    assignments = exchange(bigrams, classes=6)
    for word in range(FIXED_CLASSES, 14):
        for target_class in range(FIXED_CLASSES, 6):
            reassigned = np.where(np.arange(14) == word, target_class, assignments)
            assert (
                _log_likelihood(bigrams, reassigned)
                <= _log_likelihood(bigrams, assignments) + 1e-6
            )


def test_clusters_frequent_and_infrequent_words_by_part_of_speech(trained):
    classes = defaultdict(list)
    for word, _, word_class in trained[0].lexicon.filter("count >= 3").collect():
        classes[word.decode().rstrip("0123456789")].append(word_class)
    top_classes = [Counter(classes[pos]).most_common(1)[0] for pos in PARTS_OF_SPEECH]
    assert len({word_class for word_class, _ in top_classes}) == 3
    assert all(
        n_words > max(30, 0.95 * len(classes[pos]))
        for pos, (_, n_words) in zip(PARTS_OF_SPEECH, top_classes)
    )


def test_clusters_language_without_leading_words_by_part_of_speech(spark):
    # A synthetic language whose words are all less frequent than the top `leading_words` words.
    rng = random.Random(2)
    pos_tags = ("artikel", "nomen", "zeitwort")
    foreign_texts = [
        " ".join(f"{pos}{rng.randrange(40)}" for pos in pos_tags * 8) for _ in range(60)
    ]
    model, _ = train_and_score(
        create_text_df(spark, _generate_texts() + foreign_texts), F.lit(False), SETTINGS
    )
    class_counts = defaultdict(Counter)
    for word, _, word_class in model.lexicon.filter("count >= 3").collect():
        class_counts[word.decode().rstrip("0123456789")][word_class] += 1
    top_classes = [class_counts[pos].most_common(1)[0] for pos in pos_tags]
    assert len({word_class for word_class, _ in top_classes}) == 3
    assert all(n_words >= 36 for _, n_words in top_classes)


def test_scores_match_smoothed_transition_and_emission_probabilities(trained):
    model, scores_df = trained
    documents = [[*plain.words(text), ""] for text in _generate_texts()]
    training_docs = [tokens for doc_id, tokens in enumerate(documents) if doc_id % 5]
    counts = Counter(token for tokens in training_docs for token in tokens)
    lexicon = model.lexicon.collect()
    assert {word.decode(): count for word, count, _ in lexicon} == counts
    class_by_word = defaultdict(
        lambda: RARE, {word.decode(): word_class for word, _, word_class in lexicon}
    )
    class_totals = Counter({RARE: 1})
    for token, count in counts.items():
        class_totals[class_by_word[token]] += count + 1

    def get_class_trigrams(tokens: list[str]) -> list[tuple]:
        classes = [END, END, *(class_by_word[token] for token in tokens)]
        return list(zip(classes, classes[1:], classes[2:]))

    successor_counts = defaultdict(Counter)
    for *history, next_class in (
        trigram for tokens in training_docs for trigram in get_class_trigrams(tokens)
    ):
        for start in range(3):
            successor_counts[tuple(history[start:])][next_class] += 1

    def transition_prob(*ngram: int) -> float:
        backoff = (
            transition_prob(*ngram[1:]) if len(ngram) > 1 else 1 / SETTINGS.classes
        )
        seen = successor_counts[ngram[:-1]]
        return (
            (seen[ngram[-1]] + len(seen) * backoff) / (seen.total() + len(seen))
            if seen
            else backoff
        )

    def compute_score(tokens: list[str]) -> float:
        steps = zip(tokens, get_class_trigrams(tokens))
        return sum(
            math.log10(
                transition_prob(*ngram) * (counts[token] + 1) / class_totals[ngram[-1]]
            )
            for token, ngram in steps
        )

    assert collect_in_id_order(scores_df, "score") == pytest.approx(
        list(map(compute_score, documents))
    )
    assert collect_in_id_order(scores_df, "n_known") == [
        sum(token in counts for token in tokens) for tokens in documents
    ]
    assert np.allclose(model.transitions.sum(axis=-1), 1)


def test_scores_are_independent_of_broadcast_size_and_partitioning(spark, trained):
    documents_df = create_text_df(spark, _generate_texts()).repartition(3)
    _, scores_df = train_and_score(
        documents_df, _is_held_out(), replace(SETTINGS, broadcast_words=10_000)
    )
    assert collect_in_id_order(scores_df, "score") == pytest.approx(
        collect_in_id_order(trained[1], "score")
    )


def test_training_word_order_has_lowest_perplexity(spark_at_scale, trained):
    texts = [
        "article1 noun2 verb1 " * 8,
        "verb1 noun2 article1 " * 8,
        generate_long_text(),
    ]
    ordered_ppl, reversed_ppl, foreign_ppl = collect_in_id_order(
        trained[0].score(create_text_df(spark_at_scale, texts)), "perplexity"
    )
    assert 10 * ordered_ppl < min(reversed_ppl, foreign_ppl) and math.isfinite(
        foreign_ppl
    )


def test_empty_training_set_yields_no_known_tokens(spark):
    _, scores_df = train_and_score(
        create_df(spark, TEXT_SCHEMA, [(None, "a b"), (None, "a b")]),
        F.lit(True),
        SETTINGS,
    )
    first, second = scores_df.collect()
    assert first == second and first[:6] == (None, True, 3, 0, 0, 0.0)
    assert first.perplexity == pytest.approx(SETTINGS.classes)


def _get_shuffle_write_bytes(spark) -> int:
    """Return the session's cumulative shuffle write bytes."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def test_shuffles_only_non_broadcast_tokens(spark_at_scale):
    # Synthetic texts built from a few frequent words, with infrequent words at both ends and adjacent to each other.
    rng = random.Random(3)
    frequent = "abcdefghijklmnopqrst"
    infrequent = [f"w{n}" for n in range(30)]
    segments = (
        (infrequent, 3),
        (frequent, 10_000),
        (infrequent, 1),
        (frequent, 10_000),
        (infrequent, 2),
    )
    tokens = [
        [word for vocab, size in segments for word in rng.choices(vocab, k=size)]
        for _ in range(20)
    ]
    texts_df = create_text_df(spark_at_scale, map(" ".join, tokens)).select(
        F.col("text").cast("binary")
    )
    bytes_before = _get_shuffle_write_bytes(spark_at_scale)
    lexicon_df = cluster_words(
        texts_df, classes=8, leading_words=10, min_count=3, broadcast_words=20
    )
    assert (
        0
        < _get_shuffle_write_bytes(spark_at_scale) - bytes_before
        < sum(map(len, tokens)) / 2
    )
    assert_same_rows(
        lexicon_df, collect_rows(cluster_words(texts_df, 8, 10, 3, broadcast_words=100))
    )


def test_training_retains_only_lexicon_and_classified_text_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_dirs = set(checkpoint_dir.glob("millrace-*"))
    _, scores_df = train_and_score(
        create_text_df(spark, ["a b", "b c"]), F.lit(False), SETTINGS
    )
    assert collect_in_id_order(scores_df, "n_known") == [3, 3]
    assert len(set(checkpoint_dir.glob("millrace-*")) - existing_dirs) == 2
