"""Test that unigram token counts match the reference tokenizers, including tie-breaking."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from millrace.llm.queries import SENTENCEPIECE_MODEL_FILE
from millrace.llm.token_counts import UnigramCounter, count_tokens
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    generate_long_text,
    create_text_df,
    generate_sentence,
)

# Use only a few distinct scores so that many segmentations tie.
_scores = st.dictionaries(
    st.text("abé", min_size=1, max_size=3),
    st.sampled_from([-1.0, -2.0, -3.0]),
    min_size=1,
)


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(_scores, st.text("abé😀", max_size=12), st.booleans())
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, word, byte_fallback
):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram(
        [("<unk>", 0.0), *byte_pieces, *scores.items()],
        unk_id=0,
        byte_fallback=byte_fallback,
    )
    assert UnigramCounter(scores, byte_fallback).count(word) == len(
        model.tokenize(word)
    )


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


def test_document_token_counts_match_reference(spark):
    # Skip texts containing byte piece names, which the reference tokenizer would treat as those pieces.
    texts = [
        text
        for text in (*EDGE_CASE_TEXTS, generate_long_text())
        if "<0x" not in (text or "")
    ]
    counts_df = count_tokens(
        create_text_df(spark, texts), plain.get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    assert collect_in_id_order(counts_df, "n_tokens") == list(
        map(plain.unigram_count, texts)
    )


def test_unigram_model_counts_match_sentencepiece(spark, tmp_path):
    # Assign synthetic log-probabilities that sum exactly in float32 and produce frequent ties.
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    model.ParseFromString(
        Path(plain.get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for rank, piece in enumerate(model.pieces, 1):
        piece.score = -round(math.log(rank))
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_sentence(random.Random(seed), 200) for seed in range(50)),
    ]
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(path))
    expected = [len(tokenizer.encode(text or "")) for text in texts]
    assert (
        collect_in_id_order(
            count_tokens(create_text_df(spark, texts), str(path)), "n_tokens"
        )
        == expected
    )
