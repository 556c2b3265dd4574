"""Tests for the transducer and for BPE encoding and decoding parity with the tokenizers library."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from millrace.llm import bpe
from millrace.llm.batches import iter_text_blocks
from millrace.llm.bpe import BytePairCodec
from millrace.llm.byte_pairs import ByteLevelPreTokenizer, parse_tokenizer
from millrace.llm.queries import BPE_TOKENIZER_FILE
from millrace.llm.transducer import Transducer, compile_transducer
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    generate_long_text,
    create_text_df,
    generate_sentence,
)

TOKENIZER = plain.get_tokenizer_path(BPE_TOKENIZER_FILE)
MODEL = parse_tokenizer(Path(TOKENIZER).read_text(encoding="utf-8"))
PRE_TOKENIZER = ByteLevelPreTokenizer(list(MODEL.added))

_edge_case_fragments = st.sampled_from(
    [*"  '''\n\tstrevmld1.é\xa0", "<|endoftext|>"]
) | st.characters(codec="utf-8")
_texts = st.lists(_edge_case_fragments, max_size=30).map("".join)
_words = st.text("abé", max_size=5).map(str.encode)
many_examples = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, TOKENIZER)


@many_examples
@given(
    st.dictionaries(_words, st.lists(st.integers(0, 3), max_size=3).map(tuple)),
    st.lists(_words),
)
def test_transducer_lookup_matches_compiled_entries(entries, extra_words):
    words = [*entries, *extra_words]
    found, ids = Transducer(compile_transducer(entries.items())).look_up(
        pa.array(words, pa.large_binary())
    )
    assert found.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [list(entries.get(word, ())) for word in words]


def test_transducer_shares_suffix_states():
    stems = {b"walk": 1, b"talk": 2, b"stalk": 3}
    suffixes = {b"": (), b"ed": (8,), b"ing": (9,)}
    entries = [
        (stem + suffix, (stems[stem], *suffixes[suffix]))
        for stem in stems
        for suffix in suffixes
    ]
    # States: 1 initial, 4 within "stalk", 1 after the stem, 3 within the suffixes, 1 after them, 1 final.
    assert Transducer(compile_transducer(entries)).states == 11


@many_examples
@given(st.lists(_texts, max_size=3))
def test_pre_tokenization_and_merging_match_reference_ids(texts):
    words, offsets = PRE_TOKENIZER.cut([text.encode() for text in texts])
    for text, start, end in zip(texts, offsets, offsets[1:]):
        ids = [
            token
            for word in words[start:end].to_pylist()
            for token in MODEL.merge(word)
        ]
        assert ids == plain.byte_pair_ids(text)


@many_examples
@given(_texts)
def test_blocks_split_on_word_boundaries(text):
    assert (
        PRE_TOKENIZER.cut(list(iter_text_blocks(text.encode(), size=2))).values
        == PRE_TOKENIZER.cut([text.encode()]).values
    )


@pytest.mark.parametrize("lexicon_words", [0, 50, 100_000])
def test_encoding_matches_reference_and_round_trips_for_any_lexicon_size(
    spark, codec, lexicon_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentence(random.Random(1), 300),
        generate_long_text(lexicon_words * 5),
    ]
    documents_df = create_text_df(spark, texts)
    decoded_df = codec.decode(
        codec.encode(documents_df, codec.compile_lexicon(documents_df, lexicon_words))
    )
    expected = [(plain.byte_pair_ids(text), text or "") for text in texts]
    assert collect_in_id_order(decoded_df, "token_ids", "decoded_text") == expected


def test_lexicon_is_compiled_on_executor(spark, codec, monkeypatch):
    def compile_on_executor_only(entries):
        if TaskContext.get() is None:
            raise MemoryError("the words were brought to the session's own process")
        return compile_transducer(entries)

    monkeypatch.setattr(bpe, "compile_transducer", compile_on_executor_only)
    path = codec.compile_lexicon(
        create_text_df(spark, ["one two two", "one three"]), words=2
    )
    lexicon = Transducer(Path(path.removeprefix("file:")).read_bytes())
    found, ids = lexicon.look_up(
        pa.array([b"one", b" two", b" three"], pa.large_binary())
    )
    assert found.tolist() == [True, True, False]
    assert ids.to_pylist() == [
        plain.byte_pair_ids("one"),
        plain.byte_pair_ids(" two"),
        [],
    ]


def test_decoding_arbitrary_ids_matches_reference(spark, codec):
    rng = random.Random(2)
    sequences = [
        [rng.randrange(rng.choice([300, 51_000])) for _ in range(12)]
        for _ in range(300)
    ]
    tokens_df = create_text_df(
        spark, [*sequences, None, [None, -1, 64]], "doc_id bigint, token_ids array<int>"
    )
    expected = [
        plain.byte_pair_tokenizer().decode(ids, skip_special_tokens=False)
        for ids in sequences
    ]
    assert collect_in_id_order(codec.decode(tokens_df), "decoded_text") == [
        *expected,
        "",
        "a",
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, codec):
    # The input deliberately contains an invalid UTF-8 byte.
    documents_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert codec.encode(documents_df).first().token_ids == plain.byte_pair_ids(
        "a\N{REPLACEMENT CHARACTER}b"
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, plain.get_tokenizer_path("word_bpe_49k.json"))
