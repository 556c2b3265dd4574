"""Token counting for a unigram tokenizer (Kudo, 2018), without materialising the tokens.

An Aho-Corasick automaton finds all pieces in a word in one scan. The Viterbi recurrence tracks the best score
at each position along with the token count of that path, so no backtracking is needed.
Counting requires no shuffle, and each task keeps a bounded cache of counts for short words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from operator import itemgetter

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import BatchFunction, map_slices
from millrace.llm.columns import text_or_empty, with_struct_fields
from millrace.storage import StoragePath

# SentencePiece encodes a space as U+2581. A word is a run of these markers plus the text up to the next one.
_WORD_PATTERN = re.compile("▁+[^▁]*|[^▁]+")
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_WORDS = 1 << 20
_MAX_CACHED_WORD_LENGTH = 32


class UnigramCounter:
    """Counts the tokens in a word's best segmentation, using the tie-breaking rules of unigram tokenizers.

    Scores are summed left to right in double precision. Ties at a position go to the path with the longest
    last piece. An out-of-vocabulary character scores ten below the lowest-scoring piece. With `byte_fallback`
    it counts as one token per UTF-8 byte; otherwise, a run of such characters is one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    def count(self, word: str) -> int:
        # Matches are ordered by end position, then longest first.
        matches = self._pieces.iter(word)
        if not self._characters.issuperset(word):
            unknown_matches = (
                (
                    pos,
                    (
                        1,
                        self._unknown_score,
                        len(character.encode()) if self._byte_fallback else 0,
                    ),
                )
                for pos, character in enumerate(word)
                if character not in self._characters
            )
            matches = sorted([*matches, *unknown_matches], key=itemgetter(0))

        # Entry i covers the prefix up to and including character i. The last entry (-1) is the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown_pos = None
        for pos, (length, score, num_tokens) in matches:
            score += best_scores[pos - length]
            if score > best_scores[pos]:
                if not num_tokens:
                    num_tokens = int(last_unknown_pos != pos - 1)
                    last_unknown_pos = pos
                best_scores[pos], counts[pos] = score, counts[pos - length] + num_tokens
        return counts[len(word) - 1]


class _TokenCountCache(dict):
    """Caches token counts by word. Text without spaces produces very long words, so only short ones are cached."""

    def __init__(self, counter: UnigramCounter):
        self._counter = counter

    def __missing__(self, word: str) -> int:
        count = self._counter.count(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) == _MAX_CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


def _build_counter(processor: sentencepiece.SentencePieceProcessor) -> UnigramCounter:
    ids = list(range(processor.get_piece_size()))
    checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id, *flags in zip(ids, *(check(ids) for check in checks))
        if not any(flags)
    ]
    scores = dict(
        zip(processor.id_to_piece(normal_ids), processor.get_score(normal_ids))
    )
    if not all(map(_WORD_PATTERN.fullmatch, scores)):
        raise ValueError(
            "pieces that reach across the start of a word are not supported"
        )
    return UnigramCounter(scores, byte_fallback=any(processor.is_byte(ids)))


def count_tokens(
    documents: DataFrame, model_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column with each text's token count under a SentencePiece unigram model.

    The model file provides the normalisation, pieces and scores, and can be at any path Spark can read. Counts
    match the tokenizers library's Unigram model with the same vocabulary, applied word by word. Other model
    types are also read as unigram vocabularies, so the counts differ from those of their own tokenizers.

    Rows are counted independently, so ids and duplicate rows do not matter. Null or empty text has no tokens.
    No BOS or EOS tokens are added, and their literal strings are treated as ordinary text.
    """
    spark, (directory, _, filename) = documents.sparkSession, model_path.rpartition("/")
    broadcast_model = spark.sparkContext.broadcast(
        StoragePath(spark, directory or ".").read_bytes(filename)
    )

    def make_batch_counter() -> BatchFunction:
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=broadcast_model.value
        )
        count_word = _TokenCountCache(_build_counter(processor)).__getitem__

        def count_text(text: str) -> int:
            return sum(
                map(
                    count_word,
                    map(
                        itemgetter(0), _WORD_PATTERN.finditer(processor.normalize(text))
                    ),
                )
            )

        return lambda texts: pa.array(
            list(map(count_text, texts.to_pylist())), pa.int64()
        )

    token_count = map_slices(
        F.make_valid_utf8(text_or_empty(text_column)), make_batch_counter, "bigint"
    )
    return with_struct_fields(documents, F.struct(token_count.alias("n_tokens")))
