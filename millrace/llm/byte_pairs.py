"""Byte-level BPE primitives: tokenizer file parsing, pre-tokenization and byte-pair merging."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from millrace.llm.batches import Words, lengths_to_offsets, concat_ranges

# English contractions that are split off as separate words.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_UNSEEN, _LETTER, _DIGIT, _OTHER, _BLANK = range(5)


class BytePairModel(NamedTuple):
    """The vocabulary and merge rules of a tokenizer file. Can be broadcast as a plain tuple."""

    # Lookup tables from token id to bytes, and from single byte to token id.
    tokens: list[bytes]
    byte_ids: list[int]
    # Maps each mergeable pair of token ids to its (rank, merged token id).
    merges: dict[tuple[int, int], tuple[int, int]]
    # Added tokens, which encode to a single id wherever they occur.
    added: dict[bytes, int]

    def merge(self, word: bytes) -> list[int]:
        """Encode a word as token ids, merging the lowest-ranked pair first and the leftmost on ties."""
        if word in self.added:
            return [self.added[word]]
        get_rule = self.merges.get
        ids = [None, *map(self.byte_ids.__getitem__, word), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (rule, pos) for pos, rule in enumerate(map(get_rule, pairwise(ids))) if rule
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            second_pos = next_pos[pos]
            if get_rule((ids[pos], ids[second_pos])) is rule:
                left, right = prev_pos[pos], next_pos[second_pos]
                ids[pos], ids[second_pos], next_pos[pos], prev_pos[right] = (
                    rule[1],
                    None,
                    right,
                    pos,
                )
                if new_rule := get_rule((ids[left], rule[1])):
                    heapq.heappush(heap, (new_rule, left))
                if new_rule := get_rule((rule[1], ids[right])):
                    heapq.heappush(heap, (new_rule, pos))
        return [token_id for token_id in ids if token_id is not None]


def parse_tokenizer(tokenizer_json: str) -> BytePairModel:
    """Parse JSON in the tokenizers library format, rejecting options that would change the output."""
    tokenizer = json.loads(tokenizer_json)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        or any(" " in token["content"] for token in added_tokens)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")

    # The file stores printable bytes as themselves and maps the rest to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    code_point_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    vocab = model["vocab"]
    token_to_id = {
        token.translate(code_point_to_byte).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    added_ids = {token["content"].encode(): token["id"] for token in added_tokens}
    id_to_token = {
        token_id: token
        for token, token_id in (*token_to_id.items(), *added_ids.items())
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return BytePairModel(
        tokens=[
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ],
        byte_ids=[token_to_id[bytes([byte])] for byte in range(256)],
        merges={
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        },
        added=added_ids,
    )


class ByteLevelPreTokenizer:
    """Vectorized byte-level pre-tokenizer that splits a batch of texts into words.

    A word is a contraction; a run of letters, digits or other symbols, including its leading space; or a run
    of whitespace, excluding its last character if a word follows. Added tokens are also separate words.
    """

    def __init__(self, added: Sequence[bytes]):
        longest_first = sorted(added, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the tokenizers library for uncached ones to match its Unicode version."""
        categories = self._kinds.take(code_points)
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        if categories.all():
            return categories
        for code_point in np.unique(code_points[categories == _UNSEEN]).tolist():
            probes = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
            matches = (
                category
                for category, probe in probes.items()
                if len(split(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _BLANK)
        return self._kinds.take(code_points)

    def cut(self, texts: Sequence[bytes]) -> Words:
        """Split valid UTF-8 texts into words. Every byte belongs to exactly one word."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        added_spans = [
            (start + match.start(), start + match.end())
            for text, start in zip(texts, text_offsets.tolist())
            for match in self._added.finditer(text)
        ]
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        added_spans = np.searchsorted(
            byte_offsets, np.array(added_spans, np.int64)
        ).reshape(-1, 2)
        is_boundary = np.zeros(len(byte_offsets), bool)
        is_boundary[np.searchsorted(byte_offsets, text_offsets)] = is_boundary[
            added_spans
        ] = True

        is_start = self._word_starts(
            np.frombuffer(data.decode().encode("utf-32-le"), "<u4"), is_boundary
        )
        is_start[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        word_offsets = byte_offsets.take(np.flatnonzero(is_start))
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        return Words(words, np.searchsorted(word_offsets, text_offsets))

    def _word_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the code points that start a word. No rule crosses a text or added-token boundary."""
        categories = self._kinds_of(code_points)
        is_start = is_boundary.copy()
        is_whitespace = categories == _BLANK
        is_start[1:-1] |= (categories[1:] != categories[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        return is_start
