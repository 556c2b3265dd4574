"""Helpers for processing Arrow batches of text in size-limited slices within a task."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20
WHITESPACE = b" \t\n\v\f\r"

_BLOCK_BYTES = 1 << 20
_WORD_END = re.compile(rb"[!-~](?= )")

BatchFunction = Callable[[pa.Array], pa.Array]


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`. An oversized value gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from iter_slices(values[: len(values) // 2], max_bytes)
        yield from iter_slices(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values


def iter_column_slices(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the first column of each batch, split with `iter_slices`."""
    for batch in batches:
        yield from iter_slices(batch.column(0), max_bytes)


def map_slices(
    column: Column,
    fn_factory: Callable[[], BatchFunction],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function to slices of a column. Each task calls `fn_factory` once to create that function."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or fn_factory()
            yield from map(batch_fn, iter_slices(batch, max_bytes))

    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def iter_text_blocks(text: bytes, size: int = _BLOCK_BYTES) -> Iterator[bytes]:
    """Yield one or more blocks of about `size` bytes, splitting between a word and the following space."""
    start = 0
    while boundary := _WORD_END.search(text, start + size):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lookup_word_ids(vocabulary: pa.Array, words: pa.Array, missing: int) -> np.ndarray:
    """Return each word's vocabulary index, or `missing` for out-of-vocabulary words."""
    return pc.index_in(words, vocabulary).fill_null(missing).to_numpy()


class Words(NamedTuple):
    """Flattened words of a batch of texts. The words of text i are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray


class WordSplitter:
    """Splits UTF-8 texts into words on ASCII separators, and lowercases ASCII letters."""

    def __init__(self, separators: bytes):
        self._table = bytes.maketrans(separators, b" " * len(separators)).lower()

    def locate(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word in `text`."""
        in_word = np.frombuffer(text.translate(self._table), np.uint8) != ord(" ")
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        return boundaries[::2], boundaries[1::2]

    def split(self, texts: pa.Array, end_marks: bool = False) -> Words:
        """Split binary texts into words. With `end_marks`, append an empty word to each as a sentinel."""
        joined = b" ".join(texts.to_pylist())
        starts, ends = self.locate(joined)
        bounds = np.searchsorted(
            starts, lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        )
        lengths = ends - starts
        if end_marks:
            lengths = np.insert(lengths, bounds[1:], 0)
            bounds = bounds + np.arange(len(bounds))
        word_bytes = joined.translate(self._table).translate(None, b" ")
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths)),
            pa.py_buffer(word_bytes),
        ]
        return Words(
            pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers), bounds
        )
