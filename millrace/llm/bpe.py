"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

A small set of frequent words makes up most of a corpus. Spark counts all words and applies the BPE merges to
the frequent ones once. These words and their token ids are compiled into a lexicon, a minimal transducer that
every executor memory-maps. Each task looks up the distinct words of a batch in the lexicon and applies merges
only on a miss. The lexicon affects performance only, never the token ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.batches import (
    BatchFunction,
    iter_text_blocks,
    map_slices,
    lengths_to_offsets,
    iter_slices,
    build_struct_array,
)
from millrace.llm.byte_pairs import (
    BytePairModel,
    ByteLevelPreTokenizer,
    parse_tokenizer,
)
from millrace.llm.columns import text_or_empty, with_struct_fields
from millrace.llm.transducer import Transducer, compile_transducer
from millrace.llm.vocabulary import (
    MAX_FREQUENT_WORD_BYTES,
    count_words,
    most_frequent_words,
)
from millrace.storage import StoragePath, create_scratch_dir

LEXICON_WORDS = 200_000

# Pre-tokenization uses about 30 bytes of memory per byte of text.
_SLICE_BYTES = 3 << 20


class BytePairCodec:
    """Byte-level BPE encoder and decoder, loaded from a JSON file in the tokenizers library format.

    The file can be at any path Spark can read. No special tokens are added, and nothing is truncated or padded.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        directory, _, filename = tokenizer_path.rpartition("/")
        model = parse_tokenizer(
            StoragePath(spark, directory or ".").read_text(filename)
        )
        self._spark = spark
        self._added = list(model.added)
        self._model = spark.sparkContext.broadcast(tuple(model))
        self._tokens = spark.sparkContext.broadcast(pa.array(model.tokens, pa.binary()))

    def compile_lexicon(
        self,
        documents: DataFrame,
        words: int = LEXICON_WORDS,
        *,
        text_column: str = "text",
    ) -> str:
        """Write a lexicon of the most frequent words, up to `words`, to shared scratch and return its path."""
        model_broadcast = self._model
        added_tokens = self._added

        def pre_tokenize(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pre_tokenizer = ByteLevelPreTokenizer(added_tokens)
            for batch in texts:
                chunks = iter_slices(_split_into_blocks(batch).flatten(), _SLICE_BYTES)
                yield pa.chunked_array(
                    [pre_tokenizer.cut(chunk.to_pylist()).values for chunk in chunks]
                )

        def encode_words(words: pa.Array) -> pa.Array:
            return _apply_merges(BytePairModel(*model_broadcast.value), words)

        def compile_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(batch[0].to_pylist(), batch[1].to_pylist())
            )
            yield pa.record_batch(
                {
                    "lexicon": [
                        compile_transducer((word, tuple(ids)) for word, ids in rows)
                    ]
                }
            )

        texts = documents.select(_to_utf8_bytes(text_column))
        is_short = F.length("word") <= MAX_FREQUENT_WORD_BYTES
        frequent_words = most_frequent_words(
            count_words(texts, pre_tokenize, only=is_short), words
        )
        repartitioned = frequent_words.repartition(
            self._spark.sparkContext.defaultParallelism
        )
        entries = repartitioned.select(
            "word",
            map_slices(F.col("word"), lambda: encode_words, "array<int>").alias("ids"),
        )
        # Compiling needs about 20x the memory of its output, so run it on an executor and collect only the result.
        results = (
            entries.repartition(1)
            .mapInArrow(compile_partition, "lexicon binary")
            .collect()
        )
        lexicon_bytes = results[0].lexicon if results else compile_transducer([])
        scratch_dir = create_scratch_dir(self._spark)
        filename = f"lexicon-{uuid.uuid4().hex}.bin"
        scratch_dir.write_bytes(filename, lexicon_bytes)
        return scratch_dir.uri(filename)

    def encode(
        self,
        documents: DataFrame,
        lexicon: str | None = None,
        *,
        packed: bool = False,
        round_trip: bool = False,
        text_column: str = "text",
    ) -> DataFrame:
        """Add a `token_ids` column. If no `lexicon` is given, one is compiled from `documents`.

        The ids are an array or, if `packed`, little-endian uint32 bytes that training data loaders can
        memory-map. `round_trip` also adds the output of `decode`, without a second Python worker per task.

        Rows are encoded independently, so document ids and duplicate rows have no effect. Null text yields no
        tokens. Invalid UTF-8 is treated as U+FFFD. Text that matches a special token is encoded as that token.
        """
        lexicon = lexicon or self.compile_lexicon(documents, text_column=text_column)
        # Spark copies the file to every executor, including any that later replace a lost executor.
        self._spark.sparkContext.addFile(lexicon)
        model_broadcast = self._model
        tokens_broadcast = self._tokens
        filename = lexicon.rpartition("/")[2]

        def create_batch_encoder() -> BatchFunction:
            lexicon_mmap = np.memmap(SparkFiles.get(filename), mode="r")
            encoder = _Encoder(
                BytePairModel(*model_broadcast.value), Transducer(lexicon_mmap)
            )

            def encode_batch(texts: pa.Array) -> pa.Array:
                token_ids = encoder(texts)
                decoded = (
                    {
                        "decoded_text": _decode_token_ids(
                            tokens_broadcast.value, token_ids
                        )
                    }
                    if round_trip
                    else {}
                )
                return build_struct_array(
                    token_ids=_pack_token_ids(token_ids) if packed else token_ids,
                    **decoded,
                )

            return encode_batch

        schema = (
            f"token_ids {'binary' if packed else 'array<int>'}"
            + ", decoded_text string" * round_trip
        )
        return with_struct_fields(
            documents,
            map_slices(
                _to_utf8_bytes(text_column), create_batch_encoder, schema, _SLICE_BYTES
            ),
        )

    def decode(self, df: DataFrame, *, ids_column: str = "token_ids") -> DataFrame:
        """Decode arrays of token ids into a `decoded_text` column, keeping special tokens.

        A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        tokens_broadcast = self._tokens
        text = map_slices(
            F.col(ids_column),
            lambda: partial(_decode_token_ids, tokens_broadcast.value),
            "string",
            _SLICE_BYTES,
        )
        return with_struct_fields(df, F.struct(text.alias("decoded_text")))


def _decode_token_ids(tokens: pa.Array, lists: pa.ListArray) -> pa.Array:
    ids = lists.flatten()
    is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(is_known, ids, None)).fill_null(b"")
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes), b""
    ).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _pack_token_ids(lists: pa.ListArray) -> pa.Array:
    offsets = 4 * lengths_to_offsets(lists.value_lengths().to_numpy())
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(lists.flatten().to_numpy().astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(
        pa.binary()
    )


def _to_utf8_bytes(text_column: str) -> Column:
    return F.make_valid_utf8(text_or_empty(text_column)).cast("binary").alias("text")


def _split_into_blocks(texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [list(iter_text_blocks(text)) for text in texts.to_pylist()],
        pa.list_(pa.binary()),
    )


def _apply_merges(model: BytePairModel, words: pa.Array) -> pa.ListArray:
    return pa.array(list(map(model.merge, words.to_pylist())), pa.list_(pa.int32()))


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive group offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


class _Encoder:
    """Per-task encoder that converts texts to lists of token ids."""

    def __init__(self, model: BytePairModel, lexicon: Transducer):
        self._model = model
        self._lexicon = lexicon
        self._cutter = ByteLevelPreTokenizer(list(model.added))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        blocks = _split_into_blocks(texts)
        encoded = [
            self._encode_blocks(chunk.to_pylist())
            for chunk in iter_slices(blocks.flatten(), _SLICE_BYTES)
        ]
        return _concat_lists(pa.concat_arrays(encoded), blocks.offsets.to_numpy())

    def _encode_blocks(self, texts: list[bytes]) -> pa.ListArray:
        words = self._cutter.cut(texts)
        dict_encoded = words.values.dictionary_encode()
        is_known, lexicon_ids = self._lexicon.look_up(dict_encoded.dictionary)
        merged_ids = _apply_merges(
            self._model, dict_encoded.dictionary.filter(~is_known)
        )
        indices = np.where(
            is_known, np.arange(len(is_known)), len(is_known) + np.cumsum(~is_known) - 1
        )
        ids_per_word = pa.concat_arrays([lexicon_ids, merged_ids]).take(
            indices[dict_encoded.indices.to_numpy()]
        )
        return _concat_lists(ids_per_word, words.bounds)
