"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002).

Only fingerprints and ids are shuffled to find the groups. Fingerprints are deduplicated before the search,
so a text that makes up a third of the corpus costs no more to search than any other.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import iter_text_blocks, map_slices
from millrace.llm.columns import document_key, unique_column_name, stored, text_or_empty
from millrace.llm.vantage_tree import SHARD_SIZE, find_spanning_edges
from millrace.operators.components import label_components
from millrace.operators.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for block in iter_text_blocks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + block.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), _HASH_SEED)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"), "little"
    )


def fingerprint(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a bigint: the bits set in over half of its word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. Repeated shingles count each
    time. A text shorter than `shingle_words` words is a single shingle; null or blank text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        unsigned = np.array(
            [_compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            np.uint64,
        )
        return pa.array(unsigned.view(np.int64))

    return map_slices(
        text_or_empty(text_column).cast("binary"), lambda: fingerprint_batch, "bigint"
    )


def _fingerprint_documents(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    doc_key = document_key(id_column, text_column).alias("document")
    return stored(
        documents.select(
            doc_key, fingerprint(text_column, shingle_words).alias("fingerprint")
        )
    )


def _find_components(
    fingerprinted: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its lowest document key (`first`) and connected `component`."""
    distinct = stored(
        fingerprinted.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    edges = find_spanning_edges(
        distinct.select("fingerprint"), max_distance, shard_size
    )
    return label_components(distinct, "fingerprint", edges)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    shard_size: int = SHARD_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id` (the lowest id in its group).

    Two documents match if their fingerprints differ in at most `max_distance` bits, and groups are the
    connected components of those matches. The search is exact. Blank texts match like any others. Rows with
    duplicate ids are each grouped by their own text. `component_id` is null only if all ids in the group are.
    """
    fingerprinted = _fingerprint_documents(
        documents, shingle_words, id_column, text_column
    )
    components = stored(_find_components(fingerprinted, max_distance, shard_size))
    min_ids = components.groupBy("component").agg(
        F.min("first.id").alias("component_id")
    )
    groups = lookup_join(components, min_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    members = fingerprinted.select("document.id", "fingerprint")
    grouped = lookup_join(members, groups, ["fingerprint"])
    return grouped.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    shard_size: int = SHARD_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `near_duplicate_groups`.

    The row with the lowest id is kept, with null ids ordered last. Ties are broken by a hash of the text.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    fingerprinted = _fingerprint_documents(
        documents, shingle_words, id_column, text_column
    )
    components = _find_components(fingerprinted, max_distance, shard_size)
    join_key = unique_column_name(documents, "document")
    keys_to_keep = (
        components.groupBy("component")
        .agg(F.min("first").alias(join_key))
        .select(join_key)
    )
    # Cast to the exact type of the stored keys so the join reuses the aggregate's shuffle of the texts.
    doc_key = document_key(id_column, text_column).cast(
        keys_to_keep.schema[join_key].dataType
    )
    deduplicated = documents.withColumn(join_key, doc_key).dropDuplicates([join_key])
    return deduplicated.join(keys_to_keep, join_key, "left_semi").drop(join_key)
