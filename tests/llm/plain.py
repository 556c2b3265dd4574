"""Simple, unoptimized reference implementations of the operators."""

from __future__ import annotations

import hashlib
import os
import re
import string
import struct
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pyarrow as pa
import sentencepiece
import xxhash
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from millrace.llm.queries import BPE_TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def letter_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def simhash(text: str | None, width: int = 3) -> int:
    tokens = words(text)
    shingles = [
        " ".join(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the lowest ID in its component, linking fingerprints by Hamming distance."""
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while stack:
            current = fingerprints[stack.pop()]
            for other_id, fingerprint in fingerprints.items():
                if (
                    other_id not in component_ids
                    and (current ^ fingerprint).bit_count() <= max_distance
                ):
                    component_ids[other_id] = root
                    stack.append(other_id)
    return component_ids


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[j - 1] + 1,
                    prev_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


def _find_near_duplicates(lines: Sequence[str], max_edits: int | str) -> set[str]:
    """Return the lines within `max_edits` edits of an earlier line, comparing all pairs in DuckDB.

    DuckDB measures edit distance in bytes, so each character is first mapped to a unique single byte.
    """
    ascii_map = {
        ord(character): code for code, character in enumerate(set("".join(lines)), 1)
    }
    assert len(ascii_map) < 128
    table = pa.table(
        {
            "no": range(len(lines)),
            "line": pa.array([line.translate(ascii_map) for line in lines], "str"),
        }
    )
    with duckdb.connect() as connection:
        matches = connection.register("lines", table).sql(
            f"""SELECT DISTINCT later.no FROM lines AS later JOIN lines AS earlier ON earlier.no < later.no
            WHERE CASE WHEN abs(length(later.line) - length(earlier.line)) <= {max_edits}
                THEN levenshtein(later.line, earlier.line) <= {max_edits} END"""
        )
        return {lines[index] for (index,) in matches.fetchall()}


def find_near_duplicates_by_length(
    lines: Sequence[str], max_edits: int, percent: int
) -> set[str]:
    """Return the lines within `max_edits` edits, or `percent` of their length, of an earlier line."""
    return _find_near_duplicates(
        lines, f"greatest({max_edits}, length(later.line) * {percent} // 100)"
    )


def deduplicate_lines(
    texts: Sequence[str | None], max_edits: int, min_chars: int
) -> list[tuple]:
    """Deduplicate lines across texts, keeping the first occurrence.

    For each text, return the cleaned text and counts of non-blank lines, exact duplicates and near duplicates.
    """
    distinct = dict.fromkeys(
        line for text in texts for line in (text or "").split("\n") if words(line)
    )
    near_duplicates = _find_near_duplicates(
        [line for line in distinct if len(line) >= min_chars], max_edits
    )
    seen, results = set(), []
    for text in texts:
        labeled_lines = []
        for line in (text or "").split("\n"):
            label = (
                "exact"
                if line in seen
                else "near" if line in near_duplicates else "new"
            )
            labeled_lines.append((label if words(line) else "blank", line))
            seen.add(line)
        labels = [label for label, _ in labeled_lines]
        cleaned = text and "\n".join(
            line for label, line in labeled_lines if label in ("blank", "new")
        )
        results.append(
            (
                cleaned,
                len(labels) - labels.count("blank"),
                labels.count("exact"),
                labels.count("near"),
            )
        )
    return results


def overlap(
    text: str | None, items: Sequence[str | None], window: int, percent: int
) -> tuple:
    """Return the word count, matched word count, matched item IDs and longest match length."""
    tokens = letter_words(text)
    matched_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item in enumerate(map(letter_words, items)):
        item_text = f" {' '.join(item)} "
        min_length = min(window, -(-len(item) * percent // 100))
        for start in range(len(tokens) if item else 0):
            end = start + min_length
            while (
                end <= len(tokens) and f" {' '.join(tokens[start:end])} " in item_text
            ):
                matched_positions.update(range(start, end))
                matched_ids.add(str(item_id))
                longest_match = max(longest_match, end - start)
                end = end + 1
    return len(tokens), len(matched_positions), sorted(matched_ids), longest_match


def transcripts(turns: Iterable[tuple]) -> list[tuple]:
    """Return (ID, turn count, copy count, ChatML text) per conversation, dropping duplicates and prefixes."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(set(turns)):
        conversations[conv_id].append((role, text))
    results = []
    for conv_id, messages in conversations.items():
        matching_ids = [
            other
            for other in conversations
            if conversations[other][: len(messages)] == messages
        ]
        if conv_id == min(matching_ids) and all(
            len(conversations[other]) == len(messages) for other in matching_ids
        ):
            text = "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
            )
            results.append((conv_id, len(messages), len(matching_ids), text))
    return results


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def byte_pair_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BPE_TOKENIZER_FILE))


def byte_pair_ids(text: str | None) -> list[int]:
    return byte_pair_tokenizer().encode(text or "", add_special_tokens=False).ids


def byte_pair_digests(text: str | None) -> tuple[int, str, str]:
    ids = byte_pair_ids(text)
    contents = (
        struct.pack(f"<{len(ids)}I", *ids),
        byte_pair_tokenizer().decode(ids, False).encode(),
    )
    return len(ids), *(hashlib.sha256(content).hexdigest() for content in contents)


@cache
def _unigram_tokenizer() -> Tokenizer:
    """Build a `tokenizers` unigram tokenizer from the SentencePiece model's pieces and scores."""
    processor = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    ids = [
        piece_id
        for piece_id in range(len(processor))
        if not processor.is_control(piece_id)
    ]
    vocabulary = list(zip(processor.id_to_piece(ids), processor.get_score(ids)))
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex("▁+[^▁]*"), "isolated")
    return tokenizer


def unigram_count(text: str | None) -> int:
    return len(_unigram_tokenizer().encode(text or "", add_special_tokens=False))
