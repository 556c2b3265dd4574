"""Small synthetic test corpora, including many deliberate edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

TEXT_SCHEMA = "doc_id bigint, text string"
ITEM_SCHEMA = "item_id bigint, text string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "ÉCOLE École école İstanbul ß K",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}em\N{LINE SEPARATOR}line\x85next\x1cfile\x00nul",
    "日本語のテキスト。😀😀 👩‍👩‍👧 ٣٤٥ ½ 𝒜𝒷",
    "it's  they'll 'tis we'RE o'clock '''s x'\n'd ''",
    "  leading and trailing  \n\n\nblank lines\r\nand  double  spaces \n ",
    "a<|endoftext|>b <|endoftext|> <|endoftext|><|endoftext|>'s  <|endoftext|",
    "<s> </s> <unk> <0x41> ▁ ▁▁x",
    "a" * 3000,
    "la " * 500,
)


def generate_sentence(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> str:
    """Generate a sentence of random synthetic words."""
    syllables = ("ka", "lo", "mi", "ne", "pu", "ré", "sa", "to", "vi", "zu")
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(num_words))
    words = (
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )
    return " ".join(words).capitalize() + "."


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abé😀 "
) -> str:
    """Apply `num_edits` random insertions, deletions or substitutions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        inserted, num_deleted = rng.choice(
            [(rng.choice(alphabet), 0), ("", 1), (rng.choice(alphabet), 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def generate_long_text(num_words: int = 250_000) -> str:
    """Generate a multiline text that, by default, exceeds the block size used by tasks."""
    rng = random.Random(0)
    return "\n".join(generate_sentence(rng, num_words // 5) for _ in range(5))


def create_text_df(
    spark: SparkSession, texts: Iterable[str | None], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame of texts with sequential IDs starting at 0."""
    return create_df(spark, schema, list(enumerate(texts)))


def collect_in_id_order(df: DataFrame, *columns: str) -> Sequence:
    """Collect the values of one column, or tuples of multiple columns, ordered by doc_id."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))
