"""Queries that run each operator with its production settings on a full dataset in a data directory.

The `sql` folder has single-node reference implementations (DuckDB dialect) of some of these queries, and the
tests check that the results match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.batches import SLICE_BYTES
from millrace.llm.bpe import BytePairCodec
from millrace.llm.chat import format_conversations
from millrace.llm.class_model import train_and_score
from millrace.llm.columns import text_or_empty
from millrace.llm.decontamination import mark_contamination
from millrace.llm.line_dedup import EDIT_PERCENT, remove_repeated_lines
from millrace.llm.quality import evaluate_quality
from millrace.llm.sharding import write_shards
from millrace.llm.simhash import near_duplicate_groups
from millrace.llm.token_counts import count_tokens
from millrace.llm.url_filter import evaluate_urls
from millrace.session import get_conf_bytes
from millrace.sources.datasets import Dataset
from millrace.storage import create_scratch_dir

DOCUMENTS = Dataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = Dataset("benchmark", "item_id bigint, text string")
PAGES = Dataset("pages", "page_id bigint, url string, html string")
CONVERSATIONS = Dataset(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 8

# The URL policy, as (verdict, host, path) tuples.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Advertising, adult, gambling and spam sites, blocked unless a rule overrides the blocklist.
BLOCKED_HOSTS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the URI of a tokenizer file in `folder` (default: $TOKENIZER_DIR). Paths without a scheme are local."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return (
        f"{folder}/{name}"
        if "://" in folder
        else f"file://{os.path.abspath(folder)}/{name}"
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size to fit the operators' slice size. Results are unaffected."""
    limit = SLICE_BYTES * 7 // 8
    if get_conf_bytes(spark, _ARROW_BATCH_BYTES_KEY) > limit:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, limit)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return DOCUMENTS.load(spark, data_dir)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that duplicate an earlier line, within two edits or 5% of their length."""
    deduplicated_df = remove_repeated_lines(
        DOCUMENTS.load(spark, data_dir), edit_percent=EDIT_PERCENT
    )
    text = F.col("clean_text").alias("text")
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_exact_repeats", "n_near_repeats", text
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and filter verdict."""
    return evaluate_quality(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "removed_chars",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict, with the matching rule or blocked host."""
    single_row_df = spark.range(1, numPartitions=1)
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = single_row_df.select(F.inline(rule_array)).toDF("verdict", "host", "path")
    hosts = single_row_df.select(F.explode(F.lit(list(BLOCKED_HOSTS))).alias("host"))
    verdicts = evaluate_urls(PAGES.load(spark, data_dir), rules, hosts)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "blocked_host")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping duplicates and prefixes of other conversations."""
    return format_conversations(CONVERSATIONS.load(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    codec = BytePairCodec(spark, tokenizer_path(BPE_TOKENIZER_FILE))
    return codec.encode(
        _load_documents(spark, data_dir), packed=True, round_trip=True
    ).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination metrics, with a digest of the matching item ids."""
    return mark_contamination(
        _load_documents(spark, data_dir), BENCHMARK.load(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        F.size("spans").cast("bigint").alias("n_spans"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and unigram token counts, with its language and source for token budgeting."""
    token_counts = count_tokens(
        _load_documents(spark, data_dir), tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    byte_count = F.octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes")
    return token_counts.select("doc_id", "lang", "source", byte_count, "n_tokens")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus, write eight shards balanced by row count, and return each document's shard and slot."""
    content = text_or_empty("text").cast("binary")
    return write_shards(
        DOCUMENTS.load(spark, data_dir), create_scratch_dir(spark).path, NUM_SHARDS
    ).select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under a class-based n-gram model trained on 6/7 of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    _, scores = train_and_score(_load_documents(spark, data_dir), held_out)
    return scores
