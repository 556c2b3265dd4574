"""From raw documents to token ids: clean, deduplicate, decontaminate, encode.

Each stage takes the session, the previous stage's documents and the dataset directory. All but the last
return their input columns, with `text` and `n_chars` updated. Other columns pass through regardless of
their names or null values, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bpe import BytePairCodec
from millrace.llm.columns import write_parquet
from millrace.llm.decontamination import mark_contamination
from millrace.llm.line_dedup import EDIT_PERCENT, remove_repeated_lines
from millrace.llm.quality import evaluate_quality
from millrace.llm.queries import (
    BENCHMARK,
    BPE_TOKENIZER_FILE,
    DOCUMENTS,
    limit_arrow_batch_size,
    tokenizer_path,
)
from millrace.llm.simhash import drop_near_duplicates
from millrace.session import build_session
from millrace.storage import StoragePath, create_scratch_dir, temporary_scratch

# A document whose share of contaminated words exceeds this is a copy of the benchmark, including its answers.
MAX_CONTAMINATION_PERCENT = 50


def _apply_cleaner(
    docs: DataFrame, cleaner: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `cleaner` and replace `text` with `clean_text`. Temporary aliases prevent column collisions."""
    names = [name.lower() for name in docs.columns]
    aliases = [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(names)
    ]
    updates = {
        "text": F.col("clean_text"),
        "n_chars": F.length("clean_text").cast("bigint"),
    }
    cleaned = cleaner(docs.toDF(*aliases))
    return cleaned.select(
        *(updates.get(name, alias) for name, alias in zip(names, aliases))
    ).toDF(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty texts."""
    return _apply_cleaner(docs, lambda df: evaluate_quality(df).filter("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicates of earlier lines, and drop documents that contain only duplicate lines.

    Texts that had no lines are left unchanged, and rows with the same id and text are not deduplicated.
    """
    keep_condition = "n_lines = 0 OR n_lines > n_exact_repeats + n_near_repeats"
    return _apply_cleaner(
        docs,
        lambda df: remove_repeated_lines(df, edit_percent=EDIT_PERCENT).filter(
            keep_condition
        ),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Texts without words form one group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, and drop only the documents above the contamination threshold."""
    limit_arrow_batch_size(spark)
    benchmark_df = BENCHMARK.load(spark, sf_dir)
    within_threshold = 100 * F.col("n_hit") <= MAX_CONTAMINATION_PERCENT * F.col(
        "n_words"
    )
    return _apply_cleaner(
        docs, lambda df: mark_contamination(df, benchmark_df).filter(within_threshold)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` and flag whether it round-trips. A null text has no tokens."""
    limit_arrow_batch_size(spark)
    codec = BytePairCodec(spark, tokenizer_path(BPE_TOKENIZER_FILE))
    return codec.encode(docs.select("doc_id", "text"), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write each stage's result as Parquet to `<output>/<stage name>`, and return the final result.

    A stage's directory is published only once complete, and stages with existing output are skipped, so
    rerunning resumes an interrupted run. Use a new `output` when the documents or settings change.
    """
    output_dir = StoragePath(spark, output)
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        if name not in output_dir:
            # Do not clean up the encoder's lexicon: executors that join the session later still fetch it.
            scratch_context = nullcontext() if stage is encode else temporary_scratch()
            with scratch_context, output_dir.publishing(name) as staging_path:
                write_parquet(stage(spark, docs, sf_dir), staging_path)
        docs = spark.read.parquet(output_dir / name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, passing results between stages as scratch Parquet."""
    return run_pipeline(spark, sf_dir, create_scratch_dir(spark).path)


def main() -> None:
    """Run or resume the pipeline from the command line, and print how many documents each stage kept."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args()
    spark = build_session()
    run_pipeline(spark, args.data, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()
