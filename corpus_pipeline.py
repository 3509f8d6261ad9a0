"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

`DATA_DIR` contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Each stage reads the previous stage's
full output from Parquet in the shared folder, so losing an executor never causes an earlier stage to be recomputed.

Every stage treats null text as an empty string and returns an empty result for empty input. The first four only filter
rows: all columns, regardless of name, pass through unchanged, including their nulls.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm import bpe
from tillage.llm.decontamination import drop_contaminated
from tillage.llm.exact_dedup import drop_exact_duplicates
from tillage.llm.expressions import text_or_empty
from tillage.llm.near_dedup import drop_near_duplicates
from tillage.llm.quality import drop_low_quality
from tillage.llm.queries import train_quality_model
from tillage.llm.tables import BENCHMARK, DOCUMENTS
from tillage.llm.vocabulary import read_ranks
from tillage.session import build_session
from tillage.storage.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in `sf_dir` and keep documents scoring at least 0.5."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, including fully identical rows, keeping the row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Each row's text is checked independently."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and `round_trips` (whether the ids decode back to the text) per row."""
    ranks = read_ranks()
    encoded_df = bpe.encode_documents(docs.select("doc_id", "text"), ranks)
    return bpe.decode_documents(encoded_df, ranks).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == text_or_empty("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order and return the remaining documents, tokenized."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on the directory given on the command line and write the result to a new directory."""
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
