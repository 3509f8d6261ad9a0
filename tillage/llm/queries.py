"""Queries that run each text operator on a directory of raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm import bpe
from tillage.llm.decontamination import find_leaks
from tillage.llm.exact_dedup import find_exact_duplicates
from tillage.llm.licenses import scan_licenses
from tillage.llm.near_dedup import find_near_duplicates
from tillage.llm.quality import RuleEnsemble, score_documents, train_rule_ensemble
from tillage.llm.surrogates import replace_personal_data
from tillage.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tillage.llm.vocabulary import read_ranks

log = logging.getLogger(__name__)

# The Spark config key for the secret used to generate surrogates, and the insecure default used when it is unset.
SURROGATE_KEY_SETTING = "spark.tillage.surrogates.secret"
_EXAMPLE_KEY = "an example key that protects nothing"


def is_held_out() -> Column:
    """Return whether `doc_id` is in the held-out test split, which covers about a third of the documents."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labels that are not held out."""
    return train_rule_ensemble(
        DOCUMENTS.read(spark, data_dir),
        LABELS.read(spark, data_dir).filter(~is_held_out()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored = score_documents(
        DOCUMENTS.read(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    ranks = read_ranks()
    encoded = bpe.encode_documents(DOCUMENTS.read(spark, data_dir), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence texts and notices detected in each document, with their offsets."""
    return scan_licenses(DOCUMENTS.read(spark, data_dir))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with PII replaced by surrogates, along with the replacement count and offsets."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _EXAMPLE_KEY)
    if key == _EXAMPLE_KEY:
        log.warning(
            "surrogates follow from a public key; set %s before using them on real data",
            SURROGATE_KEY_SETTING,
        )
    return replace_personal_data(DOCUMENTS.read(spark, data_dir), key).withColumn(
        "n_entities", F.size("surrogates")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    groups = find_exact_duplicates(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        DOCUMENTS.read(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the matching passage."""
    return find_leaks(DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir))
