"""Raw table definitions and schemas for a text corpus."""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tillage.sources.raw import RawTable

DOCUMENTS = RawTable(
    "documents",
    StructType()
    .add("doc_id", LongType())
    .add("text", StringType())
    .add("lang", StringType())
    .add("source", StringType())
    .add("n_chars", LongType()),
)
LABELS = RawTable(
    "labels", StructType().add("doc_id", LongType()).add("quality", IntegerType())
)
BENCHMARK = RawTable(
    "benchmark", StructType().add("item_id", LongType()).add("text", StringType())
)
CONVERSATIONS = RawTable(
    "conversations",
    StructType()
    .add("conv_id", LongType())
    .add("turn", LongType())
    .add("role", StringType())
    .add("text", StringType()),
)
