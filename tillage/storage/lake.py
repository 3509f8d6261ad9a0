"""Table paths and partition layouts for the purchase data lake."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillage.storage.scratch import create_scratch_folder
from tillage.storage.table import Table
from tillage.storage.versions import Layout

BRONZE_LAYOUT = Layout(partition_by=("education",))
FEED_LAYOUT = Layout(partition_by=("education",), date_column="arrival_date")
SILVER_LAYOUT = Layout(
    partition_by=("income_category", "product_category"), date_column="purchase_date"
)


class Lake:
    """The tables, models and streaming checkpoints under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = self.table("bronze/purchases", BRONZE_LAYOUT)
        self.feed_records = self.table("bronze/feed_records", FEED_LAYOUT)
        self.withdrawn_records = self.table("bronze/withdrawn_records", FEED_LAYOUT)
        self.silver = self.table("silver/purchases", SILVER_LAYOUT)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch space. It is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    def table(self, name: str, layout: Layout | None = None) -> Table:
        """Return the table at a path relative to the root."""
        return Table(self.spark, f"{self.root}/{name}", layout)

    def gold(self, name: str) -> Table:
        """Return a gold-layer reporting table."""
        return self.table(f"gold/{name}")

    def quarantine(self, name: str) -> Table:
        """Return a table of rows quarantined for manual review."""
        return self.table(f"quarantine/{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return f"{self.root}/checkpoints/{stream_name}"
