"""Synthetic purchases for trying out or load-testing a lake that has no real source yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.functions.rules import FIRST_YEAR, LAST_YEAR
from tillage.schemas import DECLARED_LABELS

# Default sample size and inclusive value ranges.
SAMPLE_ROWS = 100000
AGE_RANGE = (18, 80)
INCOME_RANGE = (20000, 200000)
AMOUNT_RANGE = (0, 1000)


def generate_sample_purchases(
    spark: SparkSession, num_rows: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Generate valid purchases with independent, uniformly distributed values.

    Each value is derived from a hash of the row ID, so rows are generated on the executors and the
    same seed produces the same table on any cluster.
    """

    def random_int(name: str, low: int, high: int) -> Column:
        return (
            low + F.pmod(F.xxhash64(F.lit(seed), F.lit(name), "id"), high - low + 1)
        ).cast("int")

    def random_amount(name: str, low: int, high: int) -> Column:
        return (random_int(name, 100 * low, 100 * high) / 100).alias(name)

    def random_category(name: str) -> Column:
        categories = DECLARED_LABELS[name]
        return F.element_at(
            F.lit(list(categories)), random_int(name, 1, len(categories))
        ).alias(name)

    start_date = date(FIRST_YEAR, 1, 1)
    end_date = date(LAST_YEAR, 12, 31)
    purchase_date = F.date_add(
        F.lit(start_date), random_int("purchase_date", 0, (end_date - start_date).days)
    )
    return spark.range(num_rows).select(
        random_int("age", *AGE_RANGE).alias("age"),
        random_amount("income", *INCOME_RANGE),
        random_category("education"),
        random_amount("purchase_amount", *AMOUNT_RANGE),
        purchase_date.alias("purchase_date"),
        random_category("product_category"),
    )
