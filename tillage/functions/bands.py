"""Derived purchase columns: year, month, and the buyer's income and age bands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillage.functions.values import quote_identifier, sql_string_literal

MONTH_COLUMNS = ("purchase_year", "purchase_month")
SEGMENT_COLUMNS = ("age_group", "income_category")


@dataclass(frozen=True)
class Bands:
    """Labeled numeric buckets split at strictly increasing `bounds`. Lower bounds are inclusive."""

    bounds: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.bounds or list(self.bounds) != sorted(set(self.bounds)):
            raise ValueError("bands need at least one bound, and bounds must rise")
        if len(self.labels) != len(self.bounds) + 1:
            raise ValueError("bands need one label more than they have bounds")

    def label(self, column_name: str) -> Column:
        """Return the band label for the column's value. NaN and null fall in the last band, so filter nulls first."""
        when_clauses = (
            f"WHEN {quote_identifier(column_name)} < {bound}" for bound in self.bounds
        )
        branches = " ".join(
            f"{clause} THEN {sql_string_literal(label)}"
            for clause, label in zip(when_clauses, self.labels)
        )
        return F.expr(f"CASE {branches} ELSE {sql_string_literal(self.labels[-1])} END")


# Bands for annual income and age in years.
INCOME_BANDS = Bands(
    bounds=(30000, 70000, 150000), labels=("low", "medium", "high", "luxury")
)
AGE_BANDS = Bands(
    bounds=(25, 35, 50, 65), labels=("18-24", "25-34", "35-49", "50-64", "65+")
)


def year_month_columns() -> dict[str, Column]:
    """Return the purchase year and month columns. Both are null when the purchase date is null."""
    return {
        "purchase_year": F.year("purchase_date"),
        "purchase_month": F.month("purchase_date"),
    }


def buyer_band_columns() -> dict[str, Column]:
    """Return the buyer's income band and age group columns."""
    return {
        "income_category": INCOME_BANDS.label("income"),
        "age_group": AGE_BANDS.label("age"),
    }
