"""Data quality rules for purchases: validity, completeness, date range and timeliness.

A rule evaluates to null on null input. Filters drop those rows; `violates_rule` counts them as failures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillage.functions.values import null_as_false
from tillage.schemas import DECLARED_LABELS, PURCHASE_COLUMNS

# Valid buyer age range (inclusive).
MIN_AGE, MAX_AGE = 18, 100

# Expected purchase year range (inclusive).
FIRST_YEAR, LAST_YEAR = 2020, 2024

# A record is late if it arrives more than this many days after the purchase date.
MAX_DELAY_DAYS = 7

# SQL predicate for each validated column. NaN already passes these comparisons in Spark, but Parquet statistics
# exclude NaN: without isnan, predicate pushdown would skip a row group whose only matching values are NaN.
VALIDITY_RULES = {
    "age": f"age BETWEEN {MIN_AGE} AND {MAX_AGE}",
    "income": "income IS NOT NULL AND (income > 0 OR isnan(income))",
    "purchase_amount": "purchase_amount IS NOT NULL AND (purchase_amount >= 0 OR isnan(purchase_amount))",
}

_DELAY_DAYS = "datediff(date(arrived_at), purchase_date)"


def columns_are_valid(*col_names: str) -> Column:
    """Return true where all the given columns satisfy their validity rules."""
    return F.expr(" AND ".join(VALIDITY_RULES[col_name] for col_name in col_names))


def is_valid_purchase() -> Column:
    """Return true where a purchase passes every validity rule required for the silver layer."""
    return columns_are_valid(*VALIDITY_RULES)


def violates_rule(rule: Column) -> Column:
    """Return true where `rule` is false or null."""
    return ~null_as_false(rule)


def rule_violation_flags() -> dict[str, Column]:
    """Return one violation flag per validity rule, in priority order for attributing failures."""
    flag_to_column = {
        "bad_age": "age",
        "bad_income": "income",
        "bad_amount": "purchase_amount",
    }
    return {
        flag: violates_rule(columns_are_valid(col_name))
        for flag, col_name in flag_to_column.items()
    }


def has_missing_value() -> Column:
    """Return true where any purchase column is null or an empty string."""
    exprs = (
        f"nullif({col_name}, '')" if col_name in DECLARED_LABELS else col_name
        for col_name in PURCHASE_COLUMNS
    )
    return F.expr(" OR ".join(f"{expr} IS NULL" for expr in exprs))


def has_out_of_range_date() -> Column:
    """Return true where the purchase date is non-null and outside the expected year range."""
    return null_as_false(
        F.expr(f"year(purchase_date) NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR}")
    )


def arrival_date() -> Column:
    """Return the date on which a feed record arrived."""
    return F.expr("date(arrived_at)")


def delay_days() -> Column:
    """Return the number of calendar days from a feed record's purchase date to its arrival."""
    return F.expr(_DELAY_DAYS)


def arrived_late() -> Column:
    """Return true where a feed record arrived more than `MAX_DELAY_DAYS` days after purchase; false for null dates."""
    return null_as_false(F.expr(f"{_DELAY_DAYS} > {MAX_DELAY_DAYS}"))


def arrived_on_time() -> Column:
    """Return true where a feed record arrived 0 to `MAX_DELAY_DAYS` days after purchase; false for null dates."""
    return null_as_false(F.expr(f"{_DELAY_DAYS} BETWEEN 0 AND {MAX_DELAY_DAYS}"))
