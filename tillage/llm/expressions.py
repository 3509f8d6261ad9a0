"""Column expression helpers for strings and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if the body uses it repeatedly or in a loop."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def running_sum(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    The scan doubles its stride on each pass. Appending to an accumulator instead would copy it once per element.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let(numbers, scan)


def cut_at(text: Column, pattern: Column) -> Column:
    """Split text into a struct of the n regex matches (`found`) and the n + 1 substrings around them (`gaps`).

    `starts` holds the zero-based character offset of each match. The pattern must not match an empty string.
    """

    def build_struct(matches: Column, gaps: Column) -> Column:
        ends = running_sum(
            F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
        )
        starts = F.zip_with(ends, matches, lambda end, match: end - F.length(match))
        return F.struct(
            matches.alias("found"), gaps.alias("gaps"), starts.alias("starts")
        )

    def split_on_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, pattern)).otherwise(
            F.array(text)
        )
        return let(gaps, lambda bound_gaps: build_struct(matches, bound_gaps))

    return let(F.regexp_extract_all(text, pattern, 0), split_on_matches)
