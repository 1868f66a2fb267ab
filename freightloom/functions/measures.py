"""Expressions for ratios, monetary amounts and distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

# 2^14 HyperLogLog registers give a standard error of 0.8% using at most 16 KB.
DISTINCT_SKETCH_BITS = 14


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def to_money_decimal(amount: Column) -> Column:
    """Cast to a decimal, rounding half up to cents, so that sums are exact and equal totals compare equal."""
    return amount.try_cast("decimal(28,2)")


def distinct_sketch(column: str) -> Column:
    """Aggregate a column of any type into a HyperLogLog sketch, which can be stored and merged.

    Values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    return expr(
        f"hll_sketch_agg(nvl2(`{column}`, xxhash64(`{column}`), NULL), {DISTINCT_SKETCH_BITS})"
    )
