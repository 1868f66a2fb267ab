"""Declarative data quality checks for the stored tables, which do not enforce constraints themselves.

Uniqueness and not-null checks gate report refreshes. Accepted-value and range checks are informational. All
comparisons are exact: they are case- and whitespace-sensitive, and an empty string is not null.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from freightloom.operators.stacking import union_all, union_with_source
from freightloom.schema import STORED_TABLES

Tables = Mapping[str, DataFrame]
Ranges = Mapping[str, Mapping[str, tuple[float, float]]]

# Columns that must not be null. The key of each of these tables must also be unique.
REQUIRED_COLUMNS = {
    "customers": ("customer_id",),
    "shipments": ("shipment_id", "customer_id"),
}

# Columns reported for a failing row, so that it can be traced to its producer.
TRACE_COLUMNS = {
    "shipments": ("shipment_id", "order_id", "customer_id"),
    "customers": ("email",),
}

# Accepted values of each categorical column, in their stored form.
ACCEPTED_VALUES = {
    "customers": {
        "customer_type": ("business", "individual"),
    },
    "shipments": {
        "shipment_type": ("standard", "express", "overnight"),
        "priority_level": ("low", "medium", "high"),
        "transport_mode": ("truck", "air", "ship"),
        "temperature_sensitivity": ("sensitive", "insensitive"),
    },
    "delivery_status": {
        "current_status": ("pending", "in transit", "delivered", "delayed"),
        "delay_reason": ("weather", "customs", "traffic", "n/a"),
    },
}

# Default (min, max) of each measure, suited to a parcel carrier. The ``value_ranges`` setting overrides them.
VALUE_RANGES: Ranges = {
    "shipments": {
        "shipment_weight": (0.5, 50),
        "shipment_length": (10, 100),
        "shipment_width": (10, 100),
        "shipment_height": (10, 100),
        "shipment_cost": (10, 500),
        "revenue_generated": (50, 1000),
        "insurance_coverage": (0, 10_000),
    },
    "delivery_status": {
        "delivery_attempts": (0, 3),
        "delivery_penalty": (0, 100),
        "distance_traveled": (0, 5000),
    },
}


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value of ``column`` as ``key_value``, with its count as ``n_records``."""
    counts_df = df.groupBy(col(column).alias("key_value")).agg(
        F.count("*").alias("n_records")
    )
    return counts_df.filter("key_value IS NOT NULL AND n_records > 1")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def check_accepted_values(
    df: DataFrame, accepted: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the non-null values outside each column's ``accepted`` list, in a single pass."""
    unexpected_values = [
        when(~col(name).isin(*values), col(name)).alias(name)
        for name, values in accepted.items()
    ]
    return (
        df.select(*unexpected_values)
        .unpivot([], list(accepted), "column_name", "found_value")
        .filter("found_value IS NOT NULL")
        .groupBy("column_name", "found_value")
        .agg(F.count("*").alias("n_records"))
    )


def check_value_ranges(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Return the count, min and max of the values below and above each column's range. NaN counts as above."""
    range_checks = [
        struct(
            lit(name).alias("column_name"),
            when(col(name) < min_value, "below")
            .when(col(name) > max_value, "above")
            .alias("side"),
            col(name).alias("value"),
        )
        for name, (min_value, max_value) in ranges.items()
    ]
    any_out_of_range = reduce(
        or_, [~col(name).between(*bounds) for name, bounds in ranges.items()]
    )
    return (
        df.filter(any_out_of_range)
        .select(inline(array(*range_checks)))
        .filter("side IS NOT NULL")
        .groupBy("column_name", "side")
        .agg(
            F.count("*").alias("n_records"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Return the duplicate customer and shipment ids."""
    duplicates = {
        name: check_unique(tables[name], STORED_TABLES[name].key)
        for name in REQUIRED_COLUMNS
    }
    return union_with_source(duplicates, "table_name")


def find_missing_ids(tables: Tables) -> DataFrame:
    """Return one row for each null value in a required column."""
    trace_columns = [column for columns in TRACE_COLUMNS.values() for column in columns]
    return union_all(
        check_not_null(tables[name], required_column).select(
            lit(name).alias("table_name"),
            lit(required_column).alias("column_name"),
            *[
                (
                    column
                    if column in TRACE_COLUMNS[name]
                    else expr(f"string(NULL) AS {column}")
                )
                for column in trace_columns
            ],
        )
        for name, columns in REQUIRED_COLUMNS.items()
        for required_column in columns
    )


def unknown_categories(tables: Tables) -> DataFrame:
    """Return unexpected category values, which would appear as separate groups in the reports."""
    violations = {
        name: check_accepted_values(tables[name], accepted)
        for name, accepted in ACCEPTED_VALUES.items()
    }
    return union_with_source(violations, "table_name")


def implausible_values(
    tables: Tables, value_ranges: Ranges = VALUE_RANGES
) -> DataFrame:
    """Summarize out-of-range values that would distort sums and means, such as negative revenue or a tenfold cost."""
    violations = {
        name: check_value_ranges(tables[name], ranges)
        for name, ranges in value_ranges.items()
    }
    return union_with_source(violations, "table_name")


def build_quality_report(tables: Tables) -> DataFrame:
    """Count the ``failures`` of every gating check: duplicated values for ``unique``, rows for ``not_null``."""
    reports = {
        name: _run_gating_checks(
            tables[name], STORED_TABLES[name].key, required_columns
        )
        for name, required_columns in REQUIRED_COLUMNS.items()
    }
    return union_with_source(reports, "table_name")


def _run_gating_checks(
    df: DataFrame, key: str, required_columns: Sequence[str]
) -> DataFrame:
    """Run all gating checks for one table in a single scan."""
    key_counts_df = df.groupBy(key).agg(
        F.count(key).alias("copies"),
        *[
            count_if(col(name).isNull()).alias(f"null_{name}")
            for name in required_columns
        ],
    )
    failure_counts = {
        (key, "unique"): count_if(col("copies") > 1),
        **{
            (name, "not_null"): coalesce(F.sum(f"null_{name}"), lit(0))
            for name in required_columns
        },
    }
    results = [
        struct(
            lit(column).alias("column_name"),
            lit(check).alias("check_name"),
            count.alias("failures"),
        )
        for (column, check), count in failure_counts.items()
    ]
    return key_counts_df.agg(array(*results).alias("results")).select(inline("results"))
