"""Exact quantile scores without sorting the table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from freightloom.operators.sliced_window import (
    OrderedWindow,
    apply_ordered_window,
    running_sum,
    total,
)
from freightloom.session import cached


def with_rank_scores(
    df: DataFrame, score_columns: Mapping[str, str], levels: int = 5
) -> DataFrame:
    """Add a quantile score from 1 to ``levels`` for each of several non-null integer or decimal columns.

    ``score_columns`` maps each score name to its input column. A row whose value exceeds w of the n rows scores
    1 + floor(levels * w / n), so ties share a score. ``df`` should be materialized because it is read twice:
    once to compute the threshold for each level, and once to compare every row against those thresholds.
    """

    def compute_thresholds(histogram: DataFrame, window: OrderedWindow) -> DataFrame:
        ranked = window.annotate(
            histogram, so_far=running_sum(col("count")), overall=total(col("count"))
        )
        level = expr(f"int(1 + {levels} * (so_far - count) div overall)").alias("level")
        return ranked.groupBy("score", level).agg(F.min("value").alias("value"))

    values = df.select(
        *[col(column).alias(score_name) for score_name, column in score_columns.items()]
    )
    with cached(
        values.unpivot([], list(score_columns), "score", "value")
        .groupBy("score", "value")
        .count()
    ) as histogram:
        thresholds = apply_ordered_window(
            histogram, ["score"], ["value"], compute_thresholds, histogram.count()
        ).collect()

    score_exprs = {score_name: lit(1) for score_name in score_columns}
    for threshold in sorted(thresholds, key=lambda row: row.level):
        meets_threshold = col(score_columns[threshold.score]) >= threshold.value
        score_exprs[threshold.score] = when(meets_threshold, threshold.level).otherwise(
            score_exprs[threshold.score]
        )
    return df.withColumns(score_exprs)
