"""Exact medians of groups that are too large for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from flatlake.operators.lookup import join_lookup

# The quantile sketch's rank error is at most 1 / SKETCH_ACCURACY of the group's row count.
SKETCH_ACCURACY = 10_000


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``row_count`` and the exact ``median`` of a double column per group.

    Spark's built-in median collects a group's distinct values in one task. This instead bounds the
    median with a quantile sketch and only counts values outside the bounds, leaving less than 0.1%
    of the group as distinct values to sort.

    ``group_cols`` and ``value_col`` must not contain nulls. ``df`` is read twice.
    """
    margin = 3 / SKETCH_ACCURACY
    bounds = percentile_approx(value_col, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY)
    bounds_df = df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), bounds.alias("bracket")
    )
    # Do not collapse small groups, where both bounds can fall on one of the two middle values.
    is_large = col("row_count") > SKETCH_ACCURACY
    collapsed_value = (
        when(is_large & (col(value_col) < col("bracket")[0]), -math.inf)
        .when(is_large & (col(value_col) > col("bracket")[1]), math.inf)
        .otherwise(col(value_col))
    )
    histogram_df = (
        join_lookup(df.select(*group_cols, value_col), bounds_df, group_cols)
        .groupBy(*group_cols, "row_count", collapsed_value.alias(value_col))
        .agg(count("*").alias("ties"))
        .withColumn(
            "up_to_here",
            F.sum("ties").over(Window.partitionBy(*group_cols).orderBy(value_col)),
        )
    )
    lower = F.min(when(col("up_to_here") * 2 >= col("row_count"), col(value_col)))
    upper = F.min(when(col("up_to_here") * 2 > col("row_count"), col(value_col)))
    return histogram_df.groupBy(*group_cols, "row_count").agg(
        (lower / 2 + upper / 2).alias("median")
    )
