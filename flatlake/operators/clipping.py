"""Sigma clipping: iteratively remove each group's outliers until none remain."""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, greatest, least, lit, log, sqrt

from flatlake.operators.lookup import Lookup
from flatlake.sources.scratch import RotatingScratch, materialize

# Prevents floating-point error from dropping a value that lies exactly on a bound.
_TOLERANCE = 1e-9


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("weight")) / F.sum("weight")


def compute_clipped_log_means(
    df: DataFrame, group_cols: Sequence[str], value_col: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Return ``row_count``, ``kept_rows``, ``rounds`` and the sigma-clipped ``mean`` per group.

    Values must be positive, as clipping is done in log space. The retained values always form an
    interval, so each iteration is one aggregation over the distinct values, joined to the bounds
    of the groups that have not converged. The values are materialized once and never reshuffled.
    """
    log_value = col("log")
    weights_df = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("weight"))
    values_df = materialize(weights_df.withColumn("log", log(value_col)), "clipping")
    initial_state_df = values_df.groupBy(*group_cols).agg(
        F.sum("weight").alias("row_count"),
        _weighted_mean(log_value).alias("centre"),
        lit(-math.inf).alias("low"),
        lit(math.inf).alias("high"),
        lit(True).alias("dropping"),
    )

    # Compute moments around the previous mean for numerical stability.
    offset = log_value - col("centre")
    shift = _weighted_mean(offset)
    stddev = sqrt(greatest(_weighted_mean(offset * offset) - shift * shift, lit(0.0)))
    threshold = num_stddevs * stddev + _TOLERANCE
    centre = first("centre") + shift

    in_bounds = log_value.between(col("low"), col("high"))
    bounds = Lookup(initial_state_df, group_cols)
    scratch = RotatingScratch(df.sparkSession)
    for iteration in count():
        inliers_df = bounds.join(values_df).filter(col("dropping") & in_bounds)
        state_df = inliers_df.groupBy(*group_cols, "row_count").agg(
            F.sum("weight").alias("kept_rows"),
            _weighted_mean(col(value_col)).alias("mean"),
            centre.alias("centre"),
            greatest(centre - threshold, first("low")).alias("low"),
            least(centre + threshold, first("high")).alias("high"),
            (
                (F.min(log_value) < centre - threshold)
                | (F.max(log_value) > centre + threshold)
            ).alias("dropping"),
            lit(iteration).alias("rounds"),
        )
        converged_df = bounds.table.filter(~col("dropping"))
        with scratch.step():
            bounds = Lookup(
                state_df.unionByName(converged_df, allowMissingColumns=True), group_cols
            )
        if bounds.table.filter("dropping").isEmpty():
            return bounds.table.select(
                *group_cols, "row_count", "kept_rows", "rounds", "mean"
            )
