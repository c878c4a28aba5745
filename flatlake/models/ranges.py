"""Price prediction intervals using split conformal calibration.

Half of the held-out rows measure the prediction error on unseen listings, which sets the interval
width needed for the target coverage. The other half is used to validate that coverage.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, avg, col, lit, when

from flatlake.functions import splits
from flatlake.operators.ranking import with_row_number
from flatlake.plans.reports import is_deal

log = logging.getLogger(__name__)

COVERAGE_PERCENT = 90


@dataclass(frozen=True)
class PriceRanges:
    """Rows with prediction intervals, the interval factors, and the coverage on 'check' rows.

    Factors and intervals are null if there are too few calibration rows for the target coverage.
    """

    rows: DataFrame
    low_factor: float | None
    high_factor: float | None
    checked_share: float | None


def calibrate_ranges(
    scores_df: DataFrame, coverage_percent: int = COVERAGE_PERCENT
) -> PriceRanges:
    """Calibrate equal-tailed prediction intervals and add them to the scored rows."""
    if not 0 < coverage_percent < 100:
        raise ValueError("the ranges must hold between 1 and 99 percent")
    ratio = col("price") / col("prediction")
    position = col("position")
    is_calibration = (
        splits.split_number(col("listing_id")) % 10 == splits.TRAINING_TENTHS
    )
    role = (
        when(col("is_train"), "train")
        .when(is_calibration, "calibration")
        .otherwise("check")
    )
    df = scores_df.withColumn("role", role)

    ratios_df = df.filter("role = 'calibration'").select(ratio.alias("ratio"), "row_id")
    ratios_df = with_row_number(ratios_df, [asc("ratio"), asc("row_id")], "place")
    num_ratios = ratios_df.count()
    tail_rank = (num_ratios + 1) * (100 - coverage_percent) // 200
    ranks = [tail_rank, num_ratios + 1 - tail_rank]
    ratio_by_rank = dict(
        ratios_df.filter(col("place").isin(ranks)).select("place", "ratio").collect()
    )
    factors = [ratio_by_rank.get(rank) for rank in ranks]

    low, high = (lit(factor).cast("double") for factor in factors)
    position_expr = (
        when(ratio < low, "below")
        .when(ratio > high, "above")
        .when(low.isNotNull(), "within")
    )
    df = df.withColumns(
        {
            "price_low": col("prediction") * low,
            "price_high": col("prediction") * high,
            "position": position_expr,
            "is_clear_deal": position_expr.eqNullSafe("below") & is_deal(),
        }
    )
    coverage = (
        df.filter("role = 'check'")
        .agg(avg((position == "within").cast("int")))
        .first()[0]
    )
    log.info(
        "range factors %s and %s hold a share of %s of the check rows",
        *factors,
        coverage
    )
    return PriceRanges(df, *factors, coverage)
