"""Monitor the price model's features for imputation accuracy and drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from flatlake.plans.features import ROOM_COLUMNS

RECENT_DAYS = 14
MONITORED_FEATURES = (
    "size_bin",
    "bedrooms_numeric",
    "bathrooms_numeric",
    "area",
    "is_compound",
    "compound_final",
)

# Additive smoothing keeps the stability index finite when a value occurs in only one period.
_SMOOTHING_ROWS = 0.5
# Values with fewer rows are too rare to compare individually and are pooled into one bucket.
_MIN_ROWS_PER_VALUE = 20


def compute_imputation_accuracy(df: DataFrame) -> DataFrame:
    """Evaluate the imputed room count against known counts per size bin and room type.

    ``exact_share`` is the fraction of known counts that equal ``fill_value``, and ``mean_error``
    is the mean absolute error.
    """
    room_counts = df.select(
        "size_bin", *(col(f"{room}_numeric").alias(room) for room in ROOM_COLUMNS)
    )
    histogram = (
        room_counts.unpivot("size_bin", list(ROOM_COLUMNS), "room", "value")
        .groupBy("size_bin", "room", "value")
        .agg(count("*").alias("rows"), count("value").alias("known"))
    )
    value = col("value").cast("double")
    known_count = col("known")
    bin_window = Window.partitionBy("size_bin", "room")
    mean = try_divide(
        F.sum(value * known_count).over(bin_window), F.sum(known_count).over(bin_window)
    )
    abs_error = F.abs(value - col("fill_value"))
    is_exact = (abs_error == 0).cast("int")
    return (
        histogram.withColumn("fill_value", F.round(mean))
        .groupBy("size_bin", "room", "fill_value")
        .agg(
            F.sum(known_count).alias("known_rows"),
            F.sum(col("rows") - known_count).alias("missing_rows"),
            try_divide(F.sum(known_count * is_exact), F.sum(known_count)).alias(
                "exact_share"
            ),
            try_divide(F.sum(known_count * abs_error), F.sum(known_count)).alias(
                "mean_error"
            ),
        )
    )


def compute_feature_drift(
    model_rows: DataFrame, last_crawl: Column, days: int = RECENT_DAYS
) -> DataFrame:
    """Compute each feature's population stability index (PSI): last ``days`` days vs. earlier.

    By convention, below 0.1 is stable and above 0.25 calls for retraining. Sampling noise inflates
    PSI even without drift, especially for high-cardinality features. To compensate, rare values
    are pooled and ``chance_index``, the expected PSI without drift, is subtracted. Both indices
    are null if either period has no rows.
    """
    is_recent = col("scrape_date") > date_sub(last_crawl, days)
    string_cols = (col(name).cast("string") for name in MONITORED_FEATURES)
    value_counts = (
        model_rows.select(is_recent.alias("is_recent"), *string_cols)
        .unpivot("is_recent", list(MONITORED_FEATURES), "input", "value")
        .groupBy("input", "value")
        .agg(
            count_if(~col("is_recent")).alias("earlier"),
            count_if("is_recent").alias("recent"),
        )
    )
    is_frequent = col("earlier") + col("recent") >= _MIN_ROWS_PER_VALUE
    pooled_counts = value_counts.groupBy("input", when(is_frequent, col("value"))).agg(
        count_if(col("earlier") == 0).alias("new_values"),
        F.sum("earlier").alias("earlier"),
        F.sum("recent").alias("recent"),
    )
    baseline = col("earlier") + _SMOOTHING_ROWS
    recent = col("recent") + _SMOOTHING_ROWS
    # The period totals in the logarithm cancel out, so no extra pass is needed for proportions.
    log_ratio = log(recent / baseline)
    psi = F.sum(recent * log_ratio) / F.sum(recent) - F.sum(
        baseline * log_ratio
    ) / F.sum(baseline)
    bias_per_value = try_divide(lit(1), F.sum("earlier")) + try_divide(
        lit(1), F.sum("recent")
    )
    expected_psi = (count("*") - 1) * bias_per_value
    return pooled_counts.groupBy("input").agg(
        F.sum("earlier").alias("earlier_rows"),
        F.sum("recent").alias("recent_rows"),
        F.sum("new_values").alias("new_values"),
        expected_psi.alias("chance_index"),
        when(expected_psi.isNotNull(), greatest(psi - expected_psi, lit(0.0))).alias(
            "stability_index"
        ),
    )
