"""Shared formulas and size bins for the market metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, try_divide, weekday, when

# Each bin's label and exclusive upper bound on floor area, in square metres.
SIZE_BINS = (("small", 100), ("medium", 150), ("large", 200), ("xlarge", 300))
TOP_SIZE_BIN = "huge"


def size_bin(size: Column, null_label: str = TOP_SIZE_BIN) -> Column:
    """Assign a floor area to a size bin. Null sizes go to the top bin by default."""
    bin_expr = when(size.isNull(), null_label)
    for label, upper_bound in SIZE_BINS:
        bin_expr = bin_expr.when(size < upper_bound, label)
    return bin_expr.otherwise(TOP_SIZE_BIN)


def price_per_m2(price_col: str = "price_numeric") -> Column:
    """Compute the price per square metre; null unless the row has a price and a positive size."""
    return when(col("size_numeric") > 0, col(price_col) / col("size_numeric"))


def has_price_and_size() -> Column:
    return (col("price_numeric") > 0) & (col("size_numeric") > 0)


def yield_percent(
    monthly_rent_col: str = "avg_monthly_rent", price_col: str = "avg_price"
) -> Column:
    """Compute gross annual rent as a percentage of the price; null if the price is zero."""
    return try_divide(col(monthly_rent_col) * 12, price_col) * 100


def fair_value_score() -> Column:
    """Compute the price's percentage difference from the prediction. Negative means underpriced."""
    return F.round(try_divide(col("price") - col("prediction"), "prediction") * 100, 2)


def week_start() -> Column:
    """Return the Monday on or before the row's scrape date."""
    return date_sub("scrape_date", weekday("scrape_date"))


def landing_delay_days() -> Column:
    """Return the ingestion lag in days, from ``scrape_date`` to ``landed_at``."""
    return datediff(col("landed_at").cast("date"), "scrape_date")
