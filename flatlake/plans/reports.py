"""Tables, chart data and KPIs for the three report pages.

KPIs are precomputed for every value of a page's slider, so moving the slider does not require a
new query.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    bround,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from flatlake.functions.display import (
    NOT_AVAILABLE,
    format_percent,
    format_amount,
    shown_whole,
)
from flatlake.functions.location import UNKNOWN
from flatlake.operators.ranking import with_row_number, get_top_rows
from flatlake.plans.market import MIN_LISTINGS

LISTINGS_SLIDER = range(1, 51)
DISCOUNT_SLIDER = range(5, 91)
MIN_DISCOUNT = 20
CHART_ROWS = 15
DEALS_PER_AREA = 3
CURRENCY = " EGP"

_DEAL_COLUMNS = ("url", "area", "price", "prediction", "fair_value_score")


def _validate_slider_value(value: int, slider: range, name: str) -> None:
    if value not in slider:
        raise ValueError(
            f"{name} must be from {slider[0]} to {slider[-1]}, not {value}"
        )


def _is_known_area() -> Column:
    return ~col("area").eqNullSafe(UNKNOWN)


def _filter_eligible_areas(gold: DataFrame, min_listings: int) -> DataFrame:
    _validate_slider_value(min_listings, LISTINGS_SLIDER, "min_listings")
    return gold.filter(_is_known_area() & (col("listing_count") >= min_listings))


def _order_descending_by(column: str) -> list[Column]:
    return [desc_nulls_last(column), asc("area")]


def _order_by_best_deal() -> list[Column]:
    return [asc("fair_value_score"), asc("row_id")]


def _is_discounted(min_discount: int) -> Column:
    _validate_slider_value(min_discount, DISCOUNT_SLIDER, "min_discount")
    return col("fair_value_score") <= -min_discount


def is_deal(min_discount: int = MIN_DISCOUNT) -> Column:
    """Whether a scored row is in a known area and at least ``min_discount`` percent underpriced."""
    return _is_known_area() & _is_discounted(min_discount)


def _aggregate_by_threshold(
    df: DataFrame, metric: Column, slider: range, threshold_col: str, **partials: Column
) -> DataFrame:
    """Compute partial aggregates of the rows whose ``metric`` is at least each slider threshold.

    Rows are aggregated once, bucketed by the highest threshold they meet, and only these few
    partials are replicated to lower thresholds. A threshold with no matches gets one null row.
    """
    max_threshold = least(floor(metric), lit(slider[-1])).cast("int")
    buckets = df.filter(metric >= slider[0]).groupBy(max_threshold.alias("highest"))
    buckets = buckets.agg(*(expr.alias(column) for column, expr in partials.items()))
    exploded = buckets.withColumn(
        threshold_col, explode(sequence(lit(slider[0]), "highest"))
    )
    thresholds = df.sparkSession.range(slider.start, slider.stop, numPartitions=1)
    return thresholds.select(col("id").cast("int").alias(threshold_col)).join(
        exploded, threshold_col, "left"
    )


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))


def overview_table(sale_gold: DataFrame, min_listings: int = MIN_LISTINGS) -> DataFrame:
    """Rank known areas with enough listings by descending count, with whole-number prices."""
    eligible_areas = _filter_eligible_areas(sale_gold, min_listings)
    ranked = with_row_number(
        eligible_areas, _order_descending_by("listing_count"), "rank_no"
    )
    prices = (
        shown_whole(col(name)).alias(name) for name in ("avg_price", "avg_price_per_m2")
    )
    return ranked.select("area", "rank_no", "listing_count", *prices).orderBy("rank_no")


def get_most_expensive_areas(
    sale_gold: DataFrame, min_listings: int = MIN_LISTINGS
) -> DataFrame:
    eligible_areas = _filter_eligible_areas(sale_gold, min_listings)
    top = get_top_rows(
        eligible_areas, _order_descending_by("avg_price_per_m2"), CHART_ROWS, "rank_no"
    )
    return top.select("area", "rank_no", "listing_count", "avg_price_per_m2")


def compute_overview_kpis(sale_gold: DataFrame) -> DataFrame:
    """Compute listing and area counts, mean price and most expensive area per ``min_listings``.

    ``avg_price`` weights all areas equally; ``avg_price_weighted`` weights them by listing count.
    """
    unit_price = col("avg_price_per_m2")
    price_desc_key = when(
        unit_price.isNotNull(), struct((-unit_price).alias("negated"), "area")
    )
    partials = _aggregate_by_threshold(
        sale_gold.filter(_is_known_area()),
        col("listing_count"),
        LISTINGS_SLIDER,
        "min_listings",
        listings=F.sum("listing_count"),
        areas=count("*"),
        price_sum=F.sum("avg_price"),
        priced_areas=count("avg_price"),
        weighted_sum=F.sum(col("avg_price") * col("listing_count")),
        weight=F.sum(when(col("avg_price").isNotNull(), col("listing_count"))),
        dearest=F.min(price_desc_key),
    )
    avg_price = try_divide(F.sum("price_sum"), F.sum("priced_areas"))
    return partials.groupBy("min_listings").agg(
        _sum_or_zero("listings").alias("total_listings"),
        _sum_or_zero("areas").alias("areas_shown"),
        avg_price.alias("avg_price"),
        format_amount(avg_price, 0, CURRENCY).alias("avg_price_text"),
        F.min("dearest")["area"].alias("priciest_area"),
        (-F.min("dearest")["negated"]).alias("priciest_price_per_m2"),
        try_divide(F.sum("weighted_sum"), F.sum("weight")).alias("avg_price_weighted"),
    )


def yield_table(yields: DataFrame, min_listings: int = MIN_LISTINGS) -> DataFrame:
    """Rank areas with enough sale listings by descending yield, with values rounded for display."""
    eligible_areas = _filter_eligible_areas(yields, min_listings)
    ranked = with_row_number(
        eligible_areas, _order_descending_by("rental_yield_percent"), "rank_no"
    )
    amounts = (
        shown_whole(col(name)).alias(name) for name in ("avg_price", "avg_monthly_rent")
    )
    percent = bround("rental_yield_percent", 2).alias("rental_yield_percent")
    return ranked.select("area", "rank_no", "listing_count", *amounts, percent).orderBy(
        "rank_no"
    )


def get_top_yield_areas(
    yields: DataFrame, min_listings: int = MIN_LISTINGS
) -> DataFrame:
    eligible_areas = _filter_eligible_areas(yields, min_listings)
    top = get_top_rows(
        eligible_areas,
        _order_descending_by("rental_yield_percent"),
        CHART_ROWS,
        "rank_no",
    )
    return top.select(
        "area", "rank_no", "listing_count", "rent_listing_count", "rental_yield_percent"
    )


def compute_yield_kpis(yields: DataFrame) -> DataFrame:
    """Compute the area count and the best and mean yield for each minimum sale listing count."""
    partials = _aggregate_by_threshold(
        yields,
        col("listing_count"),
        LISTINGS_SLIDER,
        "min_listings",
        areas=count("*"),
        best=F.max("rental_yield_percent"),
        yield_sum=F.sum("rental_yield_percent"),
        yields=count("rental_yield_percent"),
    )
    return partials.groupBy("min_listings").agg(
        _sum_or_zero("areas").alias("areas_shown"),
        F.max("best").alias("best_yield_percent"),
        try_divide(F.sum("yield_sum"), F.sum("yields")).alias("avg_yield_percent"),
    )


def format_kpis(sale_gold: DataFrame, yields: DataFrame) -> DataFrame:
    """Format the overview and yield KPIs for display, with one row per ``min_listings``."""
    kpis = compute_overview_kpis(sale_gold).join(
        compute_yield_kpis(yields), "min_listings"
    )
    formatted = {
        "total_listings": format_amount(col("total_listings"), 0, ""),
        "avg_price": col("avg_price_text"),
        "avg_price_weighted": format_amount(col("avg_price_weighted"), 0, CURRENCY),
        "priciest_area": coalesce("priciest_area", lit(NOT_AVAILABLE)),
        "priciest_price_per_m2": format_amount(
            col("priciest_price_per_m2"), 0, f"{CURRENCY}/m²"
        ),
        "best_yield": format_percent(col("best_yield_percent"), 2),
        "avg_yield": format_percent(col("avg_yield_percent"), 2),
    }
    return kpis.select(
        "min_listings", *(expr.alias(name) for name, expr in formatted.items())
    )


def deal_table(scores: DataFrame, min_discount: int = MIN_DISCOUNT) -> DataFrame:
    """Return all deals, largest discount first, with whole-number prices for display."""
    deals = scores.filter(is_deal(min_discount)).select(
        "url",
        "price",
        "area",
        "prediction",
        "fair_value_score",
        shown_whole(col("price")).alias("shown_price"),
        shown_whole(col("prediction")).alias("shown_prediction"),
    )
    return deals.orderBy("fair_value_score", asc_nulls_last("url"), "price")


def compute_deal_kpis(scores: DataFrame) -> DataFrame:
    """Compute the deal count and best fair value score per ``min_discount``."""
    known_area_scores = scores.filter(_is_known_area())
    partials = _aggregate_by_threshold(
        known_area_scores,
        -col("fair_value_score"),
        DISCOUNT_SLIDER,
        "min_discount",
        deals=count("*"),
        best=F.min("fair_value_score"),
    )
    kpis = partials.groupBy("min_discount").agg(
        _sum_or_zero("deals").alias("deals_found"), F.min("best").alias("best_score")
    )
    return kpis.select(
        "min_discount",
        coalesce(known_area_scores.agg(count("*")).scalar(), lit(0)).alias(
            "scored_rows"
        ),
        "deals_found",
        "best_score",
        format_percent(col("best_score"), 1).alias("best_deal_text"),
    )


def get_most_underpriced(scores: DataFrame) -> DataFrame:
    """Return the listings furthest below their predicted price, including unknown areas."""
    top = get_top_rows(scores, _order_by_best_deal(), CHART_ROWS, "rank_no")
    return top.select("row_id", "rank_no", *_DEAL_COLUMNS)


def build_shortlist(
    scores: DataFrame, yields: DataFrame, min_discount: int = MIN_DISCOUNT
) -> DataFrame:
    """Return the top three deals in each of the highest-yield areas."""
    areas = get_top_yield_areas(yields).select(
        "area", col("rank_no").alias("area_rank"), "rental_yield_percent"
    )
    # Spark applies the rank limit in every task before the shuffle, so skewed areas add little cost.
    deal_rank = row_number().over(
        Window.partitionBy("area").orderBy(*_order_by_best_deal())
    )
    return (
        scores.filter(_is_discounted(min_discount))
        .join(broadcast(areas), "area")
        .withColumn("deal_rank", deal_rank)
        .filter(col("deal_rank") <= DEALS_PER_AREA)
        .select(
            "row_id",
            "area",
            "area_rank",
            "rental_yield_percent",
            "deal_rank",
            "url",
            "price",
            "prediction",
            "fair_value_score",
        )
    )
