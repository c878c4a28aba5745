"""Metrics per area and day, maintained incrementally from streams of Bronze rows.

The state store tracks the offers seen so far. Only offers that are new or supersede a duplicate
update the stored sums per area and day, from which the metrics of the affected days are published.
A batch's cost therefore scales with its changes, not with how many offers its days already have.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    first,
    floor,
    inline,
    lit,
    log,
    now,
    struct,
    try_divide,
    when,
)

from flatlake.functions.measures import landing_delay_days, price_per_m2
from flatlake.plans import market, silver
from flatlake.plans.silver import DEFAULT_RULES, CleaningRules
from flatlake.schemas import OFFER_KEY, RENT, SALE
from flatlake.sources import files
from flatlake.sources.keyed_table import KeyedTable
from flatlake.sources.lake import Lake
from flatlake.sources.partitions import overwrite_partitions, overwrite_table
from flatlake.sources.scratch import materialize
from flatlake.streaming.runner import for_each_batch
from flatlake.streaming.thinning import deduplicate_within_arrow_batches

ALLOWED_DELAY_DAYS = 3

# Prices per square metre are summed in buckets by order of magnitude, so that retracting a
# superseded outlier cannot erase the normal values through floating-point cancellation.
_MAGNITUDE_BASE = 1024.0
_GROUP_KEY = ("listing_type", "area", "scrape_date", "magnitude")
_MEASURE_COLUMNS = (
    "listing_count",
    "price_sum",
    "price_count",
    "per_m2_sum",
    "per_m2_count",
)
_SUMS_SCHEMA = """
    listing_type string, area string, scrape_date date, magnitude bigint, listing_count bigint,
    price_sum double, price_count bigint, per_m2_sum double, per_m2_count bigint
"""
_TREND_SCHEMA = """
    area string, listing_count bigint, avg_price double, avg_price_per_m2 double, scrape_date date
"""
_YIELD_SCHEMA = """
    area string, listing_count bigint, avg_price double, rent_listing_count bigint,
    avg_monthly_rent double, rental_yield_percent double, scrape_date date
"""


def _sum_measures(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy(*_GROUP_KEY, *extra_keys).agg(
        *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
    )


def _aggregate_changes(
    changes: DataFrame, rules: CleaningRules, *extra_keys: str
) -> DataFrame:
    """Sum the deltas: count and price if ``is_new``, and ``sign`` times price per square metre."""
    new_price = when(col("is_new"), col("price_numeric"))
    per_m2 = price_per_m2()
    delta_columns = {
        "magnitude": floor(log(_MAGNITUDE_BASE, F.abs(per_m2))),
        "listing_count": col("is_new").cast("int"),
        "price_sum": new_price,
        "price_count": new_price.isNotNull().cast("int"),
        "per_m2_sum": col("sign") * per_m2,
        "per_m2_count": col("sign") * per_m2.isNotNull().cast("int"),
    }
    enriched_changes = silver.with_location(silver.with_prices(changes), rules)
    return _sum_measures(enriched_changes.withColumns(delta_columns), *extra_keys)


def _count(listing_type: str) -> Column:
    return F.sum(when(col("listing_type") == listing_type, col("listing_count")))


def _mean_from_sums(listing_type: str, name: str) -> Column:
    is_included = (col("listing_type") == listing_type) & (col(f"{name}_count") > 0)
    total, count = (
        F.sum(when(is_included, col(f"{name}_{suffix}"))) for suffix in ("sum", "count")
    )
    return try_divide(total, count)


def _merge_sums_and_publish(
    sums: DataFrame,
    batch_id: int,
    lake: Lake,
    job: str,
    compute_metrics: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch's materialized ``sums`` and publish the metrics of the affected days."""
    table = KeyedTable(
        sums.sparkSession, lake.state(job, "sums"), _SUMS_SCHEMA, _sum_measures
    )
    if not table.has_version(batch_id):
        table.upsert(batch_id, sums)
    days = [day for (day,) in sums.select("scrape_date").distinct().collect()]
    affected_sums = table.read().filter(col("scrape_date").isin(days))
    # Spark ignores rebalance hints in stateful streams, so every task would write a file for every
    # day. Repartitioning by date is safe because a day has only one row per area.
    overwrite_partitions(
        compute_metrics(affected_sums).repartition("scrape_date"),
        lake.gold(job),
        ["scrape_date"],
    )


def _read_daily_metrics(
    stream: DataFrame, lake: Lake, job: str, schema: str
) -> DataFrame:
    metrics = files.read_parquet_or_empty(stream.sparkSession, lake.gold(job), schema)
    return metrics.select("area", "scrape_date", *metrics.columns[1:-1])


def _size_changes(offers: DataFrame) -> DataFrame:
    """For each offer whose first-loaded card is new or differs in size, emit the new size and
    retract any previous one. A card past the allowed delay produces exactly one row."""
    cards = col("cards")
    first_card = col("first")
    previous_card = col("displaced")
    offers = offers.withColumn("now", array_max(cards["batch_time"]))
    seen_cards = F.filter(cards, lambda card: card["batch_time"] < col("now"))
    offers = offers.withColumns(
        {"first": array_min(cards), "displaced": array_min(seen_cards)}
    )
    is_new = previous_card.isNull()

    def build_change(card: Column, sign: int, is_new: Column) -> Column:
        size = card["size_numeric"].alias("size_numeric")
        return struct(size, lit(sign).alias("sign"), is_new.alias("is_new"))

    addition = build_change(first_card, 1, is_new)
    retraction = build_change(previous_card, -1, lit(False))
    needs_retraction = ~is_new & col("late_card").isNull()
    changes = when(needs_retraction, array(addition, retraction)).otherwise(
        array(addition)
    )
    is_changed = is_new | ~first_card["size_numeric"].eqNullSafe(
        previous_card["size_numeric"]
    )
    is_late = col("late_id").isNotNull()
    return offers.filter(is_changed | is_late).select(
        *OFFER_KEY, "late_card", inline(changes)
    )


def track_daily_trend(
    bronze: DataFrame,
    root: str,
    allowed_delay_days: int = ALLOWED_DELAY_DAYS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Update and return the sale metrics per area and day.

    Rows that landed more than ``allowed_delay_days`` after their crawl are excluded and written to
    the quarantine table 'too_late_cards'. Lateness depends on the row alone, not on processing time.
    """
    lake, job = Lake(root), "daily_trend"
    is_too_late = landing_delay_days() > allowed_delay_days
    # Each late row passes through the aggregation as its own group, so the source is read only once.
    key = [*OFFER_KEY, "late_id"]
    cards = silver.with_measures(
        bronze.filter(is_too_late | (col("listing_type") == SALE)), rules
    )
    cards = cards.select(
        *OFFER_KEY,
        "row_id",
        "size_numeric",
        when(is_too_late, col("row_id")).alias("late_id"),
        when(is_too_late, struct(*bronze.columns)).alias("late_card"),
    )
    # In a stream, now() is the batch timestamp, which stays the same when a batch is retried.
    cards = deduplicate_within_arrow_batches(cards, key, "row_id").withColumn(
        "batch_time", now()
    )
    # collect_list sorts by the grouping key. URLs share long prefixes, so a leading hash is faster.
    offers = cards.groupBy(F.hash(*key).alias("key_hash"), *key).agg(
        collect_list(struct("row_id", "size_numeric", "batch_time")).alias("cards"),
        first("late_card").alias("late_card"),
    )

    def compute_trend(sums: DataFrame) -> DataFrame:
        return sums.groupBy("area", "scrape_date").agg(
            _count(SALE).alias("listing_count"),
            _mean_from_sums(SALE, "price").alias("avg_price"),
            _mean_from_sums(SALE, "per_m2").alias("avg_price_per_m2"),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize only the sums and late cards, not the batch's offers.
        sums = materialize(
            _aggregate_changes(_size_changes(batch), rules, "late_card"), "sums"
        )
        is_late = col("late_card").isNotNull()
        quarantine_path = f"{lake.quarantine('too_late_cards')}/batch={batch_id}"
        overwrite_table(sums.filter(is_late).select("late_card.*"), quarantine_path)
        _merge_sums_and_publish(
            sums.filter(~is_late), batch_id, lake, job, compute_trend
        )

    for_each_batch(offers, root, job, process_batch, "update")
    return _read_daily_metrics(bronze, lake, job, _TREND_SCHEMA)


def track_daily_yield(
    sales: DataFrame, rents: DataFrame, root: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Update and return the rental yield per area and day from a sale stream and a rent stream.

    Each stream is filtered to its own listing type. Either may run arbitrarily far ahead: a day
    appears once both streams have rows for it.
    """
    lake, job = Lake(root), "daily_yield"

    def compute_yields(sums: DataFrame) -> DataFrame:
        markets = (
            market.filter_known_areas(sums)
            .groupBy("area", "scrape_date")
            .agg(
                _count(SALE).alias("listing_count"),
                _mean_from_sums(SALE, "price").alias("avg_price"),
                _count(RENT).alias("rent_listing_count"),
                _mean_from_sums(RENT, "price").alias("avg_monthly_rent"),
            )
        )
        return market.with_yield(markets).filter(market.has_sale_and_rent_listings())

    def process_batch(new_offers: DataFrame, batch_id: int) -> None:
        null_size = lit(None).cast("int")
        change_columns = {
            "is_new": lit(True),
            "sign": lit(1),
            "size_numeric": null_size,
        }
        sums = materialize(
            _aggregate_changes(new_offers.withColumns(change_columns), rules), "sums"
        )
        _merge_sums_and_publish(sums, batch_id, lake, job, compute_yields)

    offers = silver.filter_by_listing_type(sales, SALE).select(*OFFER_KEY)
    offers = offers.union(silver.filter_by_listing_type(rents, RENT).select(*OFFER_KEY))
    for_each_batch(
        deduplicate_within_arrow_batches(offers, OFFER_KEY).dropDuplicates(),
        root,
        job,
        process_batch,
    )
    return _read_daily_metrics(sales, lake, job, _YIELD_SCHEMA)
