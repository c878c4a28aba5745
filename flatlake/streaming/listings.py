"""Streaming jobs that derive new offers, active periods, price cuts and scores from Bronze rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    inline,
    sort_array,
    struct,
)

from flatlake.jobs.valuation import load_price_model
from flatlake.plans import history, silver
from flatlake.schemas import LISTING_KEY
from flatlake.sources import files
from flatlake.sources.keyed_table import KeyedTable, keep_latest_by_key
from flatlake.sources.lake import Lake
from flatlake.streaming.feeds import read_parquet_stream
from flatlake.streaming.runner import append_to_table, for_each_batch, upsert_each_batch
from flatlake.streaming.thinning import deduplicate_within_arrow_batches

_SPELLS_SCHEMA = """
    listing_type string, listing_id string,
    spells array<struct<first_seen date, last_seen date, days_seen bigint>>
"""
_DAILY_PRICES_SCHEMA = """
    listing_type string, listing_id string, scrape_date date, row_id bigint, price double
"""
_PRICE_CUTS_SCHEMA = """
    listing_type string, listing_id string,
    cuts array<struct<
        scrape_date date, price double, previous_date date, previous_price double,
        cut_percent double
    >>
"""


def append_new_offers(bronze: DataFrame, root: str) -> DataFrame:
    """Append each (listing, price) pair the first time it is seen; return all pairs so far."""
    offers = (
        silver.parse_cards(bronze)
        .select(*LISTING_KEY, col("price_stripped").alias("price"))
        .filter(history.has_listing_id() & col("price").isNotNull())
    )
    partially_deduplicated = deduplicate_within_arrow_batches(offers, offers.columns)
    return append_to_table(partially_deduplicated.dropDuplicates(), root, "new_offers")


def _spells_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(
        spark,
        Lake(root).gold("listing_spells"),
        _SPELLS_SCHEMA,
        keep_latest_by_key(*LISTING_KEY),
    )


def read_spells(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per active period. Any crawl can change is_delisted, so it is derived on read."""
    active_periods = (
        _spells_table(spark, root).read().select(*LISTING_KEY, inline("spells"))
    )
    last_crawl_date = active_periods.agg(F.max("last_seen")).scalar()
    return active_periods.filter(history.has_listing_id()).withColumn(
        "is_delisted", history.is_delisted(last_crawl_date)
    )


def track_spells(bronze: DataFrame, root: str) -> DataFrame:
    """Update each listing's active periods (spells); return one row per period, flagged if delisted.

    The state store holds the days on which each listing was seen. Each batch recomputes and upserts
    the periods of its listings, so a late-arriving day can merge two periods.
    """
    table = _spells_table(bronze.sparkSession, root)

    def with_active_periods(days_seen: DataFrame) -> DataFrame:
        return days_seen.withColumn(
            "spells", history.split_into_active_periods(col("days"))
        )

    upsert_each_batch(
        history.days_seen(bronze),
        root,
        "listing_spells",
        table,
        with_active_periods,
        "update",
    )
    return read_spells(bronze.sparkSession, root)


def _cuts_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(
        spark,
        Lake(root).gold("price_cuts"),
        _PRICE_CUTS_SCHEMA,
        keep_latest_by_key(*LISTING_KEY),
    )


def read_price_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Return the current alerts: one row for each day on which a price fell by 5% or more."""
    return _cuts_table(spark, root).read().select(*LISTING_KEY, inline("cuts"))


def track_price_cuts(bronze: DataFrame, root: str) -> DataFrame:
    """Update and return each listing's price cuts.

    The first query deduplicates each batch to one price per listing and day. This keeps the second
    query's state, a listing's prices, small however often the listing is promoted. The second query
    upserts the alerts of the affected listings, so a late row can add, change or retract alerts.
    """
    spark = bronze.sparkSession
    prices_path = Lake(root).state("daily_prices", "feed")
    files.make_folder(spark, prices_path)

    def append_daily_prices(batch: DataFrame, _: int) -> None:
        # A retried batch appends the same prices again; collect_set below deduplicates them.
        history.daily_prices(batch).write.parquet(prices_path, mode="append")

    def detect_price_cuts(listings: DataFrame) -> DataFrame:
        # Prices are never evicted, so a listing with a narrow price range has no alert to retract.
        max_cut_percent = history.price_cut_percent(
            array_min("prices.price"), array_max("prices.price")
        )
        cuts = history.price_cuts(col("prices"))
        return listings.filter(max_cut_percent.isNotNull()).withColumn("cuts", cuts)

    for_each_batch(bronze, root, "daily_prices", append_daily_prices)
    prices = sort_array(collect_set(struct("scrape_date", "row_id", "price"))).alias(
        "prices"
    )
    listings = (
        read_parquet_stream(spark, prices_path, _DAILY_PRICES_SCHEMA)
        .groupBy(*LISTING_KEY)
        .agg(prices)
    )
    upsert_each_batch(
        listings,
        root,
        "price_cuts",
        _cuts_table(spark, root),
        detect_price_cuts,
        "update",
    )
    return read_price_cuts(spark, root)


def score_incoming_listings(bronze: DataFrame, root: str) -> DataFrame:
    """Score incoming sale cards with the serving price model; return all cards scored so far."""
    model = load_price_model(bronze.sparkSession, root)
    return append_to_table(model.score_cards(bronze), root, "scored_cards")
