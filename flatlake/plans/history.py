"""Track each listing's history by id across scrape dates.

Observations are reduced to one row per listing, or per listing and day, before any window function
or array aggregation. This bounds each listing's data by the number of days, even if it was
promoted heavily.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    median,
    min_by,
    nullif,
    posexplode,
    product,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from flatlake.functions import location
from flatlake.operators.dedup import keep_first_per_key, keep_last_per_key
from flatlake.plans.market import filter_known_areas, fill_unknown_area
from flatlake.plans.reports import is_deal
from flatlake.plans.silver import (
    DEFAULT_RULES,
    CleaningRules,
    filter_by_listing_type,
    parse_cards,
)
from flatlake.schemas import LISTING_KEY, SALE, column_names

# A listing not seen for more than this many days is considered delisted.
DELISTED_AFTER_DAYS = 7
MIN_CUT_PERCENT = 5
OUTCOME_HORIZONS = (1, 3, 7, 14, 28)

LISTING_STATE_SCHEMA = """
    listing_type string, listing_id string, url string, area string, is_compound int,
    price_numeric double, size_numeric int, bedrooms_numeric int, first_seen date, last_seen date,
    sightings bigint, row_id bigint
"""


def _listing_date_window() -> WindowSpec:
    return Window.partitionBy(*LISTING_KEY).orderBy("scrape_date")


def with_listing_id(bronze: DataFrame) -> DataFrame:
    """Add listing_id, which is null if no id can be extracted from the URL."""
    return bronze.withColumn(
        "listing_id", nullif(location.listing_id(col("url")), lit(""))
    )


def has_listing_id() -> Column:
    return col("listing_id") != ""


def get_latest_listing_states(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES, kept: Sequence[str] = ()
) -> DataFrame:
    """Return each listing's latest state, with first and last seen dates and observation count."""
    cards = bronze.withColumn("listing_id", location.listing_id(col("url"))).filter(
        has_listing_id()
    )
    latest_cards = keep_last_per_key(
        cards,
        LISTING_KEY,
        ["scrape_date", "row_id"],
        first_seen=F.min("scrape_date"),
        last_seen=F.max("scrape_date"),
        sightings=count("*"),
    )
    return parse_cards(latest_cards, rules).select(
        *column_names(LISTING_STATE_SCHEMA), *kept
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge partial states into one row per listing, independent of arrival order."""
    return keep_last_per_key(
        states,
        LISTING_KEY,
        ["last_seen", "row_id"],
        first_seen=F.min("first_seen"),
        sightings=F.sum("sightings"),
    )


def daily_prices(bronze: DataFrame, *kept: str) -> DataFrame:
    """Return the last positive price per listing and day."""
    priced_cards = parse_cards(bronze).filter(
        has_listing_id() & (col("price_numeric") > 0)
    )
    price = col("price_numeric").alias("price")
    prices = priced_cards.select(*LISTING_KEY, "scrape_date", "row_id", price, *kept)
    return keep_last_per_key(prices, [*LISTING_KEY, "scrape_date"], ["row_id"])


def with_previous_price(prices: DataFrame) -> DataFrame:
    """Add previous_date and previous_price from the listing's preceding daily price row."""
    return prices.withColumns(
        {
            "previous_date": lag("scrape_date").over(_listing_date_window()),
            "previous_price": lag("price").over(_listing_date_window()),
        }
    )


def build_price_versions(prices: DataFrame) -> DataFrame:
    """Build SCD Type 2 price history; valid_to is exclusive, and null for the current version."""
    changes = with_previous_price(prices).filter(
        ~col("price").eqNullSafe(col("previous_price"))
    )
    return changes.select(
        *LISTING_KEY,
        row_number().over(_listing_date_window()).alias("version_no"),
        "price",
        "previous_price",
        col("scrape_date").alias("valid_from"),
        lead("scrape_date").over(_listing_date_window()).alias("valid_to"),
    )


def price_cut_percent(price: Column, previous: Column) -> Column:
    """Return the percentage drop from the previous price, or null unless it is at least 5%."""
    # Compare using small integer factors so that a cut of exactly 5% is not lost to rounding.
    factor = 100 // MIN_CUT_PERCENT
    return when(
        price * factor <= previous * (factor - 1), (previous - price) / previous * 100
    )


def price_cuts(prices: Column) -> Column:
    """Find cuts of at least 5% in a listing's sorted array of (scrape_date, row_id, price).

    If a day has multiple prices, the last one is used.
    """

    def is_last_of_day(entry: Column, index: Column) -> Column:
        return ~get(prices, index + 1)["scrape_date"].eqNullSafe(entry["scrape_date"])

    def find_cuts(daily_entries: Column) -> Column:
        def build_price_change(current: Column, index: Column) -> Column:
            previous = get(daily_entries, index - 1)
            return struct(
                current["scrape_date"].alias("scrape_date"),
                current["price"].alias("price"),
                previous["scrape_date"].alias("previous_date"),
                previous["price"].alias("previous_price"),
                price_cut_percent(current["price"], previous["price"]).alias(
                    "cut_percent"
                ),
            )

        return F.filter(
            transform(daily_entries, build_price_change),
            lambda change: change["cut_percent"].isNotNull(),
        )

    # Bind the filtered array to a lambda variable so it is evaluated once, not once per element.
    return transform(array(F.filter(prices, is_last_of_day)), find_cuts)[0]


def summarise_price_cuts(bronze: DataFrame) -> DataFrame:
    """Summarise listings with cuts and mean first-cut size and timing per listing type and area.

    Each listing is assigned to the area of its latest priced card.
    """
    prices = with_previous_price(daily_prices(bronze, "area"))
    prices = prices.withColumn(
        "cut", price_cut_percent(col("price"), col("previous_price"))
    )
    cut_date = when(col("cut").isNotNull(), col("scrape_date"))
    listings = prices.groupBy(*LISTING_KEY).agg(
        max_by("area", "scrape_date").alias("area"),
        min_by("cut", cut_date).alias("first_cut"),
        datediff(F.min(cut_date), F.min("scrape_date")).alias("days_to_cut"),
    )
    markets = fill_unknown_area(listings).groupBy("listing_type", "area")
    return markets.agg(
        count("*").alias("listing_count"),
        count("first_cut").alias("cut_listings"),
        avg("first_cut").alias("avg_first_cut_percent"),
        avg("days_to_cut").alias("avg_days_to_first_cut"),
    )


def days_seen(bronze: DataFrame) -> DataFrame:
    """Collect each listing's distinct scrape dates into an ascending ``days`` array.

    Cards without an id are kept under a null id because they still show that a day was crawled.
    """
    days = sort_array(collect_set("scrape_date")).alias("days")
    return with_listing_id(bronze).groupBy(*LISTING_KEY).agg(days)


def split_into_active_periods(days: Column) -> Column:
    """Sessionize ascending dates into (first_seen, last_seen, days_seen) at gaps of over a week."""

    def build_period(
        first_seen: Column, last_seen: Column, day_count: Column
    ) -> Column:
        return struct(
            first_seen.alias("first_seen"),
            last_seen.alias("last_seen"),
            day_count.cast("bigint").alias("days_seen"),
        )

    def add_day(periods: Column, day: Column) -> Column:
        last_period = try_element_at(periods, lit(-1))
        earlier_periods = F.slice(periods, 1, size(periods) - 1)
        return when(
            datediff(day, last_period["last_seen"]) <= DELISTED_AFTER_DAYS,
            array_append(
                earlier_periods,
                build_period(
                    last_period["first_seen"], day, last_period["days_seen"] + 1
                ),
            ),
        ).otherwise(array_append(periods, build_period(day, day, lit(1))))

    initial_periods = array().cast(
        "array<struct<first_seen:date,last_seen:date,days_seen:bigint>>"
    )
    return aggregate(days, initial_periods, add_day)


def is_delisted(last_crawl: Column) -> Column:
    return datediff(last_crawl, "last_seen") > DELISTED_AFTER_DAYS


def compute_inventory_flow(bronze: DataFrame) -> DataFrame:
    """Count new, retained, returning and removed listings per listing type and crawl date."""
    observations = days_seen(bronze).select(
        "*", posexplode("days").alias("at", "scrape_date")
    )
    # Pre-aggregate by previous seen date so the table size depends on dates, not on listings.
    date_pair_counts = (
        observations.withColumn("seen_before", get("days", col("at") - 1))
        .groupBy("listing_type", "scrape_date", "seen_before")
        .agg(count("listing_id").alias("listings"))
    )
    crawl_window = Window.partitionBy("listing_type").orderBy(unix_date("scrape_date"))
    previous_crawl = F.max("scrape_date").over(
        crawl_window.rangeBetween(Window.unboundedPreceding, -1)
    )

    def count_listings_if(condition: Column) -> Column:
        return F.sum(when(condition, col("listings")).otherwise(0))

    previous_seen_date = col("seen_before")
    flow = (
        date_pair_counts.withColumn("previous_crawl", previous_crawl)
        .groupBy("listing_type", "scrape_date")
        .agg(
            F.sum("listings").alias("seen"),
            count_listings_if(previous_seen_date.isNull()).alias("new_listings"),
            count_listings_if(previous_seen_date == col("previous_crawl")).alias(
                "stayed"
            ),
            count_listings_if(previous_seen_date < col("previous_crawl")).alias(
                "came_back"
            ),
        )
    )
    return flow.withColumn("gone", lag("seen", 1, 0).over(crawl_window) - col("stayed"))


def compute_time_on_market(states: DataFrame, last_crawl: Column) -> DataFrame:
    """Compute days on market for closed and open listings per listing type and area."""
    days_on_market = datediff("last_seen", "first_seen") + 1
    is_closed = is_delisted(last_crawl)
    durations = fill_unknown_area(states).withColumns(
        {
            "days_closed": when(is_closed, days_on_market),
            "days_open": when(~is_closed, days_on_market),
        }
    )
    return durations.groupBy("listing_type", "area").agg(
        count("*").alias("listing_count"),
        count("days_closed").alias("closed_listings"),
        avg("days_closed").alias("avg_days_closed"),
        # The median stores one counter per distinct duration, not one value per listing.
        median("days_closed").alias("median_days_closed"),
        avg("days_open").alias("avg_days_open"),
    )


def compute_survival_curves(states: DataFrame, last_crawl: Column) -> DataFrame:
    """Compute Kaplan-Meier survival curves of days on market per listing type and area.

    A mean over closed listings is biased low because slow-moving listings are still open. Here,
    open listings are right-censored: they are ``at_risk`` while observed and never count as closed.
    A delisting takes a week to confirm, so the last week is excluded for all listings.
    """
    censor_date = date_sub(last_crawl, DELISTED_AFTER_DAYS + 1)
    duration = (datediff("followed_until", "first_seen") + 1).alias("days")
    event_counts = (
        fill_unknown_area(states)
        .withColumn("followed_until", least("last_seen", censor_date))
        .filter(col("first_seen") <= col("followed_until"))
        .withColumn("is_closed", is_delisted(last_crawl))
        .groupBy("listing_type", "area", duration)
        .agg(
            count("*").alias("at_risk"), count_if("is_closed").alias("closed_listings")
        )
    )
    market_window = Window.partitionBy("listing_type", "area")
    curves = event_counts.withColumn(
        "at_risk", F.sum("at_risk").over(market_window.orderBy(desc("days")))
    )
    conditional_survival = 1 - col("closed_listings") / col("at_risk")
    return curves.withColumn(
        "still_listed_share",
        product(conditional_survival).over(market_window.orderBy("days")),
    )


def deal_outcomes(
    scores: DataFrame,
    states: DataFrame,
    last_crawl: Column,
    horizons: Sequence[int] = OUTCOME_HORIZONS,
) -> DataFrame:
    """Compare delisting rates per horizon for listings first scored as deals and all others.

    A listing is included only if it is old enough to confirm a delisting within the horizon.
    """
    scores = scores.filter(has_listing_id()).select(
        "listing_id", "scrape_date", "row_id", "area", is_deal().alias("is_deal")
    )
    first_scores = filter_known_areas(
        keep_first_per_key(scores, ["listing_id"], ["scrape_date", "row_id"])
    )
    listings = first_scores.join(
        filter_by_listing_type(states, SALE).select("listing_id", "last_seen"),
        "listing_id",
    )
    listings = listings.withColumn("followed_days", datediff(last_crawl, "scrape_date"))

    def count_outcomes(horizon: int) -> Column:
        is_eligible = col("followed_days") >= horizon + DELISTED_AFTER_DAYS
        is_closed = is_eligible & (datediff("last_seen", "scrape_date") < horizon)
        cohorts = {"": lit(True), "deal_": col("is_deal"), "other_": ~col("is_deal")}
        return struct(
            lit(horizon).alias("horizon_days"),
            *(
                count_if(in_cohort & condition).alias(prefix + name)
                for prefix, in_cohort in cohorts.items()
                for name, condition in (("listings", is_eligible), ("gone", is_closed))
            ),
        )

    outcomes = listings.agg(array(*map(count_outcomes, horizons)).alias("rows")).select(
        inline("rows")
    )
    return outcomes.withColumns(
        {
            f"{cohort}_gone_share": try_divide(f"{cohort}_gone", f"{cohort}_listings")
            for cohort in ("deal", "other")
        }
    )


def last_crawl_date(bronze: DataFrame) -> Column:
    """Return the latest scrape_date as a scalar subquery."""
    return bronze.agg(F.max("scrape_date")).scalar()
