"""Build page plans, listing cards and crawl health metrics from stored crawler responses.

Pages are parsed before any join or deduplication, so raw HTML is never shuffled.
"""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    least,
    length,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from flatlake.functions.html_cards import read_cards, result_count_digits
from flatlake.functions.urls import resolve_link
from flatlake.operators.dedup import keep_last_per_key
from flatlake.operators.lookup import Lookup
from flatlake.schemas import CARD_TEXT_COLUMNS
from flatlake.session import session_setting
from flatlake.sources.scratch import materialize

PAGE_KEY = ("search_id", "scrape_date", "page_no")
FETCH_ORDER = ("fetched_at", "fetch_id")

_HTTP_OK = 200
_MAX_COUNT_DIGITS = 18
_PAGE_BATCH_CONFIG = ("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


@dataclass(frozen=True)
class CrawlSettings:
    """Pagination settings: the maximum result pages per search and the cards per full page."""

    page_limit: int = 30
    cards_per_page: int = 20

    def __post_init__(self):
        if self.page_limit < 1 or self.cards_per_page < 1:
            raise ValueError("the page limit and the cards per page must be at least 1")


DEFAULT_CRAWL_SETTINGS = CrawlSettings()


def is_successful_fetch() -> Column:
    return col("status_code") == _HTTP_OK


def build_search_lookup(searches: DataFrame) -> Lookup:
    return Lookup(searches, ["search_id"])


def parse_fetches(
    pages: DataFrame, searches: Lookup, landing_cards: bool = True
) -> DataFrame:
    """Replace the HTML with parsed columns and join the search settings, dropping unknown searches.

    ``cards`` is an array of structs with the six card text fields, empty for a failed fetch.
    ``result_count`` is the total reported by a landing page. If ``landing_cards`` is false,
    landing pages are parsed only for that count.
    """
    html = when(is_successful_fetch(), col("html"))
    count_digits = col("result_count")
    landing_html = when(col("page_no").isNull(), html)
    if not landing_cards:
        html = when(col("page_no").isNotNull(), html)
    parsed_cols = {
        "cards": read_cards(html),
        "result_count": result_count_digits(landing_html),
    }

    def resolve_card_url(card: Column) -> Column:
        url = resolve_link(col("base_url"), card["link"])
        return card.withField("url", url).dropFields("link")

    normalized_cols = {
        "result_count": when(
            length(count_digits) <= _MAX_COUNT_DIGITS, count_digits.cast("bigint")
        ),
        "cards": transform("cards", resolve_card_url),
    }
    return searches.join(pages.withColumns(parsed_cols).drop("html")).withColumns(
        normalized_cols
    )


def limit_page_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches to a few megabytes.

    A Python worker holds several copies of a batch and its cards outside Spark-managed memory.
    """
    return session_setting(spark, *_PAGE_BATCH_CONFIG)


def create_small_batch_session(spark: SparkSession) -> SparkSession:
    """Clone the session with a permanently small Arrow batch size, for lazily evaluated results."""
    session = spark.newSession()
    # Creating a session also activates it, so restore the caller's as the active session.
    SparkSession(spark.sparkContext, spark._jsparkSession)
    for name, value in [*spark.conf.getAll.items(), _PAGE_BATCH_CONFIG]:
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def materialize_parsed(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` derived from ``parse_fetches`` using small Arrow batches."""
    with limit_page_batch_size(rows.sparkSession):
        return materialize(rows, label)


def explode_cards(fetches: DataFrame, *kept: str) -> DataFrame:
    """Return one row per card with the ``kept`` columns, a 1-based card_no and six text fields."""
    cards = fetches.select(*kept, posexplode("cards").alias("position", "card"))
    text_cols = (col("card")[name].alias(name) for name in CARD_TEXT_COLUMNS)
    return cards.select(*kept, (col("position") + 1).alias("card_no"), *text_cols)


def get_latest_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each page."""
    return keep_last_per_key(
        fetches.filter(is_successful_fetch()), PAGE_KEY, FETCH_ORDER
    )


def plan_pages(
    fetches: DataFrame, settings: CrawlSettings = DEFAULT_CRAWL_SETTINGS
) -> DataFrame:
    """Return the pages each crawl should fetch, based on its landing page's result count."""
    cards_per_page = settings.cards_per_page
    page_limit = settings.page_limit
    total_pages = expr(
        f"(result_count + {cards_per_page - 1:d}) div {cards_per_page:d}"
    )
    page_numbers = sequence(lit(1), least("total_pages", lit(page_limit)).cast("int"))
    page_url = concat(
        "base_url", "search_path", lit("?page="), col("page_no").cast("string")
    )
    return (
        get_latest_successful_fetches(fetches.filter(col("page_no").isNull()))
        .filter(col("result_count") > 0)
        .withColumn("total_pages", total_pages)
        .withColumn("page_no", explode(page_numbers))
        .select(*PAGE_KEY, "result_count", "total_pages", page_url.alias("page_url"))
    )


def missing_pages(plan: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return planned pages that have no successful fetch, with attempt count and last status."""
    attempts = fetches.groupBy(*PAGE_KEY).agg(
        count("*").alias("attempts"),
        count_if(is_successful_fetch()).alias("successes"),
        max_by("status_code", struct(*FETCH_ORDER)).alias("last_status"),
    )
    plan_with_attempts = plan.join(attempts, list(PAGE_KEY), "left").fillna(
        0, ["attempts", "successes"]
    )
    return plan_with_attempts.filter(col("successes") == 0).select(
        *PAGE_KEY, "page_url", "attempts", "last_status"
    )


def _get_planned_fetches(plan: DataFrame, fetches: DataFrame) -> DataFrame:
    latest_fetches = get_latest_successful_fetches(
        fetches.filter(col("page_no").isNotNull())
    )
    return latest_fetches.join(plan, list(PAGE_KEY), "left_semi")


def count_planned_cards(plan: DataFrame, fetches: DataFrame) -> DataFrame:
    """Count ``planned_cards`` per listing type and day without shuffling the card data."""
    card_counts = _get_planned_fetches(
        plan, fetches.withColumn("cards", size("cards.price"))
    )
    return card_counts.groupBy("listing_type", "scrape_date").agg(
        F.sum("cards").alias("cards")
    )


def planned_cards(plan: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the cards from the latest successful fetch of each planned page."""
    cards = explode_cards(
        _get_planned_fetches(plan, fetches), *PAGE_KEY, "listing_type"
    )
    return cards.select(*PAGE_KEY, "card_no", "listing_type", *CARD_TEXT_COLUMNS)


def compute_coverage(plan: DataFrame, cards: DataFrame) -> DataFrame:
    """Compare each crawl's distinct saved URLs with the result count reported by the site.

    ``is_cut_short`` flags a search that exceeds the page limit and should be split into narrower
    searches. Promoted cards from other searches can push ``covered_share`` above 1.
    """
    crawl_key = ["search_id", "scrape_date"]
    page_counts = plan.groupBy(*crawl_key, "result_count").agg(
        count("*").alias("planned_pages"),
        (count("*") < F.max("total_pages")).alias("is_cut_short"),
    )
    card_counts = cards.groupBy(*crawl_key).agg(
        count("*").alias("cards"), count_distinct("url").alias("urls")
    )
    coverage = page_counts.join(card_counts, crawl_key, "left").fillna(
        0, ["cards", "urls"]
    )
    return coverage.withColumn("covered_share", col("urls") / col("result_count"))


def compute_daily_health(fetches: DataFrame) -> DataFrame:
    """Count failed fetches, empty pages and null card fields per listing type and day.

    Many failures suggest blocking; a spike in nulls for one field suggests a page layout change.
    """

    def count_nulls(field: str) -> Column:
        return F.sum(size(F.filter(col("cards")[field], isnull))).alias(f"no_{field}")

    return fetches.groupBy("listing_type", "scrape_date").agg(
        count("*").alias("fetches"),
        (count("*") - count_if(is_successful_fetch())).alias("failed_fetches"),
        count_if(is_successful_fetch() & (size("cards") == 0)).alias("empty_pages"),
        F.sum(size("cards")).alias("cards"),
        *map(count_nulls, CARD_TEXT_COLUMNS),
    )
