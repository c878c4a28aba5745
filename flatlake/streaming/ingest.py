"""Streaming ingestion of fetched pages into a card table, and of raw lines into Silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatlake.jobs.rules_log import record_rules
from flatlake.operators.dedup import keep_last_per_key, exclude_known_keys
from flatlake.plans import bronze, crawl, silver
from flatlake.plans.silver import DEFAULT_RULES, CleaningRules
from flatlake.schemas import CARD_SCHEMA, CARD_TEXT_COLUMNS, OFFER_KEY
from flatlake.sources import silver_store
from flatlake.sources.keyed_table import KeyedTable
from flatlake.sources.lake import Lake
from flatlake.sources.partitions import overwrite_table
from flatlake.sources.tables import spread
from flatlake.streaming.runner import for_each_batch, upsert_each_batch

_PAGE_SCHEMA = f"""
    search_id bigint, scrape_date date, page_no int, fetch_id bigint, fetched_at timestamp_ntz,
    listing_type string, cards array<struct<{CARD_SCHEMA}>>
"""


def ingest_lines_to_silver(
    lines: DataFrame, root: str, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Append new offers to Silver from a stream of file_name and line_text rows.

    Silver itself serves as the deduplication state: each batch is checked against the partitions
    it affects, which also makes retries idempotent. Unexpected and malformed lines go to the
    quarantine table 'streamed_lines'.
    """
    lake = Lake(root)
    silver_store.create_silver(lines.sparkSession, root)
    record_rules(lines.sparkSession, root, rules)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        scanned_lines = bronze.materialize_scan(batch)
        quarantine_path = f"{lake.quarantine('streamed_lines')}/batch={batch_id}"
        overwrite_table(bronze.get_rejected_lines(scanned_lines), quarantine_path)

        records = bronze.get_valid_records(scanned_lines)
        partitions = silver_store.collect_partitions(records)
        existing_offers = silver_store.on_days(
            silver_store.read_silver(batch.sparkSession, root), partitions
        )
        new_offers = exclude_known_keys(
            silver.deduplicate_offers(records, rules), existing_offers, OFFER_KEY
        )
        new_offers = bronze.with_unique_ids(new_offers, existing_offers)
        silver_store.append_silver(
            silver.enrich_offers(new_offers, rules), root, partitions
        )

    for_each_batch(lines, root, "silver_stream", process_batch)


def _get_latest_fetches(fetches: DataFrame) -> DataFrame:
    return keep_last_per_key(fetches, crawl.PAGE_KEY, crawl.FETCH_ORDER)


def _pages_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(
        spark, Lake(root).gold("page_cards"), _PAGE_SCHEMA, _get_latest_fetches
    )


def read_page_cards(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per card from the pages stored by ``ingest_page_cards``."""
    pages = _pages_table(spark, root).read()
    cards = crawl.explode_cards(pages, *crawl.PAGE_KEY, "fetch_id", "listing_type")
    return cards.select(
        *crawl.PAGE_KEY, "card_no", "fetch_id", "listing_type", *CARD_TEXT_COLUMNS
    )


def ingest_page_cards(pages: DataFrame, searches: DataFrame, root: str) -> DataFrame:
    """Upsert the cards of each result page's latest successful fetch; return one row per card.

    Each page is stored as one row with an array of cards, so a newer fetch replaces all of them at
    once, even if it has no cards.
    """
    table = _pages_table(pages.sparkSession, root)
    search_lookup = crawl.build_search_lookup(searches)

    def parse_latest_fetches(batch: DataFrame) -> DataFrame:
        return _get_latest_fetches(crawl.parse_fetches(spread(batch), search_lookup))

    result_pages = pages.filter(
        crawl.is_successful_fetch() & col("page_no").isNotNull()
    )
    with crawl.limit_page_batch_size(pages.sparkSession):
        upsert_each_batch(result_pages, root, "page_cards", table, parse_latest_fetches)
    return read_page_cards(pages.sparkSession, root)
