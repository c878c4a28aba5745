"""Ingest listings into the lake: stored pages to Bronze files, and Bronze to Silver.

Every job is idempotent and overwrites only the daily partitions it processes.
"""

import logging
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatlake.jobs.rules_log import record_rules
from flatlake.plans import bronze, crawl, silver
from flatlake.plans.crawl import DEFAULT_CRAWL_SETTINGS, CrawlSettings
from flatlake.plans.silver import DEFAULT_RULES, CleaningRules
from flatlake.schemas import BRONZE_COLUMNS, require_columns
from flatlake.sources import bronze_files
from flatlake.sources.lake import Lake
from flatlake.sources.partitions import overwrite_partitions, overwrite_table
from flatlake.sources.run_log import StageLog
from flatlake.sources.scratch import materialize, scratch_scope
from flatlake.sources.silver_store import (
    DayPartition,
    between,
    collect_partitions,
    list_silver_partitions,
    write_silver,
)
from flatlake.sources.tables import spread

log = logging.getLogger(__name__)

FAILED_PAGES = "_failed_pages"


@dataclass(frozen=True)
class CrawlResult:
    """The saved cards, their count per partition, and the planned pages that failed to fetch."""

    cards: DataFrame
    cards_saved: dict[DayPartition, int]
    failed_pages: DataFrame


def _to_date_partitions(days: Collection[DayPartition]) -> set[tuple[date]]:
    """Convert ``days`` to partition keys for a table partitioned by date only."""
    return {(day,) for _, day in days}


def extract_cards(
    pages: DataFrame,
    searches: DataFrame,
    folder: str,
    dates: Collection[date] | None = None,
    settings: CrawlSettings = DEFAULT_CRAWL_SETTINGS,
) -> CrawlResult:
    """Extract cards from the planned pages for ``dates`` (default: all) into Bronze files.

    Planned pages that failed are written to ``_failed_pages`` in ``folder``, partitioned by date.
    """
    if dates is not None:
        pages = pages.filter(col("scrape_date").isin(list(dates)))
    fetches = crawl.parse_fetches(
        spread(pages), crawl.build_search_lookup(searches), landing_cards=False
    )
    fetches = crawl.materialize_parsed(fetches, "fetches")
    partitions = collect_partitions(fetches)
    plan = materialize(crawl.plan_pages(fetches, settings), "plan")

    failed_pages = materialize(crawl.missing_pages(plan, fetches), "failed")
    overwrite_partitions(
        failed_pages,
        f"{folder}/{FAILED_PAGES}",
        ["scrape_date"],
        _to_date_partitions(partitions),
    )
    log.info(
        "%d planned pages failed; see %s/%s", failed_pages.count(), folder, FAILED_PAGES
    )

    cards = crawl.planned_cards(plan, fetches)
    bronze_files.write_cards(cards, folder, owned=partitions)
    counts = {
        row[:2]: row[2] for row in crawl.count_planned_cards(plan, fetches).collect()
    }
    saved_counts = {partition: counts.get(partition, 0) for partition in partitions}
    for (listing_type, day), count in saved_counts.items():
        log.info("saved %d %s cards for %s", count, listing_type, day)
    return CrawlResult(cards, saved_counts, failed_pages)


def clean_files(
    spark: SparkSession,
    root: str,
    dates: Collection[date] | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> dict[str, int]:
    """Clean Bronze files for ``dates`` (default: all) into Silver; return line counts by status.

    Malformed lines go to the quarantine table 'bronze_lines' and never fail the job. Files whose
    names do not match the listing type and date pattern, such as partial uploads, are skipped.
    """
    input_files = bronze_files.find_files(spark, Lake(root).bronze, dates)
    partitions = set(input_files.values())
    quarantine_path = Lake(root).quarantine("bronze_lines")
    record_rules(spark, root, rules)
    with scratch_scope(spark):
        scanned_df = bronze.materialize_scan(
            bronze_files.read_lines(spark, input_files)
        )
        rejected_df = bronze.get_rejected_lines(scanned_df)
        valid_df = bronze.get_valid_records(scanned_df)
        overwrite_partitions(
            rejected_df,
            quarantine_path,
            ["scrape_date"],
            _to_date_partitions(partitions),
        )
        offers = bronze.with_unique_ids(silver.deduplicate_offers(valid_df, rules))
        write_silver(silver.enrich_offers(offers, rules), root, owned=partitions)
        line_counts = dict(scanned_df.groupBy("status").count().collect())
    log.info("cleaned %d files; lines by status: %s", len(input_files), line_counts)
    return line_counts


def validate_lines(lines: DataFrame, root: str) -> DataFrame:
    """Validate raw lines and overwrite the quarantine table 'screened_lines' with the rejects."""
    scanned_df = bronze.materialize_scan(lines)
    overwrite_table(
        bronze.get_rejected_lines(scanned_df), Lake(root).quarantine("screened_lines")
    )
    return scanned_df


def build_silver(
    bronze_df: DataFrame,
    root: str,
    start: date | None = None,
    end: date | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Overwrite the Silver partitions from ``start`` to ``end`` with cleaned Bronze rows.

    An omitted bound defaults to the input's earliest or latest date. Existing partitions in the
    range that have no input rows are emptied.
    """
    require_columns(bronze_df, BRONZE_COLUMNS, "Bronze input")
    spark = bronze_df.sparkSession
    cards = between(bronze_df, start, end)
    target_partitions = set()
    if existing_partitions := list_silver_partitions(spark, root):
        target_partitions = set(collect_partitions(cards))
        first_date = start or min(
            (day for _, day in target_partitions), default=date.max
        )
        last_date = end or max((day for _, day in target_partitions), default=date.min)
        target_partitions |= {
            day for day in existing_partitions if first_date <= day[1] <= last_date
        }
    record_rules(spark, root, rules)
    write_silver(
        silver.clean(cards, rules, gathered=True),
        root,
        target_partitions,
        gathered=True,
    )


def reprocess_day(
    bronze_df: DataFrame, root: str, day: date, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Reprocess one day, e.g. after late-arriving rows, without touching other days' files.

    The day is overwritten for all listing types, so ``bronze_df`` must contain all of its cards.
    """
    build_silver(bronze_df, root, day, day, rules)


def ingest_days(
    pages: DataFrame,
    searches: DataFrame,
    root: str,
    dates: Collection[date] | None = None,
    run_id: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    settings: CrawlSettings = DEFAULT_CRAWL_SETTINGS,
) -> None:
    """Run the daily ingest for ``dates`` (default: all): write Bronze files, then clean them.

    A failed stage raises and stops the run. Restarting with the same ``run_id`` skips completed
    stages; without a ``run_id``, both stages rerun and produce the same result.
    """
    spark, lake = pages.sparkSession, Lake(root)
    stage_log = StageLog(spark, lake.run("daily_ingest", run_id or uuid.uuid4().hex))
    with scratch_scope(spark):
        stage_log.run(
            "bronze",
            lambda: extract_cards(pages, searches, lake.bronze, dates, settings),
        )
    stage_log.run("silver", lambda: clean_files(spark, root, dates, rules))
