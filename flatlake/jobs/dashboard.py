"""End-to-end pipeline from stored pages to the three dashboard exports."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from flatlake.jobs import gold, ingest, valuation
from flatlake.plans import market
from flatlake.plans.crawl import DEFAULT_CRAWL_SETTINGS, CrawlSettings
from flatlake.plans.silver import DEFAULT_RULES, CleaningRules
from flatlake.sources.csv_exports import read_csv, write_csv
from flatlake.sources.lake import Lake
from flatlake.sources.run_log import CommitLog, StageLog
from flatlake.sources.scratch import scratch_scope
from flatlake.sources.silver_store import read_silver

FILE_NAMES = {
    gold.SALE_TABLE: "sale_gold.csv",
    gold.YIELD_TABLE: "rental_yield.csv",
    gold.FAIR_VALUE_TABLE: "fair_value.csv",
}


def _get_release_log(spark: SparkSession, root: str) -> CommitLog:
    return CommitLog(spark, f"{Lake(root).dashboard}/_releases")


def publish(spark: SparkSession, root: str) -> None:
    """Export the Gold tables to a new directory, and only then commit it as the current release."""
    release_log = _get_release_log(spark, root)
    release_dir = f"release={len(release_log)}"
    for table, file_name in FILE_NAMES.items():
        df = gold.read_gold(spark, root, table)
        is_summary = table != gold.FAIR_VALUE_TABLE
        write_csv(
            df,
            f"{Lake(root).dashboard}/{release_dir}/{file_name}",
            single_file=is_summary,
        )
    release_log.append({"folder": release_dir})


def read_current_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the current release's three exports, keyed by Gold table name."""
    release = _get_release_log(spark, root).last()
    if release is None:
        raise FileNotFoundError(f"nothing has been published in {root}")
    release_dir = f"{Lake(root).dashboard}/{release['folder']}"
    return {
        table: read_csv(spark, f"{release_dir}/{file_name}", gold.EXPORT_SCHEMAS[table])
        for table, file_name in FILE_NAMES.items()
    }


def build_dashboard(
    pages: DataFrame,
    searches: DataFrame,
    root: str,
    settings: CrawlSettings = DEFAULT_CRAWL_SETTINGS,
    rules: CleaningRules = DEFAULT_RULES,
    run_id: str | None = None,
) -> None:
    """Ingest all pages, build Gold, fit the price model, and publish.

    If the run fails, the previous release stays current. Restarting with the same ``run_id`` skips
    completed stages; without a ``run_id``, all stages rerun and produce the same result.
    """
    spark = pages.sparkSession
    run_id = run_id or uuid.uuid4().hex
    ingest.ingest_days(
        pages, searches, root, None, f"dashboard/{run_id}", rules, settings
    )

    def build_gold_tables() -> None:
        # List Silver's files once, so the market tables and the scores use the same snapshot.
        silver_df = read_silver(spark, root)
        gold.publish_markets(
            market.aggregate_sale_market(silver_df),
            market.aggregate_rent_market(silver_df),
            root,
        )
        with scratch_scope(spark):
            valuation.publish_scores(silver_df, root)

    stage_log = StageLog(spark, Lake(root).run("dashboard", run_id))
    stage_log.run("gold", build_gold_tables)
    stage_log.run("release", lambda: publish(spark, root))
