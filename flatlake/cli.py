"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from flatlake.jobs import (
    dashboard,
    gold,
    incremental,
    ingest,
    rebuild,
    repair,
    retraining,
    valuation,
)
from flatlake.plans import reports
from flatlake.plans.crawl import DEFAULT_CRAWL_SETTINGS, CrawlSettings
from flatlake.plans.features import PRICE_FLOOR
from flatlake.plans.market import MIN_LISTINGS
from flatlake.plans.silver import DEFAULT_RULES, CleaningRules
from flatlake.queries.catalog import discover_queries
from flatlake.session import create_cluster_session
from flatlake.streaming import daily_figures, feeds, landed_files
from flatlake.streaming import ingest as stream_ingest
from flatlake.streaming import listings as stream_listings

_STREAMS = (
    "silver",
    "gold",
    "cards",
    "offers",
    "trend",
    "yield",
    "cuts",
    "spells",
    "deals",
)
_FILE_STREAMS = {
    "silver": landed_files.keep_silver_current,
    "gold": landed_files.keep_gold_current,
}

_OPTIONS = {
    "--root": dict(required=True, help="the lake's storage root, as a path or URI"),
    "--pages": dict(required=True, help="Parquet table of stored search pages"),
    "--searches": dict(required=True, help="Parquet table of the crawler's searches"),
    "--bronze": dict(required=True, help="Parquet table of scraped cards"),
    "--requests": dict(required=True, help="Parquet table of homes to price"),
    "--dates": dict(
        nargs="+", type=date.fromisoformat, help="crawl dates (default: all)"
    ),
    "--start": dict(
        type=date.fromisoformat, help="first crawl date (default: the earliest)"
    ),
    "--end": dict(
        type=date.fromisoformat, help="last crawl date (default: the latest)"
    ),
    "--until": dict(
        required=True, type=datetime.fromisoformat, help="load what landed before"
    ),
    "--run-id": dict(help="a restart under the same id skips the finished stages"),
    "--cities": dict(
        nargs="+", default=DEFAULT_RULES.cities, help="city names to find in urls"
    ),
    "--area-words": dict(
        type=int, default=DEFAULT_RULES.area_words, help="words of an area name"
    ),
    "--page-limit": dict(
        type=int,
        default=DEFAULT_CRAWL_SETTINGS.page_limit,
        help="most pages of a search",
    ),
    "--cards-per-page": dict(
        type=int, default=DEFAULT_CRAWL_SETTINGS.cards_per_page, help="on a full page"
    ),
    "--decimal-sizes": dict(
        action="store_true", help="read '120.5' as 121 rather than 1205"
    ),
    "--price-floor": dict(
        type=float, default=PRICE_FLOOR, help="ignore prices up to this"
    ),
    "--min-listings": dict(
        type=int, default=MIN_LISTINGS, help="hide areas with fewer listings"
    ),
    "--min-discount": dict(
        type=int, default=reports.MIN_DISCOUNT, help="percent below estimate"
    ),
    "--feed": dict(
        help="folder in which Parquet files land (default: the lake's Bronze files)"
    ),
    "--with": dict(
        dest="second", help="for cards the searches table; for yield a rent feed"
    ),
    "--files-per-batch": dict(
        type=int, help="bound on a batch (default: all that has landed)"
    ),
    "--data-dir": dict(required=True, help="folder of the raw tables"),
    "--output": dict(help="write the whole result to this new Parquet folder"),
    "--rows": dict(
        type=int, default=20, help="rows to print when there is no --output"
    ),
    "page": dict(choices=("overview", "yield", "deals")),
    "job": dict(choices=_STREAMS),
    "name": dict(
        choices=sorted(discover_queries()), metavar="name", help="one of: %(choices)s"
    ),
}
_RULE_OPTIONS = ("--cities", "--area-words", "--decimal-sizes")
_CRAWL_OPTIONS = (
    "--pages",
    "--searches",
    "--page-limit",
    "--cards-per-page",
    "--run-id",
)
_RESULT_OPTIONS = ("--output", "--rows")


def _build_cleaning_rules(args: Namespace) -> CleaningRules:
    return CleaningRules(tuple(args.cities), args.area_words, args.decimal_sizes)


def _build_crawl_settings(args: Namespace) -> CrawlSettings:
    return CrawlSettings(args.page_limit, args.cards_per_page)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Run the daily ingestion from stored pages through Bronze to Silver."""
    tables = map(spark.read.parquet, (args.pages, args.searches))
    ingest.ingest_days(
        *tables,
        args.root,
        args.dates,
        args.run_id,
        _build_cleaning_rules(args),
        _build_crawl_settings(args),
    )


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline from stored pages to the three published dashboard files."""
    tables = map(spark.read.parquet, (args.pages, args.searches))
    dashboard.build_dashboard(
        *tables,
        args.root,
        _build_crawl_settings(args),
        _build_cleaning_rules(args),
        args.run_id,
    )


def _run_clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the lake's Bronze files into Silver."""
    ingest.clean_files(spark, args.root, args.dates, _build_cleaning_rules(args))


def _run_silver(spark: SparkSession, args: Namespace) -> None:
    """Clean a table of scraped cards into Silver."""
    bronze_df = spark.read.parquet(args.bronze)
    ingest.build_silver(
        bronze_df, args.root, args.start, args.end, _build_cleaning_rules(args)
    )


def _run_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update Silver, sale Gold and the current listings from newly landed cards."""
    bronze_df = spark.read.parquet(args.bronze)
    incremental.refresh_sale_gold(
        bronze_df, args.root, args.until, _build_cleaning_rules(args)
    )
    incremental.update_current_listings(
        bronze_df, args.root, args.until, _build_cleaning_rules(args)
    )


def _run_gold(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the sale metrics, the rental yields and their exports."""
    gold.build_gold(spark, args.root)


def _run_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver, Gold and the exports from all Bronze files."""
    rebuild.rebuild_lake(spark, args.root, args.run_id, _build_cleaning_rules(args))


def _run_repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing columns in old Silver partitions and remove duplicate rows."""
    repair.repair_silver(spark, args.root, _build_cleaning_rules(args))


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the price model, and export every listing's fair value."""
    valuation.publish_fair_values(
        spark, args.root, save_model=True, price_floor=args.price_floor
    )


def _run_retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain the price model and promote it if it outperforms the serving version."""
    store = valuation.model_store(spark, args.root)
    retraining.retrain(
        spark.read.parquet(args.bronze), store, args.until, _build_cleaning_rules(args)
    )


def _run_valuation(spark: SparkSession, args: Namespace) -> None:
    """Score home valuation requests with the saved model."""
    valuation.value_requests(spark.read.parquet(args.requests), args.root)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Build the table for one report page from the lake's exports."""
    export_name, build_table, threshold = {
        "overview": (gold.SALE_TABLE, reports.overview_table, args.min_listings),
        "yield": (gold.YIELD_TABLE, reports.yield_table, args.min_listings),
        "deals": (gold.FAIR_VALUE_TABLE, reports.deal_table, args.min_discount),
    }[args.page]
    _write_or_show(
        build_table(gold.read_export(spark, args.root, export_name), threshold), args
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that have landed since its last run."""
    if not args.feed:
        return _FILE_STREAMS[args.job](spark, args.root, _build_cleaning_rules(args))

    def read_feed(path: str) -> DataFrame:
        schema = spark.read.parquet(path).schema
        return feeds.read_parquet_stream(spark, path, schema, args.files_per_batch)

    feed_df, root = read_feed(args.feed), args.root
    match args.job:
        case "silver":
            stream_ingest.ingest_lines_to_silver(
                feed_df, root, _build_cleaning_rules(args)
            )
        case "cards":
            stream_ingest.ingest_page_cards(
                feed_df, spark.read.parquet(args.second), root
            )
        case "offers":
            stream_listings.append_new_offers(feed_df, root)
        case "trend":
            daily_figures.track_daily_trend(
                feed_df, root, rules=_build_cleaning_rules(args)
            )
        case "yield":
            rent_feed_df = read_feed(args.second or args.feed)
            daily_figures.track_daily_yield(
                feed_df, rent_feed_df, root, _build_cleaning_rules(args)
            )
        case "cuts":
            stream_listings.track_price_cuts(feed_df, root)
        case "spells":
            stream_listings.track_spells(feed_df, root)
        case "deals":
            stream_listings.score_incoming_listings(feed_df, root)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of raw tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


_COMMANDS = {
    "ingest": (_run_ingest, "--root", "--dates", *_CRAWL_OPTIONS, *_RULE_OPTIONS),
    "dashboard": (_run_dashboard, "--root", *_CRAWL_OPTIONS, *_RULE_OPTIONS),
    "clean": (_run_clean, "--root", "--dates", *_RULE_OPTIONS),
    "silver": (_run_silver, "--root", "--bronze", "--start", "--end", *_RULE_OPTIONS),
    "catch-up": (_run_catch_up, "--root", "--bronze", "--until", *_RULE_OPTIONS),
    "gold": (_run_gold, "--root"),
    "rebuild": (_run_rebuild, "--root", "--run-id", *_RULE_OPTIONS),
    "repair": (_run_repair, "--root", *_RULE_OPTIONS),
    "train": (_run_train, "--root", "--price-floor"),
    "retrain": (_run_retrain, "--root", "--bronze", "--until", *_RULE_OPTIONS),
    "value": (_run_valuation, "--root", "--requests"),
    "report": (
        _run_report,
        "page",
        "--root",
        "--min-listings",
        "--min-discount",
        *_RESULT_OPTIONS,
    ),
    "stream": (
        _run_stream,
        "job",
        "--root",
        "--feed",
        "--with",
        "--files-per-batch",
        *_RULE_OPTIONS,
    ),
    "query": (_run_query, "name", "--data-dir", *_RESULT_OPTIONS),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(
        "flatlake", description="Jobs on a lake of apartment listings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    if args.run is _run_stream:
        if args.job == "cards" and not args.second:
            parser.error("the cards stream needs the searches table, given as --with")
        if args.job == "gold" and args.feed:
            parser.error(
                "the gold stream watches the lake's Bronze files and takes no --feed"
            )
        if args.job not in _FILE_STREAMS and not args.feed:
            parser.error(f"the {args.job} stream needs a --feed")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job failures propagate, so the process exits with a non-zero status."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or create_cluster_session(), args)
