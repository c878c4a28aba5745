"""Data quality checks on raw input: line validity, schema drift and delivery timeliness."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
)

from flatlake.functions.json_lines import field_types, is_blank, parse_card
from flatlake.functions.measures import landing_delay_days, week_start
from flatlake.schemas import CARD_TEXT_COLUMNS, RENT, SILVER_PARTITION_COLUMNS
from flatlake.sources.bronze_files import parse_file_name
from flatlake.sources.scratch import materialize

OK, BLANK, MALFORMED, STRAY = STATUSES = ("ok", "blank", "malformed", "stray")

# A file record's ID encodes its date, a listing type bit, a hash bucket and its row number within it.
_LOTS, _NUMBERS = 2**18, 2**22
# Tracking this many URLs keeps the top-k sketch's error below 0.2% of a group's rows.
_TRACKED_URLS = 1500
# Each week's per-task sketches are merged in two stages: into this many buckets, then into one.
_SKETCH_BUCKETS = 512


def _has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


@cache
def _build_card_parse_expr() -> Column:
    """Build the parse expression, cached as it takes many JVM calls and every micro-batch uses it."""
    return parse_card(col("line_text"))


def scan_lines(lines_df: DataFrame) -> DataFrame:
    """Add status, listing_type, scrape_date and card fields to rows of file_name and line_text.

    The status is 'stray' if the file name lacks a listing type or a valid date, 'blank' for a blank
    line, 'malformed' for anything but exactly one JSON object, and 'ok' otherwise. Card fields are
    only populated for 'ok' lines.
    """
    listing_type, scrape_date = parse_file_name(col("file_name"))
    enriched_df = lines_df.withColumns(
        {"listing_type": listing_type, "scrape_date": scrape_date}
    )
    has_invalid_file_name = col("scrape_date").isNull()
    # The generator blocks predicate pushdown, so downstream filters do not parse the line again.
    card = explode(array(when(~has_invalid_file_name, _build_card_parse_expr())))
    status = (
        when(has_invalid_file_name, STRAY)
        .when(col("card").isNotNull(), OK)
        .when(is_blank(col("line_text")), BLANK)
        .otherwise(MALFORMED)
    )
    return enriched_df.withColumn("card", card).select(
        *lines_df.columns,
        status.alias("status"),
        "listing_type",
        "scrape_date",
        "card.*",
    )


def materialize_scan(lines_df: DataFrame) -> DataFrame:
    """Materialize the scanned lines for reuse, keeping raw text only for rejected lines."""
    rejected_text = when(_has_status(STRAY, MALFORMED), col("line_text"))
    return materialize(
        scan_lines(lines_df).withColumn("line_text", rejected_text), "scanned"
    )


def get_rejected_lines(scanned_df: DataFrame) -> DataFrame:
    """Return 'stray' and 'malformed' lines with their source file and rejection reason."""
    return scanned_df.filter(_has_status(STRAY, MALFORMED)).select(
        "file_name",
        "line_text",
        col("status").alias("reason"),
        "listing_type",
        "scrape_date",
    )


def get_valid_records(scanned_df: DataFrame) -> DataFrame:
    """Return the 'ok' lines as Bronze rows.

    Files have no load sequence number, so row_id is a provisional hash of the record. This makes
    deduplication independent of how files are split. ``with_unique_ids`` assigns the final IDs.
    """
    row_id = xxhash64(to_json(struct(*CARD_TEXT_COLUMNS))).alias("row_id")
    return scanned_df.filter(_has_status(OK)).select(
        row_id, *SILVER_PARTITION_COLUMNS, *CARD_TEXT_COLUMNS
    )


def with_unique_ids(
    offers_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Assign unique IDs to deduplicated file records, avoiding same-day IDs in ``existing_df``.

    Earlier dates get lower IDs. Each day's records are bucketed by hash and numbered within each
    bucket, so no task processes more than a small fraction of a day.
    """
    bucket = pmod("row_id", lit(_LOTS))
    bucket_window = Window.partitionBy(*SILVER_PARTITION_COLUMNS, bucket).orderBy(
        "row_id", "url", "price"
    )
    row_number = F.row_number().over(bucket_window)
    df = offers_df
    if existing_df is not None:
        max_row_number = F.max(pmod("row_id", lit(_NUMBERS))).alias("last_number")
        offsets_df = broadcast(
            existing_df.groupBy(*SILVER_PARTITION_COLUMNS).agg(max_row_number)
        )
        df = offers_df.join(offsets_df, list(SILVER_PARTITION_COLUMNS), "left")
        row_number += coalesce("last_number", lit(0))
    is_rent = (col("listing_type") == RENT).cast("int")
    partition_prefix = unix_date("scrape_date").cast("bigint") * 2 + is_rent
    row_id = (partition_prefix * _LOTS + bucket) * _NUMBERS + row_number
    return df.withColumn("row_id", row_id).select(*offers_df.columns)


def audit_files(scanned_df: DataFrame) -> DataFrame:
    """Count lines by status, duplicate offers among valid lines, and deliveries for each file."""
    distinct_offers = count_distinct(when(_has_status(OK), struct("url", "price")))
    return scanned_df.groupBy("file_name").agg(
        count("*").alias("line_count"),
        *(
            count_if(_has_status(status)).alias(f"{status}_lines")
            for status in STATUSES
        ),
        (count_if(_has_status(OK)) - distinct_offers).alias("repeated_lines"),
        count_distinct("landed_at").alias("deliveries"),
    )


def detect_schema_drift(scanned_df: DataFrame) -> DataFrame:
    """Return the valid line count and date range for each top-level key and JSON type.

    Missing expected keys are counted under the type 'absent'.
    """
    # Most lines share a few schemas, so aggregate by schema before exploding the fields.
    schemas_df = (
        scanned_df.filter(_has_status(OK))
        .groupBy(field_types(col("line_text")).alias("fields"))
        .agg(
            count("*").alias("line_count"),
            F.min("scrape_date").alias("first_date"),
            F.max("scrape_date").alias("last_date"),
        )
    )
    # The last occurrence of a duplicate key takes precedence, so prepend the 'absent' defaults.
    defaults = [
        struct(lit(name).alias("field_name"), lit("absent").alias("json_type"))
        for name in CARD_TEXT_COLUMNS
    ]
    names = col("fields.field_name")

    def is_last_occurrence(field: Column, idx: Column) -> Column:
        return ~array_contains(
            F.slice(names, idx + 2, size(names)), field["field_name"]
        )

    deduplicated_fields = F.filter("fields", is_last_occurrence)
    is_expected = col("field_name").isin(*CARD_TEXT_COLUMNS)
    return (
        schemas_df.withColumn("fields", concat(array(*defaults), "fields"))
        .select(inline(deduplicated_fields), "line_count", "first_date", "last_date")
        .groupBy("field_name", "json_type", is_expected.alias("is_expected"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def build_delivery_calendar(bronze_df: DataFrame) -> DataFrame:
    """Classify each listing type's daily crawl as missing, late, partly late or on time."""
    deliveries_df = bronze_df.groupBy("listing_type", "scrape_date").agg(
        count("*").alias("row_count"),
        count_if(landing_delay_days() > 0).alias("late_rows"),
        F.max(landing_delay_days()).alias("max_delay_days"),
    )
    deliveries_df = materialize(deliveries_df, "deliveries")
    calendar_df = (
        deliveries_df.agg(
            collect_set("listing_type").alias("types"),
            sequence(F.min("scrape_date"), F.max("scrape_date")).alias("days"),
        )
        .select(explode("types").alias("listing_type"), "days")
        .select("listing_type", explode("days").alias("scrape_date"))
    )
    status = (
        when(col("row_count") == 0, "missing")
        .when(col("late_rows") == col("row_count"), "late")
        .when(col("late_rows") > 0, "partly_late")
        .otherwise("on_time")
    )
    return (
        calendar_df.join(deliveries_df, ["listing_type", "scrape_date"], "left")
        .fillna(0, ["row_count", "late_rows"])
        .withColumn("status", status)
    )


def find_promoted_urls(bronze_df: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find URLs with at least ``min_share`` of a week's rows, using a fixed-size top-k sketch."""
    k = int(1 / min_share) + 1
    max_items_tracked = max(_TRACKED_URLS, k)
    sketch = expr(f"approx_top_k_accumulate(url, {max_items_tracked})").alias("sketch")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
        "sketch"
    )
    top_urls = expr(f"approx_top_k_estimate(sketch, {k})")
    return (
        bronze_df.filter(col("url").isNotNull())
        .withColumn("bundle", spark_partition_id() % _SKETCH_BUCKETS)
        .groupBy("listing_type", week_start().alias("week_start"), "bundle")
        .agg(count("*").alias("rows"), sketch)
        .groupBy("listing_type", "week_start")
        .agg(F.sum("rows").alias("total_rows"), merged_sketch)
        .select("listing_type", "week_start", "total_rows", inline(top_urls))
        .filter(col("count") >= col("total_rows") * min_share)
        .select(
            "listing_type",
            "week_start",
            col("item").alias("url"),
            "total_rows",
            col("count").alias("sightings"),
        )
    )
