"""Test Silver ingestion from every source: the Bronze table, files, stored pages and a stream."""

import re
from pathlib import Path

import pytest

from flatlake.jobs import gold, ingest, rebuild
from flatlake.plans import bronze as bronze_plans
from flatlake.plans import silver
from flatlake.plans.word_votes import detect_language_by_words
from flatlake.queries import bronze, cleaning, crawl, sql, streams
from flatlake.schemas import CARD_TEXT_COLUMNS, OFFER_KEY, SILVER_COLUMNS
from flatlake.sources.lake import Lake
from flatlake.sources.silver_store import read_silver, read_silver_merged, write_silver
from flatlake.sources.tables import read_table
from tests.brute_force import ReferenceCrawl
from tests.support import (
    assert_same_rows,
    card,
    list_data_files,
    day,
    make_fetch,
    make_raw_df,
    group_rows,
    write_bronze_file,
    make_landing_page,
    select_columns,
    make_json_record,
    make_result_page,
    collect_rows,
    search,
    make_sql_runner,
    stopped_at,
    url,
    write_tables,
)

RECORD_COLUMNS = ("listing_type", "scrape_date", *CARD_TEXT_COLUMNS)
DERIVED_COLUMNS = [
    name
    for name in SILVER_COLUMNS
    if name not in ("row_id", "title_language", "copies")
]


@pytest.fixture(scope="module")
def usable_lines(duck):
    return [
        row for row in duck(sql.load_sql("bronze_jsonl_scan")) if row["status"] == "ok"
    ]


def run_sql_on_records(
    statement_name: str, records: list[dict], tmp_dir: Path
) -> list[dict]:
    """Run the named SQL statement with ``records`` as the Bronze table and return its rows."""
    cards = [
        card(row_id) | fields
        for row_id, fields in enumerate(select_columns(records, *RECORD_COLUMNS))
    ]
    return make_sql_runner(write_tables(tmp_dir, bronze_listings=cards))(
        sql.load_sql(statement_name)
    )


def assert_languages_are_codes(rows: list[dict]) -> None:
    for row in rows:
        if any(map(str.isalpha, row["title"] or "")):
            assert re.fullmatch("[a-z]{2}", row["title_language"])
        else:
            assert row["title_language"] is None


def assert_silver_matches_records(
    silver_df, records: list[dict], tmp_dir: Path
) -> None:
    """Assert that each offer appears once, with all columns taken from a single source record."""
    rows = collect_rows(silver_df)
    candidates = group_rows(
        select_columns(
            run_sql_on_records("parsed_cards", records, tmp_dir), *DERIVED_COLUMNS
        ),
        *OFFER_KEY,
    )
    actual_by_key = group_rows(select_columns(rows, *DERIVED_COLUMNS), *OFFER_KEY)
    assert actual_by_key.keys() == candidates.keys()
    for key, (actual_row,) in actual_by_key.items():
        assert actual_row in candidates[key]
    assert_languages_are_codes(rows)


def test_silver_from_bronze_table(spark, data_dir, duck):
    rows = collect_rows(cleaning.silver_listings(spark, data_dir))
    expected = duck(sql.load_sql("silver_rows"))
    assert_same_rows(
        select_columns(rows, "row_id", *DERIVED_COLUMNS),
        select_columns(expected, "row_id", *DERIVED_COLUMNS),
    )
    assert_languages_are_codes(rows)


@pytest.mark.parametrize(
    "query", [bronze.bronze_to_silver, streams.stream_bronze_to_silver]
)
def test_silver_from_jsonl_files(spark, data_dir, usable_lines, tmp_path, query):
    assert_silver_matches_records(query(spark, data_dir), usable_lines, tmp_path)


def test_silver_from_stored_pages(spark, data_dir, tmp_path):
    cards = ReferenceCrawl(data_dir).planned_cards()
    assert_silver_matches_records(crawl.daily_ingest(spark, data_dir), cards, tmp_path)


def test_language_detection_is_unchanged_when_word_list_exceeds_inline_limit(
    spark, data_dir, duck
):
    tables = (
        read_table(spark, data_dir, name)
        for name in ("bronze_listings", "language_words")
    )
    expected = duck(sql.load_sql("title_language_by_words"))
    assert_same_rows(detect_language_by_words(*tables, inline_words=10), expected)


def test_cleaning_rules_configure_city_area_and_size_parsing(spark):
    cards_df = make_raw_df(
        spark, [card(1, url=url(1, "west-bank-road", "giza"), size="120.5 m²")]
    )
    default_row = silver.clean(cards_df).first()
    assert (default_row.area, default_row.size_numeric, default_row.title_language) == (
        "",
        1205,
        "en",
    )

    rules = silver.CleaningRules(("giza",), area_words=2, decimal_sizes=True)
    custom_row = silver.clean(cards_df, rules).first()
    assert (custom_row.area, custom_row.location_detail, custom_row.size_numeric) == (
        "west-bank",
        "road",
        121,
    )
    assert custom_row.title_language == "en"


def test_build_silver_rejects_input_missing_bronze_columns(spark, root):
    with pytest.raises(ValueError, match="lacks the columns size, url"):
        ingest.build_silver(make_raw_df(spark, [card(1)]).drop("size", "url"), root)
    assert not Path(root).exists()


def test_clean_files_quarantines_malformed_lines_and_overwrites_only_selected_dates(
    spark, root
):
    # The malformed line is synthetic test data.
    write_bronze_file(
        root,
        f"listings_sale_{day(0)}.jsonl",
        make_json_record(1, 5),
        make_json_record(1, 5) + "\r",
        '{"pri',
        "",
    )
    write_bronze_file(root, f"listings_rent_{day(1)}.jsonl", make_json_record(2, 6))
    write_bronze_file(root, f"listings_rent_{day(1)}.jsonl.tmp", make_json_record(3, 7))
    assert ingest.clean_files(spark, root) == {"ok": 3, "malformed": 1, "blank": 1}
    quarantined_df = spark.read.parquet(Lake(root).quarantine("bronze_lines"))
    assert collect_rows(quarantined_df.select("file_name", "line_text", "reason")) == [
        {
            "file_name": f"listings_sale_{day(0)}.jsonl",
            "line_text": '{"pri',
            "reason": "malformed",
        }
    ]

    sale_files = list_data_files(f"{Lake(root).silver}/listing_type=sale")
    write_bronze_file(root, f"listings_rent_{day(1)}.jsonl", make_json_record(2, 8))
    ingest.clean_files(spark, root, [day(1)])
    assert sorted(row.price for row in read_silver(spark, root).collect()) == ["5", "8"]
    assert list_data_files(f"{Lake(root).silver}/listing_type=sale") == sale_files


def test_reprocessing_one_day_leaves_other_partitions_unchanged(spark, root):
    ingest.build_silver(make_raw_df(spark, [card(1), card(2, on=1)]), root)
    first_day_partition = f"{Lake(root).silver}/listing_type=sale/scrape_date={day(0)}"
    original_files = list_data_files(first_day_partition)
    ingest.reprocess_day(
        make_raw_df(spark, [card(2, on=1), card(3, on=1), card(4)]), root, day(1)
    )
    assert sorted(row.row_id for row in read_silver(spark, root).collect()) == [1, 2, 3]
    assert list_data_files(first_day_partition) == original_files


def test_reprocessing_date_range_clears_partitions_without_input_rows(spark, root):
    cards = [card(n, on=n) for n in range(5)] + [card(9, on=2, listing_type="rent")]
    ingest.build_silver(make_raw_df(spark, cards), root)
    ingest.build_silver(make_raw_df(spark, cards[2:3]), root, day(1), day(3))
    assert sorted(row.row_id for row in read_silver(spark, root).collect()) == [0, 2, 4]


def test_latest_week_query_skips_older_and_cleared_partitions(spark, root):
    ingest.build_silver(
        make_raw_df(spark, [card(1), card(2, on=30), card(3, on=40)]), root
    )
    ingest.reprocess_day(make_raw_df(spark, []), root, day(40))
    # Deliberately corrupt this partition so that any attempt to read it fails.
    for part_file in list_data_files(
        f"{Lake(root).silver}/listing_type=sale/scrape_date={day(0)}"
    ):
        part_file.write_bytes(b"not a Parquet file")
    assert gold.sale_market_between(spark, root).first().listing_count == 1


def test_file_records_with_hash_collisions_get_unique_ids(spark):
    def make_offers_with_ids(listing_ids: range, existing_df=None):
        partitions = [
            dict(on=offset, listing_type=listing_type)
            for offset in (0, 1)
            for listing_type in ("sale", "rent")
        ]
        offers_df = make_raw_df(
            spark,
            [
                card(7, url=url(n), **partition)
                for n in listing_ids
                for partition in partitions
            ],
        )
        return bronze_plans.with_unique_ids(offers_df, existing_df)

    existing_df = make_offers_with_ids(range(5))
    rows = (
        existing_df.union(make_offers_with_ids(range(5, 8), existing_df))
        .orderBy("row_id")
        .collect()
    )
    assert len({row.row_id for row in rows}) == 32
    assert [row.scrape_date for row in rows] == [day(0)] * 16 + [day(1)] * 16


def test_partition_schemas_are_merged_on_read(spark, root):
    old_df, new_df = (silver.clean(make_raw_df(spark, [card(n, on=n)])) for n in (0, 1))
    write_silver(old_df.drop("area"), root)
    write_silver(new_df.withColumn("floor", new_df.row_id + 3), root)
    merged_df = read_silver_merged(spark, root).select("scrape_date", "area", "floor")
    assert set(merged_df.collect()) == {
        (day(0), None, None),
        (day(1), "old-mill-gate", 4),
    }
    areas = {row.area for row in gold.build_sale_gold(spark, root).collect()}
    assert areas == {"unknown", "old-mill-gate"}


def test_daily_ingest_stops_at_failed_stage_and_resumes_on_retry(spark, root):
    fetches = [
        make_fetch(1, None, make_landing_page(2)),
        make_fetch(2, 1, make_result_page(1, 2, 2)),
    ]
    tables = make_raw_df(spark, fetches, "search_pages"), make_raw_df(
        spark, [search(1)], "crawl_searches"
    )

    with stopped_at(ingest, "extract_cards"):
        ingest.ingest_days(*tables, root, run_id="daily/06:00")
    assert not Path(Lake(root).silver).exists()
    with stopped_at(ingest, "clean_files"):
        ingest.ingest_days(*tables, root, run_id="daily/06:00")
    bronze_files = list_data_files(Lake(root).bronze)

    ingest.ingest_days(*tables, root, run_id="daily/06:00")
    assert list_data_files(Lake(root).bronze) == bronze_files
    assert sorted(row.listing_id for row in read_silver(spark, root).collect()) == [
        "1",
        "2",
    ]


def test_rebuild_skips_completed_layers_until_source_files_change(spark, root):
    write_bronze_file(
        root, f"listings_sale_{day(0)}.jsonl", make_json_record(1, 1_200_000)
    )
    write_bronze_file(root, f"listings_rent_{day(0)}.jsonl", make_json_record(2, 5000))
    with stopped_at(gold, "build_gold"):
        rebuild.rebuild_lake(spark, root)
    silver_files = list_data_files(Lake(root).silver)
    assert rebuild.rebuild_lake(spark, root).first().rental_yield_percent == 5
    assert list_data_files(Lake(root).silver) == silver_files

    write_bronze_file(root, f"listings_rent_{day(1)}.jsonl", make_json_record(3, 7000))
    assert rebuild.rebuild_lake(spark, root).first().rental_yield_percent == 6

    ingest.build_silver(make_raw_df(spark, [card(9, on=2)]), root)
    with pytest.raises(RuntimeError, match="counts 1 rows, but Silver holds 2"):
        gold.check_sale_gold(spark, root)
