"""Tests that incremental jobs recover from failures at critical points without double counting."""

from pathlib import Path

import pytest

from flatlake.jobs import gold, incremental
from flatlake.plans import history, market, silver
from flatlake.sources.keyed_table import KeyedTable, keep_latest_by_key
from flatlake.sources.lake import Lake
from flatlake.sources.run_log import LoadLog
from flatlake.sources.silver_store import read_silver
from flatlake.sources.tables import create_literal_table
from tests.support import (
    assert_same_rows,
    card,
    list_data_files,
    day,
    make_raw_df,
    noon,
    stopped_at,
    unreadable,
    url,
    with_read_count,
)

CARDS = [
    card(5, url=url(1)),
    card(6, url=url(1)),
    card(7, on=1, url=url(1), price=None),
    card(8, on=1, url=None),
    # Late-arriving records. The first replaces row 5 in Silver but is older than row 7.
    card(2, landed=20, url=url(1), size="50 m²", title="شقة للبيع"),
    card(9, on=20),
]


@pytest.fixture
def bronze(spark):
    return make_raw_df(spark, CARDS)


def test_silver_load_recovers_from_failure_and_rewrites_only_affected_partitions(
    spark, bronze, root
):
    incremental.catch_up_silver(bronze, root, noon(10))
    unchanged_partition = f"{Lake(root).silver}/listing_type=sale/scrape_date={day(1)}"
    files_before = list_data_files(unchanged_partition)

    with stopped_at(LoadLog, "finish"):
        incremental.catch_up_silver(bronze, root, noon(21))
    incremental.catch_up_silver(bronze, root, noon(30))
    incremental.catch_up_silver(bronze, root, noon(25))

    assert_same_rows(read_silver(spark, root), silver.clean(bronze))
    assert list_data_files(unchanged_partition) == files_before


def test_load_is_read_once_for_count_and_once_for_merge(bronze, root):
    tracked_df, read_count = with_read_count(bronze)
    incremental.catch_up_silver(tracked_df, root, noon(30))
    assert read_count.value == 2 * len(CARDS)


def test_silver_handles_empty_loads_null_strings_and_duplicate_ids(spark, root):
    null_fields = dict.fromkeys(("price", "title", "size", "url"))
    cards = [card(4, on=1, **null_fields)] * 2 + [
        card(3, on=1, landed=9, **null_fields),
        card(5, on=1, url=""),
    ]
    for cutoff_day in (0, 5, 7, 10):
        incremental.catch_up_silver(make_raw_df(spark, cards), root, noon(cutoff_day))
    stored_df = read_silver(spark, root).select("row_id", "url", "copies")
    assert sorted(stored_df.collect()) == [(3, None, 3), (5, "", 1)]


def test_gold_refresh_recovers_from_failure_without_reading_unchanged_partitions(
    spark, bronze, root
):
    incremental.refresh_sale_gold(bronze, root, noon(10))
    # Corrupt this partition so that any refresh that reads it fails.
    for data_file in list_data_files(
        f"{Lake(root).silver}/listing_type=sale/scrape_date={day(1)}"
    ):
        data_file.write_bytes(b"not a Parquet file")

    with stopped_at(gold, "publish_summary"):
        incremental.refresh_sale_gold(bronze, root, noon(30))
    incremental.refresh_sale_gold(bronze, root, noon(30))

    snapshots = incremental.read_sale_snapshots(spark, root)
    for load_id, cards in enumerate((CARDS[:4], CARDS)):
        snapshot = snapshots.filter(snapshots.load == load_id).drop(
            "load", "loaded_until"
        )
        assert_same_rows(
            snapshot,
            market.aggregate_sale_market(silver.clean(make_raw_df(spark, cards))),
        )


def test_current_listings_recover_from_failure_and_ignore_stale_updates(
    spark, bronze, root
):
    incremental.update_current_listings(bronze, root, noon(10))
    with stopped_at(LoadLog, "finish"):
        incremental.update_current_listings(bronze, root, noon(30))
    incremental.update_current_listings(bronze, root, noon(30))

    stored_df = incremental.current_listings_table(spark, root).read()
    assert_same_rows(stored_df, history.get_latest_listing_states(bronze))
    listing = stored_df.filter(stored_df.listing_id == "1").first()
    assert (listing.price_numeric, listing.size_numeric, listing.sightings) == (
        None,
        100,
        4,
    )
    quarantined_df = spark.read.parquet(Lake(root).quarantine("cards_without_id"))
    assert [row.row_id for row in quarantined_df.collect()] == [8]


def test_current_listings_update_does_not_read_existing_data(spark, bronze, root):
    incremental.update_current_listings(bronze, root, noon(10))
    with unreadable(Lake(root).gold("current_listings")):
        incremental.update_current_listings(bronze, root, noon(30))
    stored_df = incremental.current_listings_table(spark, root).read()
    assert_same_rows(stored_df, history.get_latest_listing_states(bronze))


def test_keyed_table_compacts_only_small_layers_and_limits_directory_count(spark, root):
    schema = "key long, value long"
    table = KeyedTable(spark, root, schema, keep_latest_by_key("key"), fewest_merged=3)
    assert table.read().count() == 0
    table.upsert(0, spark.range(10_000).selectExpr("id AS key", "0L AS value"))
    expected = dict.fromkeys(range(10_000), 0)
    with unreadable(root):
        for version in range(1, 10):
            changes = {-version: version, version % 2: version}
            table.upsert(
                version, create_literal_table(spark, list(changes.items()), schema)
            )
            expected |= changes
    assert dict(table.read().collect()) == expected
    assert len(list(Path(root).glob("slot=*"))) <= 5
    with pytest.raises(ValueError, match="already has version 4"):
        table.upsert(4, table.read())
