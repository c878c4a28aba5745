"""Test streaming jobs with late data and replay of batches that were written but not committed."""

import json
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from flatlake.jobs import valuation
from flatlake.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from flatlake.plans import silver
from flatlake.sources.lake import Lake
from flatlake.sources.scratch import materialize
from flatlake.sources.silver_store import read_silver
from flatlake.streaming import daily_figures, ingest, listings
from flatlake.streaming.feeds import replay_as_stream, read_parquet_stream
from flatlake.streaming.runner import append_to_table, for_each_batch
from tests.support import (
    TABLE_SCHEMAS,
    card,
    list_data_files,
    day,
    make_fetch,
    make_raw_df,
    make_line,
    noon,
    make_result_page,
    search,
    unreadable,
    url,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that adds a Parquet file to a feed and returns the feed as a stream."""
    file_counter = count()

    def append_to_feed(*rows: dict, table: str = "bronze_listings", feed: str = "feed"):
        feed_dir = tmp_path / feed
        feed_dir.mkdir(exist_ok=True)
        arrow_table = pa.Table.from_pylist(rows, TABLE_SCHEMAS[table])
        pq.write_table(arrow_table, feed_dir / f"{next(file_counter)}.parquet")
        return read_parquet_stream(
            spark, str(feed_dir), spark.read.parquet(str(feed_dir)).schema
        )

    return append_to_feed


def delete_last_commit(root: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash between write and commit."""
    commit_dirs = list(Path(root).glob("state/*/checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)


def values(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


@pytest.mark.parametrize("file_count", [1, 5])
def test_replay_emits_each_row_once_across_multiple_batches(
    spark, root, tmp_path, file_count
):
    table_path, batches = str(tmp_path / "cards"), []
    make_raw_df(spark, [card(n) for n in range(30)]).repartition(
        file_count
    ).write.parquet(table_path)
    stream_df = replay_as_stream(spark, table_path, "row_id")
    for_each_batch(
        stream_df, root, "probe", lambda df, _: batches.append(values(df, "row_id"))
    )
    assert len(batches) > 1
    assert sorted(row for batch in batches for row in batch) == [
        (n,) for n in range(30)
    ]


def test_new_offers_are_emitted_exactly_once(deliver, root):
    listings.append_new_offers(
        deliver(card(1, price="500"), card(2, price="soon")), root
    )
    delete_last_commit(root)
    stream_df = deliver(
        card(3, on=90, url=url(1), price="500.00"), card(4, url=url(1), price="450")
    )
    offers_df = listings.append_new_offers(stream_df, root)
    assert values(offers_df, "listing_id", "price") == [("1", 450), ("1", 500)]


def test_late_observation_merges_two_spells(deliver, root):
    columns = ("first_seen", "last_seen", "days_seen", "is_delisted")
    spells_df = listings.track_spells(
        deliver(card(1), card(2, on=14, url=url(1))), root
    )
    assert values(spells_df, *columns) == [
        (day(0), day(0), 1, True),
        (day(14), day(14), 1, False),
    ]
    delete_last_commit(root)
    stream_df = deliver(card(3, on=7, url=url(1)), card(4, on=22, url=None))
    assert values(listings.track_spells(stream_df, root), *columns) == [
        (day(0), day(14), 3, True)
    ]


def test_late_prices_update_and_retract_alert_without_reading_stored_history(
    deliver, root
):
    stream_df = deliver(card(1, price="100"), card(2, on=5, url=url(1), price="90"))
    assert values(
        listings.track_price_cuts(stream_df, root), "scrape_date", "price"
    ) == [(day(5), 90)]
    delete_last_commit(root)
    stream_df = deliver(card(3, on=2, url=url(1), price="92"))
    assert values(
        listings.track_price_cuts(stream_df, root), "scrape_date", "price"
    ) == [(day(2), 92)]
    with unreadable(root):
        listings.track_price_cuts(deliver(card(4, url=url(1), price="93")), root)
    assert listings.read_price_cuts(stream_df.sparkSession, root).count() == 0


def test_trend_merges_late_duplicates_and_quarantines_too_late_rows(
    spark, deliver, root
):
    assert (
        daily_figures.track_daily_trend(deliver(card(9, landed=4)), root).count() == 0
    )
    daily_figures.track_daily_trend(deliver(card(5)), root)
    delete_last_commit(root)
    trend_df = daily_figures.track_daily_trend(
        deliver(card(4, landed=3, url=url(5), size="50")), root
    )
    assert values(trend_df, "listing_count", "avg_price_per_m2") == [(1, 20_000)]
    assert values(
        spark.read.parquet(Lake(root).quarantine("too_late_cards")), "row_id"
    ) == [(9,)]


def test_trend_stays_exact_after_extreme_value_is_retracted(deliver, root):
    daily_figures.track_daily_trend(deliver(card(1), card(5, price="1e25")), root)
    duplicates = card(4, url=url(5), price="1e25", size=None), card(
        6, url=url(1), size="7"
    )
    trend_df = daily_figures.track_daily_trend(
        deliver(*duplicates, card(7, size="50")), root
    )
    assert values(trend_df, "listing_count", "avg_price_per_m2") == [(3, 15_000)]


def test_yield_is_emitted_once_both_streams_have_rows(deliver, root):
    sale_df = deliver(card(1, price="1200000"), feed="sale")
    rent_df = deliver(feed="rent")
    assert daily_figures.track_daily_yield(sale_df, rent_df, root).count() == 0
    delete_last_commit(root)
    rent_df = deliver(
        card(2, listing_type="rent", price="5000", landed=50), feed="rent"
    )
    yields_df = daily_figures.track_daily_yield(sale_df, rent_df, root)
    assert values(yields_df, "listing_count", "rental_yield_percent") == [(1, 5)]


def test_newer_fetch_replaces_all_page_cards_and_stale_fetch_is_ignored(
    spark, deliver, root
):
    def run_ingest(*fetches):
        searches_df = make_raw_df(spark, [search(1)], "crawl_searches")
        return ingest.ingest_page_cards(
            deliver(*fetches, table="search_pages"), searches_df, root
        )

    run_ingest(
        make_fetch(1, 1, make_result_page(1, 2)), make_fetch(2, 2, make_result_page(3))
    )
    delete_last_commit(root)
    cards_df = run_ingest(
        make_fetch(3, 1, None),
        make_fetch(4, 2, make_result_page(4, 5), fetched_at=noon(-1)),
    )
    assert values(cards_df, "page_no", "fetch_id", "url") == [(2, 2, url(3))]
    with unreadable(root):
        run_ingest(make_fetch(5, 2, make_result_page(6)))
    assert values(ingest.read_page_cards(spark, root), "url") == [(url(6),)]


def test_lines_are_ingested_to_silver_exactly_once_across_batches(spark, deliver, root):
    # The malformed line is synthetic test data.
    first_batch = (
        make_line(1, json.dumps({"url": url(1)})),
        make_line(2, "{}"),
        make_line(3, "{"),
    )
    ingest.ingest_lines_to_silver(deliver(*first_batch, table="bronze_lines"), root)
    delete_last_commit(root)
    second_batch = (
        make_line(4, '{"title": "again"}'),
        make_line(5, "{}", on=1),
        make_line(6, "{}", file_name="x.tmp"),
    )
    ingest.ingest_lines_to_silver(deliver(*second_batch, table="bronze_lines"), root)

    silver_df = read_silver(spark, root).fillna("", ["url"])
    assert silver_df.select("row_id").distinct().count() == 3
    assert values(silver_df, "scrape_date", "url") == [
        (day(0), ""),
        (day(0), url(1)),
        (day(1), ""),
    ]
    rejected_df = spark.read.parquet(Lake(root).quarantine("streamed_lines"))
    assert values(rejected_df, "reason", "line_text") == [
        ("malformed", "{"),
        ("stray", "{}"),
    ]


def test_scratch_tables_are_deleted_after_batch(deliver, root):
    scratch_paths = []

    def process_batch(batch_df, _):
        file_uris = materialize(batch_df, "probe").inputFiles()
        scratch_paths.extend(Path(uri.removeprefix("file:")) for uri in file_uris)

    for_each_batch(deliver(card(1)), root, "probe", process_batch)
    assert scratch_paths and not any(map(Path.exists, scratch_paths))


def test_cards_are_scored_once_using_saved_model_cleaning_rules(spark, deliver, root):
    def make_giza_card(row_id: int, price: str = "1000000") -> dict:
        return card(row_id, url=url(row_id, "west-bank-road", "giza"), price=price)

    rules = silver.CleaningRules(cities=("giza",), area_words=2)
    valuation.save_price_model(
        silver.clean(make_raw_df(spark, [make_giza_card(1)]), rules), root, rules
    )
    listings.score_incoming_listings(deliver(make_giza_card(2)), root)
    delete_last_commit(root)
    scored_df = listings.score_incoming_listings(
        deliver(make_giza_card(3, "700000")), root
    )
    expected = [(2, "west-bank", False), (3, "west-bank", True)]
    assert values(scored_df, "row_id", "area", "is_deal") == expected


def test_large_lookup_spreads_null_and_hot_stream_keys_across_partitions(
    spark, deliver, root, settings
):
    settings(BROADCAST_LIMIT_SETTING, "0")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counts_df = spark.createDataFrame(
        [("hot", 5000), ("rare", 1)], "title string, rows long"
    )
    stream_df = deliver(
        *(card(n, title=[None, "hot", "rare"][n % 3]) for n in range(300))
    )
    joined_df = Lookup(counts_df, ["title"], rows_per_key="rows").join(
        stream_df, "left"
    )
    output_df = append_to_table(
        joined_df.withColumn("task", spark_partition_id()), root, "probe"
    )
    key_stats = (
        output_df.groupBy("title", "rows")
        .agg(F.count("*"), count_distinct("task"))
        .collect()
    )
    assert set(key_stats) == {
        (None, None, 100, 4),
        ("hot", 5000, 100, 4),
        ("rare", 1, 100, 1),
    }


def test_trend_batch_materializes_only_aggregates(deliver, root, monkeypatch):
    row_counts = []

    def materialize_spy(df, label):
        df = materialize(df, label)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(daily_figures, "materialize", materialize_spy)
    trend_df = daily_figures.track_daily_trend(deliver(*map(card, range(50))), root)
    assert values(trend_df, "listing_count") == [(50,)]
    assert max(row_counts) <= 2


def test_trend_uses_integer_hash_as_leading_sort_key(deliver, root, monkeypatch):
    streams = []
    monkeypatch.setattr(
        daily_figures, "for_each_batch", lambda df, *_: streams.append(df)
    )
    daily_figures.track_daily_trend(deliver(card(1)), root)
    assert streams[0].dtypes[0] == ("key_hash", "int")


def test_trend_does_not_merge_offers_on_hash_collision(deliver, root):
    # Spark's hash skips nulls, so these two keys collide.
    stream_df = deliver(card(1, url=None, price="500"), card(2, url="500", price=None))
    trend_df = daily_figures.track_daily_trend(stream_df, root).select(
        "area", "listing_count", "avg_price"
    )
    assert set(trend_df.collect()) == {(None, 1, 500), ("", 1, None)}


def test_trend_retracts_only_superseded_sizes(deliver, root, monkeypatch):
    signs = []
    original_size_changes = daily_figures._size_changes

    def size_changes_spy(offers_df):
        changes_df = materialize(original_size_changes(offers_df), "changes")
        signs.append(values(changes_df, "sign"))
        return changes_df

    monkeypatch.setattr(daily_figures, "_size_changes", size_changes_spy)
    daily_figures.track_daily_trend(deliver(card(5), card(9, landed=4)), root)
    daily_figures.track_daily_trend(deliver(card(4, url=url(5), size="50")), root)
    assert signs == [[(1,), (1,)], [(-1,), (1,)]]


def test_trend_counts_null_keys_and_duplicate_rows_once(spark, deliver, root):
    late_card = card(9, landed=4)
    null_card = card(6, url=None, price=None, size=None)
    stream_df = deliver(
        late_card, late_card, null_card, null_card, card(5, url=None, size=None)
    )
    daily_figures.track_daily_trend(stream_df, root)
    stream_df = deliver(
        late_card | {"size": "5000"}, null_card, card(4, url=None, size="50")
    )
    trend_df = daily_figures.track_daily_trend(stream_df, root)
    assert trend_df.collect() == [(None, day(0), 2, 1_000_000, 20_000)]
    quarantined_df = spark.read.parquet(Lake(root).quarantine("too_late_cards"))
    assert values(quarantined_df, "batch", *late_card) == [
        (batch, *late_card.values()) for batch in (0, 1)
    ]


def test_trend_writes_one_file_per_day(deliver, root):
    cards = [card(n, on=n % 2, url=url(n, f"area-{n}")) for n in range(40)]
    assert daily_figures.track_daily_trend(deliver(*cards), root).count() == 40
    assert len(list_data_files(Lake(root).gold("daily_trend"))) == 2
