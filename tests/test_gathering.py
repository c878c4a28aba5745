"""Tests that jobs rewriting Silver date partitions shuffle once and still write few files."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from flatlake.jobs import incremental, ingest, repair
from flatlake.operators import gathering
from flatlake.plans import silver
from flatlake.sources import partitions
from flatlake.sources.lake import Lake
from flatlake.sources.silver_store import append_silver, create_silver, read_silver
from tests.support import (
    assert_same_rows,
    card,
    list_data_files,
    day,
    make_raw_df,
    noon,
    url,
    with_read_count,
)

DAYS = 8
CARDS = [card(n, on=n % DAYS, url=url(n % 24)) for n in range(80)]


def forbid_rebalancing(monkeypatch) -> None:
    original_writer = partitions.partitioned_writer

    def patched_writer(df, *args):
        monkeypatch.setattr(df, "hint", None)
        return original_writer(df, *args)

    monkeypatch.setattr(partitions, "partitioned_writer", patched_writer)


def test_single_shuffle_deduplicates_and_splits_only_skewed_dates(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(gathering, "MOST_TASK_ROWS", 50)
    skewed_cards = [
        card(n, on=3, url=url(n) if n % 4 else None) for n in range(100, 300)
    ]
    bronze = make_raw_df(spark, (CARDS + skewed_cards)[::-1])
    offers_df = silver.deduplicate_offers(bronze, gathered=True)
    offers_df.explain()
    assert capsys.readouterr().out.count("- Exchange") == 1
    assert_same_rows(
        offers_df, silver.deduplicate_offers(bronze).select(*offers_df.columns)
    )
    date_partitions = set(
        offers_df.select("scrape_date", spark_partition_id()).collect()
    )
    assert Counter(date for date, _ in date_partitions) == {
        day(n): 5 if n == 3 else 1 for n in range(DAYS)
    }


def test_merge_writes_silver_without_extra_shuffle(spark, root, monkeypatch):
    forbid_rebalancing(monkeypatch)
    incremental.catch_up_silver(make_raw_df(spark, CARDS), root, noon(DAYS))
    assert_same_rows(read_silver(spark, root), silver.clean(make_raw_df(spark, CARDS)))
    assert len(list_data_files(Lake(root).silver)) == DAYS


def test_large_partition_stays_split_after_merging_late_row(spark, root, monkeypatch):
    monkeypatch.setattr(gathering, "MOST_TASK_ROWS", 50)
    bronze = make_raw_df(spark, [*map(card, range(120)), card(120, landed=5)])
    for cutoff_day in (1, 6):
        incremental.catch_up_silver(bronze, root, noon(cutoff_day))
        assert len(list_data_files(Lake(root).silver)) == 3
    assert read_silver(spark, root).count() == 121


def test_repair_writes_silver_without_extra_shuffle(spark, root, monkeypatch):
    clean_df = silver.clean(make_raw_df(spark, CARDS))
    append_silver(clean_df.union(clean_df), root)
    forbid_rebalancing(monkeypatch)
    repair.repair_silver(spark, root)
    assert_same_rows(read_silver(spark, root), clean_df)
    assert len(list_data_files(Lake(root).silver)) == DAYS


def test_repair_reads_invalid_partitions_once_after_detection(spark, root, monkeypatch):
    read_counts, original_on_days = [], repair.on_days

    def on_days_spy(df, days):
        df, read_count = with_read_count(original_on_days(df, days))
        read_counts.append(read_count)
        return df

    monkeypatch.setattr(repair, "on_days", on_days_spy)
    monkeypatch.setattr(gathering, "MOST_TASK_ROWS", 50)
    null_card = card(40, price=None, title=None, url=None)
    clean_df = silver.clean(
        make_raw_df(spark, [*map(card, range(40)), null_card, card(41, on=1)])
    )
    append_silver(clean_df.union(clean_df.filter("row_id <= 40")), root)
    repair.repair_silver(spark, root)
    assert [read_count.value for read_count in read_counts] == [82]
    assert_same_rows(read_silver(spark, root), clean_df)


def test_repair_is_noop_on_empty_silver(spark, root):
    create_silver(spark, root)
    assert repair.repair_silver(spark, root).count() == 0
    assert not list_data_files(Lake(root).silver)


def test_build_writes_silver_without_extra_shuffle(spark, root, monkeypatch):
    forbid_rebalancing(monkeypatch)
    ingest.build_silver(make_raw_df(spark, CARDS + CARDS[:9]), root)
    assert_same_rows(
        read_silver(spark, root), silver.clean(make_raw_df(spark, CARDS + CARDS[:9]))
    )
    assert len(list_data_files(Lake(root).silver)) == DAYS


def test_python_pre_deduplication_runs_only_with_hot_keys(spark, monkeypatch, capsys):
    monkeypatch.setattr(gathering, "MOST_TASK_ROWS", 50)
    hot_key_cards = [card(n, on=3, url=url(7)) for n in range(100, 300)]
    for cards, uses_map_in_arrow in ((CARDS, False), (CARDS + hot_key_cards, True)):
        bronze = make_raw_df(spark, cards)
        offers_df = silver.deduplicate_offers(bronze, gathered=True)
        offers_df.explain()
        assert ("MapInArrow" in capsys.readouterr().out) == uses_map_in_arrow
        assert_same_rows(
            offers_df, silver.deduplicate_offers(bronze).select(*offers_df.columns)
        )
