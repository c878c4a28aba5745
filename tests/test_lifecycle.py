"""Tests for data lake lifecycle jobs: publishing, file streaming, repair and retraining."""

from pathlib import Path
from threading import Event

import pytest
from pyspark.sql.functions import col, lit

from flatlake.cli import main
from flatlake.jobs import dashboard, gold, repair, retraining, valuation
from flatlake.plans import silver
from flatlake.sources.lake import Lake
from flatlake.sources.run_log import CommitLog
from flatlake.sources.silver_store import append_silver, read_silver, read_silver_merged
from flatlake.streaming.landed_files import keep_gold_current
from tests.support import (
    assert_same_rows,
    card,
    list_data_files,
    day,
    make_fetch,
    make_raw_df,
    write_bronze_file,
    make_landing_page,
    noon,
    make_json_record,
    make_result_page,
    search,
    stopped_at,
    write_tables,
)


def test_publishes_fifty_page_crawl_and_keeps_current_release_on_failure(
    spark, root, tmp_path
):
    pages = [make_fetch(n, n, make_result_page(n)) for n in range(1, 56)]
    tables_dir = write_tables(
        tmp_path / "tables",
        search_pages=[make_fetch(0, None, make_landing_page(550)), *pages],
        crawl_searches=[search(1)],
    )
    command = f"""dashboard --root {root} --pages {tables_dir}/search_pages.parquet
        --searches {tables_dir}/crawl_searches.parquet"""

    def read_published_counts() -> list[tuple]:
        sale_df = dashboard.read_current_release(spark, root)[gold.SALE_TABLE]
        return sale_df.select("area", "listing_count").collect()

    main(f"{command} --page-limit 50 --cards-per-page 10 --area-words 2".split())
    assert read_published_counts() == [("old-mill", 50)]
    with stopped_at(dashboard, "write_csv"):
        main(f"{command} --run-id second".split())
    assert read_published_counts() == [("old-mill", 50)]
    main(f"{command} --run-id second".split())
    assert read_published_counts() == [("old-mill-gate", 28)]


def test_gold_stream_processes_new_and_reuploaded_files(spark, root):
    def read_yields() -> list[tuple]:
        export_df = gold.read_export(spark, root, gold.YIELD_TABLE)
        return export_df.select("rent_listing_count", "rental_yield_percent").collect()

    write_bronze_file(
        root, f"listings_sale_{day(0)}.jsonl", make_json_record(1, 1_200_000)
    )
    write_bronze_file(root, f"listings_rent_{day(1)}.jsonl", make_json_record(2, 5000))
    write_bronze_file(root, f"listings_rent_{day(2)}.jsonl.tmp", make_json_record(3, 1))
    main(f"stream gold --root {root}".split())
    assert read_yields() == [(1, 5)]

    sale_files = list_data_files(f"{Lake(root).silver}/listing_type=sale")
    # The malformed line is synthetic test data.
    write_bronze_file(
        root,
        f"listings_rent_{day(1)}.jsonl",
        make_json_record(2, 5000),
        make_json_record(4, 7000),
        "{",
    )
    with stopped_at(gold, "publish_markets"):
        keep_gold_current(spark, root)
    keep_gold_current(spark, root)
    assert read_yields() == [(2, 6)]
    assert list_data_files(f"{Lake(root).silver}/listing_type=sale") == sale_files
    assert spark.read.parquet(Lake(root).quarantine("bronze_lines")).count() == 1

    silver_files = list_data_files(Lake(root).silver)
    keep_gold_current(spark, root)
    assert list_data_files(Lake(root).silver) == silver_files


def test_standalone_silver_stream_processes_landed_files(spark, root):
    write_bronze_file(
        root,
        f"listings_sale_{day(0)}.jsonl",
        make_json_record(1, 5),
        make_json_record(1, 5),
    )
    main(f"stream silver --root {root} --area-words 1".split())
    assert read_silver(spark, root).select("area", "copies").collect() == [("old", 2)]


def test_repair_rewrites_only_invalid_partitions_and_recovers_from_failure(spark, root):
    cards = [card(n, on=n) for n in range(4)] + [card(9, on=3, url=None)]
    clean_df = silver.clean(make_raw_df(spark, cards)).withColumn(
        "floor", col("row_id") + 1
    )
    append_silver(clean_df.filter("row_id < 2").drop("area", "location_detail"), root)
    append_silver(clean_df.filter("row_id >= 1"), root)
    append_silver(
        clean_df.filter("row_id = 2").withColumn("row_id", lit(7).cast("bigint")), root
    )
    valid_partition = f"{Lake(root).silver}/listing_type=sale/scrape_date={day(3)}"
    files_before = list_data_files(valid_partition)

    with stopped_at(repair, "write_silver"):
        repair.repair_silver(spark, root)
    # Simulate a failure between deleting a partition and writing its replacement.
    for data_file in list_data_files(
        f"{Lake(root).silver}/listing_type=sale/scrape_date={day(1)}"
    ):
        Path(data_file).unlink()
    log_df = repair.repair_silver(spark, root).orderBy("scrape_date")
    assert log_df.select("action", "rows_before", "rows_after").collect() == [
        ("backfilled", 1, 1),
        ("both", 2, 1),
        ("deduplicated", 2, 1),
        ("none", 2, 2),
    ]
    assert_same_rows(read_silver_merged(spark, root), clean_df)
    assert list_data_files(valid_partition) == files_before

    repaired_files = list_data_files(Lake(root).silver)
    assert {row.action for row in repair.repair_silver(spark, root).collect()} == {
        "none"
    }
    assert list_data_files(Lake(root).silver) == repaired_files
    assert read_silver(spark, root).count() == len(cards)


def test_retrained_model_is_promoted_only_if_rmse_improves(spark, root):
    # Listing 16 is in the test split; the others are in the training split.
    cards = [card(16), card(1, price="1200000"), card(2, landed=10, price="9000000")]
    bronze = make_raw_df(spark, cards)
    store = valuation.model_store(spark, root)

    assert retraining.retrain(bronze, store, noon(-1)).promoted is False
    assert store.serving_version() is None
    assert retraining.retrain(bronze, store, noon(5)) == retraining.ModelComparison(
        1, 1, 200_000, 200_000, None, True
    )
    with stopped_at(CommitLog, "append"):
        retraining.retrain(bronze, store, noon(15))
    rejected = retraining.retrain(bronze, store, noon(15))
    assert (rejected.incumbent_rmse, rejected.promoted) == (
        pytest.approx(200_000),
        False,
    )
    assert retraining.retrain(bronze, store, noon(15)) == rejected
    assert (len(list(store.facts())), store.serving_version()) == (2, 0)


def test_candidates_are_evaluated_in_order_when_training_finishes_out_of_order(
    spark, root, monkeypatch
):
    cards = [card(16), card(1, price="1200000"), card(2, landed=10, price="9000000")]
    bronze = make_raw_df(spark, cards)
    store = valuation.model_store(spark, root)
    original_fit = retraining.PriceModel.fit_on_split
    later_fit_done = Event()

    def fit_out_of_order(df):
        model = original_fit(df)
        if df.count() == len(cards):
            later_fit_done.set()
        assert later_fit_done.wait(120)
        return model

    monkeypatch.setattr(retraining.PriceModel, "fit_on_split", fit_out_of_order)
    promoted, rejected = retraining.retrain_each(bronze, store, [noon(5), noon(15)])
    assert promoted == retraining.ModelComparison(1, 1, 200_000, 200_000, None, True)
    assert (rejected.incumbent_rmse, rejected.promoted) == (
        pytest.approx(200_000),
        False,
    )
    assert retraining.retrain_each(bronze, store, [noon(5), noon(15)]) == [
        promoted,
        rejected,
    ]
    assert (len(list(store.facts())), store.serving_version()) == (2, 0)
