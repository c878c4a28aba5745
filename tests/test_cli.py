"""End-to-end tests that run CLI commands in sequence on one lake, as a scheduler would."""

import pytest

from flatlake.cli import main, parse_arguments
from flatlake.sources.lake import Lake
from tests.support import (
    card,
    list_data_files,
    day,
    make_fetch,
    make_raw_df,
    make_landing_page,
    noon,
    make_result_page,
    search,
    url,
    write_tables,
)

CARDS = [
    *(
        card(n, url=url(n, "west-bank-road", "giza"), price="1200000")
        for n in range(1, 7)
    ),
    card(7, url=url(7, "west-bank-road", "giza"), price="5000", listing_type="rent"),
]


@pytest.fixture
def tables(spark, tmp_path):
    return write_tables(
        tmp_path / "tables",
        bronze_listings=CARDS,
        crawl_searches=[search(1)],
        search_pages=[
            make_fetch(1, None, make_landing_page(1)),
            make_fetch(2, 1, make_result_page(1)),
        ],
        valuation_requests=[dict(request_id=1, requested_at=noon(0), size_m2=100)],
    )


def run(command: str) -> None:
    main(command.split())


def test_pipeline_produces_reports_valuations_and_deals(
    spark, tables, root, tmp_path, capsys
):
    run(
        f"silver --root {root} --bronze {tables}/bronze_listings.parquet --cities cairo giza"
    )
    run(f"gold --root {root}")
    (export_file,) = list_data_files(Lake(root).export("rental_yield"))
    assert export_file.read_text().startswith('"area","listing_count"')
    run(f"report yield --root {root}")
    assert "|west-bank-road|1|6|1200000|5000|5.0|" in capsys.readouterr().out.replace(
        " ", ""
    )

    run(f"train --root {root}")
    run(f"value --root {root} --requests {tables}/valuation_requests.parquet")
    assert (
        spark.read.parquet(Lake(root).gold("valuations")).first().prediction
        == 1_200_000
    )

    for row_id in (8, 9):
        underpriced_card = CARDS[0] | {"row_id": row_id, "price": "600000"}
        make_raw_df(spark, [underpriced_card]).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
        run(f"stream deals --root {root} --feed {tmp_path}/feed")
    scored_df = spark.read.parquet(Lake(root).gold("scored_cards"))
    assert sorted(scored_df.select("row_id", "is_deal").collect()) == [
        (8, True),
        (9, True),
    ]


def test_ingest_clean_and_rebuild_populate_gold(spark, tables, root):
    source_args = f"--pages {tables}/search_pages.parquet --searches {tables}/crawl_searches.parquet"
    run(f"ingest --root {root} {source_args} --dates {day(0)}")
    run(f"clean --root {root} --dates {day(0)} {day(1)}")
    run(f"rebuild --root {root}")
    assert (
        spark.read.parquet(Lake(root).gold("sale_by_area")).first().listing_count == 1
    )


def test_catch_up_populates_gold(spark, tables, root):
    run(
        f"catch-up --root {root} --bronze {tables}/bronze_listings.parquet --until {day(1)}"
    )
    assert (
        spark.read.parquet(Lake(root).gold("sale_by_area")).first().listing_count == 6
    )


def test_query_command_writes_output(spark, tables, root):
    run(f"query listing_numbers --data-dir {tables} --output {root}")
    assert spark.read.parquet(root).count() == len(CARDS)


@pytest.mark.parametrize(
    "command",
    [
        "",
        "gold",
        "clean --root r --dates today",
        "stream cards --root r --feed f",
        "stream cuts --root r",
        "stream gold --root r --feed f",
        "query nothing",
    ],
)
def test_invalid_arguments_exit_before_spark_starts(command):
    with pytest.raises(SystemExit):
        parse_arguments(command.split())
