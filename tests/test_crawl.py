"""Test crawl queries against a reference that parses each stored page with the standard library."""

import json
from collections import Counter
from pathlib import Path

import pytest

from flatlake.jobs import ingest
from flatlake.plans.crawl import parse_fetches, build_search_lookup
from flatlake.queries import crawl, streams
from flatlake.schemas import CARD_TEXT_COLUMNS
from tests.brute_force import ReferenceCrawl, parse_cards
from tests.odd_rows import EDGE_CASE_HTML
from tests.support import (
    SITE,
    assert_same_rows,
    list_data_files,
    day,
    make_fetch,
    make_raw_df,
    group_rows,
    make_landing_page,
    make_result_page,
    search,
    url,
)


@pytest.fixture(scope="module")
def by_hand(data_dir):
    return ReferenceCrawl(data_dir)


def test_reference_parser_handles_edge_case_html():
    actual = [
        [card[name] for name in CARD_TEXT_COLUMNS]
        for card in parse_cards(EDGE_CASE_HTML, SITE)
    ]
    assert actual == [
        [
            None,
            ' 3 > 2 & "more" ',
            "120m²",
            "4",
            None,
            f"{SITE}/en/listing/5-x/?a=1&b=2#top",
        ],
        [None] * 6,
        [None] * 5 + ["https://other.example/x"],
        [None, None, "77", None, None, SITE],
    ]


def test_page_cards(spark, data_dir, by_hand):
    expected = [
        {"fetch_id": fetch["fetch_id"]} | card
        for fetch in by_hand.fetches
        for card in fetch["cards"]
    ]
    assert_same_rows(crawl.page_cards(spark, data_dir), expected)


def test_parse_fetches_handles_empty_comments_and_can_skip_landing_cards(spark):
    html = f"<!-->{make_result_page(1)}<!--->{make_result_page(2)}<!-- -->{make_landing_page(2)}"
    pages_df = make_raw_df(
        spark, [make_fetch(1, None, html), make_fetch(2, 1, html)], "search_pages"
    )
    search_lookup = build_search_lookup(
        make_raw_df(spark, [search(1)], "crawl_searches")
    )
    parsed_pages = (
        parse_fetches(pages_df, search_lookup, landing_cards=False)
        .orderBy("fetch_id")
        .collect()
    )
    assert [(page.result_count, len(page.cards)) for page in parsed_pages] == [
        (2, 0),
        (None, 2),
    ]


def test_page_plan(spark, data_dir, by_hand):
    assert_same_rows(crawl.page_plan(spark, data_dir), by_hand.plan())


def test_missing_pages(spark, data_dir, by_hand):
    assert_same_rows(
        crawl.crawl_missing_pages(spark, data_dir), by_hand.missing_pages()
    )


def test_crawl_to_bronze(spark, data_dir, by_hand):
    assert_same_rows(crawl.crawl_to_bronze(spark, data_dir), by_hand.planned_cards())


def test_stream_page_cards(spark, data_dir, by_hand):
    assert_same_rows(streams.stream_page_cards(spark, data_dir), by_hand.latest_cards())


def test_crawl_health(spark, data_dir, by_hand):
    expected = []
    for (listing_type, scrape_date), fetches in group_rows(
        by_hand.fetches, "listing_type", "scrape_date"
    ).items():
        cards = [card for fetch in fetches for card in fetch["cards"]]
        null_counts = Counter(
            name for card in cards for name in CARD_TEXT_COLUMNS if card[name] is None
        )
        expected.append(
            {
                "listing_type": listing_type,
                "scrape_date": scrape_date,
                "fetches": len(fetches),
                "failed_fetches": sum(not fetch["ok"] for fetch in fetches),
                "empty_pages": sum(
                    fetch["ok"] and not fetch["cards"] for fetch in fetches
                ),
                "cards": len(cards),
                **{f"no_{name}": null_counts[name] for name in CARD_TEXT_COLUMNS},
            }
        )
    assert_same_rows(crawl.crawl_health(spark, data_dir), expected)


def test_crawl_coverage(spark, data_dir, by_hand):
    cards_by_crawl = group_rows(by_hand.planned_cards(), "search_id", "scrape_date")
    expected = []
    for key, pages in group_rows(by_hand.plan(), "search_id", "scrape_date").items():
        cards, result_count = cards_by_crawl.get(key, []), pages[0]["result_count"]
        distinct_url_count = len({card["url"] for card in cards} - {None})
        expected.append(
            {
                "search_id": key[0],
                "scrape_date": key[1],
                "result_count": result_count,
                "planned_pages": len(pages),
                "is_cut_short": result_count > 600,
                "cards": len(cards),
                "urls": distinct_url_count,
                "covered_share": distinct_url_count / result_count,
            }
        )
    assert_same_rows(crawl.crawl_coverage(spark, data_dir), expected)


def test_extract_cards_writes_jsonl_and_rerun_overwrites_only_its_partition(
    spark, root
):
    def run_extract(pages, dates=None):
        searches_df = make_raw_df(spark, [search(1)], "crawl_searches")
        return ingest.extract_cards(
            make_raw_df(spark, pages, "search_pages"), searches_df, root, dates
        )

    def get_partition_dir(day_offset: int) -> str:
        return f"{root}/file_name=listings_sale_{day(day_offset)}.jsonl"

    def read_lines(day_offset: int) -> list[str]:
        texts = (
            Path(path).read_text("utf-8")
            for path in list_data_files(get_partition_dir(day_offset))
        )
        return [line for text in texts for line in text.splitlines()]

    first_day = [
        make_fetch(1, None, make_landing_page(21)),
        make_fetch(2, 1, make_result_page(1, 1)),
    ]
    second_day = [
        make_fetch(3, None, make_landing_page(1), on=1),
        make_fetch(4, 1, make_result_page(2), on=1),
    ]
    result = run_extract(first_day + second_day)
    assert result.cards_saved == {("sale", day(0)): 2, ("sale", day(1)): 1}
    assert [
        (page.page_no, page.attempts) for page in result.failed_pages.collect()
    ] == [(2, 0)]
    record = dict.fromkeys(CARD_TEXT_COLUMNS) | dict(
        price="1000000", title="شقة للبيع", url=url(1)
    )
    assert [json.loads(line) for line in read_lines(0)] == [record, record]
    assert "شقة" in read_lines(0)[0]

    files_before_rerun = list_data_files(get_partition_dir(0))
    assert run_extract(first_day + second_day[:1], [day(1)]).cards_saved == {
        ("sale", day(1)): 0
    }
    assert read_lines(1) == []
    assert list_data_files(get_partition_dir(0)) == files_before_rerun
