"""Test that Arrow batches sent to Python stay within a few megabytes, regardless of pages per task."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from flatlake.plans import crawl as plans
from flatlake.queries import crawl, streams
from tests.support import (
    make_fetch,
    make_landing_page,
    make_result_page,
    search,
    write_tables,
)

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGES = 30


@pytest.fixture
def long_pages_dir(tmp_path, monkeypatch):
    """Write synthetic 512 KiB pages, keep them in one task and make oversized batches fail."""

    def check_batch_size(batch: pa.Array) -> pa.Array:
        if batch.nbytes > 2**22:
            raise MemoryError("too many pages at once")
        return batch

    read_cards = plans.read_cards
    check_batch_size_udf = arrow_udf(check_batch_size, "string")
    monkeypatch.setattr(
        plans, "read_cards", lambda html: read_cards(check_batch_size_udf(html))
    )
    for module in ("queries.crawl", "jobs.ingest", "streaming.ingest"):
        monkeypatch.setattr(f"flatlake.{module}.spread", lambda df: df)
    pages = [
        make_fetch(n, n, make_result_page(n) + " " * 2**19) for n in range(1, PAGES + 1)
    ]
    landing_page = make_fetch(0, None, make_landing_page(20 * PAGES))
    return write_tables(
        tmp_path, search_pages=[landing_page, *pages], crawl_searches=[search(1)]
    )


def test_crawl_health_counts_every_page_and_preserves_session_config(
    spark, long_pages_dir
):
    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    assert crawl.crawl_health(spark, long_pages_dir).first().cards == PAGES
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original_limit


@pytest.mark.parametrize("query", [crawl.page_cards, streams.stream_page_cards])
def test_cards_are_extracted_from_every_page(spark, long_pages_dir, query):
    assert query(spark, long_pages_dir).count() == PAGES


def test_daily_ingest_loads_every_page(spark, long_pages_dir):
    assert crawl.daily_ingest(spark, long_pages_dir).count() == PAGES
