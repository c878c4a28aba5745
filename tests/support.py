"""Helpers for building small test tables and comparing results regardless of row order."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from flatlake.schemas import CARD_TEXT_COLUMNS
from flatlake.sources.lake import Lake

SITE = "https://homes.example"
FIRST_DAY = date(2026, 3, 9)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_MOMENT = pa.timestamp("us")
_COLUMNS_BY_TABLE = {
    "bronze_listings": dict(
        row_id=_LONG,
        listing_type=_TEXT,
        scrape_date=pa.date32(),
        landed_at=_MOMENT,
        **dict.fromkeys(CARD_TEXT_COLUMNS, _TEXT),
    ),
    "bronze_lines": dict(
        line_id=_LONG, file_name=_TEXT, landed_at=_MOMENT, line_text=_TEXT
    ),
    "search_pages": dict(
        fetch_id=_LONG,
        search_id=_LONG,
        scrape_date=pa.date32(),
        page_no=_INT,
        fetched_at=_MOMENT,
        status_code=_INT,
        html=_TEXT,
    ),
    "crawl_searches": dict(
        search_id=_LONG, listing_type=_TEXT, base_url=_TEXT, search_path=_TEXT
    ),
    "title_labels": dict(label_id=_LONG, title=_TEXT, lang=_TEXT),
    "valuation_requests": dict(
        request_id=_LONG,
        requested_at=_MOMENT,
        area=_TEXT,
        compound_name=_TEXT,
        size_m2=_INT,
        bedrooms=_INT,
        bathrooms=_INT,
    ),
    "language_words": dict(word=_TEXT, lang=_TEXT),
}
TABLE_SCHEMAS = {
    name: pa.schema(columns) for name, columns in _COLUMNS_BY_TABLE.items()
}


def day(day_offset: int) -> date:
    """Return the date ``day_offset`` days after ``FIRST_DAY``, which is a Monday."""
    return FIRST_DAY + timedelta(days=day_offset)


def noon(day_offset: int) -> datetime:
    return datetime.combine(day(day_offset), time(12))


def url(listing: int | str, slug: str = "old-mill-gate", city: str = "cairo") -> str:
    return f"{SITE}/en/listing/{listing}-apartment-{city}-{slug}/"


def card(row_id: int, on: int = 0, landed: int | None = None, **changes) -> dict:
    """Build a sale card for listing ``row_id``, scraped on day ``on``, with ``changes`` applied."""
    defaults = {
        "row_id": row_id,
        "listing_type": "sale",
        "scrape_date": day(on),
        "landed_at": noon(on if landed is None else landed),
        "price": "1000000",
        "title": "Flat for sale with a view of the garden",
        "size": "100 m²",
        "bedrooms": "2",
        "bathrooms": "1",
        "url": url(row_id),
    }
    return defaults | changes


def make_line(line_id: int, text: str, on: int = 0, **changes) -> dict:
    file_name = f"listings_sale_{day(on)}.jsonl"
    return (
        dict(line_id=line_id, file_name=file_name, landed_at=noon(on), line_text=text)
        | changes
    )


def search(search_id: int, listing_type: str = "sale") -> dict:
    return dict(
        search_id=search_id,
        listing_type=listing_type,
        base_url=SITE,
        search_path="/all/",
    )


def make_fetch(
    fetch_id: int, page_no: int | None, html: str | None, on: int = 0, **changes
) -> dict:
    defaults = {
        "fetch_id": fetch_id,
        "search_id": 1,
        "scrape_date": day(on),
        "page_no": page_no,
        "fetched_at": noon(on),
        "status_code": 200,
        "html": html,
    }
    return defaults | changes


def make_landing_page(result_count: object) -> str:
    return (
        f'<html><body><p class="result-count">{result_count} results</p></body></html>'
    )


def make_result_page(*listing_ids: int) -> str:
    return "".join(
        f'<article class="listing-card"><a href="{url(listing)}"><h2 title="شقة للبيع"></h2></a>'
        f'<data value="{listing}000000"></data></article>'
        for listing in listing_ids
    )


def make_raw_df(
    spark: SparkSession, rows: list[dict], table_name: str = "bronze_listings"
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given raw table."""
    arrow_table = pa.Table.from_pylist(rows, TABLE_SCHEMAS[table_name])
    df = spark.createDataFrame(arrow_table)
    timestamp_columns = [
        field.name for field in arrow_table.schema if field.type == _MOMENT
    ]
    return df.withColumns(
        {name: df[name].cast("timestamp_ntz") for name in timestamp_columns}
    )


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all raw tables to ``data_dir`` and return its path. Omitted tables are left empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_json_record(listing: int, price: int) -> str:
    return json.dumps({"url": url(listing), "price": str(price), "size": "100 m²"})


def write_bronze_file(root: str, file_name: str, *lines: str) -> None:
    """Write a file to the lake's Bronze directory to simulate a crawler upload."""
    bronze_dir = Path(Lake(root).bronze)
    bronze_dir.mkdir(parents=True, exist_ok=True)
    (bronze_dir / file_name).write_text("".join(f"{line}\n" for line in lines), "utf-8")


def read_table_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_sql_runner(data_dir: str | Path) -> Callable[[str], list[dict]]:
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )

    def run_sql(statement: str) -> list[dict]:
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]

    return run_sql


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


@contextmanager
def side_by_side(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> Iterator[Callable[[Callable], list[dict]]]:
    """Run queries concurrently and yield a function that returns a given query's rows.

    Queries on tiny tables spend most of their time waiting, so overlapping them saves time.
    """

    def run_query(query: Callable) -> list[dict]:
        return collect_rows(query(spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in queries}
        yield lambda query: futures[query].result()
        pool.shutdown(cancel_futures=True)


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def group_rows(rows: Iterable[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return dict(groups)


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_reprs = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_reprs, [value for value in values if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs contain the same rows in any order, including duplicates.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    actual, expected = (
        sorted(
            collect_rows(dataset) if isinstance(dataset, DataFrame) else dataset,
            key=_sort_key,
        )
        for dataset in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def list_data_files(directory: str) -> set[Path]:
    """Return the data files under ``directory``. Spark generates new file names on every write."""
    return set(Path(directory).rglob("part-*"))


@contextmanager
def unreadable(directory: str) -> Iterator[None]:
    """Temporarily corrupt the data files under ``directory`` so that reading them fails."""
    original_contents = {path: path.read_bytes() for path in list_data_files(directory)}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"made-up damage")
    yield
    for path, content in original_contents.items():
        assert path.exists()
        path.write_bytes(content)


def with_read_count(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented ``df`` and an accumulator counting its row reads across all jobs."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def increment_read_count(_):
        read_count.add(1)
        return True

    return df.filter(udf(increment_read_count, "boolean")("row_id")), read_count


class SimulatedCrash(Exception):
    """Raised to simulate a job crashing mid-run."""


@contextmanager
def stopped_at(target: object, function_name: str) -> Iterator[None]:
    """Patch ``function_name`` on ``target`` to raise; assert the block fails with that error."""

    def raise_crash(*args, **kwargs):
        raise SimulatedCrash("the run was stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, function_name, raise_crash)
        with pytest.raises(Exception, match="the run was stopped"):
            yield
