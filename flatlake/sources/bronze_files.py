"""Read and write Bronze JSON Lines files, named like ``listings_sale_2026-03-05.jsonl``.

Each name refers to either a single file uploaded by a crawler or a ``file_name=<name>`` partition
directory written by Spark, where part files avoid writing a whole day in a single task. Readers
support both layouts.
"""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    format_string,
    lit,
    nullif,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from flatlake.schemas import CARD_TEXT_COLUMNS, LISTING_TYPES
from flatlake.sources import files
from flatlake.sources.partitions import overwrite_partitions
from flatlake.sources.silver_store import DayPartition
from flatlake.sources.tables import create_literal_table

FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, scrape_date date"
)

_FILE_NAME_FORMAT = "listings_%s_%s.jsonl"
_FILE_NAME_PATTERN = rf"listings_({'|'.join(LISTING_TYPES)})_((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.jsonl"
_FOLDER_PREFIX = "file_name="


def parse_file_name(file_name: Column) -> tuple[Column, Column]:
    """Extract the listing type and scrape date from a file name; both are null if it is invalid."""
    pattern = rf"\A{_FILE_NAME_PATTERN}\z"
    date_str = nullif(regexp_extract(file_name, pattern, 2), lit(""))
    scrape_date = date_str.try_cast("date")
    return (
        when(scrape_date.isNotNull(), regexp_extract(file_name, pattern, 1)),
        scrape_date,
    )


def find_files(
    spark: SparkSession, bronze_dir: str, dates: Collection[date] | None = None
) -> dict[str, DayPartition]:
    """Map the path of each validly named file for ``dates`` (default: all) to its day partition."""
    if not files.exists(spark, bronze_dir):
        raise FileNotFoundError(f"no Bronze folder at {bronze_dir}")
    partitions_by_path = {}
    for entry in files.list_names(spark, bronze_dir):
        match = re.fullmatch(_FILE_NAME_PATTERN, entry.removeprefix(_FOLDER_PREFIX))
        scrape_date = match and _try_parse_date(match[2])
        if scrape_date and (dates is None or scrape_date in dates):
            partitions_by_path[f"{bronze_dir}/{entry}"] = (match[1], scrape_date)
    return partitions_by_path


def _try_parse_date(date_str: str) -> date | None:
    try:
        return date.fromisoformat(date_str)
    except ValueError:
        return None


def read_lines(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    """Read the paths from ``find_files`` into one (file_name, line_text) row per line."""
    if not paths:
        return create_literal_table(spark, [], "file_name string, line_text string")
    lines_df = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    file_name = _extract_file_name("_metadata.file_path")
    return lines_df.select(
        file_name.alias("file_name"), col("value").alias("line_text")
    )


def _extract_file_name(path_col: str) -> Column:
    return regexp_extract(path_col, rf"({_FILE_NAME_PATTERN})(?:/[^/]*)?\z", 1)


def list_files(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    """Return ``FILE_LISTING_SCHEMA`` metadata for paths from ``find_files`` without reading content."""
    if not paths:
        return create_literal_table(spark, [], FILE_LISTING_SCHEMA)
    metadata_df = spark.read.load(
        list(paths), "binaryFile", recursiveFileLookup=True
    ).drop("content")
    return metadata_df.withColumn(
        "scrape_date", parse_file_name(_extract_file_name("path"))[1]
    )


def fingerprint_files(spark: SparkSession, paths: Collection[str]) -> str:
    """Return a metadata fingerprint that changes when a file is added, appended to or replaced."""
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return (
        list_files(spark, paths)
        .agg(concat_ws("-", count("*"), F.hex(digest)))
        .first()[0]
    )


def write_cards(
    cards_df: DataFrame, bronze_dir: str, owned: Collection[DayPartition] = ()
) -> None:
    """Overwrite the cards' day partitions with one JSON object per card, preserving null fields."""
    file_name = format_string(
        _FILE_NAME_FORMAT, "listing_type", col("scrape_date").cast("string")
    )
    overwrite_partitions(
        cards_df.select(file_name.alias("file_name"), *CARD_TEXT_COLUMNS),
        bronze_dir,
        ["file_name"],
        [(_FILE_NAME_FORMAT % partition,) for partition in owned],
        "json",
        ignoreNullFields="false",
    )


def restore_files(lines_df: DataFrame, bronze_dir: str) -> None:
    """Restore Bronze files from archived (file_name, line_text) rows."""
    # Replace LF with CR: JSON treats them alike, but an embedded LF would split the record.
    line_text = translate("line_text", "\n", "\r").alias("line_text")
    overwrite_partitions(
        lines_df.select("file_name", line_text), bronze_dir, ["file_name"], (), "text"
    )
