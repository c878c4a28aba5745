"""Fuzz-test Bronze line parsing against Python's JSON parser using corrupted synthetic lines."""

import json
import random
import re
from collections import Counter

import pytest

from flatlake.jobs import ingest
from flatlake.plans import bronze
from flatlake.schemas import CARD_TEXT_COLUMNS
from flatlake.sources.lake import Lake
from tests.support import make_raw_df, make_line

VALID_JSON_LINES = [
    '{"price": 1250.50, "title": "a \\"b\\" \\u00e9", "size": null, "url": "x"}',
    '{"price":"1","price":-0.5e3,"tags":[1,{"size":2.0}],"bedrooms":3,"new":true}',
    '{"title": "\\"price\\": 1.5,", "bathrooms": false, "agent": {"title": "no"}}',
    '{"price":{"price":2.5,"cur":"E\\"G]P"},"size":[120.50,\t1e3, [null]],"bedrooms":-0}',
    '{"pr\\u0069ce": 12500000.50, "url": [], "ur\\u006C": null, "bedrooms": true}',
]
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parsed(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_float=RawJsonNumber, parse_int=RawJsonNumber)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_raw_json_values(text: str) -> dict[str, str | None]:
    """Return a valid object's top-level values: strings and nulls decoded, the rest as raw JSON."""
    decoder, values = json.JSONDecoder(), {}
    remaining = text.strip()[1:].lstrip()
    while remaining != "}":
        key, end = decoder.raw_decode(remaining)
        remaining = re.sub(r"^\s*:\s*", "", remaining[end:])
        value, end = decoder.raw_decode(remaining)
        values[key] = (
            value if value is None or isinstance(value, str) else remaining[:end]
        )
        remaining = remaining[end:].lstrip(", \t")
    return values


@pytest.fixture(scope="module")
def texts():
    rng, fuzzed_lines = random.Random(8), []
    for _ in range(4000):
        text = rng.choice(VALID_JSON_LINES)
        start = rng.randint(0, len(text))
        replacement = "".join(rng.choices('{}[]",:\\ .0e-', k=rng.randint(0, 2)))
        fuzzed_lines.append(
            text[:start] + replacement + text[start + rng.choice([0, 1, 2, 9]) :]
        )
    return VALID_JSON_LINES + fuzzed_lines


@pytest.fixture(scope="module")
def lines(spark, texts):
    return make_raw_df(
        spark,
        [make_line(line_id, text) for line_id, text in enumerate(texts)],
        "bronze_lines",
    )


def test_validation_matches_json_parser_and_quarantines_malformed_lines(
    spark, lines, texts, root
):
    for row in ingest.validate_lines(lines, root).collect():
        text = texts[row.line_id]
        record = parsed(text)
        assert row.status == ("malformed" if record is None else "ok"), text
        values = {} if record is None else parse_raw_json_values(text)
        assert [row[name] for name in CARD_TEXT_COLUMNS] == list(
            map(values.get, CARD_TEXT_COLUMNS)
        ), text

    quarantined = spark.read.parquet(Lake(root).quarantine("screened_lines")).collect()
    malformed_lines = [text for text in texts if parsed(text) is None]
    assert sorted(row.line_text for row in quarantined) == sorted(malformed_lines)


def test_schema_drift_types_match_json_parser_including_duplicate_keys(lines, texts):
    expected = Counter()
    for record in filter(lambda record: record is not None, map(parsed, texts)):
        field_types = {
            key: JSON_TYPES.get(type(value), "number") for key, value in record.items()
        }
        expected.update(
            (dict.fromkeys(CARD_TEXT_COLUMNS, "absent") | field_types).items()
        )
    drift = bronze.detect_schema_drift(bronze.scan_lines(lines)).collect()
    assert {
        (row.field_name, row.json_type): row.line_count for row in drift
    } == expected
