"""Tests for row-level column expressions, using literal inputs."""

import json
import math
import random
import re
from urllib.parse import urljoin

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit

from flatlake.functions import (
    display,
    html_cards,
    json_lines,
    location,
    measures,
    numbers,
    splits,
)
from flatlake.functions.language import detect_language, language_samples
from flatlake.functions.urls import resolve_link
from tests.support import collect_rows, url


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict) -> None:
        input_df = spark.createDataFrame(pa.table({"input": list(cases)}))
        actual = collect_rows(input_df.withColumn("output", expression(col("input"))))
        assert {row["input"]: row["output"] for row in actual} == cases

    return assert_cases


def test_size_parsing_concatenates_all_ascii_digits(check):
    invalid = dict.fromkeys([None, "", "m²", "١٢٠ m", "2147483648"])
    valid = {"150 m²": 150, "1,200 m²": 1200, "120.5 m²": 1205, "150 m2": 1502, "0": 0}
    check(numbers.joined_digits, invalid | valid | {"0" * 30 + "2147483647": 2**31 - 1})


def test_room_count_parsing_requires_integer_string(check):
    invalid = dict.fromkeys(
        [None, "", "3+", "2.5", "3.", "1 2", "Studio", "٣", "-", " 3"]
    )
    check(
        numbers.whole_number,
        invalid | {"3": 3, "03": 3, "+3": 3, "-1": -1, "\x7f 4\n\0": 4},
    )


def test_market_price_parsing_is_strict(check):
    invalid = dict.fromkeys(
        [None, "", "1,200", "NaN", "Infinity", "1d", "0x10", "1e999", "."]
    )
    valid = {"5.": 5.0, ".5": 0.5, "-1": -1.0, "3450.0e3": 3_450_000.0, "\x7f\t7 ": 7.0}
    check(numbers.decimal_number, invalid | valid)


def test_model_price_parsing_keeps_only_digits_and_dots(check):
    invalid = dict.fromkeys([None, "", "EGP.", "3.450.000", "9" * 400])
    check(
        numbers.stripped_number,
        invalid | {"1,200 EGP": 1200.0, "-1": 1.0, "a.\n5": 0.5},
    )


def test_price_parsing_matches_python_float_on_random_strings(check):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("0199.e+- ,", k=rng.randint(1, 6))) for _ in range(3000)
    }

    def parse_float(text: str) -> float | None:
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    check(numbers.decimal_number, {text: parse_float(text) for text in texts})
    check(
        numbers.stripped_number,
        {text: parse_float(re.sub("[^0-9.]", "", text)) for text in texts},
    )


def test_first_number_is_extracted_from_free_text(check):
    cases = {
        "120.5 m²": 120.5,
        "1,200 m²": 1200.0,
        "1,2345": 1.0,
        "150 m2": 150.0,
        "-7.": 7.0,
    }
    check(numbers.first_number, cases | {"١٢٠ - 160": 120.0, "big": None, None: None})


def test_slug_is_extracted_between_first_city_and_last_slash(check):
    cases = {
        url(1, "new-cairo-hills"): "new-cairo-hills",
        url(1, "a") + "?from=/x/y": "a/?from=/x",
        url(1, "a").rstrip("/"): "",
        url(1, "a", "giza"): "",
        url(1, "a", "Cairo"): "",
        None: None,
    }
    check(location.slug, cases)


def test_slug_splits_into_three_word_area_and_location_detail(check):
    def split_slug(slug):
        return array(
            location.area(slug), location.location_detail(slug, location.area(slug))
        )

    cases = {
        "a-b-c-d-e": ["a-b-c", "d-e"],
        "a-b-c": ["a-b-c", None],
        "a--c-": ["a--c", ""],
    }
    check(split_slug, cases | {"": ["", None], None: [None, None]})


def test_listing_ids_are_extracted_as_strings(check):
    cases = {
        url("00" + "9" * 20): "00" + "9" * 20,
        "listing/1x-listing/2-": "2",
        "/x/": "",
    }
    check(location.listing_id, cases | {None: None})


def test_extracts_compound_name_and_flag(check):
    names = {
        "compounds-x": "x",
        "a-compound-x-compounds-y": "x-compounds-y",
        "subcompound-z": "z",
    }
    check(
        location.compound_name,
        names | dict.fromkeys(["compounds", "compound-", "road", None]),
    )
    check(location.is_compound, {"compounds": 1, "Compound-x": 0, None: 0})


def test_size_bin_boundaries(check):
    edges = {
        99: "small",
        100: "medium",
        149: "medium",
        150: "large",
        200: "xlarge",
        300: "huge",
    }
    check(measures.size_bin, edges | {None: "huge"})
    check(lambda size: measures.size_bin(size, "unknown"), edges | {None: "unknown"})


def test_display_values_round_half_to_even(check):
    check(display.shown_whole, {2.5: 2, 3.5: 4, -2.5: -2, 2.0**63: None, None: None})
    check(
        lambda x: display.format_amount(x, 0, " EGP"),
        {1234567.5: "1,234,568 EGP", None: "N/A"},
    )
    amounts = [-45.25, -45.35, -20.05, 1234.15]
    check(lambda x: display.format_percent(x, 1), {x: f"{x:.1f}%" for x in amounts})


def test_split_number_is_md5_digest_prefix(check):
    check(splits.split_number, {"": 0xD41D8CD9, None: 0xD41D8CD9, "abc": 0x90015098})


@pytest.mark.parametrize("base", ["https://homes.example", "http://a/b/c/d;p?q"])
def test_resolve_link_matches_urljoin(check, base):
    links = [
        "g:h",
        "g",
        "./g",
        "g/",
        "/g",
        "//g",
        "?y",
        "g?y#s",
        "#s",
        "",
        ".",
        "..",
        "../g",
    ]
    links += [
        "../../../g",
        "/./g",
        "/a/../g",
        "g.",
        "..g",
        "./g/.",
        "g?y/../x",
        "https://x/y",
    ]
    expected = {link: urljoin(base, link) for link in links}
    check(lambda link: resolve_link(lit(base), link), expected | {None: None})


def test_parse_card_requires_exactly_one_valid_json_object(check):
    # The malformed lines are synthetic test data.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}, {"a": 2}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        "[{}]",
    ]
    malformed += [
        '{"a": 1,}',
        '{"a": "\t"}',
        "{}]",
        "null",
        "3",
        "",
        '{"price": "1"',
        '{"size": 1.}',
    ]
    valid = ["{}", ' {"a": {"b": [1]}} \r']
    expected = dict.fromkeys(malformed, False) | dict.fromkeys(valid, True)
    check(lambda line: json_lines.parse_card(line).isNotNull(), expected)


def test_parse_card_extracts_fields_as_strings(check):
    cases = {
        '{"price": 3}': "3",
        '{"price": 3450000.00}': "3450000.00",
        '{"price": 12500000.5}': "12500000.5",
        '{"price": true}': "true",
        '{"price": null}': None,
        '{"Price": "1"}': None,
        '{"price": "1", "price": "2"}': "2",
        json.dumps({"price": ' "é" '}): ' "é" ',
    }
    check(lambda line: json_lines.parse_card(line)["price"], cases)


def test_read_cards_follows_html_spec_where_parsers_differ(check):
    def make_page(content: str) -> str:
        return f'<article class="listing-card">{content}'

    links = {
        make_page('<a href="/x?a=1&region=2&amp;b&#61;3">'): ["/x?a=1&region=2&b=3"]
    }
    links |= {
        make_page('<a href="/cut-off'): [None],
        make_page('<a href=/1 href="/2">'): ["/1"],
        None: [],
    }
    check(lambda html: html_cards.read_cards(html)["link"], links)
    item = '<li><i class="size-icon"></i><span>'
    sizes = {
        make_page(f"{item}1 < 2</sp"): ["1 < 2"],
        make_page(f"{item}1 <!-- 5 --> 2<br> 3"): ["123"],
    }
    check(lambda html: html_cards.read_cards(html)["size"], sizes)


def test_detects_language_of_unseen_titles(check):
    titles = {
        "Furnished flat for rent near the river": "en",
        "APPARTEMENT À VENDRE AVEC TERRASSE": "fr",
        "Schöne Wohnung mit Garten zu vermieten": "de",
        "Piso en venta con vistas al mar y dos baños": "es",
        "Appartamento in vendita con terrazzo e giardino": "it",
        "Mieszkanie na sprzedaż z balkonem": "pl",
        "Продается квартира с балконом в новом доме": "ru",
        "شقة للبيع في موقع مميز": "ar",
        "Διαμέρισμα προς πώληση": "el",
        "아파트 매매": "ko",
    }
    check(detect_language, titles | dict.fromkeys([None, "", "120 - 🏠 ١٢٠ ²", "́"]))
    assert len(language_samples()) >= 36
