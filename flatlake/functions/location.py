"""Listing id, place and compound, all read from a url such as
``/listing/417-for-sale-apartment-cairo-old-mill-gate-compounds-palm-view/``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_extract,
    substr,
    substring_index,
    when,
)

from flatlake.functions.numbers import empty_as_null

HOME_CITY = ("cairo",)
ALL_CITIES = ("cairo", "giza", "alexandria")
AREA_WORDS = 3
UNKNOWN = "unknown"


def _build_city_pattern(cities: Sequence[str]) -> str:
    """Build a regex that matches any of ``cities``.

    A single name is left ungrouped, because Java matches a literal prefix several times faster.
    """
    pattern = "|".join(re.escape(name) for name in cities)
    return pattern if len(cities) == 1 else f"(?:{pattern})"


def listing_id(url: Column) -> Column:
    """Extract the digits between 'listing/' and '-'; empty if there are none.

    The result is a string because ids can overflow an int.
    """
    return regexp_extract(url, "listing/([0-9]++)-", 1)


def extract_city(url: Column, cities: Sequence[str]) -> Column:
    """Extract whichever of ``cities`` appears first in the URL; empty if none does."""
    return regexp_extract(url, f"({_build_city_pattern(cities)})-", 1)


def slug(url: Column, cities: Sequence[str] = HOME_CITY) -> Column:
    """Extract the text between the first city name and the last slash; empty if there is none."""
    return regexp_extract(url, f"(?s){_build_city_pattern(cities)}-(.*)/", 1)


def area(location_slug: Column, num_words: int = AREA_WORDS) -> Column:
    """Return the slug's first ``num_words`` words, or the whole slug if it is shorter."""
    return substring_index(location_slug, "-", num_words)


def location_detail(location_slug: Column, area_name: Column) -> Column:
    """Return the part of the slug after the area; null if the area is the whole slug."""
    area_length = length(area_name)
    return when(
        length(location_slug) > area_length, substr(location_slug, area_length + 2)
    )


def is_compound(detail: Column) -> Column:
    """Return 1 if the location detail contains 'compound', else 0."""
    return when(detail.contains("compound"), 1).otherwise(0)


def compound_name(detail: Column) -> Column:
    """Extract the text after the first 'compound-' or 'compounds-'; null if there is none."""
    return empty_as_null(regexp_extract(detail, "(?s)compounds?-(.*)", 1))


def fill_unknown(name: Column) -> Column:
    """Replace null and empty names with 'unknown', so they form one explicit group."""
    return coalesce(empty_as_null(name), lit(UNKNOWN))


def is_known_area(area_name: Column) -> Column:
    """Check that the area is not empty or 'unknown'. Null for a null area, which a filter drops."""
    return ~area_name.isin("", UNKNOWN)
