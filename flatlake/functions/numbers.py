"""Parse numbers from scraped text. Unparseable input returns null and never raises.

Each value is validated against a regex before it is cast. This defines what counts as a number
(Spark's casts also accept 'NaN' or '1d') and keeps dirty rows off the slow path of a failed cast.
The regex guards the value rather than extracting it, so a pushed-down filter runs it only once.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    when,
)

_DELETE = "\x7f"
_PADDING = r"[\x00-\x20\x7f]*+"
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = rf"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE]{_INTEGER})?"
_DIGITS_AND_ONE_DOT_AT_MOST = r"\A(?=[^0-9]*+[0-9])[^.]*+\.?+[^.]*+\z"
_GROUPED_DECIMAL = r"[0-9]++(?:,[0-9]{3}(?![0-9]))*+(?:\.[0-9]++)?"
_ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"


def empty_as_null(text: Column) -> Column:
    return nullif(text, lit(""))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{_PADDING}{pattern}{_PADDING}\z")


def _to_finite_double(text: Column, is_number: Column) -> Column:
    value = text.try_cast("double")
    return when(is_number & (F.abs(value) < math.inf), value)


def _parse_with_fast_path(text: Column, fallback: Column) -> Column:
    """Cast short digit-only strings directly, and use ``fallback`` for everything else.

    Most prices are plain digits, which are far cheaper to parse.
    """
    is_digits_only = text.rlike(r"\A[0-9]{1,15}+\z")
    return when(is_digits_only, text.try_cast("bigint").cast("double")).otherwise(
        fallback
    )


def joined_digits(text: Column) -> Column:
    """Concatenate all ASCII digits into an int: '1,200 m²' gives 1200, but '120.5 m²' gives 1205."""
    return when(
        text.rlike("[0-9]"), regexp_replace(text, "[^0-9]+", "").try_cast("int")
    )


def whole_number(text: Column) -> Column:
    """Parse the entire string as an int: ' 3 ' gives 3, while '3+' and '2.5' give null."""
    return when(_matches_pattern(text, _INTEGER), text.try_cast("int"))


def decimal_number(text: Column) -> Column:
    """Parse the entire string as a double: '3450.0e3' is valid, while '3,450 EGP' gives null."""
    # The cast to double trims all padding characters except DEL.
    cleaned = replace(text, lit(_DELETE))
    return _parse_with_fast_path(
        text, _to_finite_double(cleaned, _matches_pattern(text, _DECIMAL))
    )


def stripped_number(text: Column) -> Column:
    """Strip everything but digits and dots, then parse as a double: '3,450 EGP' gives 3450."""
    stripped = regexp_replace(text, "[^0-9.]+", "")
    return _parse_with_fast_path(
        text, _to_finite_double(stripped, text.rlike(_DIGITS_AND_ONE_DOT_AT_MOST))
    )


def first_number(text: Column) -> Column:
    """Extract the first number in the text: '120.5 m²' gives 120.5 and '١٢٠ - 160' gives 120."""
    normalized = translate(text, _ARABIC_INDIC_DIGITS, "0123456789")
    number = replace(regexp_extract(normalized, _GROUPED_DECIMAL, 0), lit(","))
    return _to_finite_double(number, text.rlike(f"[0-9{_ARABIC_INDIC_DIGITS}]"))
