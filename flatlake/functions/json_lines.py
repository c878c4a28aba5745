"""Strict parsing of individual JSON lines, using Spark's built-in JSON parser."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from flatlake.schemas import CARD_SCHEMA, CARD_TEXT_COLUMNS

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# Spark re-serializes decimals, -0, arrays and objects after parsing them: 12500000.50 becomes
# 1.25000005E7. This matches all lines with such a value in a card field, including escaped keys.
_REFORMATTED_VALUE = rf'(?:"(?:{"|".join(CARD_TEXT_COLUMNS)})|\\u00[0-9a-zA-Z]++)"\s*+:\s*+(?:[\[{{]|-0|-?[0-9]++[.eE])'
_BRACKET_OR_REST = r'[\[\]{}]|(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)++'
_NEXT_UNQUOTED_VALUE = r'\G((?:"(?:[^"\\]++|\\.)*+"|null|[\s,:]++)*+)([^\s,:"]++)'
_STRING_MARKER = "s"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def is_blank(line: Column) -> Column:
    return line.rlike(r"\A[ \t\r\n]*+\z")


def _quote_values(line: Column) -> Column:
    """Quote the raw text of each top-level value in a valid JSON object, except strings and nulls."""

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"]
        is_opening = token.isin("[", "{")
        is_closing = token.isin("]", "}")
        rewritten = (
            when(is_opening & (depth == 1), concat(lit('"'), token))
            .when(is_closing & (depth == 2), concat(token, lit('"')))
            .when(is_opening | is_closing, token)
            .when(depth == 1, regexp_replace(token, _NEXT_UNQUOTED_VALUE, '$1"$2"'))
            .otherwise(regexp_replace(token, r'["\\]', r"\\$0"))
        )
        depth_delta = is_opening.cast("int") - is_closing.cast("int")
        return make_state(concat(acc["text"], rewritten), depth + depth_delta)

    def make_state(text: Column, depth: Column) -> Column:
        return struct(text.alias("text"), depth.alias("depth"))

    tokens = regexp_extract_all(line, lit(_BRACKET_OR_REST), 0)
    return aggregate(tokens, make_state(lit(""), lit(0)), append_token)["text"]


def parse_card(line: Column) -> Column:
    """Parse the six card fields into a struct; null unless the line is exactly one JSON object.

    Non-string values are returned as their raw JSON text.

    Spark's parser stops after the first value and ignores trailing content, so two concatenated
    records would pass as one. The line is therefore parsed as the first element of an array that
    must end with a sentinel holding the line's hash, which proves the whole line was consumed.
    The parser also continues after a malformed value, and only reports it in ``error``.
    """
    field = CARD_TEXT_COLUMNS[0]
    sentinel = xxhash64(line).cast("string")
    wrapped = concat(
        lit('{"cards":['), line, lit(f',{{"{field}":"'), sentinel, lit('"}]}')
    )
    options = {**_STANDARD_JSON, "columnNameOfCorruptRecord": "error"}
    parsed = from_json(
        wrapped, f"cards array<struct<{CARD_SCHEMA}>>, error string", options
    )
    raw_card = from_json(
        _quote_values(line), CARD_SCHEMA, {"allowUnquotedControlChars": "true"}
    )

    def extract_valid_card(result: Column) -> Column:
        cards = result["cards"]
        has_sentinel = (size(cards) == 2) & (get(cards, 1)[field] == sentinel)
        card = when(line.rlike(_REFORMATTED_VALUE), raw_card).otherwise(get(cards, 0))
        return when(has_sentinel & result["error"].isNull(), card)

    # Bind the result to a lambda variable so the line is parsed once, not once per reference.
    return transform(array(parsed), extract_valid_card)[0]


def _json_type(marked_value: Column) -> Column:
    first_char = substring(marked_value, 1, 1)
    cases = (
        when(first_char == char, name)
        for char, name in _TYPE_BY_FIRST_CHARACTER.items()
    )
    return coalesce(*cases, when(marked_value.isNull(), "null").otherwise("number"))


def field_types(line: Column) -> Column:
    """Return a (field_name, json_type) struct per top-level key of a valid JSON object, in order.

    3 and "3" are identical when parsed as strings, so JSON strings are first prefixed with a marker.
    """
    marked_json = regexp_replace(line, _JSON_STRING, f'"{_STRING_MARKER}$1"')
    return transform(
        map_entries(from_json(marked_json, "map<string,string>", _STANDARD_JSON)),
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("field_name"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )
