"""Parse the listing cards and the result count from a search page.

Spark's regex functions cannot handle nesting or decode entities, so this is the only place where
pages go through Python UDFs. Each UDF handles one page at a time: fetch selection, pagination and
link resolution are DataFrame operations in ``flatlake.plans.crawl``. A single regex tokenizes a page
into tags and text, and only the attributes and text that a card needs are decoded.
"""

import re
import unicodedata
from collections.abc import Iterator
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from flatlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# CSS classes that identify the elements of a search page.
CARD_CLASS = "listing-card"
RESULT_COUNT_CLASS = "result-count"
FACT_ICONS = {
    "size": "size-icon",
    "bedrooms": "bedroom-icon",
    "bathrooms": "bathroom-icon",
}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HTML_SPACE = " \t\n\f\r"
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
_MARKUP = re.compile(
    rf"""<(?: (script|style)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>|\Z)   # code
            | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES}) >                        # a tag
            | /?[a-z].*                                                   # a tag that is cut off
            | !-- (?: -?> | .*? (?:--!?>|\Z) )                            # a comment
            | [!?/][^>]*+>? )                                             # a declaration
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(rf"([^\s/=]++)(?:\s*+=\s*+({_VALUE}))?", re.ASCII)
_CLASS_TOKEN = re.compile(r"\S+", re.ASCII)
_ENTITY = re.compile(r"&(#?[0-9A-Za-z]++(?:;|(?!=)))")

_CARD_FIELDS = ("price", "title", *FACT_ICONS, "link")
_CARDS_DDL = f"array<struct<{' string, '.join(_CARD_FIELDS)} string>>"
_CARDS_TYPE = pa.list_(pa.struct([(name, pa.string()) for name in _CARD_FIELDS]))


def _decode_entity(match: re.Match) -> str:
    """Decode an entity in an attribute. Names must match in full, so '&region=4' is preserved."""
    is_entity = match[1].startswith("#") or match[1] in html5
    return unescape(match[0]) if is_entity else match[0]


class _ParsedPage:
    """A page's tags in document order. Elements are identified by the index of their start tag."""

    WHOLE = -1

    def __init__(self, html: str):
        parts = _MARKUP.split(html)
        self._text_before = parts[0::4]
        self._attributes = parts[3::4]
        self._tags = [tag and tag.lower() for tag in parts[2::4]]
        self._ends: dict[int, int] = {}
        self._parents: dict[int, int] = {}
        open_tags, open_elements = [""], [self.WHOLE]
        for index, tag in enumerate(self._tags):
            if not tag or tag in _VOID_TAGS:
                continue
            if tag[0] != "/":
                self._parents[index] = open_elements[-1]
                open_tags.append(tag)
                open_elements.append(index)
            elif (name := tag[1:]) in open_tags:
                self._ends[open_elements.pop()] = index
                while open_tags.pop() != name:
                    self._ends[open_elements.pop()] = index

    def _end(self, element: int) -> int:
        return self._ends.get(element, len(self._tags))

    def find(
        self, ancestor: int, tag: str, css_class: str | None = None
    ) -> Iterator[int]:
        for index, name in enumerate(
            self._tags[ancestor + 1 : self._end(ancestor)], ancestor + 1
        ):
            if name == tag and (css_class is None or self._has_class(index, css_class)):
                yield index

    def enclosing(self, element: int, tag: str) -> int | None:
        while (element := self._parents[element]) != self.WHOLE:
            if self._tags[element] == tag:
                return element
        return None

    def _has_class(self, element: int, css_class: str) -> bool:
        if (
            css_class not in self._attributes[element]
            and "&" not in self._attributes[element]
        ):
            return False
        return css_class in _CLASS_TOKEN.findall(self.attribute(element, "class") or "")

    def attribute(self, element: int, name: str) -> str | None:
        for key, value in _ATTRIBUTE.findall(self._attributes[element]):
            if key.lower() == name:
                unquoted = value[1:-1] if value.startswith(("'", '"')) else value
                return _ENTITY.sub(_decode_entity, unquoted)
        return None

    def text(self, element: int) -> str:
        text_nodes = self._text_before[element + 1 : self._end(element) + 1]
        return "".join(unescape(node).strip() for node in text_nodes)


def _extract_fact(page: _ParsedPage, card: int, icon_class: str) -> str | None:
    icon = next(page.find(card, "i", icon_class), None)
    list_item = None if icon is None else page.enclosing(icon, "li")
    return (
        None
        if list_item is None
        else next(map(page.text, page.find(list_item, "span")), None)
    )


def _parse_card(page: _ParsedPage, card: int) -> dict[str, str | None]:
    def iter_attribute_values(tag: str, name: str) -> Iterator[str | None]:
        return (page.attribute(element, name) for element in page.find(card, tag))

    links = (
        link.strip(_HTML_SPACE)
        for link in iter_attribute_values("a", "href")
        if link is not None
    )
    return {
        "price": next(iter_attribute_values("data", "value"), None),
        "title": next(iter_attribute_values("h2", "title"), None),
        **{name: _extract_fact(page, card, icon) for name, icon in FACT_ICONS.items()},
        "link": next(links, None),
    }


def _parse_cards(html: str | None) -> list[dict[str, str | None]]:
    page = _ParsedPage(html or "")
    return [
        _parse_card(page, card) for card in page.find(page.WHOLE, "article", CARD_CLASS)
    ]


def _extract_count_digits(html: str | None) -> str | None:
    page = _ParsedPage(html or "")
    text = next(map(page.text, page.find(page.WHOLE, "p", RESULT_COUNT_CLASS)), "")
    return "".join(str(unicodedata.decimal(c)) for c in text if c.isdecimal()) or None


def read_cards(html: Column) -> Column:
    """Parse a page's cards into structs of price, title, size, bedrooms, bathrooms and link.

    Links are left unresolved and missing fields are null. A null page returns an empty array.
    """

    def parse_cards_batch(pages: pa.Array) -> pa.Array:
        return pa.array([_parse_cards(page.as_py()) for page in pages], _CARDS_TYPE)

    return arrow_udf(parse_cards_batch, _CARDS_DDL)(make_valid_utf8(html))


def result_count_digits(html: Column) -> Column:
    """Extract the result count's digits, normalized from any script to ASCII; null if none."""

    def extract_digits_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_count_digits(page.as_py()) for page in pages], pa.string()
        )

    return arrow_udf(extract_digits_batch, "string")(make_valid_utf8(html))
