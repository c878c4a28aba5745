"""Parse HTML, even malformed or deeply nested, into elements and text runs in linear time."""

import re
from collections import defaultdict
from dataclasses import dataclass

# Element categories from the HTML standard and its default style sheet.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# Maps a start tag to the open elements it implicitly closes, in addition to ``p``.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (script|style|title|textarea|iframe|noembed|noframes) (?=[\s/>])
             (?: [^>]*+ (?<=/)> | .*? (?: </\1 (?=[\s/>]) [^>]*+ >? | \Z ) )
           | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )? )*+) >?
           | [!?/] [^>]*+ >?
         )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: int
    block: (
        int  # index of the nearest enclosing block element, which may be this element
    )
    in_link: bool


class Page:
    """A parsed HTML page.

    ``elements`` is in document order with the root at index 0; elements reference each other by
    index. ``runs`` holds (element index, text) pairs with entities not yet decoded, and None at each
    block boundary. Comments, scripts, styles, the title and void or self-closing elements other
    than ``input`` are omitted.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", {}, parent=0, block=0, in_link=False)]
        self.runs: list[tuple[int, str] | None] = []
        self._open = [0]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)
        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self.runs.append((self._open[-1], html[position : markup.start()]))
            position = markup.end()
            _, closing_slash, tag, raw_attributes = markup.groups()
            if tag and (tag := tag.lower()) not in _IMPLIED_TAGS:
                if tag in BLOCKS:
                    self.runs.append(None)
                if closing_slash:
                    self._end(tag)
                else:
                    self._start(tag, raw_attributes)
        self.runs += (self._open[-1], html[position:]), None

    def _open_block(self) -> int:
        return self.elements[self._open[-1]].block

    def _close_through(self, index: int) -> None:
        while self._open[-1] >= index:
            self._open_by_tag[self.elements[self._open.pop()].tag].pop()

    def _end(self, tag: str) -> None:
        open_indices = self._open_by_tag[tag]
        if open_indices:
            self._close_through(open_indices[-1])

    def _start(self, tag: str, raw_attributes: str) -> None:
        is_self_closing = tag in _VOID_TAGS or (
            tag not in BLOCKS and tag != "a" and raw_attributes.endswith("/")
        )
        if is_self_closing and tag != "input":
            return
        if tag in BLOCKS:
            tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
            while (
                block_tag := self.elements[self._open_block()].tag
            ) == "p" or block_tag in tags_to_close:
                self._close_through(self._open_block())
        index = len(self.elements)
        parent = self.elements[self._open[-1]]
        matches = _ATTRIBUTE.findall(raw_attributes)
        attributes = {
            name.lower(): "".join(value) for name, *value in reversed(matches)
        }
        block = index if tag in BLOCKS else parent.block
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self.elements.append(Element(tag, attributes, self._open[-1], block, in_link))
        if not is_self_closing:
            self._open.append(index)
            self._open_by_tag[tag].append(index)
