"""Extract the main text of a web page by scoring its DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The highest-scoring
container is selected along with its related siblings. Elements marked up as boilerplate (menus,
adverts, comments, etc.) are excluded from scoring and from the output. Unmarked link lists,
sign-up forms and comment threads are detected by their structure.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from flatlake.llm.frames import apply_arrow_kernel, sanitized_text
from flatlake.llm.html_tree import HEADINGS, Element, Page
from flatlake.sources.tables import spread

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav noscript object select svg template
    video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion foot footer gdpr login masthead menu menubar
    modal nav navbar navigation newsletter notice notices overlay pager pagination paywall popup
    promo promotion recommended related replies reply respond search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget widgets""".split()
)
_ARTICLE_WORDS = frozenset(
    "article articlebody body content entry main post story text".split()
)
_LAYOUT_WORDS = frozenset("layout page site".split())
# Modifier classes such as ``has-sidebar`` or ``tag-social`` do not describe the element's role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Overlong numeric character references are invalid and can exceed Python's integer parsing limit.
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMA = re.compile("[,،、，]")

_PARAGRAPH_TAGS = HEADINGS | {"p", "pre", "li", "dt", "dd", "blockquote", "figcaption"}
_LINK_LIST_TAGS = frozenset(["ul", "ol", "dl", "div", "section", "table"])
_CONTAINER_TAGS = frozenset(["div", "section", "fieldset"])
_POST_TAGS = frozenset(["div", "section", "article", "li"])
_LONGEST_PROMPT, _LONGEST_SIGNATURE = 200, 60
_THREAD_SHARE = 0.8
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_LENGTH = 25
_ARTICLE_BONUS = 25
_SIBLING_SHARE, _LEAST_SIBLING_SCORE = 0.2, 10


class _Block(NamedTuple):
    element: int
    text: str
    link_length: int


class _Naming(NamedTuple):
    """Classification of an element based on its class, id, role and itemprop attributes."""

    is_furniture: bool
    is_article: bool
    is_header: bool

    @classmethod
    def of(cls, element: Element) -> "_Naming":
        if not element.attributes:
            return cls(False, False, False)
        labels = " ".join(element.attributes.get(key, "") for key in _NAMING_ATTRIBUTES)
        labels = _MODIFIER_CLASS.sub("", labels).split()
        word_sets = [set(map(str.lower, _WORD.findall(label))) for label in labels]
        is_article = any(words and words <= _ARTICLE_WORDS for words in word_sets)
        # A full label match overrides a partial boilerplate match, as in 'post comments-open'.
        is_content = is_article or any(
            words and words <= _LAYOUT_WORDS for words in word_sets
        )
        is_boilerplate = any(
            words & _BOILERPLATE_WORDS
            and (not is_content or words <= _BOILERPLATE_WORDS)
            for words in word_sets
        )
        return cls(
            is_boilerplate, is_article, any("header" in words for words in word_sets)
        )


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


class _ScoredPage:
    def __init__(self, page: Page):
        self._elements = page.elements
        self._namings = list(map(_Naming.of, page.elements))
        self._tags = {element.tag for element in page.elements}
        self._paragraphs, self._titles = self._count_below("p"), self._count_below("h1")
        self._inputs, self._times = self._count_below("input"), self._count_below(
            "time"
        )
        self._blocks = list(self._read_blocks(page, self._furniture()))
        self._lengths = self._subtree_sums(
            (b.element, len(b.text)) for b in self._blocks
        )
        self._links = self._subtree_sums(
            (b.element, b.link_length) for b in self._blocks
        )
        self._in_thread = self._within(self._threads())
        self._points: dict[int, float] = {}
        for block in self._blocks:
            if not self._in_thread[block.element]:
                self._pass_points_up(block)

    def main_text(self) -> str:
        if not self._blocks:
            return ""
        roots = self._with_siblings(
            self._whole_article(max(self._points, key=self._score))
        )
        is_selected = [0 in roots]
        for index, element in enumerate(self._elements[1:], start=1):
            is_content = is_selected[element.parent] and not self._is_insert(index)
            is_selected.append(index in roots or is_content)
        content_blocks = [block for block in self._blocks if is_selected[block.element]]
        while content_blocks and self._in_thread[content_blocks[-1].element]:
            content_blocks.pop()
        if len(content_blocks) > 1 and self._introduces_more(
            content_blocks[-1].element
        ):
            content_blocks.pop()
        return "\n".join(block.text for block in content_blocks)

    def _is_insert(self, index: int) -> bool:
        """Return whether an element is a link list or a short input form."""
        tag = self._elements[index].tag
        if (
            tag in _CONTAINER_TAGS
            and self._inputs[index]
            and self._lengths[index] <= _LONGEST_PROMPT
        ):
            return True
        return tag in _LINK_LIST_TAGS and self._link_density(index) > 0.5

    def _introduces_more(self, index: int) -> bool:
        """Return whether an element is a subheading with a following sibling."""
        element = self._elements[index]
        following = self._elements[index + 1 :]
        return element.tag in HEADINGS - {"h1"} and any(
            e.parent == element.parent for e in following
        )

    def _within(self, roots: set[int]) -> list[bool]:
        in_subtree = [False]
        for index, element in enumerate(self._elements[1:], start=1):
            in_subtree.append(index in roots or in_subtree[element.parent])
        return in_subtree

    def _subtree_sums(self, values: Iterator[tuple[int, int]]) -> list[int]:
        sums = [0] * len(self._elements)
        for index, value in values:
            sums[index] += value
        for index in range(len(sums) - 1, 0, -1):
            sums[self._elements[index].parent] += sums[index]
        return sums

    def _count_below(self, tag: str) -> list[int]:
        if tag not in self._tags:
            return [0] * len(self._elements)
        return self._subtree_sums(
            enumerate(element.tag == tag for element in self._elements)
        )

    def _claims_article(self, index: int) -> bool:
        return (
            self._elements[index].tag in ("article", "main")
            or self._namings[index].is_article
        )

    def _furniture(self) -> list[bool]:
        """Return a mask of the elements that are boilerplate or nested inside boilerplate."""
        main_counts = self._count_below("main")
        article_counts = self._count_below("article")
        is_boilerplate = [False]
        in_article = [False]
        in_header = [False]
        for index, element in enumerate(self._elements[1:], start=1):
            hints = self._namings[index]
            parent = element.parent
            is_header = element.tag == "header" or hints.is_header
            in_article.append(in_article[parent] or self._claims_article(index))
            # Some layouts wrap the whole article in a form or a container with a sidebar label.
            has_body = article_counts[index] or self._paragraphs[index] > 1
            wraps_article = main_counts[index] or (self._titles[index] and has_body)
            has_boilerplate_hint = element.tag == "form" or hints.is_furniture
            is_boilerplate.append(
                is_boilerplate[parent]
                or element.tag in _BOILERPLATE_TAGS
                or _is_hidden(element)
                or (is_header and not in_article[parent] and not main_counts[index])
                or (has_boilerplate_hint and not wraps_article)
            )
            # Keep only the headings from an article's own header.
            in_article_header = in_header[parent] or (is_header and in_article[parent])
            in_header.append(in_article_header and element.tag not in HEADINGS)
        return [any(flags) for flags in zip(is_boilerplate, in_header)]

    def _read_blocks(self, page: Page, is_boilerplate: list[bool]) -> Iterator[_Block]:
        parts, link_length, block_index = [], 0, 0
        for run in page.runs:
            if run and not is_boilerplate[run[0]]:
                element, text = self._elements[run[0]], run[1]
                parts.append(
                    unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
                )
                link_length += len(parts[-1].strip()) if element.in_link else 0
                block_index = element.block
            elif parts and not run:
                if text := " ".join("".join(parts).split()):
                    yield _Block(block_index, text, min(link_length, len(text)))
                parts, link_length = [], 0

    def _threads(self) -> set[int]:
        """Find comment threads: containers of mostly similar bylined posts after the article starts."""
        first_blocks, last_blocks = self._block_bounds()
        tags = [self._elements[block.element].tag for block in self._blocks]
        body_indices = (
            i
            for i in range(tags.index("h1") if "h1" in tags else 0, len(tags))
            if tags[i] not in HEADINGS
            and self._link_density(self._blocks[i].element) < 0.5
        )
        body_start = next(body_indices, len(tags))
        post_lengths = defaultdict(list)
        for index, first in first_blocks.items():
            post = self._elements[index]
            bounds = (self._blocks[first], self._blocks[last_blocks[index]])
            if (
                post.tag in _POST_TAGS
                and first_blocks[post.parent] > body_start
                and self._is_signed(*bounds)
            ):
                post_lengths[post.parent, post.tag, tags[first]].append(
                    self._lengths[index]
                )
        return {
            container
            for (container, *_), lengths in post_lengths.items()
            if len(lengths) > 1
            and sum(lengths)
            >= _THREAD_SHARE * self._lengths[container] - _LONGEST_SIGNATURE
            and not (self._titles[container] or self._claims_article(container))
        }

    def _block_bounds(self) -> tuple[dict[int, int], dict[int, int]]:
        """Return the first and last block index for each element whose subtree has any blocks."""
        first_blocks = {}
        last_blocks = {}
        block_indices = range(len(self._blocks))
        for bounds, order in (first_blocks, block_indices), (
            last_blocks,
            reversed(block_indices),
        ):
            for block_index in order:
                index = self._blocks[block_index].element
                while index not in bounds:
                    bounds[index], index = block_index, self._elements[index].parent
        return first_blocks, last_blocks

    def _is_signed(self, first: _Block, last: _Block) -> bool:
        """Return whether either block is a byline: a timestamp or a distinctly styled name or link."""
        boundaries = [(block, self._elements[block.element]) for block in (first, last)]
        styles_differ = (
            len({(elem.tag, elem.attributes.get("class")) for _, elem in boundaries})
            > 1
        )
        return any(
            self._times[block.element]
            or (
                styles_differ
                and (block.link_length or elem.tag in _POST_TAGS - _PARAGRAPH_TAGS)
            )
            for block, elem in boundaries
            if len(block.text) <= _LONGEST_SIGNATURE and elem.tag not in HEADINGS
        )

    def _pass_points_up(self, block: _Block) -> None:
        length = len(block.text)
        element = self._elements[block.element]
        score = 1 + len(_COMMA.findall(block.text)) + min(length / 100, 3)
        score *= min(length / _MIN_PARAGRAPH_LENGTH, 1)
        index = element.parent if element.tag in _PARAGRAPH_TAGS else block.element
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            self._points[index] = self._points.get(index, 0) + score * weight
            if index == 0:
                break
            index = self._elements[index].parent

    def _link_density(self, index: int) -> float:
        return self._links[index] / max(self._lengths[index], 1)

    def _score(self, index: int) -> float:
        has_article_tag = self._elements[index].tag in ("article", "main")
        has_article_hint = self._namings[index].is_article
        base_score = self._points.get(index, 0)
        bonus = (
            _ARTICLE_BONUS
            if has_article_tag
            else min(base_score, _ARTICLE_BONUS) * has_article_hint
        )
        return (base_score + bonus) * (1 - self._link_density(index))

    def _whole_article(self, best: int) -> int:
        """Return the ``article`` enclosing ``best``, or else the outermost element with the same text."""
        index = best
        while index and self._elements[index].tag != "article":
            index = self._elements[index].parent
        if index:
            return index
        while (
            best and self._lengths[self._elements[best].parent] == self._lengths[best]
        ):
            best = self._elements[best].parent
        return best

    def _with_siblings(self, best: int) -> set[int]:
        container = self._elements[best]
        min_score = max(
            _LEAST_SIBLING_SCORE, _SIBLING_SHARE * max(self._points.values())
        )
        body_blocks = (
            b for b in self._blocks if self._elements[b.element].tag not in HEADINGS
        )
        body_lengths = self._subtree_sums((b.element, len(b.text)) for b in body_blocks)

        def should_include(index: int, sibling: Element) -> bool:
            if self._link_density(index) > 0.25 or self._in_thread[index]:
                return False
            css_class = sibling.attributes.get("class")
            same_markup = (
                sibling.tag == container.tag
                and css_class == container.attributes.get("class")
            )
            meets_min_score = (
                self._points.get(index, 0) * (1 - self._link_density(index))
                >= min_score
            )
            if sibling.tag in HEADINGS:
                return index < best and (
                    sibling.tag == "h1" or container.tag != "article"
                )
            if self._titles[index] and not body_lengths[index]:
                return index < best and not self._titles[best]
            if container.tag in ("article", "main"):
                return same_markup and meets_min_score
            both_single_paragraph = (
                self._paragraphs[best] == self._paragraphs[index] == 1
            )
            is_continuation = same_markup and (
                css_class or container.tag == "section" or both_single_paragraph
            )
            return (
                meets_min_score
                or bool(is_continuation)
                or sibling.tag in _PARAGRAPH_TAGS
            )

        return {best} | {
            index
            for index, element in enumerate(self._elements)
            if best
            and index
            and element.parent == container.parent
            and should_include(index, element)
        }


def main_text(html: str) -> str:
    """Return the text blocks of a page's article in document order, one per line."""
    return _ScoredPage(Page(html)).main_text()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article extracted from each row's ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are trimmed
    and joined with newlines; ``<br>`` ends a block. Each row is parsed independently and in full.
    Null, empty and boilerplate-only pages produce an empty string. Score ties are broken in favour
    of the container whose text appears first.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html.to_pylist()), pa.string())

    return spread(pages).withColumn(
        "text", apply_arrow_kernel(extract_batch, "string", sanitized_text("html"))
    )
