"""Brute-force Python reference implementations for results that SQL cannot express."""

import unicodedata
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement

from flatlake.schemas import CARD_TEXT_COLUMNS
from tests.support import group_rows, read_table_rows

PAGE_KEY = ("search_id", "scrape_date", "page_no")
_TEXT_NODE_TAG = "#text"


class _HtmlTreeParser(HTMLParser):
    """Parse HTML into an element tree using the standard library parser."""

    def __init__(self, html: str | None):
        super().__init__()
        self.root = Element("page")
        self.path = [self.root]
        self.feed(html or "")
        self.close()
        self.parents = {
            child: parent for parent in self.root.iter() for child in parent
        }

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {key: value or "" for key, value in attrs[::-1]}
        )
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path[1:]):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], _TEXT_NODE_TAG).text = data


def _find_by_class(root: Element, tag: str, class_name: str) -> list[Element]:
    return [
        element
        for element in root.iter(tag)
        if class_name in element.get("class", "").split()
    ]


def _extract_text(element: Element) -> str:
    return "".join(node.text.strip() for node in element.iter(_TEXT_NODE_TAG))


def parse_cards(html: str | None, base_url: str) -> list[dict]:
    tree = _HtmlTreeParser(html)

    def extract_field(card: Element, icon_class: str) -> str | None:
        node = next(iter(_find_by_class(card, "i", icon_class)), None)
        while node is not None and node.tag != "li":
            node = tree.parents.get(node)
        return (
            None if node is None else next(map(_extract_text, node.iter("span")), None)
        )

    def parse_card(card_no: int, card: Element) -> dict:
        links = (
            anchor.get("href") for anchor in card.iter("a") if "href" in anchor.attrib
        )
        return {
            "card_no": card_no,
            "price": next((data.get("value") for data in card.iter("data")), None),
            "title": next((heading.get("title") for heading in card.iter("h2")), None),
            "size": extract_field(card, "size-icon"),
            "bedrooms": extract_field(card, "bedroom-icon"),
            "bathrooms": extract_field(card, "bathroom-icon"),
            "url": next((urljoin(base_url, link) for link in links), None),
        }

    articles = _find_by_class(tree.root, "article", "listing-card")
    return [parse_card(card_no, card) for card_no, card in enumerate(articles, 1)]


def _parse_result_count(html: str | None) -> int:
    count_elements = _find_by_class(_HtmlTreeParser(html).root, "p", "result-count")
    digits = [
        str(unicodedata.decimal(c))
        for p in count_elements[:1]
        for c in _extract_text(p)
        if c.isdecimal()
    ]
    return int("".join(digits)) if 0 < len(digits) <= 18 else 0


def _get_latest_fetch(fetches: list[dict]) -> dict:
    return max(fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]))


class ReferenceCrawl:
    """Compute expected crawl results, page by page, from a directory of raw tables."""

    def __init__(self, data_dir: str):
        searches = {
            row["search_id"]: row for row in read_table_rows(data_dir, "crawl_searches")
        }
        pages = read_table_rows(data_dir, "search_pages")
        self.fetches = [
            p | searches[p["search_id"]] for p in pages if p["search_id"] in searches
        ]
        for fetch in self.fetches:
            fetch["ok"] = fetch["status_code"] == 200
            fetch["cards"] = (
                parse_cards(fetch["html"], fetch["base_url"]) if fetch["ok"] else []
            )
        successful_fetches = group_rows(
            (fetch for fetch in self.fetches if fetch["ok"]), *PAGE_KEY
        )
        self.chosen = {
            key: _get_latest_fetch(fetches)
            for key, fetches in successful_fetches.items()
        }

    def plan(self) -> list[dict]:
        rows = []
        for (search_id, scrape_date, page_no), fetch in self.chosen.items():
            result_count = _parse_result_count(fetch["html"]) if page_no is None else 0
            total_pages = -(-result_count // 20)
            rows += [
                {
                    **dict(zip(PAGE_KEY, (search_id, scrape_date, planned_page_no))),
                    "result_count": result_count,
                    "total_pages": total_pages,
                    "page_url": f"{fetch['base_url']}{fetch['search_path']}?page={planned_page_no}",
                }
                for planned_page_no in range(1, min(total_pages, 30) + 1)
            ]
        return rows

    def missing_pages(self) -> list[dict]:
        attempts = group_rows(self.fetches, *PAGE_KEY)
        return [
            {
                **dict(zip(PAGE_KEY, key)),
                "page_url": planned_page["page_url"],
                "attempts": len(attempts.get(key, [])),
                "last_status": (
                    _get_latest_fetch(attempts[key])["status_code"]
                    if key in attempts
                    else None
                ),
            }
            for key, (planned_page,) in group_rows(self.plan(), *PAGE_KEY).items()
            if key not in self.chosen
        ]

    def latest_cards(self) -> list[dict]:
        fetch_columns = (*PAGE_KEY, "fetch_id", "listing_type")
        return [
            {name: fetch[name] for name in fetch_columns} | card
            for fetch in self.chosen.values()
            if fetch["page_no"] is not None
            for card in fetch["cards"]
        ]

    def planned_cards(self) -> list[dict]:
        planned_pages = group_rows(self.plan(), *PAGE_KEY)
        return [
            {
                name: card[name]
                for name in (*PAGE_KEY, "card_no", "listing_type", *CARD_TEXT_COLUMNS)
            }
            for card in self.latest_cards()
            if tuple(card[name] for name in PAGE_KEY) in planned_pages
        ]
