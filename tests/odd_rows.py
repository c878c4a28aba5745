"""Edge-case rows for every rule. All rows, including the corrupt ones, are synthetic test data."""

from itertools import count

from flatlake.schemas import CARD_TEXT_COLUMNS
from tests.support import (
    SITE,
    card,
    make_fetch,
    make_landing_page,
    make_line,
    noon,
    make_result_page,
    search,
    url,
)

_ids = count(10**9)

_CARD_OVERRIDES = [
    # Two cards with all text columns null, and one with only empty strings.
    dict.fromkeys(CARD_TEXT_COLUMNS),
    dict.fromkeys(CARD_TEXT_COLUMNS),
    dict.fromkeys(CARD_TEXT_COLUMNS, ""),
    # Same-day duplicates of one offer; the lowest row_id lands a month late with a different size.
    dict(url=url(71), size="90 m²", landed=35),
    dict(url=url(71)),
    dict(url=url(71), title=""),
    dict(url=url(71), price="1000000.00"),
    # A price cut of exactly 5%, gaps of seven and eight days, and a return to the original price.
    dict(url=url(72), on=0),
    dict(url=url(72), on=7, price="950000", landed=10),
    dict(url=url(72), on=15, price="1000000", landed=19),
    dict(url=url(72), on=16, price=None, size=None),
    # Prices at and around the minimum threshold, and invalid numeric values.
    *(
        dict(price=text)
        for text in ("200000", "200000.5", "0", "-1", "NaN", "1e999", "1.2.3")
    ),
    *(dict(price=text) for text in ("3,450,000 EGP", " 5e5\t", "٣٠٠٠٠٠")),
    *(dict(size=text) for text in ("0 m²", "1 m²", "120.5 m²", "99999999999", "١٢٠ م")),
    *(
        dict(bedrooms=text, bathrooms=text)
        for text in ("3+", "2.5", "03", "-1", "0", None)
    ),
    # Sizes that differ by exactly 10%, and by slightly more.
    *(dict(size=str(size)) for size in (134, 135, 150, 165, 166)),
    # URLs missing an ID, a location or a trailing slash, and an area literally named "unknown".
    dict(url=f"{SITE}/en/offer/cairo-old-mill-gate/"),
    dict(url=f"{SITE}/en/offer/cairo-old-mill-gate-north/"),
    dict(url=None),
    dict(url=None, on=1),
    dict(url=url(73).rstrip("/")),
    dict(url=url(74, "unknown")),
    dict(url=url(74, "unknown"), listing_type="rent", price="5000"),
    dict(url=url(75, "new-cairo-hills", "giza")),
    dict(url=url(76, "old-mill-gate-compounds")),
    dict(url=url(77, "old-mill-gate-subcompound-z")),
    dict(url=url(78, "old-mill-gate-")),
    # A chain of typos, and two names that differ by one digit.
    *(
        dict(url=url(80 + n, name))
        for n, name in enumerate(("old-mil-gate", "old-mil-gat"))
    ),
    *(dict(url=url(85 + n, name)) for n, name in enumerate(("zone-1", "zone-2"))),
    # A market whose only price is zero, and rentals in the default area.
    dict(url=url(90, "free-town"), price="0"),
    dict(url=url(90, "free-town"), listing_type="rent", price="4000"),
    dict(listing_type="rent", price="6000"),
    dict(listing_type="rent", price=None, on=20),
    dict(title=' "Roof", 3\\4\r\nشقة 🏠 '),
    dict(title="12345 !!!"),
]

_LINES = [
    "{}",
    "",
    " \t",
    "null",
    '[{"price": "1"}]',
    '{"price": "1"} {"price": "2"}',
    '{"price": "1", "title": "cut off',
    "{'price': '1'}",
    '{"Price": "7", "bedrooms": 3, "size": null, "extras": {"price": "8"}, "lift": true}',
    '{"title": "\\u0634\\u0642\\u0629 \\"A\\"", "price": " 9 ", "tags": []}',
]
_INVALID_FILE_NAMES = (
    "listings_sale_2026-02-30.jsonl",
    "listings_sale_2026-03-09.jsonl.tmp",
    "notes",
)

EDGE_CASE_HTML = """<!DOCTYPE html><script>"<article class='listing-card'>"</script>
<!-- <article class="listing-card"><data value="1"></data></article> -->
<article class="listing-card-ad"><data value="2"></data></article>
<ARTICLE CLASS='wide listing-card'><a name=top></a><A HREF=../en/./listing/5-x/?a=1&amp;b=2#top>
<h2 title=" 3 > 2 &amp; &quot;more&quot; "></h2></A><data></data><data value="3"></data>
<ul><li><b><i class="icon size-icon"></i></b><span>&nbsp;120 <sup> m² </sup></span>
<span>x</span></li><li><span>4</span><i class=bedroom-icon></i></li></ul>
<i class="bathroom-icon"></i><span>9</span></ARTICLE><article class="listing-card"></article>
<div><article class="listing-card"><a href="//other.example/x"></div><data value="4"></data>
<article class="listing-card"><a href=""><li><i class="size-icon"></i><span>77"""

_SEARCH_ID = 10**6
_FETCHES = [
    # The latest landing page takes precedence despite its lower ID. It yields four planned pages.
    dict(page_no=None, html=make_landing_page("<b>٦</b>1"), fetched_at=noon(1)),
    dict(page_no=None, html=make_landing_page(5)),
    dict(page_no=1, html=EDGE_CASE_HTML),
    dict(page_no=2, html=make_result_page(1, 2)),
    dict(page_no=2, html=make_result_page(3)),
    dict(page_no=2, html=make_result_page(4), status_code=500, fetched_at=noon(2)),
    dict(page_no=3, html=make_result_page(5), status_code=403),
    dict(page_no=3, html=None, status_code=None),
    dict(page_no=5, html=make_result_page(6)),
    dict(page_no=6, html=None),
    dict(page_no=1, html=make_result_page(7), search_id=-1),
    # Crawls with no planned pages, and one that hits the page limit.
    dict(page_no=None, html=make_landing_page(0), on=1),
    dict(page_no=None, html=make_landing_page("no"), on=2),
    dict(page_no=None, html=make_landing_page("1" * 19), on=3),
    dict(page_no=None, html=make_landing_page("9" * 18), on=4),
]

EDGE_CASE_ROWS_BY_TABLE = {
    "bronze_listings": [card(next(_ids), **overrides) for overrides in _CARD_OVERRIDES],
    "bronze_lines": [
        *(make_line(next(_ids), text) for text in _LINES),
        *(make_line(next(_ids), "{}", file_name=name) for name in _INVALID_FILE_NAMES),
    ],
    "search_pages": [
        make_fetch(next(_ids), **{"search_id": _SEARCH_ID} | page) for page in _FETCHES
    ],
    "crawl_searches": [search(_SEARCH_ID)],
    "title_labels": [
        dict(label_id=next(_ids), title=title, lang=lang)
        for title, lang in ((None, "en"), ("123", "en"), ("Flat", None), ("", None))
    ],
}
