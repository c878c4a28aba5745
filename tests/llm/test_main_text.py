"""Check that articles embedded in synthetic page layouts are extracted unchanged."""

import re
from html import escape, unescape

import pytest

from flatlake.llm import queries
from flatlake.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import collect_in_input_order, make_documents_df, generate_text
from tests.support import read_table_rows

TITLE = "Tea & <biscuits>"
PARAGRAPHS = [
    f"{generate_text(n, 20)}, {generate_text(n + 10, 15)}." for n in range(4)
] + ["Yes."]
H1 = f"<h1>{escape(TITLE)}</h1>"
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n + 20, 6)}</a>' for n in range(12))
BOILERPLATE_HTML = "".join(
    f"<p>{generate_text(n + 40, 60)}, well, well, well</p>" for n in range(9)
)


def wrap_paragraphs(paragraphs: list[str] = PARAGRAPHS, form: str = "<p>{}</p>") -> str:
    return "\n".join(map(form.format, paragraphs))


def make_thread_html(form: str, num_posts: int = 5) -> str:
    texts = (
        f"{generate_text(n + 80, 30)}, {generate_text(n + 120, 20)}, so there."
        for n in range(num_posts)
    )
    return "".join(
        form.format(name=generate_text(n, 1), text=text) for n, text in enumerate(texts)
    )


def wrap_in_boilerplate(content: str) -> str:
    return f"<div><ul>{LINKS}</ul></div>{content}<div class=z>All rights reserved by us</div>"


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>
        <header>{H1}<p>By a writer</p></header>{wrap_paragraphs()}<footer>Share</footer></article>
        <section id=comments><article>{BOILERPLATE_HTML}</article></section></main>
        <aside>{BOILERPLATE_HTML}</aside>""",
    "class names": f"""<div class="cookie-notice"><p>We use cookies, many, many cookies.</div>
        <div class="page has-sidebar"><div class=post>{H1}{wrap_paragraphs(PARAGRAPHS[:2])}
        <div class="ad">Buy, buy, buy</div><p style="display: none">Hidden</p>
        <form><p>Sign up</p><input><button>Go</button></form>{wrap_paragraphs(PARAGRAPHS[2:])}</div>
        <div class=sidebar>{BOILERPLATE_HTML}</div><div class="userComments">{BOILERPLATE_HTML}</div></div>""",
    "no names": f"""<div><ul>{LINKS}</ul></div><div><div>{H1}{wrap_paragraphs()}<ul>{LINKS}</ul></div></div>
        <div>All rights reserved by the makers of this site</div>""",
    "split article": f"""<div><ul>{LINKS}</ul>{H1}<div class=a>{wrap_paragraphs(PARAGRAPHS[:3])}</div>
        <div class=b><a href=x>An offer</a></div>{wrap_paragraphs(PARAGRAPHS[3:4])}
        <div class=a>{wrap_paragraphs(PARAGRAPHS[4:])}</div></div>""",
    "a box per paragraph": f"""<div><ul>{LINKS}</ul></div>
        <div>{H1}{wrap_paragraphs(form="<div><div><p>{}</p></div></div>")}</div><div>Imprint</div>""",
    "table with breaks": f"""<TABLE><TR><TD><ul>{LINKS}</ul><TD>{H1}{wrap_paragraphs(form="{}<BR><BR>")}
        <TR><TD>Imprint</TABLE>""",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>{H1}{wrap_paragraphs(form='<p><b>{}')}</div></form>",
    "comments under names": wrap_in_boilerplate(
        f"""<div><div>{H1}{wrap_paragraphs()}</div>
        <div><h3>Five voices</h3>{make_thread_html("<div><b>{name}</b><p>{text}</p></div>")}</div></div>"""
    ),
    "far more comments than article": wrap_in_boilerplate(
        f"""<div class=a>{H1}{wrap_paragraphs()}</div><div class=b>
        {make_thread_html("<div><div class=c><a href=u>{name}</a></div><div>{text}</div></div>", 30)}
        </div>"""
    ),
    "comments to reply to": wrap_in_boilerplate(
        f"""<div><div>{H1}{wrap_paragraphs()}</div>
        <ol>{make_thread_html("<li><p>{text}</p><a href=r>Reply</a>", 12)}</ol></div>"""
    ),
    "comments in the article": wrap_in_boilerplate(
        f"""<article>{H1}{wrap_paragraphs()}<h2>Voices</h2><section>
        {make_thread_html("<article><p>{name} <time>2 May</time><p>{text}</article>")}
        </section></article>"""
    ),
    "title in a box": wrap_in_boilerplate(
        f"""<div class=post><header>{H1}<p>By a writer</header>
        <div class=entry-content>{wrap_paragraphs()}</div></div>"""
    ),
    "header of main": f"<header><h1>Site</h1></header><main><header>{H1}</header>{wrap_paragraphs()}</main>",
    "sign-up box": wrap_in_boilerplate(
        f"""<div>{H1}{wrap_paragraphs(PARAGRAPHS[:2])}
        <div><p>Get our letter, daily.</p><input></div>{wrap_paragraphs(PARAGRAPHS[2:])}</div>"""
    ),
    "heading of links": wrap_in_boilerplate(
        f"<div>{H1}{wrap_paragraphs()}<h3>Read on</h3><ul>{LINKS}</ul></div>"
    ),
    "frame named after its sidebar": wrap_in_boilerplate(
        f"""{H1}<div class="layout sidebar-right">
        <div>{wrap_paragraphs()}</div><aside>{BOILERPLATE_HTML}</aside></div>"""
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = '<!DOCTYPE html><head><title>No</title><script>var p = "<p>no</p>";</script><body>'
    assert main_text(head + LAYOUTS[layout]) == "\n".join([TITLE, *PARAGRAPHS])


@pytest.mark.parametrize(
    "parts",
    [
        f"<div>{make_thread_html('<section><h2><a href=#n>{name}</a></h2><p>{text}</section>')}</div>",
        f"<ul>{make_thread_html('<li><b>{name}</b><p>{text}</li>')}</ul>",
        f"<table>{make_thread_html('<tr><td>{name}<td><p>{text}')}</table>",
        f"<div>{make_thread_html('<div><div>{name}</div><div>{text}</div></div>')}</div>",
        f"<div>{make_thread_html('<div><b>{name}</b><p>{text}</div>')}</div><p>The interview ends here.",
        make_thread_html("<div><b>{name}</b><p>{text}</div>"),
        "<h2>A last word</h2>",
    ],
    ids=["sections", "list", "table", "lines", "interview", "tips", "heading"],
)
def test_preserves_article_content_that_resembles_comments(parts):
    blocks = [block for block in re.split("<[^>]*>", parts) if block]
    page = wrap_in_boilerplate(f"<article>{H1}{wrap_paragraphs()}{parts}</article>")
    assert main_text(page) == "\n".join([TITLE, *PARAGRAPHS, *blocks])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t<i>b</i>c&nbsp;&eacute;&#x41;&#66; &amp;lt; 1 < 2</p>",
            "a bc éAB &lt; 1 < 2",
        ),
        ('<p title="a > b">x<!-- <p>no</p> --><!-->y<img alt=no>z', "xyz"),
        ("<p>see <a href=x>this</a></p></div></b><p>cut <a hr", "see this\ncut"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        ("bare text", "bare text"),
        (
            '<p class="post comments-open">yes<p class="post comment">no<p id=post-nav>no',
            "yes",
        ),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        ("<p>many</p>" * 20_000, "\n".join(["many"] * 20_000)),
    ],
    ids=range(9),
)
def test_handles_markup_edge_cases(html, text):
    assert main_text(html) == text


def test_handles_edge_case_rows_and_empty_input(spark):
    def extract_texts(rows: list) -> list[tuple]:
        pages_df = make_documents_df(spark, rows, clashing=True)
        return collect_in_input_order(
            extract_main_text(pages_df.withColumn("html", pages_df.text)), "text"
        )

    rows = [(1, None), (2, ""), (None, "<p>a"), (3, "<p>b"), (3, "<p>b")]
    assert extract_texts(rows) == [("",), ("",), ("a",), ("b",), ("b",)]
    assert extract_texts([]) == []


def test_sample_page_text_matches_article_element(spark, corpus_dir):
    def extract_article_text(html: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_table_rows(corpus_dir, "pages")
    }
    rows = queries.page_texts(spark, corpus_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
