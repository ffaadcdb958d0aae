from __future__ import annotations

import re
import time
from html import unescape

import pytest

from railpulse.llm.html_text import extract_text, main_text

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<div id="main-menu"><a href=x>one</a> <a href=y>two</a></div><!-- <p>not shown</p> -->
<div class="wrap"><article class="story"><h2>Head&amp;line</h2><p>First <b>bo</b>ld para&nbsp;graph &lt;with&gt;  many
words.<p>Second one, also long enough.<ul><li>a<li>b</ul><form>mail <input></form><script>var t="</p>";</script></article>
<section class="comments"><p>A reader says very much, on and on and on, more than the story itself has, all in all, and then some.</p></section>
</div><aside>x</aside><div class="cookie notice">We use cookies</div><footer>&copy; y</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE) == "Head&line First bold para graph <with> many words. Second one, also long enough. a b"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain text", "plain text"), ("<p>a", "a"), ("<p>a<div>b", "a b"), ("a<b", "a<b"), ("<p", "<p"),
    ("<table><tr><td>x<td>y</table>", "x y"), ("<div hidden>x</div>y", "y"), ("a<br>b<b>c</b>", "a bc"), ("<script>x", ""),
    ("<nav>x</nav>", ""), ("</p></div>z", "z"), ("<p><b>one<p>two", "one two"), ("&#233;&eacute;&unknown;", "éé&unknown;")])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_pages_with_a_long_body_without_article():
    body = "".join(f"<p>Paragraph {i} has enough plain words to count.</p>" for i in range(2000))
    text = main_text(f"<div class=links>{'<a href=x>link</a> ' * 50}</div><div>{body}</div>")
    assert text.startswith("Paragraph 0 has") and text.endswith("1999 has enough plain words to count.")


def test_all_sections_of_a_page_without_article():
    def section(name: str, length: int) -> str:
        return f"<section><h2>{name}</h2>{''.join(f'<p>{name} {i} {"word " * length}</p>' for i in range(10))}</section>"

    links = "<ul>" + "<li><a href=x>Another page</a></li>" * 8 + "</ul>"
    sections = [section("One", 100), section("Two", 90), section("Three", 30)]
    html = (f"<body><div>{links}</div><div><h1>Headline</h1><p>By someone</p>{sections[0]}{links}{sections[1]}{sections[2]}</div>"
            f"<div>{links}</div><div>Imprint</div></body>")
    expected = f"Headline By someone {' '.join(main_text(s) for s in sections)}"
    assert main_text(html) == expected and all(f"{name} 9" in expected for name in ("One", "Two", "Three"))


def test_article_keeps_captions_and_sections_with_misleading_names():
    words = "plain words that say something about the subject " * 5
    kept = (f"<p>Start {words}</p><figure><img src=x><figcaption>A caption</figcaption></figure>"
            f"<section id='related-work'><h2>Related work</h2><p>{words}</p><p>{words}</p></section>"
            f"<div class=social-history><p>{words}</p></div><p>See <span class=search-term>Berlin</span> too.</p>")
    noise = "<div class='related'><a href=x>Another story</a> <a href=y>One more</a></div><div class=share>Share</div>"
    for tag in ("article", "div"):
        expected = " ".join(f"Start {words} A caption Related work {words} {words} {words} See Berlin too.".split())
        assert main_text(f"<body><{tag}>{kept}{noise}</{tag}><div class=comments><p>{words}</p></div></body>") == expected


def test_comments_adverts_and_notices_inside_the_article_go_at_every_length():
    for length in (5, 60, 600):
        noise = "".join(f"<{tag} class='{name}'><p>{'some more words ' * length}</p></{tag}>"
                        for tag, name in (("div", "comment"), ("section", "reader-comments"), ("div", "ad slot"), ("div", "cookie-notice")))
        for tag in ("article", "div"):
            html = f"<body><{tag}>{'<p>' + 'What the story says. ' * 15 + '</p>'}{noise}<p>The end.</p></{tag}></body>"
            assert main_text(html) == ("What the story says. " * 15 + "The end.")


@pytest.mark.parametrize("part", [
    "<a", "<a ", "<!", "<a x='", '<a x="y', "<b>", "</x>", "<div></x>", "<b><br>", "<p><b>", "<a <b x=\"'", "&amp", "<script", "<!--", "<a b='c' "])
def test_broken_pages_take_time_in_proportion(part):
    started = time.process_time()
    main_text("<article><p>Text" + part * (300_000 // len(part)))
    main_text("<b>" * 50_000 + part * (150_000 // len(part)))
    assert time.process_time() - started < 4


def test_simple_pages_match_a_plain_rule():
    """On made-up pages with one article element its text is what remains without tags."""
    for n in range(1, 30):
        blocks = [f"<{tag}>{'Word &lt;%d&gt; and <i>more</i> of it. ' % k * n}</{tag}>" for k, tag in enumerate(["h1", "p", "li", "p", "blockquote"])]
        article = "\n".join(blocks)
        html = f"<html><body><nav><a href=x>Menu</a></nav><article>{article}</article><footer>Imprint</footer></body></html>"
        plain = re.sub(r"<[^>]*>", lambda tag: "" if tag[0] in ("<i>", "</i>") else " ", article)
        assert main_text(html) == " ".join(unescape(plain).split())


def test_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (None, None, None), (2, "v", "<p>x"), (2, "v", "<p>x")],
                                  "page_id long, url string, html string").selectExpr("*", "1 as text")
    found = extract_text(pages).collect()
    assert sorted((r["page_id"] or 0, r["n_chars"]) for r in found) == [(0, 0), (1, len(main_text(PAGE))), (2, 1), (2, 1)]
    assert extract_text(pages.where("false")).count() == 0
