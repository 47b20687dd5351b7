"""Main text of small made-up pages."""

import pytest

from tarmac.llm import html_text

STORY = "A long enough sentence about rivers, trees and everything between them."


@pytest.mark.parametrize(("page", "text"), [
    ("", ""),
    ("just text", "just text"),
    (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{STORY}<p>Second &amp; <b>last</b>\n one<br>here</article><footer>(c)</footer>", f"Title\n{STORY}\nSecond & last one here"),
    (f"<div id=main><div class='cookie-notice'>{STORY}</div><p>{STORY}</p><form>Mail <input></form></div><div class=comments><p>{STORY}</p></div>", STORY),
    (f"<body><article><p>{STORY}</p><script>var x = '</p><p>no';</script><style>p{{}}</style></article><!-- <p>no</p>", STORY),
    (f"<article><p>{STORY} cut &am", f"{STORY} cut &am"),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_text_in_sibling_containers_is_joined():
    parts = [[f"{STORY} Part {i}.{k}." for k in range(4)] for i in range(3)]
    menu = "<div>" + "".join(f"<a href=/{i}>Another page {i}</a>" for i in range(9)) + "</div>"
    page = menu.join("<div>" + "".join(f"<p>{p}</p>" for p in part) + "</div>" for part in parts)
    assert html_text.main_text(page) == "\n".join(p for part in parts for p in part)


@pytest.mark.parametrize("wrapper", ["form", "div class='has-sidebar'", "div id=page-header-fixed"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_of_the_text_are_no_noise(wrapper, inner):
    page = f"<{wrapper}><div class=sidebar>See also</div><{inner}><p>{STORY}</p><p>{STORY}</p></{inner}></{wrapper.split()[0]}><footer>(c)</footer>"
    assert html_text.main_text(page) == f"{STORY}\n{STORY}"


def test_headlines_and_short_paragraphs_without_a_marked_article():
    """Made-up pages: the same text in an article and in a plain div."""
    menu = "<ul>" + "".join(f"<li><a href=/{i}>Another page {i}</a>" for i in range(9)) + "</ul>"
    inner = f"<h1>Short title</h1><p>Brief.</p><p>{STORY}</p><h2>More</h2><p>{STORY}</p>{menu}"
    texts = {html_text.main_text(f"<nav>{menu}</nav><{tag}>{inner}</{tag}><footer>(c) {STORY}</footer>") for tag in ("article", "main", "div")}
    assert texts == {f"Short title\nBrief.\n{STORY}\nMore\n{STORY}"}
    assert html_text.main_text(f"<div><p>Short.</p></div><footer>(c) {STORY}</footer>") == "Short."


def test_long_comments_beside_an_article_are_noise():
    comments = f"<div id=comments><article class=comment-body><p>{STORY}</p><p>{STORY}</p></article></div>"
    assert html_text.main_text(f"<article><p>Short.</p></article>{comments}<footer>{STORY}</footer>") == "Short."


def test_extract_keeps_rows(spark):
    pages = spark.createDataFrame([(1, "u", None), (1, "u", "<p>a"), (1, "u", "<p>a")], "page_id long, url string, html string")
    assert sorted((r.text, r.n_chars) for r in html_text.extract(pages, keep=["page_id", "url"]).collect()) == [("", 0), ("a", 1), ("a", 1)]
