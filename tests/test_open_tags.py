"""Pages that leave out end tags. All of them are made up for the tests."""

import pytest

from presswork.functions.html import article_fields

PAGES = {
    "<p>teaser<article><p>One<p>Two</article><p>after": ("One", "Two"),
    "<article><p>One<div>no paragraph</div><p>Two</article>": ("One", "Two"),
    "<article><p>One<h2>Head</h2><p>Two<ul><li>item</ul><p>Three</article>": ("One", "Two\nThree"),
    "<article><p>One<table><tr><td>cell<p>Inner<td>next</table><p>Two</article>": ("One", "Inner\nTwo"),
    "<article><p>One</p></p></b><p>Two</article><p>no": ("One", "Two"),
    "<article><b><p>One</b> more<p>Two</article>": ("One more", "Two"),
    "<article><ul><li><p>One<li><p>Two</ul></div><p>Three</article>": ("One", "Two\nThree"),
    "<ARTICLE><P>One<BR>more<HR><P>Two</ARTICLE>": ("Onemore", "Two"),
    "<article><p>One<button><p>Two</button> more</article>": ("OneTwo more", "Two"),
    "<article><table><tr><td><p>One</table><p>Two</article><p>no": ("One", "Two"),
    "<article><section><p>One</article><p>no": ("One", ""),
}


@pytest.mark.parametrize("page", PAGES)
def test_paragraphs_end_where_html_ends_them(page):
    got = article_fields(page)
    assert (got["description"], got["content"]) == PAGES[page]


def test_an_open_heading_ends_at_the_next():
    assert article_fields("<h1>First<h2>Second</h2> text")["title"] == "First"
    assert article_fields("<h1>First</h2> text")["title"] == "First"
