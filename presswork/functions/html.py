"""HTML extraction on executors.

Pages are parsed with the standard library's tolerant ``html.parser`` inside Arrow UDFs: one Python pass per page.
A worker hands on what it found every few megabytes of pages, so its memory doesn't grow with the rows of a batch.
Tag and attribute names are case-insensitive, character references are decoded,
comments are not markup and ``<script>``/``<style>`` bodies are not parsed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.functions.runs import runs_of_rows



def _struct(**fields: tuple[T.DataType, pa.DataType]) -> tuple[T.DataType, pa.DataType]:
    return (T.StructType([T.StructField(name, kind) for name, (kind, _) in fields.items()]),
            pa.struct([(name, kind) for name, (_, kind) in fields.items()]))


def _list(of: tuple[T.DataType, pa.DataType]) -> tuple[T.DataType, pa.DataType]:
    return T.ArrayType(of[0]), pa.list_(of[1])


# What is read from a page, as Spark's type and as Arrow's.
STRING, INT, BOOLEAN = (T.StringType(), pa.string()), (T.IntegerType(), pa.int32()), (T.BooleanType(), pa.bool_())
LINKS = _list(STRING)
TARGETS = _list(_struct(pos=INT, url=STRING, host=STRING))
ARTICLE = _struct(title=STRING, description=STRING, content=STRING, date=STRING)
FOUND = _struct(template=STRING, title=BOOLEAN, description=BOOLEAN, date=BOOLEAN)

# Elements that never have content, so they are never pushed as open elements.
_VOID = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                   "meta", "param", "source", "track", "wbr"])

# HTML's rules for tags that are left out. A start tag in _ENDS_P ends an open paragraph,
# unless an element in _SCOPES stands between them.
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_ENDS_P = _HEADINGS | frozenset([
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "header", "hgroup", "hr", "li", "listing", "main", "menu",
    "nav", "ol", "p", "plaintext", "pre", "search", "section", "summary", "table", "ul", "xmp"])
_SCOPES = frozenset(["applet", "button", "caption", "html", "marquee", "object", "table", "td", "template", "th"])
_TABLE_PARTS = frozenset(["table", "caption", "tbody", "thead", "tfoot", "tr", "td", "th"])
_TABLE_SCOPES = frozenset(["html", "table", "template"])
# An item ends where the next of its kind begins, unless one of the elements after it stands between them.
_ITEMS = {"li": (["li"], ["ol", "ul", "menu"]), "dd": (["dd", "dt"], ["dl"]), "dt": (["dd", "dt"], ["dl"]),
          "td": (["td", "th"], ["table"]), "th": (["td", "th"], ["table"]), "tr": (["tr"], ["table"]),
          "option": (["option"], ["select"])}
# End tags of these never end the blocks that began inside them.
_FORMATTING = frozenset(["a", "b", "big", "code", "em", "font", "i", "nobr", "s", "small", "span", "strike", "strong",
                         "time", "tt", "u"])


def _attr(attrs, name):
    """Value of attribute ``name``; a repeated attribute keeps its last value and
    an attribute written without a value reads as ''."""
    value = None
    for k, v in attrs:
        if k == name:
            value = "" if v is None else v
    return value


class _PageParser(HTMLParser):
    """Takes ``<![...`` for a comment, as browsers do in HTML; the base class stops at unknown ones."""

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)


class _LinkParser(_PageParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = _attr(attrs, "href")
            if href is not None:
                self.hrefs.append(href)


def page_links(html: str | None) -> list[str] | None:
    """The ``href`` of every ``<a>`` that has one, in document order."""
    if html is None:
        return None
    parser = _LinkParser()
    parser.feed(html)
    parser.close()
    return parser.hrefs


class _CanonicalParser(_PageParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str | None] = []

    def handle_starttag(self, tag, attrs):
        if tag == "link" and "canonical" in (_attr(attrs, "rel") or "").lower().split():
            self.hrefs.append(_attr(attrs, "href"))


def canonical_url(html: str | None, base: str | None) -> str | None:
    """The page's first canonical link, resolved against ``base``; None without one or with an empty one."""
    if html is None:
        return None
    parser = _CanonicalParser()
    parser.feed(html)
    parser.close()
    href = parser.hrefs[0] if parser.hrefs else None
    return (resolve(base, href) or {}).get("url") if href else None


class _ArticleParser(_PageParser):
    """Collects the template that ``<body>`` names, the first h1 and title texts, meta description and date, the
    first time text and the texts of ``<p>`` elements inside ``<article>``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, list[str] | None]] = []
        self.article_depth = 0
        self.template = None
        self.h1 = None
        self.title = None
        self.time = None
        self.meta_description = None
        self.meta_date = None
        self.paragraphs: list[list[str]] = []

    def handle_starttag(self, tag, attrs):
        if tag == "meta":
            if _attr(attrs, "name") == "description" and self.meta_description is None:
                self.meta_description = _attr(attrs, "content")
            if _attr(attrs, "itemprop") == "datePublished" and self.meta_date is None:
                self.meta_date = _attr(attrs, "content")
            return
        if tag in _ENDS_P:
            self._end(["p"], _SCOPES)
        if tag in _VOID:
            return
        if tag == "body" and self.template is None:
            self.template = _attr(attrs, "data-template")
        if tag in _ITEMS:
            self._end(*_ITEMS[tag])
        elif tag in _HEADINGS and self.stack and self.stack[-1][0] in _HEADINGS:
            self._pop(len(self.stack) - 1)
        buf = None
        if tag == "h1" and self.h1 is None:
            buf = self.h1 = []
        elif tag == "title" and self.title is None:
            buf = self.title = []
        elif tag == "time" and self.time is None:
            buf = self.time = []
        elif tag == "p" and self.article_depth > 0:
            buf = []
            self.paragraphs.append(buf)
        if tag == "article":
            self.article_depth += 1
        self.stack.append((tag, buf))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag != "meta":
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in _FORMATTING:
            self._end_formatting(tag)
        elif tag in _HEADINGS:
            self._end(_HEADINGS, _SCOPES)
        else:
            self._end([tag], (_TABLE_SCOPES if tag in _TABLE_PARTS else _SCOPES) - {tag})

    def _pop(self, at: int) -> None:
        self.article_depth -= sum(name == "article" for name, _ in self.stack[at:])
        del self.stack[at:]

    def _end(self, names, scopes) -> None:
        """Ends the innermost open element of these names, unless one of ``scopes`` was opened inside it."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in names:
                return self._pop(i)
            if self.stack[i][0] in scopes:
                return None

    def _end_formatting(self, tag: str) -> None:
        """Ends the element alone: blocks that began inside it stay open."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i]
                return
            if self.stack[i][0] in _SCOPES:
                return

    def handle_data(self, data):
        for _, buf in self.stack:
            if buf is not None:
                buf.append(data)


def _text(buf):
    return None if buf is None else "".join(buf).strip()


def article_fields(html: str | None) -> dict | None:
    """title, description, content and date of an article page.

    title: first ``<h1>``, else ``<title>``. description: meta description, else
    the first paragraph of ``<article>``. content: the other article paragraphs
    joined by newlines ('' when there are none). date: meta datePublished, else
    the first ``<time>``.
    """
    return None if html is None else _fields(_parsed(html))


def _parsed(html: str) -> _ArticleParser:
    p = _ArticleParser()
    p.feed(html)
    p.close()
    return p


def _fields(p: _ArticleParser) -> dict:
    paras = [_text(b) for b in p.paragraphs]
    title = _text(p.h1) if p.h1 is not None else _text(p.title)
    description = p.meta_description if p.meta_description is not None else (
        paras[0] if paras else None)
    date = p.meta_date if p.meta_date is not None else _text(p.time)
    return {"title": title, "description": description,
            "content": "\n".join(paras[1:]), "date": date}


def resolve(base: str | None, href: str | None) -> dict | None:
    """``href`` resolved against ``base`` (RFC 3986) and the resolved host."""
    if base is None or href is None:
        return None
    try:
        url = urljoin(base, href)
        host = urlsplit(url).hostname
    except ValueError:
        return {"url": None, "host": None}
    return {"url": url, "host": host}


def link_targets(html: str | None, base: str | None) -> list[dict]:
    """Place, resolved URL and host of every link with an href that is neither empty nor a fragment."""
    return [{"pos": pos, **target} for pos, href in enumerate(page_links(html) or [])
            if href and not href.startswith("#") and (target := resolve(base, href))]


def found_fields(html: str) -> dict:
    """The page's template, and whether its title, description and date are there and not blank."""
    p = _parsed(html)
    fields = _fields(p)
    return {"template": p.template, **{k: bool((fields[k] or "").strip()) for k in ("title", "description", "date")}}


def _of_pages(read: Callable, kind: tuple[T.DataType, pa.DataType]):
    """``read`` as a function of a column of pages. It is marked as non-deterministic so that the planner never copies
    it into a filter, which would parse every page twice."""
    @F.arrow_udf(kind[0])
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for (pages,) in runs_of_rows(batch):
                yield pa.array([read(page.as_py()) for page in pages], kind[1])

    return found.asNondeterministic()


def _of_pages_and_urls(read: Callable, kind: tuple[T.DataType, pa.DataType]):
    """Like ``_of_pages``, with the URL that each page's links start from."""
    @F.arrow_udf(kind[0])
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            for pages, urls in runs_of_rows(*batch):
                yield pa.array([read(page.as_py(), url.as_py()) for page, url in zip(pages, urls)], kind[1])

    return found.asNondeterministic()


links_udf = _of_pages(page_links, LINKS)
targets_udf = _of_pages_and_urls(link_targets, TARGETS)
canonical_udf = _of_pages_and_urls(canonical_url, STRING)
article_udf = _of_pages(lambda html: article_fields(html) or {}, ARTICLE)
found_udf = _of_pages(found_fields, FOUND)
