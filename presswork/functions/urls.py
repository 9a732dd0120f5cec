"""URL expressions: the numeric article id used as a sort key, and path segments
that name a category or section. All are JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The article id is the digits of the first "-<digits>.html" anywhere in the URL
# (case-sensitive, unanchored); URLs without one get 0.
URL_ID_PATTERN = r"-(\d+)\.html"

# scheme://host/ followed by the first path segment (no query or fragment).
_FIRST_SEGMENT = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/([^/?#]*)"
# scheme://host/<category>/<section>, the section without a trailing -p<digits>.
_SECTION = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/([^/?#]+)/([^/?#]+?)(?:-p\d+)?(?:[/?#].*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_id(url="url") -> Column:
    """Numeric article id of a URL as bigint; 0 when absent, null or out of range."""
    digits = F.regexp_extract(_col(url), URL_ID_PATTERN, 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def first_path_segment(url="url") -> Column:
    """First path segment of an absolute URL, e.g. the category of a listing page."""
    seg = F.regexp_extract(_col(url), _FIRST_SEGMENT, 1)
    return F.when(_col(url).rlike(_FIRST_SEGMENT), seg)


def listing_section(url="url") -> tuple[Column, Column]:
    """(category, sub_category) of a listing-page URL: its first two path segments,
    the second with any page suffix ``-p<digits>`` removed; nulls when the URL has
    no two segments."""
    u = _col(url)
    ok = u.rlike(_SECTION)
    return (F.when(ok, F.regexp_extract(u, _SECTION, 1)),
            F.when(ok, F.regexp_extract(u, _SECTION, 2)))
