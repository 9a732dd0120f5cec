"""Text expressions on article fields: word counts and the publication year of a
free-form date string. JVM-side, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults of the corpus filters: articles from 2020 on, 200 to 1000 words.
MIN_YEAR = 2020
MIN_WORDS = 200
MAX_WORDS = 1000

# Date candidates at every start position (a lookahead, so overlapping ones are
# all seen): ISO yyyy-mm-dd, or the site's d/M/yyyy with 1-2 digit day and month.
_DATE_CANDIDATES = r"(?=(\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}))"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(content="content") -> Column:
    """Number of maximal runs of non-whitespace characters (Unicode whitespace,
    so U+00A0 separates words); null or empty content counts 0."""
    return F.coalesce(F.regexp_count(_col(content), F.lit(r"(?U)\S+")), F.lit(0)).cast("int")


def _valid_year(cand: Column) -> Column:
    """Year of one candidate string when it is a real calendar date, else null."""
    iso = cand.contains("-")
    parts = F.split(cand, "[-/]")
    y = F.when(iso, parts[0]).otherwise(parts[2]).cast("int")
    m = parts[1].cast("int")
    d = F.when(iso, parts[2]).otherwise(parts[0]).cast("int")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days = (F.when(m.isin(1, 3, 5, 7, 8, 10, 12), 31)
            .when(m.isin(4, 6, 9, 11), 30)
            .when(m == 2, F.when(leap, 29).otherwise(28))
            .otherwise(0))
    return F.when((y >= 1) & (d >= 1) & (d <= days), y)


def publish_year(date="date") -> Column:
    """Year of the leftmost yyyy-mm-dd or d/M/yyyy substring that is a real date;
    null when there is none. Time and zone parts are ignored."""
    cands = F.regexp_extract_all(_col(date), F.lit(_DATE_CANDIDATES), 1)
    years = F.filter(F.transform(cands, _valid_year), lambda x: x.isNotNull())
    return F.get(years, 0).cast("int")


def is_recent(year: Column, min_year: int = MIN_YEAR) -> Column:
    """True when the year is known and at least ``min_year`` (unknown → false)."""
    return F.coalesce(year >= F.lit(min_year), F.lit(False))


def in_word_range(words: Column, lo: int = MIN_WORDS, hi: int = MAX_WORDS) -> Column:
    """True when ``lo <= words <= hi``."""
    return F.coalesce(words.between(lo, hi), F.lit(False))
