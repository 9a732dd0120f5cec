"""The URL frontier: queued and stored URL sets, discovery, pending work and the
queue drain. Every membership test is keyed on the exact (category, url) pair,
because the same URL may be queued under two categories.

Known-URL sets are deduplicated before they feed an anti join: the distinct is a
partial (map-side) aggregation, so a URL stored thousands of times reaches the
join as one row per map task. Skew on the probe side is left to AQE's skew-join
split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions import html
from presswork.functions.urls import first_path_segment, listing_section, url_id
from presswork.operators.dedup import first_per_key
from presswork.operators.ordering import number_rows
from presswork.operators.ranks import MAX_BROADCAST_SECTIONS
from presswork.session import broadcast_bounded, broadcast_summary

SITE_HOST = "news.example.org"


def queued_urls(queue: DataFrame) -> DataFrame:
    """Distinct (category, url) of the queue, null URLs skipped."""
    return queue.where(F.col("url").isNotNull()).select("category", "url").distinct()


def stored_urls(articles: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Distinct (category, url) of stored articles, null (and optionally '') skipped."""
    rows = articles.where(F.col("url").isNotNull())
    if not keep_empty:
        rows = rows.where(F.col("url") != "")
    return rows.select("category", "url").distinct()


def known_urls(queue: DataFrame, articles: DataFrame) -> DataFrame:
    """UNION DISTINCT of queued and stored (category, url) pairs."""
    return (queue.where(F.col("url").isNotNull()).select("category", "url")
            .unionByName(articles.where(F.col("url").isNotNull()).select("category", "url"))
            .distinct())


def crawl_progress(queue: DataFrame, articles: DataFrame) -> DataFrame:
    """Per category of either table: distinct queued, stored (non-blank),
    known and pending URLs; 0 where a table lacks the category.

    One tagged union, aggregated per (category, url) and then per category.
    Rows with a null URL are kept so that their category still gets a row.
    """
    url = F.col("url")
    q = queue.select("category", "url", url.isNotNull().cast("int").alias("q"), F.lit(0).alias("s"))
    a = articles.select("category", "url", F.lit(0).alias("q"),
                        (url.isNotNull() & (url != "")).cast("int").alias("s"))
    per_url = (q.unionByName(a).groupBy("category", "url")
               .agg(F.max("q").alias("q"), F.max("s").alias("s")))
    return (per_url.groupBy("category")
            .agg(F.sum("q").cast("bigint").alias("queued"),
                 F.sum("s").cast("bigint").alias("stored"),
                 F.count("url").cast("bigint").alias("known"),
                 F.count_if((F.col("q") == 1) & (F.col("s") == 0)).cast("bigint").alias("pending")))


def approx_known_urls(queue: DataFrame, articles: DataFrame, lg_k: int = 14,
                      exact_below: int = 1000) -> DataFrame:
    """Approximate distinct known URLs per category from mergeable HLL sketches.

    No shuffle of URL values for large categories: each task ships one small
    sketch per category (lgK 14: 8 KiB, relative standard error about 0.8%).
    Categories whose estimate is under ``exact_below`` are counted exactly (a
    partial aggregation over their few distinct URLs), so small counts are
    exact and large ones are within the sketch's error.
    """
    # Null URLs stay in: they count nothing, but their category still gets a row.
    urls = queue.select("category", "url").unionByName(articles.select("category", "url"))
    est = (urls.groupBy("category")
           .agg(F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_k)).alias("approx_urls")))
    small = broadcast_summary(est.where(F.col("approx_urls") < exact_below).select("category"))
    exact = (urls.join(small, "category", "left_semi").groupBy("category")
             .agg(F.count_distinct("url").alias("_exact")))
    return (est.join(exact, "category", "left")
            .select("category", F.coalesce("_exact", "approx_urls").cast("bigint").alias("approx_urls")))


def article_fetch_urls(fetches: DataFrame) -> DataFrame:
    """(category, url) of article-kind fetches, the category being the first path
    segment of the URL as fetched."""
    return (fetches.where(F.col("kind") == "article")
            .select("fetch_id", first_path_segment("url").alias("category"), "url"))


def new_urls(found: DataFrame, queue: DataFrame, articles: DataFrame) -> DataFrame:
    """Found (category, url) rows that the same category has neither queued nor
    stored; repeats within the found batch stay."""
    return found.join(known_urls(queue, articles), ["category", "url"], "left_anti")


def pending_urls(queue: DataFrame, articles: DataFrame) -> DataFrame:
    """Queue rows with a URL that has no stored article in the same category."""
    stored = articles.where(F.col("url").isNotNull()).select("category", "url").distinct()
    return queue.where(F.col("url").isNotNull()).join(stored, ["category", "url"], "left_anti")


def processed_urls(articles: DataFrame, fetches: DataFrame) -> DataFrame:
    """(category, url) pairs that are stored or were fetched successfully."""
    fetched = (fetches.where(F.col("status") == 200)
               .select(first_path_segment("url").alias("category"), "url"))
    return (articles.select("category", "url").unionByName(fetched)
            .where(F.col("url").isNotNull()).distinct())


def drain_frontier(queue: DataFrame, processed: DataFrame) -> DataFrame:
    """Queue rows whose (category, url) is not processed; null URLs stay queued."""
    return queue.join(processed, ["category", "url"], "left_anti")


def run_counts(queue: DataFrame, saved: DataFrame, left: DataFrame) -> DataFrame:
    """Per category: queue rows before a run, articles it stored, and queue rows left."""
    steps = {"queued": queue, "stored": saved, "remaining": left}
    marked = [df.select("category", F.lit(name).alias("step")) for name, df in steps.items()]
    return (reduce(DataFrame.unionByName, marked).groupBy("category")
            .agg(*[F.count_if(F.col("step") == name).alias(name) for name in steps]))


def extend_frontier(queue: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The old queue in entry_id order, then the new rows in fetch_id order,
    numbered by ``position``; new rows carry a null ``sub``."""
    old = queue.select(F.lit(0).alias("_src"), F.col("entry_id").alias("_seq"), "category", "sub", "url")
    new = new_rows.select(F.lit(1).alias("_src"), F.col("fetch_id").alias("_seq"), "category",
                          F.lit(None).cast("string").alias("sub"), "url")
    both = old.unionByName(new)
    return number_rows(both, ["_src", "_seq"]).select("position", "category", "sub", "url")


def sort_frontier(queue: DataFrame) -> DataFrame:
    """Every queue row numbered within its category by (url_id, entry_id)."""
    keyed = queue.withColumn("url_id", url_id("url"))
    return number_rows(keyed, ["url_id", "entry_id"], within=["category"])


def queue_problems(queue: DataFrame, sections: DataFrame) -> DataFrame:
    """Queue rows with a problem, the first that applies: null_url, empty_url,
    blank_url, padded_url, unknown_section (pair not in the taxonomy), repeat
    (same exact (category, url) at a smaller entry_id)."""
    listed = broadcast_bounded(sections.select(F.col("category").alias("_c"), F.col("sub_category").alias("_s"),
                                               F.lit(True).alias("_listed")).distinct(), MAX_BROADCAST_SECTIONS)
    # The first entry of each (category, url), trimmed map-side, is joined back
    # on the unique entry_id, so a URL queued very many times never lands in
    # one task.
    firsts = (first_per_key(queue.where(F.col("url").isNotNull()), ["category", "url"], ["entry_id"])
              .select("entry_id", F.lit(True).alias("_first")))
    flagged = (queue
               .join(listed, (F.col("category") == F.col("_c")) & (F.col("sub") == F.col("_s")), "left")
               .join(firsts, "entry_id", "left"))
    url = F.col("url")
    problem = (F.when(url.isNull(), "null_url")
               .when(url == "", "empty_url")
               .when(url.rlike(r"(?U)^\s+$"), "blank_url")
               .when(url.rlike(r"(?U)^\s|\s$"), "padded_url")
               .when(F.col("_listed").isNull(), "unknown_section")
               .when(F.col("_first").isNull(), "repeat"))
    return (flagged.select("entry_id", "category", "url", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def successful_pages(fetches: DataFrame) -> DataFrame:
    """Fetches with status 200 and a body."""
    return fetches.where((F.col("status") == 200) & F.col("html").isNotNull())


def latest_fetch_per_url(fetches: DataFrame) -> DataFrame:
    """One successful fetch per exact URL: the latest, ties to the larger fetch_id."""
    ok = successful_pages(fetches).select("url", "fetch_id", "fetched_at", "kind", "html")
    return first_per_key(ok, ["url"], [F.desc("fetched_at"), F.desc("fetch_id")])


def fetches_of(fetches: DataFrame, queue: DataFrame) -> DataFrame:
    """The fetches whose URL is in ``queue``, so that no other page's HTML is moved."""
    return fetches.join(queue.select("url").distinct(), "url", "left_semi")


def attach_pages(pending: DataFrame, pages: DataFrame) -> DataFrame:
    """Each pending queue row with its page (or nulls); ``failed`` when no page."""
    return (pending.join(pages.select("url", "fetch_id", "html"), "url", "left")
            .select("entry_id", "category", "url", "fetch_id", "html",
                    F.col("html").isNull().alias("failed")))


def page_links(pages: DataFrame, *carry: str) -> DataFrame:
    """One row per ``<a href>`` of each page: fetch_id, url (of the page), the
    ``carry`` columns, pos, href, and n_links, the page's number of links."""
    keep = ["fetch_id", "url", *carry]
    with_links = pages.select(*keep, html.links_udf("html").alias("_links"))
    return with_links.select(*keep, F.posexplode("_links").alias("pos", "href"),
                             F.size("_links").alias("n_links"))


def listing_pages(fetches: DataFrame, valid_sections: DataFrame) -> DataFrame:
    """Successful listing fetches of validated sections, with their section."""
    cat, sub = listing_section("url")
    pages = (successful_pages(fetches).where(F.col("kind") == "listing")
             .select("fetch_id", "url", "html", cat.alias("category"), sub.alias("sub")))
    sections = valid_sections.select(F.col("category"), F.col("sub_category").alias("sub")).distinct()
    return pages.join(broadcast_bounded(sections, MAX_BROADCAST_SECTIONS), ["category", "sub"], "left_semi")


def link_targets(pages: DataFrame, *carry: str) -> DataFrame:
    """One row per usable link of each page: fetch_id, url (of the page), the ``carry``
    columns, pos, and the link's resolved ``target`` and ``host``."""
    keep = ["fetch_id", "url", *carry]
    found = pages.select(*keep, html.targets_udf("html", "url").alias("_links"))
    return (found.select(*keep, F.explode("_links").alias("_link"))
            .select(*keep, "_link.pos", F.col("_link.url").alias("target"), "_link.host"))


def collect_urls(fetches: DataFrame, valid_sections: DataFrame, host: str = SITE_HOST) -> DataFrame:
    """Same-host links of validated listing pages, tagged with their section."""
    links = link_targets(listing_pages(fetches, valid_sections), "category", "sub")
    return links.where(F.col("host") == host).select("fetch_id", "pos", "category", "sub", F.col("target").alias("url"))
