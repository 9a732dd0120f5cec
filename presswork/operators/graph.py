"""Link distance of fetched pages from the listing pages.

Breadth-first search as repeated joins: each round joins the current frontier
with the edge table, drops pages already reached and adds the rest one level
deeper, until a round adds nothing. Each new level is checkpointed once and
the reached set is the union of the levels, so lineage stays one round long, a
lost executor only recomputes that round, and no round rewrites earlier ones.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.operators.frontier import latest_fetch_per_url, link_targets
from presswork.session import broadcast_bounded

# A BFS level up to this many pages is broadcast to the scan of the edges.
MAX_BROADCAST_FRONTIER = 200_000


def link_edges(pages: DataFrame, pages_only: bool = True) -> DataFrame:
    """Distinct (src, dst): every non-empty, non-'#' href of a page resolved
    against the page URL, other than the page itself. With ``pages_only`` the
    target must be another page's URL; without it, targets may be any URL."""
    resolved = (link_targets(pages).select(F.col("url").alias("src"), F.col("target").alias("dst"))
                .where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))))
    if pages_only:
        resolved = resolved.join(pages.select(F.col("url").alias("dst")), "dst", "left_semi")
    return resolved.distinct()


def crawl_depth(fetches: DataFrame) -> DataFrame:
    """(url, depth) of every page reachable from a listing page; depth is the
    fewest link hops. Nodes are URLs with a successful fetch, read from their
    latest such fetch."""
    pages = latest_fetch_per_url(fetches)
    # Targets are not restricted to pages here: only pages have outgoing links,
    # so a target that is not a page never leads further, and restricting the
    # reached URLs at the end joins far fewer rows than restricting every link.
    edges = link_edges(pages, pages_only=False).checkpoint(eager=True)
    frontier = (pages.where(F.col("kind") == "listing")
                .select("url", F.lit(0).alias("depth")).checkpoint(eager=True))
    levels = [frontier]
    for depth in count(1):
        reached = reduce(DataFrame.unionByName, [lv.select("url") for lv in levels])
        # A bounded level is broadcast, so the edges are scanned, not shuffled.
        side = broadcast_bounded(frontier, MAX_BROADCAST_FRONTIER)
        step = (side.join(edges, F.col("url") == F.col("src"))
                .select(F.col("dst").alias("url")).distinct()
                .join(reached, "url", "left_anti")
                .select("url", F.lit(depth).alias("depth"))
                .checkpoint(eager=True))
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
    reached = reduce(DataFrame.unionByName, levels)
    return reached.join(pages.select("url"), "url", "left_semi")
