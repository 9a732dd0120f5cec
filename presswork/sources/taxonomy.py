"""The editorial taxonomy and the validated-section list.

The taxonomy is one JSON object, category -> list of sub-categories, in which
key order and list order are data. ``json_object_keys`` keeps the keys in text
order (schema inference and ``parse_json`` would sort them), and ``posexplode``
turns positions into 0-based ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_SCHEMA = "category string, cat_rank int, sub_category string, sub_rank int"
SECTIONS_SCHEMA = "category string, sub_category string"


def current_taxonomy_body(tree: DataFrame) -> DataFrame:
    """One row holding the body of the latest taxonomy version
    (greatest ``published_at``, then ``tree_id``)."""
    return tree.agg(F.max_by("body", F.struct("published_at", "tree_id")).alias("body"))


def taxonomy_ranks(body: DataFrame) -> DataFrame:
    """Rank table of a one-row frame with a JSON ``body``.

    One row per distinct (category, sub_category): ``cat_rank`` is the key
    position, ``sub_rank`` the last index of the name in the category's list (a
    repeated name keeps its last index). A category with an empty list gives one
    row with null sub_category and sub_rank. Everything is computed inside the
    document's row, so building the table needs no shuffle.
    """
    keys = F.json_object_keys("body")
    # A body that is not a JSON object (unreadable, an array, null) fails the job
    # instead of silently ranking every category as unknown; ``{}`` is fine.
    checked = F.when(keys.isNull(), F.raise_error(F.lit("taxonomy body is not a JSON object"))).otherwise(keys)
    cats = body.select(F.posexplode(checked).alias("cat_rank", "category"), "body")
    lists = F.from_json("body", "map<string,array<string>>")
    with_list = cats.select("category", "cat_rank", lists[F.col("category")].alias("subs"))
    names = F.array_distinct("subs")
    pairs = with_list.select(
        "category", "cat_rank", "subs",
        F.explode_outer(F.when(F.size(names) > 0, names)).alias("sub_category"))
    last = F.size("subs") - F.array_position(F.reverse("subs"), F.col("sub_category"))
    return pairs.select("category", F.col("cat_rank").cast("int").alias("cat_rank"), "sub_category",
                        F.when(F.col("sub_category").isNotNull(), last).cast("int").alias("sub_rank"))


def scan_taxonomy(tree: DataFrame) -> DataFrame:
    """Rank table of the current taxonomy version."""
    return taxonomy_ranks(current_taxonomy_body(tree))


def read_taxonomy_file(spark, path: str) -> DataFrame:
    """Rank table of a taxonomy stored as one JSON file (read whole, key order kept)."""
    body = spark.read.text(path, wholetext=True).select(F.col("value").alias("body"))
    return taxonomy_ranks(body)


def taxonomy_sections(ranks: DataFrame) -> DataFrame:
    """Distinct (category, sub_category) pairs listed in the taxonomy."""
    return ranks.where(F.col("sub_category").isNotNull()).select("category", "sub_category")


def scan_valid_sections(checks: DataFrame) -> DataFrame:
    """Validated sections with the corpus' column names: ``cat`` -> category,
    ``sub`` -> sub_category, unchanged and with repeats kept."""
    return checks.select(F.col("cat").alias("category"), F.col("sub").alias("sub_category"))


def read_valid_sections_file(spark, path: str) -> DataFrame:
    """Read a JSON array of ``{cat, sub}`` objects. A missing file gives an empty
    frame; a malformed one raises."""
    from presswork.sources.jsonl import path_exists
    if not path_exists(spark, path):
        return spark.createDataFrame([], SECTIONS_SCHEMA)
    raw = spark.read.schema("cat string, sub string").json(path, multiLine=True, mode="FAILFAST")
    return scan_valid_sections(raw)
