"""Crawl-log and link-graph jobs over ``attempt_log`` and ``page_fetches``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork.operators import attempts, graph
from presswork.session import Tables, ship_package


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attempt log without its URLs and error texts, which the reports never read."""
    return Tables(spark, tables_dir).attempt_log.select("attempt_id", "category", "sub_category", "kind", "ok")


def failure_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each section's attempts up to its third failure in a row."""
    return attempts.failure_cutoff(_attempts(spark, tables_dir)).select("attempt_id", "category", "sub_category", "ok")


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt outcome counts and the longest failure run per section and kind."""
    return attempts.fetch_outcomes(_attempts(spark, tables_dir))


def section_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per section: attempts, the attempt that abandons it, and kept attempts."""
    return attempts.section_status(_attempts(spark, tables_dir))


def crawl_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link distance of every fetched page from the listing pages."""
    ship_package(spark)
    return graph.crawl_depth(Tables(spark, tables_dir).page_fetches)
