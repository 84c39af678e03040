"""Input tables of the article sentiment workload.

Every table is one Parquet dataset under a root folder given by the caller.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "wiki_pages", "category_links", "category_tree", "search_requests",
    "article_lines", "score_lines", "labeled_posts", "lexicon_terms",
    "eval_articles", "edit_templates", "search_hits",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return table(self.spark, self.root, name)
        raise AttributeError(name)
