"""Page tables kept up to date as revisions arrive, rewriting only what changes.

Pages lie in buckets by the hash of their id. A merge takes a batch of fetched
revisions:

1. the batch's newest revision per page is chosen from the small columns
   (``page_heads``) and compared, by the same revision order, with the stored
   heads of the batch's buckets; identical heads keep the stored row;
2. the text of the pages whose head changed is joined back from the batch once;
3. only the buckets of these pages are written anew, into a folder of their
   own. A small state table, written last, names the folder of every bucket.

Readers follow the newest state, so they never see half a merge, and nothing is
deleted. One merge may run at a time; one that was cut off can simply run again.

Because the revision order is a maximum, merging the same revisions in any
split into batches gives the same table, a late older revision never replaces a
newer one, and merging the same rows again writes nothing. Pages outside
namespace 0 are kept too, so a page that moved out of the articles stays out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonerank.functions.markup import with_clean_text
from tonerank.operators.articles import article_url, page_heads
from tonerank.operators.lexicon import score_lexicon
from tonerank.session import materialize
from tonerank.sources.folders import newest_batch

BUCKETS = 64
HEAD = ("rev_id", "ns", "title", "url", "fetched_at", "_h")
ORDER = ("rev_id", "fetched_at", "ns", "title", "url", "_h")
HEAD_SCHEMA = "page_id long, rev_id long, ns int, title string, url string, fetched_at timestamp, _h long"
STATE_SCHEMA = "bucket int, folder string, buckets int"


class PageTable:
    """The newest revision of every page, all columns and namespaces, under ``path``.

    ``buckets`` is fixed by the first merge. Choose it so that a bucket is a few
    gigabytes at most; the driver keeps one short row for each.
    """

    schema = f"{HEAD_SCHEMA}, wikitext string"

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    def state(self) -> tuple[int, dict[int, str]]:
        """The number of the last merge that changed anything, and the folder of each bucket."""
        number = newest_batch(self.spark, f"{self.path}/state")
        if number is None:
            return 0, {}
        rows = self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.path}/state/batch_id={number}").collect()
        self.buckets = rows[0]["buckets"]
        return number, {r["bucket"]: r["folder"] for r in rows}

    def _bucket(self):
        return F.pmod(F.xxhash64("page_id"), F.lit(self.buckets)).cast("int")

    def _read(self, folders: dict[int, str], chosen: set[int] | None = None) -> DataFrame:
        """The stored rows, of the ``chosen`` buckets only if these are given."""
        paths = [f"{self.path}/data/{folder}/bucket={b}" for b, folder in sorted(folders.items())
                 if chosen is None or b in chosen]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def pages(self) -> DataFrame:
        """``page_id, rev_id, ns, title, url, wikitext, fetched_at`` of every page."""
        return self._read(self.state()[1]).select("page_id", "rev_id", "ns", "title", "url", "wikitext", "fetched_at")

    def stored_rows(self, pages: DataFrame) -> DataFrame:
        """What the table keeps of changed ``pages`` (heads and wikitext)."""
        return pages

    def merge(self, pages: DataFrame) -> int:
        """Merge a batch of fetched revisions; returns the number of the newest state."""
        number, folders = self.state()
        heads = page_heads(pages, F.xxhash64("wikitext"))
        fresh = materialize(heads.withColumn("_bucket", self._bucket()).withColumn("_new", F.lit(1)))
        # At most ``buckets`` numbers reach the driver, here and below.
        stored = self._read(folders, self._numbers(fresh)).select("page_id", *HEAD, self._bucket().alias("_bucket"),
                                                                  F.lit(0).alias("_new"))
        # On identical heads the stored row wins, so that unchanged pages are left alone.
        order = F.struct(*ORDER, (-F.col("_new")).alias("_old"))
        changed = materialize(stored.unionByName(fresh).groupBy("page_id", "_bucket")
                              .agg(F.max_by(F.struct(*HEAD, "_new"), order).alias("_w"))
                              .filter(F.col("_w._new") == 1)
                              .select("page_id", "_bucket", F.struct(*[F.col(f"_w.{c}").alias(c) for c in HEAD]).alias("_head")))
        touched = self._numbers(changed)
        if not touched:
            return number
        texts = pages.select("page_id", *HEAD[:-1], F.xxhash64("wikitext").alias("_h"), "wikitext")
        update = (texts.join(changed.select("page_id", "_head"), "page_id")
                  .filter(F.struct(*HEAD).eqNullSafe(F.col("_head"))).drop("_head").dropDuplicates(["page_id"]))
        kept = self._read(folders, touched).join(changed.select("page_id"), "page_id", "left_anti")
        rows = kept.unionByName(self.stored_rows(update)).withColumn("bucket", self._bucket())
        folder = f"merge-{uuid.uuid4().hex}"
        # Rebalancing splits a large bucket over several tasks and joins small ones.
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.path}/data/{folder}")
        folders |= dict.fromkeys(touched, folder)
        state = self.spark.createDataFrame([(b, f, self.buckets) for b, f in folders.items()], STATE_SCHEMA)
        state.coalesce(1).write.mode("append").parquet(f"{self.path}/state/batch_id={number + 1}")
        return number + 1

    @staticmethod
    def _numbers(rows: DataFrame) -> set[int]:
        return {r["_bucket"] for r in rows.select("_bucket").distinct().collect()}


class ScoredCorpus(PageTable):
    """The lexicon score of every article; only pages whose newest revision changed are cleaned and scored."""

    schema = f"{HEAD_SCHEMA}, sentiment double"

    def __init__(self, spark: SparkSession, path: str, lexicon: DataFrame, buckets: int = BUCKETS):
        super().__init__(spark, path, buckets)
        self.lexicon = lexicon

    def articles(self) -> DataFrame:
        """``page_id, rev_id, title, url, sentiment`` of the current articles."""
        return self._read(self.state()[1]).filter(F.col("ns") == 0).select(
            "page_id", "rev_id", "title", article_url(F.col("url"), F.col("title")).alias("url"), "sentiment")

    def stored_rows(self, pages: DataFrame) -> DataFrame:
        articles = with_clean_text(pages.filter(F.col("ns") == 0), "wikitext", "text")
        scored = score_lexicon(articles, ["page_id"], "text", self.lexicon, carry=HEAD)
        others = pages.filter(F.col("ns") != 0).select("page_id", *HEAD, F.lit(None).cast("double").alias("sentiment"))
        return scored.unionByName(others)
