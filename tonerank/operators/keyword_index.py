"""A stored keyword index that answers limited requests from few of its blocks.

Articles are grouped by page id into blocks of ``BLOCK_PAGES`` ids. The index
has one row per word and block: how many of the block's articles hold the word,
the most hits that one of them has, and the hits of each. A row is bounded by
the block, however common the word.

A request that keeps only its best ``max_pages`` articles is answered in two
steps. The sums of the most hits tell which blocks could hold the best
articles; enough of these are read to fill the request. The last article kept
so far then rules out every other block whose sum can't beat it, and only the
remaining ones are read. The result is exact. Requests without a limit read
all blocks that hold all of their words.

Rows lie in ``SHARDS`` folders by the hash of their word, so that a search
opens only the folders of its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonerank.functions.text import words
from tonerank.operators.ranking import rank_within
from tonerank.session import materialize

BLOCK_PAGES = 4096
SHARDS = 64
SCHEMA = ("term string, block long, articles long, most long, "
          "found array<struct<page_id: long, hits: long>>, shard int")


def _shard(term: str):
    return F.pmod(F.xxhash64(term), F.lit(SHARDS)).cast("int").alias("shard")


def write_index(articles: DataFrame, path: str, block_pages: int = BLOCK_PAGES) -> None:
    """Index every word of the articles' ``text`` by ``page_id`` in a new folder."""
    tokens = articles.select("page_id", F.explode(words(F.col("text"))).alias("term"))
    hits = tokens.groupBy("term", "page_id").agg(F.count(F.lit(1)).alias("hits"))
    rows = hits.groupBy("term", F.floor(F.col("page_id") / F.lit(block_pages)).alias("block")).agg(
        F.count(F.lit(1)).alias("articles"), F.max("hits").alias("most"),
        F.sort_array(F.collect_list(F.struct("page_id", "hits"))).alias("found"))
    # A very common word spans as many files as it needs.
    (rows.withColumn("shard", _shard("term")).repartitionByRange("shard", "term", "block")
     .sortWithinPartitions("shard", "term", "block").write.partitionBy("shard").parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def postings(index: DataFrame) -> DataFrame:
    """``term, page_id, hits``: how often each article's text holds each of its words."""
    return index.select("term", F.explode("found").alias("_f")).select("term", "_f.page_id", "_f.hits")


def candidate_blocks(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """``request_id, max_pages, n_words, block, bound, opens`` for each block that holds all words of a request.

    No article of the block has more than ``bound`` hits. ``opens`` marks the
    blocks to read first: the best by bound, until they could fill the request.
    """
    blocks = (index.select("term", "block", "articles", "most").join(wanted, "term")
              .groupBy("request_id", "block").agg(
                  F.sum("most").alias("bound"), F.min("articles").alias("_fit"), F.count(F.lit(1)).alias("_n"),
                  F.first("n_words").alias("n_words"), F.first("max_pages").alias("max_pages"))
              .filter(F.col("_n") == F.col("n_words")))
    # One row for thousands of articles: a request's blocks fit one task.
    better = (Window.partitionBy("request_id").orderBy(F.col("bound").desc(), "block")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("_fit").over(better), F.lit(0))
    return blocks.select("request_id", "max_pages", "n_words", "block", "bound",
                         (F.col("max_pages").isNull() | (before < F.col("max_pages"))).alias("opens"))


def _read_blocks(index: DataFrame, wanted: DataFrame, blocks: DataFrame) -> DataFrame:
    """``request_id, max_pages, page_id, hits, block`` of the articles in ``blocks`` with all words of the request."""
    keys = wanted.select("request_id", "term").join(
        blocks.select("request_id", "max_pages", "n_words", "block"), "request_id")
    rows = index.select("term", "block", "found").join(keys, ["term", "block"])
    rows = rows.select("request_id", "max_pages", "n_words", "block", F.explode("found").alias("_f"))
    return (rows.groupBy("request_id", F.col("_f.page_id").alias("page_id"))
            .agg(F.sum("_f.hits").alias("hits"), F.count(F.lit(1)).alias("_n"), F.first("block").alias("block"),
                 F.first("n_words").alias("n_words"), F.first("max_pages").alias("max_pages"))
            .filter(F.col("_n") == F.col("n_words")).select("request_id", "max_pages", "page_id", "hits", "block"))


def blocks_left(blocks: DataFrame, last: DataFrame) -> DataFrame:
    """Blocks not read yet that may hold an article to come before the request's last one so far.

    ``last`` has ``request_id, hits, last_block`` of requests that are full
    already. Of articles with equal hits, the smaller page id comes first.
    """
    beats = (F.col("bound") > F.col("hits")) | ((F.col("bound") == F.col("hits")) & (F.col("block") <= F.col("last_block")))
    return (blocks.filter(~F.col("opens")).join(last, "request_id", "left")
            .filter(F.col("hits").isNull() | beats).select(*blocks.columns))


def search(requests: DataFrame, index: DataFrame) -> DataFrame:
    """``request_id, max_pages, page_id, hits``: articles that hold all words of a keyword request.

    Of a limited request, at least its first ``max_pages`` by hits, then page
    id, are returned. Requests without words, or with a limit of 0, find nothing.
    """
    wanted = (requests.filter(~F.col("is_category") & (F.col("max_pages").isNull() | (F.col("max_pages") > 0)))
              .select("request_id", "max_pages", F.array_distinct(words(F.col("request"))).alias("_w"))
              .select("request_id", "max_pages", F.size("_w").alias("n_words"), F.explode("_w").alias("term")))
    # At most SHARDS numbers reach the driver, to open only these folders.
    shards = [r["shard"] for r in wanted.select(_shard("term")).distinct().collect()]
    index = index.filter(F.col("shard").isin(shards))

    blocks = materialize(candidate_blocks(index, wanted))
    first = materialize(_read_blocks(index, wanted, blocks.filter("opens")))
    limited = first.filter(F.col("max_pages").isNotNull())
    largest = limited.agg(F.max("max_pages").alias("m")).first()["m"]
    kept = rank_within(limited, ["request_id"], [F.col("hits").desc(), F.col("page_id").asc()],
                       limit_col="max_pages", max_limit=largest or 0)
    last = kept.filter(F.col("rank") == F.col("max_pages")).select(
        "request_id", "hits", F.col("block").alias("last_block"))
    rest = _read_blocks(index, wanted, blocks_left(blocks, last))
    return first.unionByName(rest).select("request_id", "max_pages", "page_id", "hits")
