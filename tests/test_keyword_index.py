"""Searches in the stored index against a plain search over the same articles."""

import random

from pyspark.sql import functions as F

from tonerank.operators import keyword_index, retrieval

ARTICLE = "page_id long, text string"
REQUEST = "request_id long, request string, is_category boolean, max_pages int"


def stored(spark, folder, articles, block_pages):
    keyword_index.write_index(spark.createDataFrame(articles, ARTICLE), f"{folder}/index", block_pages)
    return keyword_index.read_index(spark, f"{folder}/index")


def best(matches):
    """Each request's articles by hits, then page id, cut at its limit."""
    found = {}
    for r in matches.collect():
        found.setdefault((r.request_id, r.max_pages), []).append((-r.hits, r.page_id))
    return {k: sorted(v)[:k[1]] for k, v in found.items() if sorted(v)[:k[1]]}


def test_limited_and_unlimited_requests_find_the_same_articles(spark, tmp_dir):
    rnd = random.Random(5)
    articles = [(i * 3 - 200, " ".join(rnd.choices(["sea", "Sun", "wind", "é", "x1"], [9, 5, 3, 1, 1], k=rnd.randint(0, 12))))
                for i in range(400)] + [(5000, None), (5001, ""), (5002, "... !")]
    texts = ["sea", "SUN, sea!", "wind é", "x1 sun wind", "sea sea", "", "?", "nowhere", "sea nowhere"]
    requests = [(i * 10 + k, text, False, limit) for i, text in enumerate(texts)
                for k, limit in enumerate([None, 0, 1, 3, 40, 5000])] + [(999, "sea", True, None)]
    req = spark.createDataFrame(requests, REQUEST)
    want = best(retrieval.search_matches(req, spark.createDataFrame(articles, ARTICLE)))
    assert len(want) > 20
    for block_pages in (7, 100, 100_000):
        index = stored(spark, f"{tmp_dir}/{block_pages}", articles, block_pages)
        assert best(keyword_index.search(req, index)) == want


def test_a_small_limit_reads_few_blocks(spark, tmp_dir):
    # Block 70 holds the best article; only it and none of the other 99 need to be read.
    articles = [(i, "sea " * (9 if i == 705 else 1 + i % 3)) for i in range(1000)]
    index = stored(spark, tmp_dir, articles, 10)
    wanted = spark.createDataFrame([(1, 1, 1, "sea")], "request_id long, max_pages int, n_words int, term string")
    blocks = keyword_index.candidate_blocks(index, wanted)
    assert blocks.count() == 100
    assert [r.block for r in blocks.filter("opens").collect()] == [70]
    last = spark.createDataFrame([(1, 9, 70)], "request_id long, hits long, last_block long")
    assert keyword_index.blocks_left(blocks, last).count() == 0
    # With equal hits, only blocks of smaller ids can still win.
    last = spark.createDataFrame([(1, 3, 20)], "request_id long, hits long, last_block long")
    assert {r.block for r in keyword_index.blocks_left(blocks, last).collect()} == set(range(21))


def test_an_empty_table_finds_nothing(spark, tmp_dir):
    index = stored(spark, tmp_dir, [], 10)
    req = spark.createDataFrame([(1, "sea", False, 5), (2, "sea", False, None)], REQUEST)
    assert keyword_index.search(req, index).count() == 0
    assert keyword_index.postings(index).filter(F.col("hits") > 0).count() == 0
