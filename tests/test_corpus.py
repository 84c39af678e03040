"""The scored corpus table: batch splits, late revisions and repeated merges."""

from datetime import datetime

from pyspark.sql import functions as F

from tonerank.operators.articles import to_articles
from tonerank.operators.corpus import ScoredCorpus
from tonerank.operators.lexicon import one_word_terms, score_lexicon


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_any_split_same_table(spark, data_root, tmp_dir):
    root = f"{data_root}/sf0.001"
    pages = spark.read.parquet(f"{root}/wiki_pages.parquet")
    lexicon = one_word_terms(spark.read.parquet(f"{root}/lexicon_terms.parquet"))
    arts = to_articles(pages)
    want = rows(score_lexicon(arts, ["page_id"], "text", lexicon, carry=("rev_id", "title", "url"))
                .select("page_id", "rev_id", "title", "url", "sentiment"))
    # Newest fetches first, so older revisions arrive late.
    late = ScoredCorpus(spark, f"{tmp_dir}/late", lexicon)
    cut = pages.agg(F.percentile_approx("rev_id", 0.5)).first()[0]
    late.merge(pages.filter(F.col("rev_id") > cut))
    late.merge(pages.filter(F.col("rev_id") <= cut))
    assert rows(late.articles()) == want
    # By page parity, then all rows again: the second merge changes nothing.
    split = ScoredCorpus(spark, f"{tmp_dir}/split", lexicon)
    split.merge(pages.filter(F.col("page_id") % 2 == 0))
    split.merge(pages.filter(F.col("page_id") % 2 == 1))
    assert rows(split.articles()) == want
    split.merge(pages)
    assert rows(split.articles()) == want


def test_page_table_keeps_newest_revision(spark, data_root, tmp_dir):
    from tonerank.operators.articles import newest_revisions
    from tonerank.operators.corpus import PageTable
    pages = spark.read.parquet(f"{data_root}/sf0.001/wiki_pages.parquet")
    want = rows(newest_revisions(pages))
    table = PageTable(spark, f"{tmp_dir}/pages")
    table.merge(pages.filter(F.col("page_id") % 3 == 0))
    table.merge(pages.filter(F.col("page_id") % 3 != 0))
    table.merge(pages.filter(F.col("rev_id") % 2 == 0))  # older revisions again
    assert rows(table.pages()) == want


def test_a_merge_rewrites_only_touched_buckets(spark, tmp_dir):
    from tonerank.operators.corpus import PageTable
    schema = "page_id long, rev_id long, ns int, title string, url string, wikitext string, fetched_at timestamp"
    when = datetime(2026, 1, 1)
    first = [(i, 10, 0, f"t{i}", None, f"text {i}", when) for i in range(200)]
    table = PageTable(spark, tmp_dir, buckets=16)
    assert table.pages().count() == 0
    assert table.merge(spark.createDataFrame(first, schema)) == 1
    before = table.state()[1]
    assert len(before) == 16
    # A newer revision of one page, an older one of another, and a repeated row.
    batch = [(7, 11, 0, "t7", None, None, when), (8, 9, 0, "old", None, "old", when), first[9]]
    assert PageTable(spark, tmp_dir).merge(spark.createDataFrame(batch, schema)) == 2
    after = table.state()[1]
    assert sum(before[b] != after[b] for b in before) == 1
    assert rows(table.pages()) == rows(spark.createDataFrame(first[:7] + batch[:1] + first[8:], schema))
    assert table.merge(spark.createDataFrame(batch + first, schema)) == 2
    assert table.merge(spark.createDataFrame([], schema)) == 2
