"""Scores of a request's articles without the vocabulary of its own subject.

Articles about wars hold negative words whatever their tone. A lexicon term
belongs to a request's subject if it takes a much larger share of the hits in
the request's articles than in all articles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonerank.operators.lexicon import SUM_TYPE, compound, token_rows
from tonerank.session import materialize

RATIO = 2
MIN_ARTICLES = 5
# Exact products of counts.
COUNT = "decimal(19,0)"


def subject_terms(selected: DataFrame, hits: DataFrame, ratio: int = RATIO,
                  min_articles: int = MIN_ARTICLES) -> DataFrame:
    """``(request_id, term)`` of each request's own vocabulary.

    ``selected`` holds ``request_id, page_id``, ``hits`` the number ``n`` of
    hits per ``page_id, term`` of all articles.
    """
    overall = hits.groupBy("term").agg(F.sum("n").alias("_all"))
    total = F.lit(overall.agg(F.coalesce(F.sum("_all"), F.lit(0)).alias("n")).first()["n"]).cast(COUNT)
    own = selected.join(hits, "page_id").groupBy("request_id", "term").agg(
        F.count(F.lit(1)).alias("_articles"), F.sum("n").alias("_own"))
    sizes = own.groupBy("request_id").agg(F.sum("_own").alias("_size"))
    typical = (F.col("_own").cast(COUNT) * total
               >= F.col("_all").cast(COUNT) * F.col("_size").cast(COUNT) * F.lit(ratio))
    return (own.filter(F.col("_articles") >= min_articles).join(sizes, "request_id").join(overall, "term")
            .filter(typical).select("request_id", "term"))


def adjusted_scores(selected: DataFrame, articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``request_id, page_id, plain_sentiment, sentiment`` of all selected articles.

    Every text is read once. Its hits are summed per term, so that a request
    adds up a few rows per article, whatever the length of the text.
    """
    rows = token_rows(articles.select("page_id", "text"), ["page_id"], "text", lexicon, both=True)
    sums = materialize(rows.groupBy("page_id", "term", "behind").agg(
        F.count("v").alias("n"), F.sum(F.col("v").cast(SUM_TYPE)).alias("v"),
        F.max("_excl").alias("_excl"), F.max("_null").alias("_null")))
    texts = sums.filter("term is null").select("page_id", "_excl", "_null")
    hits = sums.filter("term is not null").select("page_id", "term", "behind", "n", "v")
    pairs = selected.select("request_id", "page_id")
    own = materialize(subject_terms(pairs, hits.filter("behind is null")))
    first = own.select("request_id", "term", F.lit(True).alias("_own"))
    other = own.select("request_id", F.col("term").alias("behind"), F.lit(True).alias("_behind"))
    found = (pairs.join(hits, "page_id").join(first, ["request_id", "term"], "left")
             .join(other, ["request_id", "behind"], "left"))
    plain = F.col("behind").isNull()
    counts = F.col("_own").isNull() & (plain | F.col("_behind").isNotNull())
    totals = found.groupBy("request_id", "page_id").agg(
        F.sum(F.when(plain, F.col("v"))).cast("double").alias("_plain"),
        F.sum(F.when(counts, F.col("v"))).cast("double").alias("_rest"))

    def score(total: str):
        s = F.coalesce(compound(F.col(total), F.col("_excl").cast("double")), F.lit(0.0)) + F.lit(0.0)
        return F.when(~F.col("_null"), s)

    return (pairs.join(texts, "page_id").join(totals, ["request_id", "page_id"], "left")
            .select("request_id", "page_id", score("_plain").alias("plain_sentiment"), score("_rest").alias("sentiment")))
