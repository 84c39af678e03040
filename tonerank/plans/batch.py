"""Batch jobs over the page, category, request and lexicon tables.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame; nothing is collected. Jobs compose the operators of
``tonerank.operators`` through a ``Workload``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonerank.functions.text import words
from tonerank.operators import keyword_index, retrieval, scoring, summary, topics
from tonerank.operators.articles import clean_pages, newest_revisions, revisions
from tonerank.operators.lexicon import hit_summary, score_lexicon as lexicon_scores, term_counts
from tonerank.operators.ranking import rank_bounded, rank_unbounded
from tonerank.operators.corpus import PageTable, ScoredCorpus
from tonerank.operators.selection import median_by_score
from tonerank.operators.subject import adjusted_scores
from tonerank.plans.context import Workload, rank_by_score
from tonerank.session import materialize, scratch_dir
from tonerank.sources.folders import committed
from tonerank.sources.store import RequestStore

# Share of all tokens above which a word is reported as frequent: midway
# between the must-report (0.002) and must-not-report (0.001) levels.
FREQUENT_SHARE = 0.0015
RANKING = "request_id long, rank long, page_id long, title string, url string, sentiment double"
# Pages fetched from here on count as new in ranking_changes.
CUTOFF = datetime(2026, 3, 17, tzinfo=timezone.utc)


def to_articles(spark: SparkSession, root: str) -> DataFrame:
    """Newest revision of each namespace-0 page, with full URL and plain text."""
    return Workload(spark, root).articles


def clean_markup(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched revision's markup as plain text (repeats kept)."""
    return clean_pages(Workload(spark, root).t.wiki_pages)


def _fetch_months(pages: DataFrame) -> list:
    """Months of fetch, oldest first: one row per month, the merge order."""
    month = F.date_trunc("month", F.col("fetched_at"))
    return [r["m"] for r in pages.select(month.alias("m")).distinct().orderBy("m").collect()]


def upsert_page_revisions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The page table holding the newest revision of every page, all namespaces.

    Revisions are merged month by month in fetch order into a written page
    table; a late, older revision never replaces a newer one.
    """
    pages = Workload(spark, root).t.wiki_pages
    table = PageTable(spark, out_dir or scratch_dir(spark, "pages"))
    month = F.date_trunc("month", F.col("fetched_at"))
    for m in _fetch_months(pages):
        table.merge(pages.filter(month == F.lit(m)))
    return table.pages()


def score_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon score of every article's whole text."""
    return Workload(spark, root).article_scores.select("page_id", "sentiment")


def score_corpus(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Scored article table, merged month by month in fetch order as revisions arrive.

    Each month's revisions are one upsert into the table (see ``ScoredCorpus``);
    only pages whose newest revision changed are cleaned and scored again.
    """
    w = Workload(spark, root)
    corpus = ScoredCorpus(spark, out_dir or scratch_dir(spark, "corpus"), w.lexicon)
    pages = w.t.wiki_pages
    month = F.date_trunc("month", F.col("fetched_at"))
    for m in _fetch_months(pages):
        corpus.merge(pages.filter(month == F.lit(m)))
    return corpus.articles()


def polarity_strength(spark: SparkSession, root: str) -> DataFrame:
    """Each article's score split into sign and magnitude."""
    scores = Workload(spark, root).article_scores.select("page_id", "sentiment")
    return summary.polarity_strength(scores)


def rank_articles(spark: SparkSession, root: str) -> DataFrame:
    """One corpus-wide ranking by signed score, without a limit."""
    scores = Workload(spark, root).article_scores.select("page_id", "sentiment")
    ranked = rank_unbounded(scores, [], [F.col("sentiment").desc_nulls_last(), F.col("page_id").asc()])
    return ranked.select("rank", "page_id", "sentiment")


def lexicon_hits(spark: SparkSession, root: str) -> DataFrame:
    """Token and hit counts and raw valence sum per article."""
    w = Workload(spark, root)
    return hit_summary(w.articles.select("page_id", "text"), ["page_id"], "text", w.lexicon)


def category_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean article score of each category's direct members."""
    w = Workload(spark, root)
    links = (w.t.category_links
             .select("page_id", retrieval.norm_category(F.col("category")).alias("category"))
             .distinct())
    scores = w.article_scores.select("page_id", "sentiment")
    return (links.join(scores, "page_id")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("articles"),
                 F.count("sentiment").alias("scored"),
                 summary.round3(F.avg("sentiment")).alias("mean_sentiment")))


def topic_bias(spark: SparkSession, root: str) -> DataFrame:
    """How far each article's sentiment lies from that of the other articles in its categories."""
    w = Workload(spark, root)
    members = w.t.category_links.select("page_id", retrieval.norm_category(F.col("category")).alias("category")).distinct()
    parts = scoring.sentence_scores(w.cleaned.select("page_id", "text"), ["page_id"], w.lexicon)
    scores = scoring.mean_by_key(w.cleaned.select("page_id", "title"), parts, ["page_id"])
    return topics.topic_bias(materialize(scores), members)


def concept_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The mean sentiment of all sentences that name a linked concept, such as a company or a person."""
    w = Workload(spark, root)
    concepts = materialize(topics.linked_concepts(newest_revisions(w.pages).filter(F.col("ns") == 0)))
    sentences = scoring.sentence_scores(w.articles.select("page_id", "text"), ["page_id"], w.lexicon)
    return topics.concept_sentiment(materialize(sentences), concepts)


def approx_frequent_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words above a share of all corpus tokens, with their counts.

    A word count with map-side combining: each task ships one row per distinct
    word it saw, so even the most frequent word costs one row per task.
    """
    w = Workload(spark, root)
    tokens = w.articles.select(F.explode(words(F.col("text"))).alias("term"))
    counts = tokens.groupBy("term").agg(F.count(F.lit(1)).alias("est_count"))
    total = tokens.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return counts.filter(F.col("est_count") >= F.lit(total * FREQUENT_SHARE))


def search_articles(spark: SparkSession, root: str) -> DataFrame:
    """Keyword requests: matching articles ranked by hits, cut at the limit."""
    w = Workload(spark, root)
    return retrieval.search_articles(w.requests, w.articles, w.heads)


def build_search_index(spark: SparkSession, root: str, index_dir: str | None = None) -> DataFrame:
    """A stored index of every word of every article, which ``search_with_index`` answers requests from."""
    path = index_dir or f"{scratch_dir(spark, 'index')}/terms"
    keyword_index.write_index(Workload(spark, root).articles, path)
    return keyword_index.postings(keyword_index.read_index(spark, path))


def search_with_index(spark: SparkSession, root: str, index_dir: str | None = None) -> DataFrame:
    """``search_articles`` from the index stored in ``index_dir``, which is built first if there is none."""
    w = Workload(spark, root)
    path = index_dir or f"{scratch_dir(spark, 'index')}/terms"
    if not committed(spark, path):
        keyword_index.write_index(w.articles, path)
    matches = keyword_index.search(w.requests, keyword_index.read_index(spark, path))
    return retrieval.ranked_matches(w.requests, matches, w.heads)


def relevance_search(spark: SparkSession, root: str) -> DataFrame:
    """Keyword requests answered in the order of the search service's stored replies."""
    w = Workload(spark, root)
    return retrieval.relevance_search(w.requests, w.t.search_hits, w.heads)


def category_articles(spark: SparkSession, root: str) -> DataFrame:
    """Category requests: members of the category or a descendant, by page id."""
    w = Workload(spark, root)
    return retrieval.category_articles(w.requests, w.heads, w.t.category_links, w.t.category_tree)


def multi_request_articles(spark: SparkSession, root: str) -> DataFrame:
    """Every request of either mode in one job."""
    return Workload(spark, root).selection.select("request_id", "mode", "rank", "page_id")


def request_size(spark: SparkSession, root: str) -> DataFrame:
    """Selected article count per request, capped at its limit."""
    w = Workload(spark, root)
    return retrieval.request_size(w.requests, w.articles, w.t.category_links, w.t.category_tree, w.heads)


def category_closure(spark: SparkSession, root: str) -> DataFrame:
    """Ancestor, descendant and shortest depth of the category graph."""
    return retrieval.category_closure(Workload(spark, root).t.category_tree)


def request_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of requests sharing articles, with Jaccard similarity."""
    return summary.set_overlap(Workload(spark, root).selected)


def _store_rankings(w: Workload, store: RequestStore) -> DataFrame:
    """Rank the requests that write to ``store``, keep the others' stored rankings, and return all of them.

    Requests of the same text may differ in settings, so each is stored under
    its own id and text.
    """
    own = w.requests.withColumn("request", F.concat_ws(" ", "request_id", "request"))
    writers = materialize(store.writers(own))
    ranked = w.asked(w.requests.join(writers, "request_id", "left_semi"))
    store.write(writers, ranked.request_ranking)
    return store.read(RANKING).join(own.select("request_id"), "request_id", "left_semi").select(
        "request_id", "rank", "page_id", "title", "url", "sentiment")


def rank_request_batch(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Every request's articles, cleaned and lexicon-scored, ranked by signed score.

    The ranking is written as a table partitioned by request. One that
    ``store_dir`` holds already is kept, unless its request forces a rewrite.
    """
    return _store_rankings(Workload(spark, root), RequestStore(spark, store_dir or scratch_dir(spark, "rankings")))


def ranking_changes(spark: SparkSession, root: str, cutoff: datetime = CUTOFF,
                    store_dir: str | None = None) -> DataFrame:
    """What pages fetched from ``cutoff`` on change in each request's stored ranking."""
    store = RequestStore(spark, store_dir or scratch_dir(spark, "rankings"))
    every = Workload(spark, root).requests.withColumn("force_rewrite", F.lit(True))
    # Both are written tables: the first stays readable after the second replaced it.
    earlier = Workload(spark, root, cutoff, every)
    old = materialize(_store_rankings(earlier, store))
    new = _store_rankings(Workload(spark, root, None, every, earlier), store)
    sides = [df.select("request_id", "page_id", F.struct("title", "rank", "sentiment").alias(name))
             for name, df in (("old", old), ("new", new))]
    change = (F.when(F.col("old").isNull(), "entered").when(F.col("new").isNull(), "left")
              .when(~F.col("old.sentiment").eqNullSafe(F.col("new.sentiment")), "rescored")
              .when(F.col("old.rank") != F.col("new.rank"), "moved").otherwise("same"))
    return sides[0].join(sides[1], ["request_id", "page_id"], "full").select(
        "request_id", "page_id", F.when(F.col("new").isNull(), F.col("old.title")).otherwise(F.col("new.title")).alias("title"),
        F.col("old.rank").alias("old_rank"), F.col("new.rank").alias("new_rank"),
        F.col("old.sentiment").alias("old_sentiment"), F.col("new.sentiment").alias("new_sentiment"),
        change.alias("change"))


def subject_adjusted_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Each request's articles ranked by a score that leaves out the words of the request's own subject."""
    w = Workload(spark, root)
    scores = adjusted_scores(w.selected, w.cleaned, w.lexicon)
    rows = w.selected.select("request_id", "page_id", "title").join(scores, ["request_id", "page_id"])
    return rank_by_score(rows)


def edit_sentiment_changes(spark: SparkSession, root: str) -> DataFrame:
    """How each edit changed its article's score, to find edits that made a neutral article biased."""
    w = Workload(spark, root)
    texts = revisions(w.pages.join(w.heads.select("page_id"), "page_id", "left_semi"))
    scores = lexicon_scores(texts, ["page_id", "rev_id"], "text", w.lexicon, carry=("title",))
    # Numbered rather than windowed, so that a page of very many revisions spreads over tasks.
    rows = materialize(rank_unbounded(scores, ["page_id"], [F.col("rev_id").asc()]))
    before = rows.select("page_id", (F.col("rank") + 1).alias("rank"), F.col("rev_id").alias("previous_rev_id"),
                         F.col("sentiment").alias("before"))
    b, a = F.col("before"), F.col("sentiment")
    return rows.join(before, ["page_id", "rank"]).select(
        "page_id", "rev_id", "previous_rev_id", "title", "before", a.alias("after"),
        (F.round(a - b, 4) + F.lit(0.0)).alias("change"),
        ((F.abs(b) < summary.NEUTRAL_THRESHOLD) & (F.abs(a) >= summary.NEUTRAL_THRESHOLD)
         & a.isNotNull() & b.isNotNull()).alias("_lost")).withColumn(
        "lost_neutrality", F.when(F.col("before").isNotNull() & F.col("after").isNotNull(), F.col("_lost"))).drop("_lost")


def mean_sentiment(spark: SparkSession, root: str) -> DataFrame:
    w = Workload(spark, root)
    return summary.mean_sentiment(w.request_scores, w.requests)


def neutral_articles(spark: SparkSession, root: str) -> DataFrame:
    ranking = Workload(spark, root).request_ranking
    return (ranking.filter(summary.is_neutral(F.col("sentiment")))
            .select("request_id", "rank", "page_id", "title", "sentiment"))


def neutral_share(spark: SparkSession, root: str) -> DataFrame:
    w = Workload(spark, root)
    return summary.neutral_share(w.request_scores, w.requests)


def median_article(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the middle row of its ranking, found without ranking its articles."""
    return median_by_score(Workload(spark, root).request_scores, "request_id")


def extreme_articles(spark: SparkSession, root: str) -> DataFrame:
    scores = Workload(spark, root).request_scores
    return summary.extremes(scores, ["request_id"], ["page_id"]).select(
        "request_id", "side", "position", "page_id", "sentiment")


def strength_ranking(spark: SparkSession, root: str) -> DataFrame:
    scores = Workload(spark, root).request_scores
    return summary.strength_ranking(scores, rank_unbounded).select(
        "request_id", "rank", "page_id", "sentiment", "strength")


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return summary.histogram(Workload(spark, root).request_scores)


def request_summary(spark: SparkSession, root: str) -> DataFrame:
    w = Workload(spark, root)
    return summary.request_summary(w.request_scores, w.requests)


def approx_sentiment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return summary.approx_quantiles(Workload(spark, root).request_scores)


def term_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the 20 lexicon terms with the largest total valence."""
    w = Workload(spark, root)
    scores = w.request_scores.select("request_id", "page_id")
    texts = w.cleaned.join(scores.select("page_id").distinct(), "page_id", "left_semi")
    per_page = term_counts(texts.select("page_id", "text"), ["page_id"], "text", w.lexicon)
    per_request = (scores.join(per_page, "page_id")
                   .groupBy("request_id", "term")
                   .agg(F.sum("occurrences").alias("occurrences"), F.first("valence").alias("_val")))
    per_request = per_request.withColumn(
        "valence_sum", F.col("occurrences") * F.col("_val") + F.lit(0.0))
    top = rank_bounded(per_request, ["request_id"],
                       [F.abs("valence_sum").desc(), F.col("term").asc()], 20, "position")
    return top.select("request_id", F.col("position").cast("int"), "term",
                      F.col("occurrences").cast("long"), "valence_sum")


# Reference SQL (DuckDB, tables as views under their names) for tests.
UPSERT_PAGE_REVISIONS_SQL = """
SELECT page_id, rev_id, ns, title, url, wikitext, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_id DESC, fetched_at DESC,
         ns DESC, title DESC, url DESC, wikitext DESC) AS rn
  FROM wiki_pages) WHERE rn = 1
"""

CATEGORY_CLOSURE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT lower(trim(parent)) AS p, lower(trim(child)) AS c FROM category_tree),
r(a, d, depth) AS (
  SELECT p, c, 1 FROM e
  UNION
  SELECT r.a, e.c, r.depth + 1 FROM r JOIN e ON r.d = e.p
  WHERE r.depth < (SELECT count(*) FROM e))
SELECT a AS ancestor, d AS descendant, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY a, d
"""
