"""Shared building blocks of the batch jobs over one table folder.

A ``Workload`` reads the input tables lazily and derives the frames most jobs
start from (articles, lexicon, request selections, the request ranking).
Each property is built once per ``Workload`` so that a job composing several
of them shares one logical plan, and Spark can reuse exchanges between them.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonerank.operators import retrieval
from tonerank.operators.articles import article_heads, to_articles
from tonerank.operators.lexicon import one_word_terms, score_lexicon
from tonerank.operators.ranking import rank_unbounded
from tonerank.session import materialize
from tonerank.sources.tables import Tables


class Workload:
    """Derived frames of the sentiment workload stored under ``root``.

    ``fetched_before`` leaves out page revisions fetched from that time on;
    ``requests`` stands in for the stored search requests. ``earlier`` is the
    same workload before some time: what it cleaned is cleaned only once.
    """

    def __init__(self, spark: SparkSession, root: str, fetched_before: datetime | None = None,
                 requests: DataFrame | None = None, earlier: Workload | None = None):
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)
        self.fetched_before = fetched_before
        self._requests = requests
        self.earlier = earlier

    def asked(self, requests: DataFrame) -> Workload:
        """The same articles for other requests, with the texts cleaned here."""
        other = Workload(self.spark, self.root, self.fetched_before, requests)
        other.cleaned = self.cleaned
        return other

    @cached_property
    def requests(self) -> DataFrame:
        return self.t.search_requests if self._requests is None else self._requests

    @cached_property
    def pages(self) -> DataFrame:
        pages = self.t.wiki_pages
        if self.fetched_before is None:
            return pages
        return pages.filter(F.col("fetched_at") < F.lit(self.fetched_before))

    @cached_property
    def articles(self) -> DataFrame:
        """Cleaned articles, as a plan: each step reads only the columns and rows it needs."""
        return to_articles(self.pages)

    @cached_property
    def cleaned(self) -> DataFrame:
        """The same articles written once, for jobs that go over the texts more than once."""
        columns = ("page_id", "title", "url", "text")
        if self.earlier is None:
            return materialize(self.articles.select(*columns))
        known = F.coalesce(F.col("fetched_at") < F.lit(self.earlier.fetched_before), F.lit(False))
        changed = materialize(self.pages.filter(~known).select("page_id").distinct())
        again = to_articles(self.pages.join(changed, "page_id", "left_semi"))
        return materialize(self.earlier.cleaned.join(changed, "page_id", "left_anti").unionByName(again.select(*columns)))

    @cached_property
    def heads(self) -> DataFrame:
        """``page_id, rev_id, title, url, fetched_at`` of every article (no text)."""
        return article_heads(self.pages)

    @cached_property
    def lexicon(self) -> DataFrame:
        return one_word_terms(self.t.lexicon_terms)

    @cached_property
    def article_scores(self) -> DataFrame:
        """``(page_id, title, url, sentiment)`` for every article."""
        return score_lexicon(self.articles, ["page_id"], "text", self.lexicon,
                             carry=("title", "url"))

    @cached_property
    def selection(self) -> DataFrame:
        """``(request_id, mode, rank, page_id, title, url)`` over all requests."""
        return retrieval.multi_request_articles(
            self.requests, self.articles, self.t.category_links, self.t.category_tree, self.heads)

    @cached_property
    def selected(self) -> DataFrame:
        """``(request_id, page_id, title, url)`` each request selects (no selection rank)."""
        return materialize(retrieval.selected_pages(self.requests, self.cleaned, self.cleaned,
                                                    self.t.category_links, self.t.category_tree))

    @cached_property
    def selected_scores(self) -> DataFrame:
        """Lexicon scores of the selected articles only, each page scored once."""
        # The selected page set is derived from the corpus, so its size is
        # known only at run time: adaptive execution broadcasts it when small.
        pages = self.selected.select("page_id").distinct()
        texts = self.cleaned.join(pages, "page_id", "left_semi")
        return score_lexicon(texts, ["page_id"], "text", self.lexicon)

    @cached_property
    def request_scores(self) -> DataFrame:
        """Per request, its articles with their scores, in no order: all that summaries need."""
        return (self.selected.select("request_id", "page_id", "title", "url")
                .join(self.selected_scores, "page_id")
                .select("request_id", "page_id", "title", "url", "sentiment"))

    @cached_property
    def request_ranking(self) -> DataFrame:
        """Per request, its articles ranked by signed score (nulls last, then page id)."""
        return rank_by_score(self.request_scores)


def rank_by_score(rows: DataFrame) -> DataFrame:
    """Each request's rows ranked by signed score, nulls last, then page id."""
    ranked = rank_unbounded(rows, ["request_id"], [F.col("sentiment").desc_nulls_last(), F.col("page_id").asc()])
    return ranked.select("request_id", "rank", *[c for c in rows.columns if c != "request_id"])
