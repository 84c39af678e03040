"""From fetched page revisions to articles.

Revisions arrive late and twice. The newest revision of a page is chosen by
an aggregation keyed by ``page_id`` over the small columns (``max_by`` over
the revision order), so a page's rows meet in one task however they were
batched, and jobs that need only titles and URLs never move the text. Namespace and markup are applied after the choice: a page
whose newest revision left namespace 0 is not an article any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonerank.functions.markup import with_clean_text

URL_BASE = "https://wiki.example.org/wiki/"
PAGE_COLUMNS = ("page_id", "rev_id", "ns", "title", "url", "wikitext", "fetched_at")


def page_heads(wiki_pages: DataFrame, text: Column | None = None) -> DataFrame:
    """The newest revision of each page, chosen from the small columns only.

    Order: greatest ``rev_id``, then latest ``fetched_at``; remaining ties
    (same revision and fetch time, other values) are broken by the other
    columns and ``text``, a hash of the text, so the choice is the same for any
    input order or batching. Without it, the text is not even read, and rows
    that differ in nothing else give the same head anyway.
    """
    text = F.lit(0).cast("long") if text is None else text
    light = wiki_pages.select("page_id", "rev_id", "ns", "title", "url", "fetched_at",
                              text.alias("_h"))
    order = F.struct("rev_id", "fetched_at", "ns", "title", "url", "_h")
    payload = F.struct("rev_id", "ns", "title", "url", "fetched_at", "_h")
    return (light.groupBy("page_id")
            .agg(F.max_by(payload, order).alias("p"))
            .select("page_id", "p.*"))


def newest_revisions(wiki_pages: DataFrame) -> DataFrame:
    """One row per page: its newest revision with all columns (see ``page_heads``).

    The chosen heads are joined back on ``page_id`` alone, so the text is
    shuffled once and the join output is already clustered by page: dropping
    exact repeats afterwards needs no further shuffle.
    """
    heads = page_heads(wiki_pages, F.xxhash64("wikitext"))
    h = heads.select("page_id", *[F.col(c).alias(f"_k_{c}") for c in
                                  ("rev_id", "ns", "title", "url", "fetched_at", "_h")])
    full = wiki_pages.select(*PAGE_COLUMNS, F.xxhash64("wikitext").alias("_h"))
    match = None
    for c in ("rev_id", "ns", "title", "url", "fetched_at", "_h"):
        term = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        match = term if match is None else match & term
    return (full.join(h, "page_id").filter(match)
            .dropDuplicates(["page_id"])
            .select(*PAGE_COLUMNS))


def article_heads(wiki_pages: DataFrame) -> DataFrame:
    """``page_id, rev_id, title, url, fetched_at`` of every article, without text."""
    return (page_heads(wiki_pages).filter(F.col("ns") == 0)
            .select("page_id", "rev_id", "title",
                    article_url(F.col("url"), F.col("title")).alias("url"), "fetched_at"))


def article_url(url, title):
    """The page URL, or the base URL plus the title with underscores."""
    return F.coalesce(url, F.concat(F.lit(URL_BASE), F.replace(title, F.lit(" "), F.lit("_"))))


def to_articles(wiki_pages: DataFrame) -> DataFrame:
    """Articles: newest revision, namespace 0, full URL, plain text."""
    pages = (newest_revisions(wiki_pages)
             .filter(F.col("ns") == 0)
             .select("page_id", "rev_id", "title",
                     article_url(F.col("url"), F.col("title")).alias("url"),
                     "wikitext", "fetched_at"))
    return with_clean_text(pages, "wikitext", "text").select(
        "page_id", "rev_id", "title", "url", "text", "fetched_at")


def revisions(wiki_pages: DataFrame) -> DataFrame:
    """Each stored revision once: ``page_id, rev_id, title, text`` of its latest fetch."""
    order = F.struct("fetched_at", "title", "wikitext")
    rows = wiki_pages.groupBy("page_id", "rev_id").agg(F.max(order).alias("_r"))
    return with_clean_text(rows.select("page_id", "rev_id", "_r.title", "_r.wikitext"), "wikitext", "text").drop("wikitext")


def clean_pages(wiki_pages: DataFrame) -> DataFrame:
    """Every revision row with its markup cleaned (repeats kept)."""
    return with_clean_text(wiki_pages.select("page_id", "rev_id", "wikitext"), "wikitext", "text").drop("wikitext")
