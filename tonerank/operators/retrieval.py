"""Selecting the articles of a request: keyword search and category walks.

Keyword mode matches whole words: the request and the article text are both
reduced to runs of letters and digits in lower case. Every token of every
article is exploded once and equi-joined to the (small, size-checked) table of
request words, so the work is one pass over the text whatever the number of
requests, and a grouped count per (request, page) decides the match.

Category mode walks the category graph from each requested category with a
breadth-first frontier: join the frontier to the edges, drop pairs already
seen (``left_anti``), stop when nothing new appears. Cycles end because a pair
is never visited twice. Lineage is cut with ``checkpoint`` as the walk grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonerank.functions.text import WHITE_SPACE, words
from tonerank.operators.ranking import WINDOW_LIMIT_MAX, rank_within
from tonerank.session import materialize

# Rounds of the frontier loop between two lineage cuts.
CHECKPOINT_EVERY = 4


def norm_category(col):
    """Category names compare trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(col, "^" + WHITE_SPACE + "+|" + WHITE_SPACE + "+$", ""))


def rank_requests(matches: DataFrame, order: list, requests: DataFrame, rank_col: str = "rank") -> DataFrame:
    """The matches of each request ranked by ``order`` and cut at its ``max_pages`` (null: all).

    Requests with a small limit keep their first rows through a window limit,
    so that each task sends few rows over the network. Only the others take
    the ranking of all their matches.
    """
    small = F.coalesce(F.col("max_pages") <= WINDOW_LIMIT_MAX, F.lit(False))
    row = requests.agg(F.max(F.when(small, F.col("max_pages"))).alias("limit"),
                       F.count(F.when(~small, 1)).alias("others")).first()
    if row["others"] and row["limit"] is not None:
        matches = materialize(matches)
    parts = []
    if row["limit"] is not None or not row["others"]:
        parts.append((matches.filter(small), row["limit"] or 0))
    if row["others"]:
        parts.append((matches.filter(~small), None))
    ranked = [rank_within(part, ["request_id"], order, "max_pages", limit, rank_col) for part, limit in parts]
    return ranked[0] if len(ranked) == 1 else ranked[0].unionByName(ranked[1])


def search_matches(requests: DataFrame, articles: DataFrame) -> DataFrame:
    """``(request_id, max_pages, page_id, hits)`` for every matching article."""
    tokens = articles.select("page_id", F.explode(words(F.col("text"))).alias("term"))
    req = (requests.filter(~F.col("is_category"))
           .select("request_id", "max_pages",
                   F.array_distinct(words(F.col("request"))).alias("_w")))
    req = req.select("request_id", "max_pages", F.size("_w").alias("_nw"),
                     F.explode("_w").alias("term"))
    found = tokens.join(req, "term")
    agg = found.groupBy("request_id", "page_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.size(F.collect_set("term")).alias("_matched"),
        F.first("_nw").alias("_nw"),
        F.first("max_pages").alias("max_pages"))
    return agg.filter(F.col("_matched") == F.col("_nw")).select(
        "request_id", "max_pages", "page_id", "hits")


def search_articles(requests: DataFrame, articles: DataFrame,
                    heads: DataFrame | None = None) -> DataFrame:
    """Keyword mode, ranked by hits then page id, cut at each request's limit.

    ``heads`` (page id, title, url without text) defaults to ``articles``.
    """
    return ranked_matches(requests, search_matches(requests, articles), heads if heads is not None else articles)


def ranked_matches(requests: DataFrame, matches: DataFrame, heads: DataFrame) -> DataFrame:
    """Matches of keyword requests ranked, cut at each request's limit, with title and url."""
    ranked = rank_requests(matches, [F.col("hits").desc(), F.col("page_id").asc()],
                           requests.filter(~F.col("is_category")))
    return (ranked.join(heads.select("page_id", "title", "url"), "page_id")
            .select("request_id", "rank", "page_id", "title", "url", "hits"))


def relevance_search(requests: DataFrame, hits: DataFrame, heads: DataFrame) -> DataFrame:
    """Keyword mode in the order of a search service's stored replies.

    ``hits`` holds ``request, page_id, relevance, received_at``; of repeated
    replies the last received counts, then the higher relevance. A request's
    articles are ranked by relevance (null last), then page id, and cut at its
    limit. Pages that are no articles are left out before the cut.
    """
    newest = hits.groupBy("request", "page_id").agg(
        F.max(F.struct("received_at", "relevance")).alias("_h")).select("request", "page_id", "_h.relevance")
    searches = requests.filter(~F.col("is_category"))
    found = (searches.select("request_id", "request", "max_pages").join(newest, "request")
             .join(heads.select("page_id", "title", "url"), "page_id"))
    ranked = rank_requests(found, [F.col("relevance").desc_nulls_last(), F.col("page_id").asc()], searches)
    return ranked.select("request_id", "rank", "page_id", "title", "url", "relevance")


def category_edges(category_tree: DataFrame) -> DataFrame:
    """Distinct normalised ``(parent, child)`` edges."""
    return (category_tree
            .select(norm_category(F.col("parent")).alias("parent"),
                    norm_category(F.col("child")).alias("child"))
            .distinct())


def reachable(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """``(root, category, depth)``: categories reachable from each root.

    ``roots`` has a column ``root``. The depth is the least number of edges
    (1 or more); a root reaches itself only through a cycle.

    Each round advances the frontier two levels with one job: nodes at depth
    d + 1 are the frontier's children not seen yet, nodes at depth d + 2 the
    frontier's two-edge descendants not seen yet (every node at depth d + 2
    has a shortest path through the frontier at depth d). An empty second
    level ends the walk.
    """
    edges = materialize(edges)
    two = (edges.alias("a").join(edges.alias("b"), F.col("a.child") == F.col("b.parent"))
           .select(F.col("a.parent").alias("parent"), F.col("b.child").alias("child"))
           .distinct())
    two = materialize(two)
    seen = materialize(roots.join(edges, roots["root"] == edges["parent"])
                       .groupBy("root", F.col("child").alias("category"))
                       .agg(F.lit(1).alias("depth")))
    frontier, depth = seen, 1
    keys = ["root", "category"]
    held = []
    try:
        while True:
            near = (frontier.join(edges, frontier["category"] == edges["parent"])
                    .select("root", F.col("child").alias("category"), F.lit(depth + 1).alias("depth")))
            far = (frontier.join(two, frontier["category"] == two["parent"])
                   .select("root", F.col("child").alias("category"), F.lit(depth + 2).alias("depth")))
            step = (near.unionByName(far)
                    .groupBy(*keys).agg(F.min("depth").alias("depth"))
                    .join(seen.select(*keys), keys, "left_anti")).persist()
            held.append(step)
            # One job per round: it fills the cache and counts both levels.
            sizes = {r["depth"]: r["n"] for r in
                     step.groupBy("depth").agg(F.count(F.lit(1)).alias("n")).collect()}
            depth += 2
            seen = seen.unionByName(step)
            if not sizes.get(depth):
                break
            frontier = step.filter(F.col("depth") == depth)
            if len(held) % CHECKPOINT_EVERY == 0:
                seen = materialize(seen)
        return materialize(seen)
    finally:
        for df in held:
            df.unpersist()


def category_closure(category_tree: DataFrame) -> DataFrame:
    """All (ancestor, descendant, depth) pairs with the shortest depth."""
    edges = category_edges(category_tree)
    roots = edges.select(F.col("parent").alias("root")).distinct()
    return (reachable(roots, edges)
            .select(F.col("root").alias("ancestor"), F.col("category").alias("descendant"),
                    F.col("depth").cast("int")))


def category_members(requests: DataFrame, category_links: DataFrame,
                     category_tree: DataFrame) -> DataFrame:
    """``(request_id, max_pages, page_id)`` linked to the request's category set."""
    reqs = (requests.filter(F.col("is_category"))
            .select("request_id", "max_pages", norm_category(F.col("request")).alias("root")))
    roots = reqs.select("root").distinct()
    closure = reachable(roots, category_edges(category_tree))
    cats = (roots.select("root", F.col("root").alias("category"))
            .unionByName(closure.select("root", "category"))
            .distinct())
    req_cats = reqs.join(cats, "root").select("request_id", "max_pages", "category")
    links = category_links.select("page_id", norm_category(F.col("category")).alias("category"))
    return (links.join(req_cats, "category")
            .select("request_id", "max_pages", "page_id")
            .distinct())


def category_articles(requests: DataFrame, heads: DataFrame, category_links: DataFrame,
                      category_tree: DataFrame) -> DataFrame:
    """Category mode, ranked by page id, cut at each request's limit.

    ``heads`` holds the articles' page id, title and url (no text needed).
    """
    members = category_members(requests, category_links, category_tree)
    found = members.join(heads.select("page_id", "title", "url"), "page_id")
    ranked = rank_requests(found, [F.col("page_id").asc()], requests.filter(F.col("is_category")))
    return ranked.select("request_id", "rank", "page_id", "title", "url")


def multi_request_articles(requests: DataFrame, articles: DataFrame, category_links: DataFrame,
                           category_tree: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Both modes in one result: ``(request_id, mode, rank, page_id, title, url)``."""
    heads = heads if heads is not None else articles
    search = search_articles(requests, articles, heads).select(
        "request_id", F.lit("search").alias("mode"), "rank", "page_id", "title", "url")
    category = category_articles(requests, heads, category_links, category_tree).select(
        "request_id", F.lit("category").alias("mode"), "rank", "page_id", "title", "url")
    return search.unionByName(category)


def request_size(requests: DataFrame, articles: DataFrame, category_links: DataFrame,
                 category_tree: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Articles each request selects in its own mode, capped at its limit."""
    heads = heads if heads is not None else articles
    search = search_matches(requests, articles).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_n"))
    members = category_members(requests, category_links, category_tree)
    category = (members.join(heads.select("page_id"), "page_id")
                .groupBy("request_id").agg(F.count(F.lit(1)).alias("_n")))
    counts = search.unionByName(category)
    cap = F.col("max_pages")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return (requests.select("request_id", "max_pages")
            .join(counts, "request_id", "left")
            .select("request_id",
                    F.when(cap.isNull(), n).otherwise(F.least(n, cap.cast("long")))
                    .cast("long").alias("size")))


def within_limits(matches: DataFrame, order: list, requests: DataFrame) -> DataFrame:
    """The matches each request keeps under its ``max_pages``, without ranks.

    Unlimited requests keep every match, so they need no ranking at all;
    limited ones keep their first ``max_pages`` by ``order`` through a
    per-request window limit (partial top-k before the shuffle).
    """
    unlimited = matches.filter(F.col("max_pages").isNull())
    limited = matches.filter(F.col("max_pages").isNotNull())
    kept = rank_requests(limited, order, requests.filter(F.col("max_pages").isNotNull()), "_r")
    return unlimited.unionByName(kept.drop("_r"))


def selected_pages(requests: DataFrame, articles: DataFrame, heads: DataFrame,
                   category_links: DataFrame, category_tree: DataFrame) -> DataFrame:
    """``(request_id, page_id, title, url)`` each request selects, in either mode."""
    search = within_limits(search_matches(requests, articles),
                           [F.col("hits").desc(), F.col("page_id").asc()],
                           requests.filter(~F.col("is_category")))
    members = (category_members(requests, category_links, category_tree)
               .join(heads.select("page_id"), "page_id"))
    category = within_limits(members, [F.col("page_id").asc()], requests.filter(F.col("is_category")))
    chosen = search.select("request_id", "page_id").unionByName(category.select("request_id", "page_id"))
    return chosen.join(heads.select("page_id", "title", "url"), "page_id")
