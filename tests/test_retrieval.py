"""Search and category selection against brute-force Python versions."""

import re
from collections import deque

from tonerank.operators import retrieval

EDGES = [("Root", "A"), ("A", "B"), ("B", "C"), ("C", "A"), ("Root", "D"), ("D", "C"),
         ("E", "E"), ("X", "Y"), ("Root", "A"), ("a ", "F"), ("F", "G")]


def norm(s):
    return s.strip().lower()


def closure(edges):
    adj = {}
    for p, c in edges:
        adj.setdefault(norm(p), set()).add(norm(c))
    out = {}
    for start in adj:
        seen = {}
        q = deque([(start, 0)])
        while q:
            node, d = q.popleft()
            for nxt in adj.get(node, ()):
                if nxt not in seen:
                    seen[nxt] = d + 1
                    q.append((nxt, d + 1))
        for node, d in seen.items():
            out[(start, node)] = d
    return out


def test_category_closure(spark):
    tree = spark.createDataFrame(EDGES, "parent string, child string")
    got = {(r["ancestor"], r["descendant"]): r["depth"]
           for r in retrieval.category_closure(tree).collect()}
    assert got == closure(EDGES)


def requests(spark):
    # Made-up requests; ids are arbitrary.
    rows = [
        (1, "Good  Day", False, None), (2, "day", False, 2), (3, "", False, None),
        (4, "zzz", False, None), (5, "day", False, 0), (6, "root", True, None),
        (7, "x", True, 1), (8, "Missing", True, None), (9, " A", True, None),
    ]
    return spark.createDataFrame(rows, "request_id long, request string, is_category boolean, max_pages int")


ARTICLES = [(10, "t10", "u10", "A good day, a GOOD day."), (11, "t11", "u11", "day and night"),
            (12, "t12", "u12", None), (13, "t13", "u13", "Good-day!"), (14, "t14", "u14", "days")]
LINKS = [(10, "A"), (11, " c"), (11, "C"), (13, "y"), (14, "Missing"), (12, "root")]


def brute_search(reqs, arts):
    out = {}
    for rid, text, is_cat, limit in reqs:
        if is_cat:
            continue
        words = set(re.findall(r"[^\W_]+", text.lower()))
        found = []
        for pid, _, _, body in arts:
            if body is None or not words:
                continue
            toks = re.findall(r"[^\W_]+", body.lower())
            if words <= set(toks):
                found.append((-sum(t in words for t in toks), pid))
        found.sort()
        if limit is not None:
            found = found[:limit]
        for rank, (neg, pid) in enumerate(found, 1):
            out[(rid, rank)] = (pid, -neg)
    return out


def test_search(spark):
    reqs = requests(spark)
    arts = spark.createDataFrame(ARTICLES, "page_id long, title string, url string, text string")
    got = {(r["request_id"], r["rank"]): (r["page_id"], r["hits"])
           for r in retrieval.search_articles(reqs, arts).collect()}
    assert got == brute_search([tuple(r) for r in reqs.collect()], ARTICLES)


def test_category_articles(spark):
    reqs = requests(spark)
    arts = spark.createDataFrame(ARTICLES, "page_id long, title string, url string, text string")
    links = spark.createDataFrame(LINKS, "page_id long, category string")
    tree = spark.createDataFrame(EDGES, "parent string, child string")
    got = {}
    for r in retrieval.category_articles(reqs, arts, links, tree).collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["page_id"]))
    reach = closure(EDGES)
    want = {}
    for rid, text, is_cat, limit in [tuple(r) for r in reqs.collect()]:
        if not is_cat:
            continue
        cats = {norm(text)} | {d for (a, d) in reach if a == norm(text)}
        pages = sorted({p for p, c in LINKS if norm(c) in cats})
        if limit is not None:
            pages = pages[:limit]
        if pages:
            want[rid] = list(enumerate(pages, 1))
    assert {k: sorted(v) for k, v in got.items()} == want
    sizes = {r["request_id"]: r["size"] for r in retrieval.request_size(reqs, arts, links, tree).collect()}
    assert sizes[6] == len(want.get(6, [])) and sizes[5] == 0 and sizes[3] == 0
