"""Vector searches and address rules, against brute-force versions on rows made up for the tests."""

import numpy as np
import pytest

from tonerank.llm import common, exact_search, near_search, url_filter

SCHEMA = "vec_id long, embedding array<float>, score long"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    rows = {k: rng.standard_normal(16).astype(np.float32).tolist() for k in range(400)}
    rows |= {k: rows[7] for k in range(400, 430)}  # ties
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(500, None, 0), (550, [], 0), (600, [1.0] * 15 + [None], 0), (650, [float("nan")] * 16, 0),
           (700, [float("inf")] * 16, 0), (None, [1.0] * 16, 0), (750, [1.0, 2.0], 0)]
    return spark.createDataFrame([*((k, v, 0) for k, v in vectors.items()), *odd], SCHEMA)


def test_exact_search(spark, vectors, table):
    ids, v = np.array([*vectors]), np.floor(256 * np.array([*vectors.values()], float)).astype(int)
    want = set()
    for q in range(0, 430, 50):
        scores = v @ v[q]
        best = [k for k in np.lexsort((ids, -scores)) if k != q][:5]
        want |= {(q, n + 1, int(ids[k]), int(scores[k])) for n, k in enumerate(best)}
    assert {tuple(r) for r in exact_search.best_matches(table).collect()} == want
    few = table.where("vec_id in (0, 1, 2)")
    assert [r["rank"] for r in exact_search.best_matches(few).orderBy("rank").collect()] == [1, 2]
    assert exact_search.best_matches(spark.createDataFrame([], SCHEMA)).count() == 0


def test_exact_search_in_blocks(spark, monkeypatch, table):
    """Many blocks find the same rows, and every vector is stored once, not for each block that it meets."""
    few = table.where("vec_id % 10 = 0 or vec_id > 395")
    whole = sorted(exact_search.best_matches(few).collect())
    tables = []

    def stored(df, name):
        tables.append(df.schema.simpleString())
        return common.stored(df, name)

    monkeypatch.setattr(exact_search, "stored", stored)
    monkeypatch.setattr(exact_search, "BLOCK", 128)
    assert sorted(exact_search.best_matches(few).collect()) == whole
    assert sum("array" in t for t in tables) == 1


def test_near_search_recall(spark, vectors, table):
    ids, v = np.array([*vectors]), np.array([*vectors.values()], float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    want = {(q, int(k)) for q in range(0, 430, 50) for k in [k for k in np.lexsort((ids, -(v @ v[q]))) if k != q][:5]}
    found = near_search.nearest(table).collect()
    hits = {(r.query_id, r.vec_id) for r in found}
    assert len(found) == len(want) and len(hits & want) >= 0.9 * len(want)
    assert all(r.score == pytest.approx(float(v[r.query_id] @ v[r.vec_id])) for r in found)
    assert near_search.nearest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_addresses(spark):
    link = '<a href="https://spam.example/x">x</a>'
    rows = [(1, "http://A.Example.NET/en/1?q", "", "block"), (2, "https://b.net/x", "", "block"), (3, "https://b.net", "", "block"),
            (4, "x.org/fr/", None, ""), (5, None, None, ""), (6, "http://spam.example/bad/", "", ""), (6, "http://spam.example/bad/", "", ""),
            (7, "http://friend.example/", link, ""), (8, "http://other.example/ok", "", ""), (9, "http://example.com/de/#x", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    rules = spark.createDataFrame([*url_filter.RULES, ("spam.example", "/bad", "block")], "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert url_filter.judge(pages, rules).count() == len(rows)
    assert found[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("b.net", "/x", "net/", "block")
    assert found[3][:3] == ("b.net", "", None)
    assert found[4] == found[5] == ("", "", None, "allow")
    assert found[6][2:] == ("spam.example/bad", "block")
    assert found[7] == ("friend.example", "/", None, "block")  # it links to a blocked host
    assert found[8][3] == "allow"
    assert found[9][2:] == ("example.com/de/", "block")
    assert url_filter.judge(pages.limit(0), rules).count() == 0


def test_near_search_orders_many_copies_by_id(spark):
    rng = np.random.default_rng(2)
    same, ids = rng.standard_normal(16).tolist(), rng.permutation(3000).tolist()
    rows = [(k, same if k >= 1000 else rng.standard_normal(16).tolist()) for k in ids]
    found = near_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=500).collect()
    for query in range(1000, 3000, 500):
        best = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
        assert best == [k for k in range(1000, 1007) if k != query][:5]


def test_near_search_never_stops_at_distance_zero():
    assert not near_search.stops(np.array(0.0), np.array(0.0)) and near_search.stops(np.array(0.1), np.array(0.0))


def test_distrust_reaches_the_end_of_a_chain(spark):
    rows = [(k, f"http://h{k}.example/", f'<a href="http://h{k + 1}.example/">next</a>') for k in range(30)]
    pages = spark.createDataFrame([*rows, (30, "http://h30.example/", ""), (31, "http://apart.example/", "")],
                                  "page_id long, url string, html string")
    rules = spark.createDataFrame([("h30.example", "/", "block")], "host string, path string, verdict string")
    found = {r.page_id: r for r in url_filter.judge(pages, rules).collect()}
    assert all(found[k].verdict == "block" for k in range(31)) and found[31].verdict == "allow"
    assert found[20].distrust == pytest.approx(0.15 * 0.85 ** 10)
