"""Jobs compared with their reference SQL (DuckDB) on the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from tonerank.plans import batch, reference_sql

TABLES = ("wiki_pages", "category_links", "category_tree", "search_requests", "article_lines",
          "score_lines", "labeled_posts", "lexicon_terms", "eval_articles", "edit_templates", "search_hits")


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/sf0.01/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9) + 0.0
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def test_quantiles_within_rank_tolerance(spark, duck, data_root):
    root = f"{data_root}/sf0.01"
    got = batch.approx_sentiment_quantiles(spark, root).collect()
    scores = {}
    for request_id, sentiment in duck.sql(
            f"SELECT request_id, sentiment FROM ({reference_sql.RANK_REQUEST_BATCH_SQL}) "
            "WHERE sentiment IS NOT NULL").fetchall():
        scores.setdefault(request_id, []).append(sentiment)
    assert {r["request_id"] for r in got} == set(scores)
    by_request = {}
    for r in got:
        values = sorted(scores[r["request_id"]])
        n = len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        target = math.ceil(r["q"] * n)
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1
        by_request.setdefault(r["request_id"], []).append((r["q"], r["value"]))
    for pairs in by_request.values():
        pairs.sort()
        assert [q for q, _ in pairs] == [0.25, 0.5, 0.75]
        assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
