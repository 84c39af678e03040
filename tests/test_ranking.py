"""Distributed rankings against a plain sort."""

import random

from pyspark.sql import functions as F

from tonerank.operators.ranking import median_rows, rank_bounded, rank_unbounded
from tonerank.operators.selection import median_by_score


def rows_with_hot_group():
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        group = 0 if i % 3 else rnd.randint(1, 20)  # group 0 holds two thirds
        score = rnd.choice([None, 0.0, 0.5, -0.5, round(rnd.uniform(-1, 1), 2)])
        rows.append((group, i, score))
    return rows


def expected_ranks(rows):
    out = {}
    by_group = {}
    for g, i, s in rows:
        by_group.setdefault(g, []).append((g, i, s))
    for g, items in by_group.items():
        items.sort(key=lambda r: (r[2] is None, -(r[2] or 0.0), r[1]))
        for rank, (_, i, _) in enumerate(items, 1):
            out[(g, i)] = rank
    return out


def test_unbounded_matches_sort(spark):
    rows = rows_with_hot_group()
    df = spark.createDataFrame(rows, "g long, id long, s double").repartition(7)
    ranked = rank_unbounded(df, ["g"], [F.col("s").desc_nulls_last(), F.col("id").asc()])
    got = {(r["g"], r["id"]): r["rank"] for r in ranked.collect()}
    assert got == expected_ranks(rows)


def test_unbounded_without_groups(spark):
    rows = [(0, i, s) for (_, i, s) in rows_with_hot_group()]
    df = spark.createDataFrame([(i, s) for _, i, s in rows], "id long, s double")
    ranked = rank_unbounded(df, [], [F.col("s").desc_nulls_last(), F.col("id").asc()])
    got = {(0, r["id"]): r["rank"] for r in ranked.collect()}
    assert got == expected_ranks(rows)


def test_bounded_and_median(spark):
    rows = rows_with_hot_group()
    df = spark.createDataFrame(rows, "g long, id long, s double")
    want = expected_ranks(rows)
    top = rank_bounded(df, ["g"], [F.col("s").desc_nulls_last(), F.col("id").asc()], 5).collect()
    assert {(r["g"], r["id"]): r["rank"] for r in top} == {k: v for k, v in want.items() if v <= 5}
    ranked = rank_unbounded(df, ["g"], [F.col("s").desc_nulls_last(), F.col("id").asc()])
    med = {r["g"]: (r["n"], r["rank"]) for r in median_rows(ranked, ["g"]).collect()}
    sizes = {}
    for g, _, _ in rows:
        sizes[g] = sizes.get(g, 0) + 1
    assert med == {g: (n, n // 2 + 1) for g, n in sizes.items()}


def test_ranking_a_ranked_result(spark):
    # Ranking the output of a ranking: the second pass reads materialised,
    # range-partitioned input whose chunk table is small enough to broadcast.
    rows = rows_with_hot_group()
    df = spark.createDataFrame(rows, "g long, id long, s double")
    first = rank_unbounded(df, ["g"], [F.col("s").desc_nulls_last(), F.col("id").asc()])
    second = rank_unbounded(first.withColumn("a", F.abs("s")), ["g"],
                            [F.col("a").desc_nulls_last(), F.col("id").asc()])
    got = second.collect()
    assert len(got) == len(rows)
    per_group = {}
    for r in got:
        per_group.setdefault(r["g"], set()).add(r["rank"])
    for g, ranks in per_group.items():
        assert ranks == set(range(1, len(ranks) + 1))


def test_median_found_by_counts(spark):
    # Groups of one hot score, of many scores, of nulls alone, and of sizes 1 and 2.
    rows = rows_with_hot_group() + [(30, i * 10**12, None) for i in range(90)] + [(31, 5, 0.1), (32, 7, 0.5), (32, 6, 0.5)]
    rows += [(33, -i, 0.25) for i in range(700)] + [(34, i, 1.0 / (i + 1)) for i in range(700)]
    by_group = {}
    for g, i, s in rows:
        by_group.setdefault(g, []).append((s is None, -(s or 0.0), i, s))
    want = {(g, len(v), len(v) // 2 + 1, *sorted(v)[len(v) // 2][2:]) for g, v in by_group.items()}
    df = spark.createDataFrame(rows, "g long, page_id long, sentiment double").repartition(5)
    for few in (1, 50, 10_000):
        assert {tuple(r) for r in median_by_score(df, "g", few).collect()} == want
    assert median_by_score(df.limit(0), "g").count() == 0
