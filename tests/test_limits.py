"""Requests of every kind of limit ranked together, against a plain sort."""

import random

from pyspark.sql import functions as F

from tonerank.operators.ranking import WINDOW_LIMIT_MAX
from tonerank.operators.retrieval import rank_requests


def test_limits_of_any_size_together(spark):
    rnd = random.Random(3)
    limits = {1: None, 2: 0, 3: 5, 4: WINDOW_LIMIT_MAX + 500, 5: 40, 6: None}
    rows = [(k, limits[k], i, rnd.randint(0, 50)) for k in (1, 2, 3, 4) for i in range(1800 if k == 4 else 90)]
    matches = spark.createDataFrame(rows, "request_id long, max_pages int, page_id long, hits int")
    order = [F.col("hits").desc(), F.col("page_id").asc()]
    for chosen in ((1, 2, 3, 4, 5, 6), (3, 5), (1, 6), (2,), (4,), ()):
        requests = spark.createDataFrame([(k, limits[k]) for k in chosen], "request_id long, max_pages int")
        want = set()
        for k in chosen:
            found = sorted((-h, p) for r, _, p, h in rows if r == k)[:limits[k]]
            want |= {(k, rank, p) for rank, (_, p) in enumerate(found, 1)}
        ranked = rank_requests(matches.filter(F.col("request_id").isin(list(chosen))), order, requests)
        assert {(r.request_id, r.rank, r.page_id) for r in ranked.collect()} == want
