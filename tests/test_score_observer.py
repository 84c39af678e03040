"""Rankings of score files that appear in several batches."""

from decimal import ROUND_HALF_UP, Decimal

from tonerank.sources.folders import committed
from tonerank.streaming.score_observer import ROW, ScoreObserver

SCHEMA = "request string, path string, title string, url string, sentiment double"


def ranked(rows):
    """Brute-force ranking: (request, rank, title, url, sentiment, mean)."""
    found = []
    for request in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == request),
                      key=lambda r: (r[4] is None, -(r[4] or 0), r[3], r[2], r[1]))
        scores = [r[4] for r in mine if r[4] is not None]
        mean = Decimal(sum(scores) / len(scores)) if scores else None  # rounded half away from zero
        mean = None if mean is None else float(mean.quantize(Decimal("0.001"), ROUND_HALF_UP))
        found += [(request, k, r[2], r[3], r[4], mean) for k, r in enumerate(mine, 1)]
    return sorted(found, key=lambda r: r[:2])


def test_only_requests_with_new_scores_are_ranked_again(spark, tmp_path):
    batches = [
        [("cats", "1", "A", "u1", 0.5), ("cats", "2", "B", "u2", None), ("dogs", "3", "C", "u3", -0.25)],
        [("cats", "4", "D", "u4", 0.75), ("cats", "1", "A", "u1", 0.5), ("none", "5", "E", "u5", None)],
        [],
        [("dogs", "6", "F", "u6", 0.125)],
    ]
    out = str(tmp_path / "observed")
    observer = ScoreObserver(spark, out)
    assert observer.ranking().count() == 0
    seen = []
    for n, rows in enumerate(batches):
        seen += rows
        for _ in range(2):  # a batch that is replayed counts once
            observer.observe(spark.createDataFrame(rows, SCHEMA), n)
        found = ScoreObserver(spark, out).ranking()  # as after a restart
        assert found.columns == ["request", "rank", *ROW[2:], "mean_sentiment"]
        assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]) == ranked(seen)
        assert committed(spark, f"{out}/versions/batch_id={n}")
    last = spark.read.parquet(f"{out}/rankings/batch_id=3")
    assert {r.request for r in last.collect()} == {"dogs"}
