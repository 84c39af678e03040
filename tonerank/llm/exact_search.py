"""Exact best matches by integer inner product, found by narrowing score histograms.

Every query is scored once against every other vector, block by block, and
each block keeps a query's k best scores. Rounds of histograms, summed over
all blocks, first find the coarse bin that holds a query's k-th best score and
then ever finer ones inside it, down to the score itself. A last pass returns
what reaches it, ties by the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonerank.llm.common import stored
from tonerank.llm.vector_blocks import matrix, usable

#: Vector components that a block holds at most, on average, and scores that a task holds at once.
BLOCK, HELD_SCORES = 1 << 22, 1 << 22
#: Smaller tables are dealt to up to SPREAD blocks of at least LEAST_BLOCK components, to be searched side by side.
SPREAD, LEAST_BLOCK = 64, 1 << 18
#: Each round tells 2**BITS bins apart.
BITS = 12
LOW, HIGH = -(1 << 62), 1 << 62


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products, in the smallest type that holds all of them exactly."""
    most = max(1, *(abs(int(f(x))) for x in (a, b) for f in (np.min, np.max))) ** 2 * a.shape[1]
    for kind, exact in ((np.float32, 2**24), (np.float64, 2**53)):
        if most < exact:
            return a.astype(kind) @ b.astype(kind).T
    exact = a.astype(object).dot(b.astype(object).T)
    return np.array([[int(x) for x in row] for row in exact], np.int64)


def _best_of_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best scores of each query with the rows of one block, ties by the smaller id."""
    found = [(np.empty(0, np.int64),) * 3]
    if len(queries) and len(rows):
        ids, order = queries["vec_id"].to_numpy(), np.argsort(rows["vec_id"].to_numpy(), kind="stable")
        others, vectors, asked = rows["vec_id"].to_numpy()[order], matrix(rows["v"])[order], matrix(queries["v"])
        step = max(1, HELD_SCORES // len(others))
        for start in range(0, len(ids), step):
            mine = ids[start:start + step]
            scores = _scores(asked[start:start + step], vectors)
            never = (np.iinfo if scores.dtype == np.int64 else np.finfo)(scores.dtype).min
            first, last = (np.searchsorted(others, mine, side) for side in ("left", "right"))
            for i in np.flatnonzero(last > first):  # the query's own row
                scores[i, first[i]:last[i]] = never
            kth = max(0, len(others) - k)
            least = np.partition(scores, kth, axis=1)[:, kth, None]
            query, other = np.nonzero((scores >= least) & (scores > never))
            score = scores[query, other].astype(np.int64)
            order = np.lexsort((other, -score, query))
            query, other, score = query[order], other[order], score[order]
            keep = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append((mine[query[keep]], others[other[keep]], score[keep]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def _best_of_blocks(rows: DataFrame, k: int, every: int) -> DataFrame:
    """``query_id``, ``vec_id``, ``score``: every query's ``k`` best scores in each block of ``rows``."""
    asks = F.col("vec_id") % every == 0
    size = F.size("v").cast("long")
    most = F.max(F.greatest(F.array_max("v"), -1 - F.array_min("v")))
    total, asked, most = rows.agg(F.sum(size), F.sum(F.when(asks, size)), most).first()
    parts = -(-(total or 1) // BLOCK)
    n_rows = max(parts, min(SPREAD, -(-(total or 1) // LEAST_BLOCK)))
    n_queries = -(-(asked or 1) // BLOCK)
    v = F.col("v").cast("array<smallint>" if (most or 0) < 1 << 15 else "array<bigint>").alias("v")

    def dealt(part: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """``part`` in ``count`` blocks, each of them once for every block that it meets."""
        return (part.select(F.size("v").alias("dims"), "vec_id", v, F.pmod(F.xxhash64("vec_id", "v"), F.lit(count)).alias(own))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>")))
                .repartition(n_queries * n_rows, "dims", "q", "c").groupBy("dims", "q", "c"))

    queries = dealt(rows.where(asks).dropDuplicates(["vec_id", "v"]), "q", n_queries, "c", n_rows)
    return queries.cogroup(dealt(rows, "c", n_rows, "q", n_queries)).applyInArrow(
        lambda a, b: _best_of_block(a, b, k), "query_id long, vec_id long, score long")


def best_matches(vectors: DataFrame, k: int = 5, every: int = 50, scale: int = 256) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others of the highest score.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are scaled and
    rounded down; the score is the inner product. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller vec_id,
    and a query with fewer candidates has all of them.

    Rows without an id take no part, nor do null or empty vectors and those
    with null or infinite components. Vectors of different lengths are never
    compared, and neither are rows of one id; repeated rows of another id are
    candidates of their own. Raises OverflowError for scores beyond 64 bits.
    """
    rows = usable(vectors).withColumn("v", F.transform("v", lambda x: F.floor(scale * x)))
    scores = stored(_best_of_blocks(stored(rows, "scaled-vectors"), k, every), "block-scores")
    top = scores.agg(F.max(F.greatest(F.col("score"), -F.col("score")))).first()[0] or 0
    shift = max(0, int(top).bit_length() + 1 - BITS)
    state = scores.select("query_id").distinct().select(
        "query_id", F.lit(LOW).alias("low"), F.lit(HIGH).alias("high"), F.lit(k).cast("long").alias("need"))
    while True:
        bins = (scores.join(state, "query_id").where("score between low and high")
                .groupBy("query_id", "need", F.shiftright("score", shift).alias("bin")).agg(F.count("*").alias("n")))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        upto = bins.withColumn("above", F.sum("n").over(down) - F.col("n"))
        found = upto.where("above < need")  # the bins down to the one that holds the k-th score
        found = found.groupBy("query_id", "need").agg(F.min_by(F.struct("bin", "above"), "bin").alias("b"))
        low = F.col("b.bin") * (1 << shift)
        state = stored(found.select("query_id", low.alias("low"), (low + ((1 << shift) - 1)).alias("high"),
                                    (F.col("need") - F.col("b.above")).alias("need")), "bounds")
        if not shift:
            break
        shift = max(0, shift - BITS)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (scores.join(state, "query_id").where("score >= low").withColumn("rank", best)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
