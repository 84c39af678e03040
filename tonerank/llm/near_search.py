"""Approximate nearest vectors by cosine, through a few random projections.

Normalised vectors are projected onto a few Gaussian directions, whose squared
distances follow the true ones times a chi-square variable. A kd-tree over the
projections yields candidates in the order of projected distance; their true
similarity is verified, and a search stops once a chi-square test says that a
nearer vector would hardly be projected as far away as all that is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonerank.llm.common import stored
from tonerank.llm.vector_blocks import matrix, usable

#: Projections; an even number, for which the chi-square distribution has a closed form.
DIRECTIONS = 8
#: A search goes on while a nearer vector would lie beyond the tree's next box with more than this probability.
RISK = 0.04
#: Vectors from which the cells of the table-wide tree are fitted, and vectors per cell or part of it.
SAMPLE, CELL = 20_000, 8192
LEAF, STEP = 64, 8
#: Squared distances up to this are rounding: such vectors count as equal.
ROUNDING = 1e-12


def stops(projected: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Whether vectors at a squared ``distance`` hardly have a squared projected distance of ``projected``."""
    half = np.minimum(projected / (2 * np.maximum(distance, ROUNDING)), 700.0)
    return np.exp(-half) * sum(half**i / factorial(i) for i in range(DIRECTIONS // 2)) < RISK


def directions(dims: int) -> np.ndarray:
    """The same Gaussian directions in every task."""
    return np.random.default_rng(dims).standard_normal((dims, DIRECTIONS))


def unit(v: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow."""
    v = v / np.abs(v).max(1, keepdims=True)
    return v / np.sqrt((v * v).sum(1, keepdims=True))


def kd_order(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Split points at medians of their widest side until each part has ``leaf`` at most."""
    todo, parts = [np.arange(len(points))], []
    while todo:
        part = todo.pop()
        if len(part) <= leaf:
            parts.append(part)
            continue
        p = points[part]
        side = int(np.argmax(p.max(0) - p.min(0)))
        order = np.argsort(p[:, side], kind="stable")
        todo += [part[order[len(part) // 2:]], part[order[:len(part) // 2]]]
    return parts


def box_distance(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distances from a point to boxes."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(-1)


def lowest_copies(ids: np.ndarray, v: np.ndarray, most: int) -> np.ndarray:
    """Where the rows are that stay if each distinct vector keeps the ``most`` smallest of its ids."""
    held: dict[bytes, set[int]] = {}
    left = []
    for at in np.argsort(ids, kind="stable"):
        names = held.setdefault(v[at].tobytes(), set())
        if len(names) < most and ids[at] not in names:
            names.add(ids[at])
            left.append(at)
    return np.array(left)


def _search(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best ``k`` of one cell part for each query that asks it."""
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(rows) and len(queries):
        ids, v = rows["vec_id"].to_numpy(), unit(matrix(rows["v"]))
        left = lowest_copies(ids, v, k + 1)  # one may be the query itself; further copies lose every tie
        ids, v = ids[left], v[left]
        p = v @ directions(v.shape[1])
        leaves = kd_order(p, LEAF)
        low, high = (np.array([f(p[x], 0) for x in leaves]) for f in (np.min, np.max))
        asked = unit(matrix(queries["q"]))
        for query, bound, q in zip(queries["query_id"].to_pylist(), queries["bound"].to_pylist(), asked, strict=True):
            away = box_distance(low, high, q @ directions(len(q)))
            order, best = np.argsort(away), (np.zeros(0, np.int64), np.zeros(0))
            for at in range(0, len(order), STEP):
                known = bound if len(best[1]) < k else max(bound, best[1][-1])
                if stops(away[order[at]], np.array(2 - 2 * known)):
                    break
                near = np.concatenate([leaves[x] for x in order[at:at + STEP]])
                near = near[ids[near] != query]
                cosines = np.einsum("ij,j->i", v[near], q)  # unlike @, the same for equal rows wherever they stand
                names, scores = np.concatenate([best[0], ids[near]]), np.concatenate([best[1], cosines])
                first = np.lexsort((names, -scores))[:k]
                best = names[first], scores[first]
            found["query_id"] += [query] * len(best[0])
            found["vec_id"] += best[0].tolist()
            found["score"] += best[1].tolist()
    return pa.table({"query_id": pa.array(found["query_id"], pa.int64()), "vec_id": pa.array(found["vec_id"], pa.int64()),
                     "score": pa.array(found["score"], pa.float64())})


def _fit_cells(rows: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Boxes of a kd-tree over the projections of a bounded sample."""
    share = min(1.0, SAMPLE / max(count, 1))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).select("p").limit(2 * SAMPLE).toArrow()
    points = matrix(sample["p"]) if len(sample) else np.zeros((1, DIRECTIONS))
    parts = kd_order(points, max(32, int(CELL * share)))
    return np.array([points[x].min(0) for x in parts]), np.array([points[x].max(0) for x in parts])


def nearest(vectors: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others of the largest cosine found.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the cosine; ties go to the
    smaller vec_id. All rows are indexed; a sample of them only places the
    cells. A query first searches its own cell and then those that its test
    does not rule out.

    Rows without an id take no part, nor do null, empty or zero vectors and
    those with null or infinite components. Vectors of different lengths are
    never compared, and neither are rows of one id.
    """
    rows = usable(vectors).where(F.exists("v", lambda x: x != 0)).withColumn("dims", F.size("v"))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = [unit(x.values.to_numpy()[None])[0] @ directions(len(x)) for x in batch["v"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p, pa.list_(pa.float64()))], names=[*batch.schema.names, "p"])

    rows = stored(rows.mapInArrow(project, "vec_id long, v array<double>, dims int, p array<double>"), "projected-vectors")
    low, high = _fit_cells(rows, rows.count())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [int(np.argmin(box_distance(low, high, p))) for p in matrix(batch["p"])] if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], names=[*batch.schema.names, "cell"])

    rows = stored(rows.mapInArrow(place, "vec_id long, v array<double>, dims int, p array<double>, cell int"), "placed-vectors")
    cells = rows.groupBy("dims", "cell").agg(
        F.ceil(F.count("*") / CELL).alias("parts"),
        *[f(F.col("p")[i]).alias(f"{n}{i}") for n, f in (("low", F.min), ("high", F.max)) for i in range(DIRECTIONS)])
    cells = stored(cells, "vector-cells")
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part")
    index = rows.join(cells.select("dims", "cell", "parts"), ["dims", "cell"]).select("dims", "cell", part, "vec_id", "v")
    queries = rows.where(F.col("vec_id") % every == 0).select("dims", "cell", F.col("vec_id").alias("query_id"), "v", "p").dropDuplicates(["query_id"])

    def ask(asked: DataFrame) -> DataFrame:
        asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        asked = asked.select("dims", "cell", "part", "query_id", "v", "bound").toDF("d", "c", "p", "query_id", "q", "bound")
        return (index.groupBy("dims", "cell", "part").cogroup(asked.groupBy("d", "c", "p"))
                .applyInArrow(lambda r, q: _search(r, q, k), "query_id long, vec_id long, score double"))

    sizes = cells.select("dims", "cell", "parts")
    home = stored(ask(queries.join(sizes, ["dims", "cell"]).withColumn("bound", F.lit(-1.0))), "home-matches")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bounds = home.withColumn("n", F.row_number().over(order)).where(F.col("n") == k).select("query_id", F.col("score").alias("bound"))
    away = sum(F.pow(F.greatest(F.col(f"low{i}") - F.col("p")[i], F.col("p")[i] - F.col(f"high{i}"), F.lit(0.0)), 2) for i in range(DIRECTIONS))
    half = away / F.greatest(4 - 4 * F.col("bound"), F.lit(1e-12))
    open_still = F.exp(-half) * sum(F.pow(half, i) / factorial(i) for i in range(DIRECTIONS // 2)) >= RISK
    others = queries.join(bounds, "query_id", "left").fillna(-1.0, ["bound"]).withColumnRenamed("cell", "home")
    others = others.join(cells, "dims").where("cell != home").where(open_still)
    best = home.union(ask(others)).distinct().withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
