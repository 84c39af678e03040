"""Consecutive rankings that scale past one task per group.

``Window.partitionBy(group).orderBy(...)`` sends each group to one task: one
request holding a third of all articles would be ranked by a single core, and
a ranking without groups by exactly one. Two strategies are used instead:

* bounded (every group keeps at most ``k`` rows, ``k`` a known number):
  ``row_number() <= k`` with a literal ``k``. Spark plans a
  ``WindowGroupLimit`` before the shuffle, so each map task sends at most
  ``k`` rows per group and the hot group's task sees ``k`` x partitions rows;
* unbounded: the rows are range-partitioned on (group, order) and sorted in
  each partition. ``monotonically_increasing_id`` then numbers the rows in
  sorted order inside each partition, a small table of (group, partition)
  counts gives each chunk its offset, and the rank is offset + position. One
  shuffle, any skew: a hot group simply spans many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonerank.session import materialize

# Largest per-group limit ranked with a window group limit. Every map task may send this
# many rows of one group to the same reducer, so larger limits take the distributed ranking.
WINDOW_LIMIT_MAX = 1_000


def _sort_columns(order: Sequence[Column]) -> list[Column]:
    return list(order)


def rank_bounded(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                 k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*_sort_columns(order))
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= F.lit(k))
            .withColumn(rank_col, F.col(rank_col).cast("long")))


def rank_unbounded(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                   rank_col: str = "rank") -> DataFrame:
    """Every row numbered 1..n within its group, with no task holding a whole group.

    ``order`` must be a total order inside each group for a reproducible
    result (add a unique column as the last key); exact duplicates may swap.
    """
    group_cols = list(group_cols)
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + _sort_columns(order)
    # The range boundaries are sampled by a job of their own; materialising
    # the input once (a reliable checkpoint in the shared folder) keeps the
    # upstream from running twice and cuts the lineage.
    df = materialize(df)
    # Partition ids and row numbers depend on how the shuffle is read, which
    # adaptive execution may plan differently for each consumer; they are
    # materialised once so that the chunk counts and the rows agree.
    ranged = materialize(df.repartitionByRange(*keys)
                         .sortWithinPartitions(*keys)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    chunks = ranged.groupBy(*group_cols, "_pid").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    chunks = chunks.select(*group_cols, "_pid", "_first", "_off")
    # The chunk table has about one row per partition and group; adaptive
    # execution broadcasts it once its real size is known.
    joined = ranked_join(ranged, chunks, group_cols + ["_pid"])
    return (joined
            .withColumn(rank_col, (F.col("_mid") - F.col("_first") + F.col("_off") + 1).cast("long"))
            .drop("_pid", "_mid", "_first", "_off"))


def ranked_join(rows: DataFrame, chunks: DataFrame, on: list[str]) -> DataFrame:
    """Join on columns that may be null (a null group is a group too)."""
    if not on:
        return rows
    cond = None
    right = chunks
    for c in on:
        right = right.withColumnRenamed(c, f"_r_{c}")
    for c in on:
        term = rows[c].eqNullSafe(right[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return rows.join(right, cond, "inner").drop(*[f"_r_{c}" for c in on])


def rank_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                limit_col: str | None = None, max_limit: int | None = None,
                rank_col: str = "rank") -> DataFrame:
    """Rank rows per group; keep ranks up to the row's ``limit_col`` (null: all).

    ``max_limit`` is the largest limit present, or None when some group is
    unlimited. Small bounded limits use the window group limit; anything else
    the distributed ranking.
    """
    if max_limit is not None and max_limit <= WINDOW_LIMIT_MAX:
        ranked = rank_bounded(df, group_cols, order, max(max_limit, 0), rank_col)
    else:
        ranked = rank_unbounded(df, group_cols, order, rank_col)
    if limit_col is not None:
        ranked = ranked.filter(F.col(limit_col).isNull() | (F.col(rank_col) <= F.col(limit_col)))
    return ranked


def median_rows(ranked: DataFrame, group_cols: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """The row at 0-based position n // 2 of each group's ranking, with ``n``.

    Sizes come from a grouped count joined back on the group key, so no task
    holds a whole group.
    """
    sizes = ranked.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    return (ranked.join(sizes, list(group_cols))
            .filter(F.col(rank_col) == F.floor(F.col("n") / 2) + 1))
