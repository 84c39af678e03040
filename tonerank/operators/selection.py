"""The median row of each group without sorting the group.

A ranking sorts every row to read one. Here, counts in bins of the score tell
which bin holds the middle row; the rows of that bin are counted again in finer
bins, until few enough are left to sort. Scores that tie are narrowed by id in
the same way. A group may hold any share of all rows: each round sends only
its counts, and no task sees more than ``FEW`` rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonerank.session import materialize

BINS = 1024
# Groups with at most this many rows left are finished by a sort of these rows.
FEW = 10_000


def _narrow(rows: DataFrame, column: str, descending: bool, few: int) -> DataFrame:
    """Keep, of each group larger than ``few``, the rows whose bin of ``column`` holds the one sought.

    ``rows`` has ``_group``, ``_left`` (how many rows come before the one sought)
    and ``_size``. Rounds end once each group is small or has one value left.
    """
    while True:
        ends = rows.filter(F.col("_size") > few).groupBy("_group").agg(
            F.min(column).alias("_low"), F.max(column).alias("_high")).filter("_low < _high")
        ends = materialize(ends)
        if ends.isEmpty():
            return rows
        place = (F.col(column) - F.col("_low")) / (F.col("_high") - F.col("_low"))
        # The highest value has a bin of its own, so that every round leaves fewer values.
        bins = F.floor(place * BINS)
        found = rows.join(ends, "_group", "left").withColumn("_bin", F.coalesce(-bins if descending else bins, F.lit(0)))
        counts = found.groupBy("_group", "_left", "_bin").agg(F.count(F.lit(1)).alias("_n"))
        before = F.sum("_n").over(Window.partitionBy("_group").orderBy("_bin")) - F.col("_n")
        chosen = (counts.withColumn("_before", before)
                  .filter((F.col("_before") <= F.col("_left")) & (F.col("_left") < F.col("_before") + F.col("_n")))
                  .select("_group", "_bin", (F.col("_left") - F.col("_before")).alias("_rest"), F.col("_n").alias("_size")))
        rows = materialize(found.drop("_left", "_size", "_low", "_high").join(chosen, ["_group", "_bin"])
                           .withColumnRenamed("_rest", "_left").drop("_bin"))


def median_by_score(scores: DataFrame, group: str, few: int = FEW) -> DataFrame:
    """``group, n, rank, page_id, sentiment``: the row at 0-based position n // 2 of each group.

    Rows are ordered by ``sentiment`` descending, nulls last, then ``page_id``,
    which is unique within a group. Null groups give no row.
    """
    rows = materialize(scores.select(F.col(group).alias("_group"), "page_id", F.col("sentiment").cast("double")))
    sizes = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("n"), F.count("sentiment").alias("_scored"))
    middle = F.floor(F.col("n") / 2)
    unscored = middle >= F.col("_scored")
    sizes = materialize(sizes.select(
        "_group", "n", (middle + 1).alias("rank"), unscored.alias("_unscored"),
        F.when(unscored, middle - F.col("_scored")).otherwise(middle).alias("_left"),
        F.when(unscored, F.col("n") - F.col("_scored")).otherwise(F.col("_scored")).alias("_size")))
    left = (rows.join(sizes.select("_group", "_unscored", "_left", "_size"), "_group")
            .filter(F.col("sentiment").isNull() == F.col("_unscored")).drop("_unscored"))
    left = _narrow(_narrow(left, "sentiment", True, few), "page_id", False, few)
    order = Window.partitionBy("_group").orderBy(F.col("sentiment").desc(), "page_id")
    found = left.withColumn("_i", F.row_number().over(order) - 1).filter(F.col("_i") == F.col("_left"))
    return found.join(sizes.select("_group", "n", "rank"), "_group").select(
        F.col("_group").alias(group), "n", "rank", "page_id", "sentiment")
