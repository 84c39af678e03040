"""Per-request summaries of scored rankings.

All of them are grouped aggregations with map-side partial aggregation, so a
hot request costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonerank.operators.ranking import rank_bounded

NEUTRAL_THRESHOLD = 0.25
EXTREMES_K = 10
HISTOGRAM_BINS = 20
QUARTILES = (0.25, 0.5, 0.75)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def round3(col):
    """Round half away from zero to 3 places; negative zero becomes 0."""
    return F.round(col, 3) + F.lit(0.0)


def is_neutral(sentiment, threshold: float = NEUTRAL_THRESHOLD):
    return sentiment.isNotNull() & (F.abs(sentiment) < F.lit(threshold))


def polarity_strength(scores: DataFrame) -> DataFrame:
    """Adds ``polarity`` (sign as int) and ``strength`` (absolute score)."""
    s = F.col("sentiment")
    return (scores.withColumn("polarity", F.signum(s).cast("int"))
            .withColumn("strength", F.abs(s) + F.lit(0.0)))


def mean_sentiment(ranking: DataFrame, requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Mean non-null score per request, rounded to 3 places; every request listed."""
    means = ranking.groupBy(key).agg(round3(F.avg("sentiment")).alias("mean_sentiment"))
    return requests.select(key).join(means, key, "left")


def neutral_share(ranking: DataFrame, requests: DataFrame, key: str = "request_id") -> DataFrame:
    """``neutral``, ``scored`` and ``share`` per request; every request listed."""
    s = F.col("sentiment")
    agg = ranking.groupBy(key).agg(
        F.count(F.when(is_neutral(s), 1)).alias("neutral"),
        F.count(s).alias("scored"))
    out = requests.select(key).join(agg, key, "left").fillna(0, ["neutral", "scored"])
    return out.withColumn(
        "share", F.when(F.col("scored") > 0, F.col("neutral") / F.col("scored")))


def extremes(ranking: DataFrame, group_cols: list[str], tie_cols: list[str],
             k: int = EXTREMES_K) -> DataFrame:
    """The ``k`` highest and ``k`` lowest non-null scores per group, by side."""
    scored = ranking.filter(F.col("sentiment").isNotNull())
    ties = [F.col(c).asc() for c in tie_cols]
    top = rank_bounded(scored, group_cols, [F.col("sentiment").desc()] + ties, k, "position")
    bottom = rank_bounded(scored, group_cols, [F.col("sentiment").asc()] + ties, k, "position")
    return (top.withColumn("side", F.lit("positive"))
            .unionByName(bottom.withColumn("side", F.lit("negative")))
            .withColumn("position", F.col("position").cast("int")))


def histogram(ranking: DataFrame, key: str = "request_id", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts per 0.1-wide score bin over [-1, 1]; empty bins are left out.

    The bin is computed on the 4-decimal score as an exact decimal, so a
    score on a bin edge lands in the upper bin.
    """
    s = F.col("sentiment").cast("decimal(10,4)")
    width = F.lit(2).cast("decimal(10,4)") / F.lit(bins)
    b = F.floor((s + F.lit(1)) / width).cast("int")
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))
    return (ranking.filter(F.col("sentiment").isNotNull())
            .groupBy(key, b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("articles"))
            .select(key, "bin",
                    F.round(F.lit(-1.0) + F.col("bin") * (2.0 / bins), 1).alias("bin_low"),
                    "articles"))


def request_summary(ranking: DataFrame, requests: DataFrame) -> DataFrame:
    """Counts, mean, neutral share, extremes and polarity counts per request."""
    s = F.col("sentiment")
    agg = ranking.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count(s).alias("scored"),
        round3(F.avg(s)).alias("mean_sentiment"),
        F.count(F.when(is_neutral(s), 1)).alias("_neutral"),
        F.min(s).alias("min_sentiment"),
        F.max(s).alias("max_sentiment"),
        F.count(F.when(s > 0, 1)).alias("positive"),
        F.count(F.when(s < 0, 1)).alias("negative"))
    out = (requests.select("request_id", "request").join(agg, "request_id", "left")
           .fillna(0, ["articles", "scored", "positive", "negative", "_neutral"]))
    return out.select(
        "request_id", "request", "articles", "scored", "mean_sentiment",
        F.when(F.col("scored") > 0, F.col("_neutral") / F.col("scored")).alias("neutral_share"),
        "min_sentiment", "max_sentiment", "positive", "negative")


def strength_ranking(ranking: DataFrame, rank_fn) -> DataFrame:
    """Rank by absolute score, then signed score, then page id (nulls last)."""
    rows = ranking.select("request_id", "page_id", "sentiment",
                          (F.abs("sentiment") + F.lit(0.0)).alias("strength"))
    return rank_fn(rows, ["request_id"],
                   [F.col("strength").desc_nulls_last(), F.col("sentiment").desc_nulls_last(),
                    F.col("page_id").asc()])


def approx_quantiles(ranking: DataFrame, key: str = "request_id") -> DataFrame:
    """Approximate quartiles of non-null scores per group (a mergeable sketch)."""
    qs = F.array(*[F.lit(q) for q in QUARTILES])
    agg = (ranking.filter(F.col("sentiment").isNotNull())
           .groupBy(key)
           .agg(F.percentile_approx("sentiment", qs, QUANTILE_ACCURACY).alias("_v")))
    return agg.select(key, F.posexplode("_v").alias("_i", "value")).select(
        key, F.element_at(qs, F.col("_i") + 1).alias("q"), "value")


def set_overlap(memberships: DataFrame, key: str = "request_id", item: str = "page_id") -> DataFrame:
    """Pairs of sets sharing items, with the shared count and Jaccard similarity.

    Items are first grouped by the exact combination of sets holding them, so
    pairs are expanded once per distinct combination (with its item count),
    never once per item.
    """
    distinct = memberships.select(key, item).distinct()
    sizes = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_size"))
    combos = (distinct.groupBy(item).agg(F.array_sort(F.collect_list(key)).alias("_sets"))
              .filter(F.size("_sets") > 1)
              .groupBy("_sets").agg(F.count(F.lit(1)).alias("_items")))
    pairs = (combos
             .select("_items", F.posexplode("_sets").alias("_i", "request_a"), "_sets")
             .select("_items", "request_a", F.explode(F.slice("_sets", F.col("_i") + 2, F.size("_sets")))
                     .alias("request_b")))
    shared = pairs.groupBy("request_a", "request_b").agg(F.sum("_items").alias("shared"))
    a = sizes.select(F.col(key).alias("request_a"), F.col("_size").alias("_sa"))
    b = sizes.select(F.col(key).alias("request_b"), F.col("_size").alias("_sb"))
    return (shared.join(a, "request_a").join(b, "request_b")
            .select("request_a", "request_b", F.col("shared").cast("long"),
                    (F.col("shared") / (F.col("_sa") + F.col("_sb") - F.col("shared"))).alias("jaccard")))
