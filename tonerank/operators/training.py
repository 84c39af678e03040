"""Preparing labelled posts and training the TF-IDF logistic regression scorer.

Everything is MLlib: a ``Pipeline`` of a SQL tokenizer, ``HashingTF``,
``IDF`` and ``LogisticRegression``, fitted on the training rows only and
saved as one ``PipelineModel``. The saved model has no label stage, so it
scores text alone, in batch or on a stream.

Labels are pinned: raw 0 is class 0 (negative) and raw 4 is class 1
(positive), whatever the class balance, so the sign of a score never flips
with the majority class.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonerank.functions.text import token_key, ws_tokens
from tonerank.sources.folders import committed

NUM_FEATURES = 1 << 16
MIN_DOC_FREQ = 5
MAX_ITER = 100
TOLERANCE = 1e-6
VALIDATION_SHARE = 0.21
SPLIT_SEED = 42
# Folder that names the complete versions of a saved model.
VERSIONS = "versions"
# Raw targets and what they mean after recoding.
RECODE = {0: -1, 2: 0, 4: 1}

# Lower-case, split at each white-space character, drop trailing empty
# strings (leading and inner ones stay); empty or null text gives no words.
TOKENIZE_SQL = (
    "SELECT *, CASE WHEN _k = 0 THEN array() ELSE slice(_a, 1, size(_a) - _k + 1) END AS words "
    "FROM (SELECT *, array_position(reverse(transform(_a, x -> x != '')), true) AS _k "
    "FROM (SELECT *, split(lower(coalesce(text, '')), '\\\\s', -1) AS _a FROM __THIS__))"
)


def drop_incomplete(posts: DataFrame) -> DataFrame:
    """``post_id, target, text`` of posts with both target and text present."""
    return (posts.select("post_id", "target", "text")
            .filter(F.col("target").isNotNull() & F.col("text").isNotNull()))


def recode(target):
    """0, 2, 4 to -1, 0, 1; any other value unchanged."""
    expr = target
    out = None
    for raw, new in RECODE.items():
        out = (F.when(target == raw, F.lit(new)) if out is None
               else out.when(target == raw, F.lit(new)))
    return out.otherwise(expr).cast("int")


def recode_labels(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", recode(F.col("target")).alias("target"), "text")


def split_side(post_id, seed: int = SPLIT_SEED, share: float = VALIDATION_SHARE):
    """'validation' or 'train' from a hash of (seed, post_id) alone."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), post_id), F.lit(10_000))
    return F.when(bucket < F.lit(int(share * 10_000)), F.lit("validation")).otherwise(F.lit("train"))


def split_train_validation(posts: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Prepared rows (complete, recoded) with their side."""
    prepared = recode_labels(drop_incomplete(posts))
    return prepared.withColumn("split", split_side(F.col("post_id"), seed))


def labelled_split(posts: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Complete rows of the two trained classes with ``label`` and ``split``.

    The raw target decides: 0 is negative (0.0) and 4 positive (1.0). Others
    are left out, among them a raw 1, which recoding cannot tell from a 4.
    """
    rows = drop_incomplete(posts).filter(F.col("target").isin(0, 4))
    return rows.select("post_id", "text", F.when(F.col("target") == 4, 1.0).otherwise(0.0).alias("label"),
                       split_side(F.col("post_id"), seed).alias("split"))


def labelled(rows: DataFrame) -> DataFrame:
    """``text, label`` of rows of the two trained classes, by raw target."""
    rows = rows.filter(F.col("target").isin(0, 4) & F.col("text").isNotNull())
    return rows.select("text", F.when(F.col("target") == 4, 1.0).otherwise(0.0).alias("label"))


def lexicon_candidates(posts: DataFrame, lexicon_terms: DataFrame, min_posts: int = 5) -> DataFrame:
    """Words outside the lexicon with the positive and negative posts that hold them.

    ``weight`` is the logarithm of the word's share of positive posts over its
    share of negative ones, each count raised by one.
    """
    rows = posts.filter(F.col("target").isin(0, 4) & F.col("text").isNotNull()).select(
        (F.col("target") == 4).alias("_up"), "text")
    totals = rows.agg(F.count(F.when(F.col("_up"), 1)).alias("up"), F.count(F.when(~F.col("_up"), 1)).alias("down")).first()
    found = rows.select("_up", F.explode(F.array_distinct(F.transform(ws_tokens(F.col("text")), token_key))).alias("word"))
    counts = found.filter(F.col("word") != "").groupBy("word").agg(
        F.count(F.when(F.col("_up"), 1)).alias("positive"), F.count(F.when(~F.col("_up"), 1)).alias("negative"))
    counts = counts.filter(F.col("positive") + F.col("negative") >= min_posts)
    new = counts.join(lexicon_terms.select(F.col("term").alias("word")), "word", "left_anti")
    return new.withColumn("weight", F.log(((F.col("positive") + 1) / F.lit(totals["up"] + 1))
                                          / ((F.col("negative") + 1) / F.lit(totals["down"] + 1))))


def tokenizer() -> SQLTransformer:
    return SQLTransformer(statement=TOKENIZE_SQL)


def tokenize(df: DataFrame) -> DataFrame:
    return tokenizer().transform(df).drop("_a", "_k")


def hashing_tf() -> HashingTF:
    return HashingTF(numFeatures=NUM_FEATURES, inputCol="words", outputCol="tf")


def sparse_entries(vector_col: str, index: str, value: str) -> list:
    """Columns to explode a sparse ML vector into (index, value) rows, JVM-side."""
    v = F.unwrap_udt(F.col(vector_col))
    return [F.explode(F.arrays_zip(v["indices"].alias(index), v["values"].alias(value))).alias("_e")]


def classifier() -> LogisticRegression:
    return LogisticRegression(maxIter=MAX_ITER, regParam=0.0, elasticNetParam=0.0,
                              fitIntercept=True, standardization=True, tol=TOLERANCE,
                              threshold=0.5, featuresCol="features", labelCol="label")


def sentiment_pipeline() -> Pipeline:
    return Pipeline(stages=[
        tokenizer(), hashing_tf(),
        IDF(minDocFreq=MIN_DOC_FREQ, inputCol="tf", outputCol="features"),
        classifier()])


def fit(train: DataFrame) -> PipelineModel:
    """Fit the whole pipeline on the training rows (``text``, ``label``)."""
    return sentiment_pipeline().fit(train.select("text", "label"))


def save_model(model: PipelineModel, folder: str) -> str:
    """Save ``model`` as the current version under ``folder`` and return its path.

    A version is named current once it is complete. Versions are never
    overwritten, so that a job which loads the older one is not disturbed.
    """
    folder, version = folder.rstrip("/"), f"model-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    model.write().save(f"{folder}/{version}")
    row = SparkSession.active().createDataFrame([(version,)], "version string")
    row.coalesce(1).write.mode("append").parquet(f"{folder}/{VERSIONS}")
    return f"{folder}/{version}"


def has_model(spark: SparkSession, folder: str) -> bool:
    return committed(spark, f"{folder.rstrip('/')}/{VERSIONS}")


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The current model saved under ``folder``; an error if there is none."""
    folder = folder.rstrip("/")
    if not has_model(spark, folder):
        raise FileNotFoundError(f"no saved model in {folder}")
    versions = spark.read.schema("version string").parquet(f"{folder}/{VERSIONS}")
    return PipelineModel.load(f"{folder}/{versions.agg(F.max('version')).first()[0]}")


def positive_probability(model: PipelineModel, df: DataFrame, out: str = "probability") -> DataFrame:
    """``df`` plus the model's positive-class probability (null for null text)."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    keep = [c for c in df.columns]
    return scored.select(*keep, F.when(F.col("text").isNotNull(), p).alias(f"_{out}")) \
        .withColumnRenamed(f"_{out}", out)


def score_model(model: PipelineModel, df: DataFrame, out: str = "sentiment") -> DataFrame:
    """``2 p - 1`` for each row's ``text``; null text gives null."""
    scored = positive_probability(model, df, "_p")
    return scored.withColumn(out, F.col("_p") * 2.0 - 1.0).drop("_p")


def index_labels(train_targets: DataFrame) -> DataFrame:
    """Targets numbered by descending frequency (ties by decimal text)."""
    counts = train_targets.groupBy("target").agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct target: a handful of rows in a single task.
    w = Window.orderBy(F.col("rows").desc(), F.col("target").cast("string").asc())
    return counts.withColumn("label", (F.row_number().over(w) - 1).cast("double"))
