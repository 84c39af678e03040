"""Scorers behind one interface: lexicon, model, sentence mean and user functions.

Every scorer is a DataFrame transform that adds ``sentiment`` and keeps the
row count, so a batch and a stream are scored by the same code.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tonerank.functions.text import sentences
from tonerank.operators import lexicon as lex
from tonerank.operators import training

METHODS = ("vader", "lr", "lr-advanced")


def split_sentences(df: DataFrame, key_cols: Sequence[str], text_col: str = "text") -> DataFrame:
    """One row per sentence: keys, ``sentence_no`` (from 1) and ``sentence``."""
    return (df.select(*key_cols, F.posexplode(sentences(F.col(text_col))).alias("_i", "sentence"))
            .select(*key_cols, (F.col("_i") + 1).cast("int").alias("sentence_no"), "sentence"))


def sentence_scores(df: DataFrame, key_cols: Sequence[str], lexicon: DataFrame,
                    text_col: str = "text") -> DataFrame:
    """Each sentence scored by the lexicon as a text of its own."""
    sents = split_sentences(df, key_cols, text_col)
    keys = list(key_cols) + ["sentence_no"]
    return lex.score_lexicon(sents, keys, "sentence", lexicon, carry=("sentence",))


def mean_by_key(df: DataFrame, scored_parts: DataFrame, key_cols: Sequence[str],
                out: str = "sentiment") -> DataFrame:
    """Plain mean of part scores per key; keys without parts get null."""
    means = scored_parts.groupBy(*key_cols).agg(F.avg("sentiment").alias(out))
    return df.join(means, list(key_cols), "left")


def score_by_sentence(df: DataFrame, key_cols: Sequence[str], scorer: Callable[[DataFrame], DataFrame],
                      text_col: str = "text", out: str = "sentiment") -> DataFrame:
    """Mean of ``scorer`` over the sentences of each row's text.

    ``scorer`` takes a DataFrame with a ``text`` column (one sentence per row)
    and returns it with ``sentiment``.
    """
    sents = split_sentences(df, key_cols, text_col).withColumnRenamed("sentence", "text")
    scored = scorer(sents)
    return mean_by_key(df, scored.select(*key_cols, "sentiment"), key_cols, out)


def lexicon_scorer(lexicon: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def run(df: DataFrame) -> DataFrame:
        return lex.score_rows(df, "text", lexicon)
    return run


def model_scorer(model: PipelineModel) -> Callable[[DataFrame], DataFrame]:
    def run(df: DataFrame) -> DataFrame:
        return training.score_model(model, df)
    return run


def sentence_mean_scorer(scorer: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """A scorer giving the mean of ``scorer`` over each text's sentences, null without any.

    The first sentence of a row carries the row's columns through the
    grouping, so that no join back is needed and repeated rows stay apart.
    """
    def run(df: DataFrame) -> DataFrame:
        rows = df.select(F.monotonically_increasing_id().alias("_row"), F.struct(*df.columns).alias("_all"))
        rows = rows.select("*", F.posexplode_outer(sentences(F.col("_all.text"))).alias("_i", "_sentence"))
        rows = rows.select("_row", F.when(F.coalesce("_i", F.lit(0)) == 0, F.col("_all")).alias("_all"),
                           F.col("_sentence").alias("text"))
        means = scorer(rows).groupBy("_row").agg(F.first("_all", ignorenulls=True).alias("_all"),
                                                 F.avg("sentiment").alias("sentiment"))
        return means.select("_all.*", "sentiment")
    return run


def custom_scorer(fn: Callable[[str], float]) -> Callable[[DataFrame], DataFrame]:
    def run(df: DataFrame) -> DataFrame:
        return score_custom(df, fn)
    return run


def named_scorer(method: str, lexicon: DataFrame | None = None,
                 model: PipelineModel | None = None) -> Callable[[DataFrame], DataFrame]:
    """The scorer named 'vader' (lexicon), 'lr' (model) or 'lr-advanced' (its mean over sentences).

    An unknown name, or a scorer without what it needs, is an error.
    """
    if method not in METHODS:
        raise ValueError(f"unknown scoring method {method!r}; expected one of {METHODS}")
    if method == "vader":
        if lexicon is None:
            raise ValueError("the 'vader' method needs a lexicon")
        return lexicon_scorer(lexicon)
    if model is None:
        raise ValueError(f"the {method!r} method needs a trained model")
    return model_scorer(model) if method == "lr" else sentence_mean_scorer(model_scorer(model))


def score_custom(df: DataFrame, fn: Callable[[str], float], text_col: str = "text",
                 out: str = "sentiment") -> DataFrame:
    """Apply a user function from text to number, Arrow-batched; null text gives null.

    The function runs in Python workers on batches of rows; results are
    coerced to double.
    """
    @pandas_udf("double")
    def apply(texts: pd.Series) -> pd.Series:
        values = [None if t is None else float(fn(t)) for t in texts]
        return pd.Series(values, dtype="float64")

    return df.withColumn(out, F.when(F.col(text_col).isNotNull(), apply(F.col(text_col))))


def score_articles(articles: DataFrame, method: str, lexicon: DataFrame | None = None,
                   model: PipelineModel | None = None) -> DataFrame:
    """``method, page_id, title, url, sentiment`` with the named scorer.

    'vader' is the lexicon scorer, 'lr' the model on the whole text,
    'lr-advanced' the model's mean over sentences. A missing model or an
    unknown name is an error.
    """
    scored = named_scorer(method, lexicon, model)(articles.select("page_id", "title", "url", "text"))
    return scored.select(F.lit(method).alias("method"), "page_id", "title", "url", "sentiment")
