"""Jobs that prepare labelled posts, train and evaluate the scorers."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonerank.operators import evaluation, scoring, training
from tonerank.operators.lexicon import score_lexicon, score_rows
from tonerank.plans.context import Workload, rank_by_score
from tonerank.session import scratch_dir
from tonerank.sources import files, landing

EVAL_REQUEST = "Velmora"


class ModelWorkload(Workload):
    """A workload with the split labelled posts and a model trained on them."""

    @property
    def split(self) -> DataFrame:
        return training.split_train_validation(self.t.labeled_posts)

    @property
    def labelled(self) -> DataFrame:
        return training.labelled_split(self.t.labeled_posts)

    @cached_property
    def model(self) -> PipelineModel:
        return training.fit(self.labelled.filter(F.col("split") == "train"))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return training.drop_incomplete(Workload(spark, root).t.labeled_posts)


def recode_labels(spark: SparkSession, root: str) -> DataFrame:
    return training.recode_labels(Workload(spark, root).t.labeled_posts)


def split_train_validation(spark: SparkSession, root: str) -> DataFrame:
    return ModelWorkload(spark, root).split


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct posts and rows with text per raw target, with the share."""
    posts = Workload(spark, root).t.labeled_posts
    total = posts.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return (posts.groupBy("target")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("post_id").alias("posts"),
                 F.count("text").alias("with_text"))
            .withColumn("share", F.col("rows") / F.lit(total)))


def lexicon_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Words of labelled posts that the lexicon lacks, weighted by the side they signal."""
    t = Workload(spark, root).t
    return training.lexicon_candidates(t.labeled_posts, t.lexicon_terms)


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    posts = training.drop_incomplete(Workload(spark, root).t.labeled_posts)
    return training.tokenize(posts).select("post_id", "words")


def hashed_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per post and non-empty bucket, the raw count of its words there."""
    posts = training.drop_incomplete(Workload(spark, root).t.labeled_posts)
    tf = training.hashing_tf().transform(training.tokenize(posts))
    return (tf.select("post_id", *training.sparse_entries("tf", "bucket", "tf"))
            .select("post_id", "_e.bucket", "_e.tf"))


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """Hashed counts weighted by IDF learned on the training side only."""
    from pyspark.ml.feature import IDF
    split = ModelWorkload(spark, root).split
    feats = training.hashing_tf().transform(training.tokenize(split))
    idf = IDF(minDocFreq=training.MIN_DOC_FREQ, inputCol="tf", outputCol="tfidf").fit(
        feats.filter(F.col("split") == "train"))
    out = idf.transform(feats)
    # IDF scales each stored entry of the sparse count vector, so both vectors
    # share their indices and explode together from the same row.
    tf, weighted = F.unwrap_udt("tf"), F.unwrap_udt("tfidf")
    rows = out.select("post_id", F.explode(F.arrays_zip(
        tf["indices"].alias("bucket"), tf["values"].alias("tf"), weighted["values"].alias("tfidf"))).alias("_e"))
    return rows.select("post_id", "_e.bucket", "_e.tf", F.coalesce("_e.tfidf", F.lit(0.0)).alias("tfidf"))


def index_labels(spark: SparkSession, root: str) -> DataFrame:
    split = ModelWorkload(spark, root).split
    return training.index_labels(split.filter(F.col("split") == "train").select("target"))


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fitted on training rows; probability and prediction for validation rows."""
    w = ModelWorkload(spark, root)
    valid = w.labelled.filter(F.col("split") == "validation")
    scored = training.positive_probability(w.model, valid.select("post_id", "text", "label"))
    return scored.select("post_id", "label", "probability",
                         F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def train_sentiment_model(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Training job: posts through CSV, a saved and reloaded model, its validation AUC."""
    out_dir = out_dir or scratch_dir(spark, "training")
    train, valid = _training_sides(spark, root, out_dir)
    training.save_model(training.fit(train), out_dir)
    scored = training.positive_probability(training.load_model(spark, out_dir), valid)
    result = evaluation.roc_auc(spark, scored, "probability", "label")
    return result.select(F.lit(train.count()).cast("long").alias("train_rows"),
                         (F.col("positives") + F.col("negatives")).alias("validation_rows"), "auc")


def _training_sides(spark: SparkSession, root: str, out_dir: str) -> list[DataFrame]:
    """``text, label`` to train on and to validate with: raw CSV in, a CSV with header for each side, read back."""
    folder = f"{out_dir}/posts-{uuid.uuid4().hex}"
    files.write_raw_labeled_csv(Workload(spark, root).t.labeled_posts, f"{folder}/raw")
    raw = files.read_raw_labeled_csv(spark, f"{folder}/raw", ("post_id", "target", "text"))
    posts = raw.withColumn("side", training.split_side(F.col("post_id").cast("long"))).filter("text is not null")
    sides = []
    for side in ("train", "validation"):
        files.write_labeled_csv(posts.filter(F.col("side") == side), f"{folder}/{side}")
        sides.append(training.labelled(files.read_labeled_csv(spark, f"{folder}/{side}")))
    return sides


def saved_model(spark: SparkSession, root: str, folder: str) -> PipelineModel:
    """The model saved in ``folder``; it is trained first only if there is none yet."""
    if not training.has_model(spark, folder):
        training.save_model(ModelWorkload(spark, root).model, folder)
    return training.load_model(spark, folder)


def rank_with_saved_model(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Every request's articles ranked by the saved model's mean over their sentences."""
    w = Workload(spark, root)
    model = saved_model(spark, root, model_dir or scratch_dir(spark, "model"))
    texts = w.cleaned.join(w.selected.select("page_id").distinct(), "page_id", "left_semi")
    scores = scoring.named_scorer("lr-advanced", model=model)(texts.select("page_id", "text"))
    return rank_by_score(w.selected.select("request_id", "page_id", "title", "url")
                         .join(scores.select("page_id", "sentiment"), "page_id")
                         .select("request_id", "page_id", "title", "url", "sentiment"))


def model_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Scores of the fitted model and of its saved-and-loaded copy, side by side."""
    w = ModelWorkload(spark, root)
    out_dir = out_dir or scratch_dir(spark, "model")
    training.save_model(w.model, out_dir)
    loaded = training.load_model(spark, out_dir)
    arts = w.articles.filter(F.col("text").isNotNull()).select("page_id", "text")
    before = training.score_model(w.model, arts, "before").drop("text")
    after = training.score_model(loaded, arts, "after").select("page_id", "after")
    return before.join(after, "page_id")


def score_model(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Each article's whole text scored by the model saved in ``model_dir``."""
    model = saved_model(spark, root, model_dir or scratch_dir(spark, "model"))
    articles = Workload(spark, root).articles.select("page_id", "text")
    return training.score_model(model, articles).select("page_id", "sentiment")


def sentence_scores(spark: SparkSession, root: str) -> DataFrame:
    w = Workload(spark, root)
    return scoring.sentence_scores(w.articles.select("page_id", "text"), ["page_id"], w.lexicon)


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    return scoring.split_sentences(Workload(spark, root).articles, ["page_id"])


def score_by_sentence(spark: SparkSession, root: str) -> DataFrame:
    w = Workload(spark, root)
    arts = w.articles.select("page_id", "text")
    parts = scoring.sentence_scores(arts, ["page_id"], w.lexicon)
    return scoring.mean_by_key(arts.select("page_id"), parts, ["page_id"])


def exclamation_share(text: str) -> float:
    """Example user scorer: n / (1 + n) for n exclamation marks."""
    n = text.count("!")
    return n / (1 + n)


def score_custom(spark: SparkSession, root: str) -> DataFrame:
    arts = Workload(spark, root).articles.select("page_id", "title", "url", "text")
    return scoring.score_custom(arts, exclamation_share).drop("text")


def score_articles(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """All three named scorers over the articles, in one schema; the model comes from ``model_dir``."""
    w = Workload(spark, root)
    model = saved_model(spark, root, model_dir or scratch_dir(spark, "model"))
    out = None
    for method in scoring.METHODS:
        part = scoring.score_articles(w.cleaned, method, lexicon=w.lexicon, model=model)
        out = part if out is None else out.unionByName(part)
    return out


def compare_scorers(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Lexicon and saved model scores, whole text and sentence mean, per article."""
    w = Workload(spark, root)
    saved = saved_model(spark, root, model_dir or scratch_dir(spark, "model"))
    arts = w.cleaned.select("page_id", "title", "text")
    lexicon = score_lexicon(arts, ["page_id"], "text", w.lexicon, out="lexicon")
    lex_sent = scoring.mean_by_key(
        arts.select("page_id"), scoring.sentence_scores(arts, ["page_id"], w.lexicon), ["page_id"],
        "lexicon_sentences")
    model = training.score_model(saved, arts.select("page_id", "text"), "model").drop("text")
    model_sent = scoring.score_by_sentence(arts.select("page_id", "text"), ["page_id"],
                                           scoring.model_scorer(saved), out="model_sentences").drop("text")
    return (arts.select("page_id", "title")
            .join(lexicon, "page_id", "left").join(lex_sent, "page_id", "left")
            .join(model, "page_id", "left").join(model_sent, "page_id", "left"))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the lexicon score of complete labelled posts (raw 0 vs 4)."""
    w = Workload(spark, root)
    posts = training.drop_incomplete(w.t.labeled_posts).filter(F.col("target").isin(0, 4))
    scored = score_rows(posts.select("target", "text"), "text", w.lexicon, "score")
    return evaluation.roc_auc(spark, scored.withColumn("label", (F.col("target") == 4).cast("double")))


def _eval_articles(spark: SparkSession, root: str) -> DataFrame:
    from tonerank.plans.io_jobs import land_eval_files, read_eval_folder
    folder = land_eval_files(spark, root)
    return landing.parse_eval_files(read_eval_folder(spark, folder))


def add_edited_copies(spark: SparkSession, root: str) -> DataFrame:
    w = Workload(spark, root)
    arts = landing.parse_eval_files(w.t.eval_articles)
    scored = score_rows(arts.select("title", "url", "text"), "text", w.lexicon)
    return evaluation.add_edited_copies(arts, scored, w.t.edit_templates, EVAL_REQUEST)


def perturbation_check(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Per scorer: median, edited copies and whether the scores move as expected."""
    w = Workload(spark, root)
    model = saved_model(spark, root, model_dir or scratch_dir(spark, "model"))
    arts = _eval_articles(spark, root).select("title", "url", "text")
    out = None
    for name in scoring.METHODS:
        scorer = scoring.named_scorer(name, w.lexicon, model)
        row = evaluation.perturbation_row(
            name, evaluation.perturbation_ranking(arts, w.t.edit_templates, EVAL_REQUEST, scorer))
        out = row if out is None else out.unionByName(row)
    return out


def labeled_csv_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Training and validation sides written as CSV with a header and read back."""
    split = ModelWorkload(spark, root).split
    out_dir = out_dir or scratch_dir(spark, "labeled-csv")
    sides = None
    for side in ("train", "validation"):
        files.write_labeled_csv(split.filter(F.col("split") == side), f"{out_dir}/{side}")
        back = files.read_labeled_csv(spark, f"{out_dir}/{side}").select(
            F.lit(side).alias("split"), "text", "target")
        sides = back if sides is None else sides.unionByName(back)
    return sides


# Reference SQL (DuckDB, tables as views under their names) for tests.
DROP_INCOMPLETE_SQL = """
SELECT post_id, target, text FROM labeled_posts WHERE target IS NOT NULL AND text IS NOT NULL
"""

RECODE_LABELS_SQL = """
SELECT post_id,
       CAST(CASE target WHEN 0 THEN -1 WHEN 2 THEN 0 WHEN 4 THEN 1 ELSE target END AS INTEGER) AS target,
       text
FROM labeled_posts
"""

LABEL_DISTRIBUTION_SQL = """
SELECT target, count(*) AS rows, count(DISTINCT post_id) AS posts, count(text) AS with_text,
       count(*) / (SELECT count(*) FROM labeled_posts) AS share
FROM labeled_posts GROUP BY target
"""
