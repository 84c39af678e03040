"""Tokenizer edges, hashed counts, the split and the trained scorer."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tonerank.operators import training


def test_tokenize_edges(spark):
    rows = [(1, "A b"), (2, " lead"), (3, "two  spaces"), (4, "trail  "), (5, ""), (6, "Punct, stays!")]
    df = spark.createDataFrame(rows, "post_id long, text string")
    got = {r["post_id"]: r["words"] for r in training.tokenize(df).collect()}
    assert got == {1: ["a", "b"], 2: ["", "lead"], 3: ["two", "", "spaces"], 4: ["trail"],
                   5: [], 6: ["punct,", "stays!"]}


def test_hashed_counts_sum_to_words(spark):
    from tonerank.plans.model_jobs import training as tr
    rows = [(1, "a a b"), (2, "x  y"), (3, "")]
    df = spark.createDataFrame(rows, "post_id long, text string")
    tf = tr.hashing_tf().transform(tr.tokenize(df))
    entries = tf.select("post_id", *tr.sparse_entries("tf", "bucket", "tf")).select("post_id", "_e.*")
    sums = {r["post_id"]: r["s"] for r in entries.groupBy("post_id").agg(F.sum("tf").alias("s")).collect()}
    assert sums == {1: 3.0, 2: 3.0}
    from pyspark.ml.feature import HashingTF
    bucket = {r["bucket"] for r in entries.filter("post_id = 1 and tf = 2.0").collect()}
    assert bucket == {HashingTF(numFeatures=training.NUM_FEATURES).indexOf("a")}


def test_split_is_stable_and_disjoint(spark):
    rows = [(i, 4 if i % 2 else 0, f"t{i}") for i in range(20000)]
    df = spark.createDataFrame(rows, "post_id long, target int, text string")
    a = training.split_train_validation(df.repartition(3))
    b = training.split_train_validation(df.repartition(11))
    sa = {r["post_id"]: r["split"] for r in a.collect()}
    sb = {r["post_id"]: r["split"] for r in b.collect()}
    assert sa == sb
    share = sum(v == "validation" for v in sa.values()) / len(sa)
    assert 0.19 <= share <= 0.23


def test_model_scores_and_round_trip(spark, tmp_dir):
    # Made-up, separable posts: positive words in class 4, negative in class 0.
    pos = ["sunny happy joy", "happy bright sunny", "joy joy bright"]
    neg = ["gloomy sad rain", "sad dark gloomy", "rain rain dark"]
    rows = []
    for i in range(300):
        rows.append((2 * i, 4, pos[i % 3]))
        rows.append((2 * i + 1, 0, neg[i % 3]))
    posts = spark.createDataFrame(rows, "post_id long, target int, text string")
    split = training.labelled_split(posts)
    train = split.filter(F.col("split") == "train")
    model = training.fit(train)
    texts = spark.createDataFrame([(1, "happy sunny"), (2, "sad rain"), (3, None)], "id long, text string")
    scores = {r["id"]: r["sentiment"] for r in training.score_model(model, texts).collect()}
    assert scores[1] > 0 > scores[2] and scores[3] is None
    loaded = PipelineModel.load(training.save_model(model, tmp_dir))
    again = {r["id"]: r["sentiment"] for r in training.score_model(loaded, texts).collect()}
    assert again == scores
    # Majority class flipped: signs stay.
    skewed = posts.filter((F.col("target") == 4) | (F.col("post_id") % 5 == 1))
    m2 = training.fit(training.labelled_split(skewed))
    s2 = {r["id"]: r["sentiment"] for r in training.score_model(m2, texts).collect()}
    assert s2[1] > 0 > s2[2]


def test_labels_come_from_the_raw_target(spark):
    rows = [(k, t, "text") for k, t in enumerate([0, 1, 2, 4, None])]
    found = training.labelled_split(spark.createDataFrame(rows, "post_id long, target int, text string"))
    assert {r.post_id: r.label for r in found.collect()} == {0: 0.0, 3: 1.0}
