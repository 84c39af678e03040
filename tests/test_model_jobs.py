"""Jobs around the trained scorer, on made-up posts and on the smallest tables."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import HashingTF

from tonerank.operators import scoring, training
from tonerank.operators.lexicon import one_word_terms
from tonerank.plans import batch, model_jobs
from tonerank.sources import landing

POSTS = "post_id long, target int, created_text string, query_tag string, author string, text string"


def write_posts(spark, folder, rows):
    full = [(i, target, "now", "none", "somebody", text) for i, target, text in rows]
    spark.createDataFrame(full, POSTS).write.parquet(f"{folder}/labeled_posts.parquet")
    return folder


@pytest.fixture(scope="module")
def models(tmp_path_factory):
    """One folder for all tests here, so that only the first of them trains."""
    return str(tmp_path_factory.mktemp("models"))


def versions(spark, folder):
    return spark.read.parquet(f"{folder}/{training.VERSIONS}").count()


def test_tf_idf_by_hand(spark, tmp_dir):
    words = ["calm", "storm", "river", "stone", "rare"]
    rows = [(i, 4 * (i % 2), " ".join(words[k] for k in range(4) for _ in range(i % (k + 2)))) for i in range(80)]
    rows += [(900, 0, "rare calm"), (901, None, "calm"), (902, 4, None), (903, 4, ""), (5, 4, "storm storm")]
    root = write_posts(spark, tmp_dir, rows)
    side = {r.post_id: r.split for r in model_jobs.split_train_validation(spark, root).collect()}
    hashing, df, n, counts = HashingTF(numFeatures=training.NUM_FEATURES), Counter(), 0, []
    for post_id, target, text in rows:
        if target is None or text is None:
            continue
        # Leading white space leaves an empty word, an empty text none.
        tf = Counter(hashing.indexOf(w) for w in (text.split(" ") if text else []))
        counts += [(post_id, bucket, float(c)) for bucket, c in tf.items()]
        if side[post_id] == "train":
            n += 1
            df.update(tf.keys())
    want = sorted((p, b, c, round(c * (math.log((n + 1) / (df[b] + 1)) if df[b] >= 5 else 0.0), 9)) for p, b, c in counts)
    got = sorted((r.post_id, r.bucket, r.tf, round(r.tfidf, 9)) for r in model_jobs.tf_idf(spark, root).collect())
    assert got == want


def test_labels_numbered_by_frequency(spark, tmp_dir):
    rows = [(i, (0, 2, 4, 4, 7)[i % 5], "text") for i in range(500)]
    root = write_posts(spark, tmp_dir, rows)
    split = model_jobs.split_train_validation(spark, root)
    seen = Counter(r.target for r in split.filter("split = 'train'").collect())
    want = [(t, n, float(k)) for k, (t, n) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], str(x[0]))))]
    got = model_jobs.index_labels(spark, root).orderBy("label").collect()
    assert [tuple(r) for r in got] == want


def test_labelled_csv_keeps_odd_texts(spark, tmp_dir):
    texts = ['say "hi", now', "two\nlines", " spaces ", 'ends with \\', '"', "a,b", "é中", "tab\there", "text,target"]
    rows = [(i, 4, texts[i % len(texts)]) for i in range(5 * len(texts))]
    root = write_posts(spark, tmp_dir, rows)
    want = Counter((r.split, r.text, r.target) for r in model_jobs.split_train_validation(spark, root).collect())
    assert Counter(tuple(r) for r in model_jobs.labeled_csv_roundtrip(spark, root).collect()) == want


def test_scorers_need_a_known_name_and_their_model(spark):
    articles = spark.createDataFrame([(1, "t", "u", "text")], "page_id long, title string, url string, text string")
    for method in ("lr", "lr-advanced", "vader"):
        with pytest.raises(ValueError, match="needs a"):
            scoring.score_articles(articles, method)
    with pytest.raises(ValueError, match="unknown"):
        scoring.score_articles(articles, "bayes")


def test_a_missing_model_is_an_error(spark, tmp_dir):
    with pytest.raises(FileNotFoundError):
        training.load_model(spark, tmp_dir)


def test_compared_scorers_agree_with_single_ones(spark, data_root, models):
    root = f"{data_root}/sf0.001"
    rows = {r.page_id: r for r in model_jobs.compare_scorers(spark, root, models).collect()}
    texts = batch.to_articles(spark, root)
    assert len(rows) == texts.count()
    assert {k: r.lexicon for k, r in rows.items()} == {
        r.page_id: r.sentiment for r in batch.score_lexicon(spark, root).collect()}
    model = training.load_model(spark, models)
    scored = training.score_model(model, scoring.split_sentences(texts, ["page_id"]).withColumnRenamed("sentence", "text"))
    parts = defaultdict(list)
    for r in scored.collect():
        parts[r.page_id].append(r.sentiment)
    for page_id, r in rows.items():
        assert all(v is None or -1 <= v <= 1 for v in (r.lexicon, r.lexicon_sentences, r.model, r.model_sentences))
        want = sum(parts[page_id]) / len(parts[page_id]) if parts[page_id] else None
        assert r.model_sentences == (want if want is None else pytest.approx(want))


def test_saved_model_scores_articles(spark, data_root, models):
    root = f"{data_root}/sf0.001"
    whole = {r.page_id: r.sentiment for r in model_jobs.score_model(spark, root, models).collect()}
    rows = model_jobs.score_articles(spark, root, models).collect()
    by_method = defaultdict(dict)
    for r in rows:
        by_method[r.method][r.page_id] = r.sentiment
    assert versions(spark, models) == 1
    assert len(rows) == 3 * len(whole) and set(by_method) == set(scoring.METHODS)
    assert by_method["lr"] == {k: v if v is None else pytest.approx(v) for k, v in whole.items()}
    assert by_method["vader"] == {r.page_id: r.sentiment for r in batch.score_lexicon(spark, root).collect()}
    compared = {r.page_id: r.model_sentences for r in model_jobs.compare_scorers(spark, root, models).collect()}
    assert by_method["lr-advanced"] == {k: v if v is None else pytest.approx(v) for k, v in compared.items()}


def test_edited_copies_are_judged_by_each_scorer(spark, data_root, models):
    root = f"{data_root}/sf0.001"
    rows = {r.scorer: r for r in model_jobs.perturbation_check(spark, root, models).collect()}
    assert versions(spark, models) == 1
    assert set(rows) == set(scoring.METHODS)
    articles = landing.parse_eval_files(spark.read.parquet(f"{root}/eval_articles.parquet")).select("title", "url", "text")
    lexicon = one_word_terms(spark.read.parquet(f"{root}/lexicon_terms.parquet"))
    templates = {r.title: r.template for r in spark.read.parquet(f"{root}/edit_templates.parquet").collect()}
    for name, row in rows.items():
        scorer = scoring.named_scorer(name, lexicon, training.load_model(spark, models))
        scored = sorted(scorer(articles).collect(), key=lambda r: (r.sentiment is None, -(r.sentiment or 0.0), r.title))
        median = scored[len(scored) // 2]
        texts = [(t, "", median.text + templates[t].replace("{0}", model_jobs.EVAL_REQUEST)) for t in ("neg_edit", "pos_edit")]
        edited = {r.title: r.sentiment for r in scorer(spark.createDataFrame(texts, "title string, url string, text string")).collect()}
        assert row.median_title == median.title
        assert (row.neg_score, row.original_score, row.pos_score) == pytest.approx(
            (edited["neg_edit"], median.sentiment, edited["pos_edit"]))
        assert row.passed == (row.pos_score > row.original_score > row.neg_score)


def test_a_loaded_model_scores_as_the_saved_one(spark, data_root, tmp_dir):
    root = f"{data_root}/sf0.001"
    rows = model_jobs.model_roundtrip(spark, root, tmp_dir).collect()
    assert len(rows) == batch.to_articles(spark, root).filter("text is not null").count() > 0
    assert all(r.before == r.after and -1 <= r.before <= 1 for r in rows)


def easy_posts():
    """Made-up posts of two moods that a classifier can tell apart."""
    moods = {0: ["awful", "gloomy", "broken"], 4: ["lovely", "bright", "superb"]}
    return [(i, 4 * (i % 2), f"{moods[4 * (i % 2)][i % 3]} day {i % 7}") for i in range(600)] + [
        (700, None, "lovely"), (701, 4, None), (702, 2, "neutral day")]


def test_classifier_predicts_unseen_posts(spark, tmp_dir):
    root = write_posts(spark, tmp_dir, easy_posts())
    unseen = {r.post_id: r.target for r in model_jobs.split_train_validation(spark, root).collect() if r.split == "validation"}
    rows = model_jobs.train_classifier(spark, root).collect()
    assert {r.post_id for r in rows} == {k for k, v in unseen.items() if k != 702} and len(rows) > 60
    for r in rows:
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0) == r.label == float(r.post_id % 2)


def test_training_job_reports_its_validation(spark, tmp_dir):
    root = write_posts(spark, tmp_dir, easy_posts())
    sides = Counter(r.split for r in model_jobs.split_train_validation(spark, root).collect() if r.post_id != 702)
    row = model_jobs.train_sentiment_model(spark, root, f"{tmp_dir}/out").first()
    assert (row.train_rows, row.validation_rows, row.auc) == (sides["train"], sides["validation"], 1.0)
    assert training.has_model(spark, f"{tmp_dir}/out")


def test_ranking_with_a_saved_model_trains_once(spark, data_root, models):
    root = f"{data_root}/sf0.001"
    first = sorted(map(tuple, model_jobs.rank_with_saved_model(spark, root, models).collect()))
    assert versions(spark, models) == 1
    assert sorted(map(tuple, model_jobs.rank_with_saved_model(spark, root, models).collect())) == first
    assert versions(spark, models) == 1
    ranks = defaultdict(list)
    for request_id, rank, page_id, _, _, sentiment in first:
        ranks[request_id].append((rank, (sentiment is None, -(sentiment or 0), page_id)))
    assert ranks
    for found in ranks.values():
        assert [rank for rank, _ in found] == list(range(1, len(found) + 1))
        assert [key for _, key in found] == sorted(key for _, key in found)
