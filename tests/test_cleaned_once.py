"""Jobs that use article texts several times clean each of them once. All pages are made up."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tonerank.operators import training
from tonerank.plans import context, io_jobs, model_jobs

PAGES = "page_id long, rev_id long, ns int, title string, url string, wikitext string, fetched_at timestamp"
OLD, CUTOFF, NEW = (datetime(2026, 3, day) for day in (1, 10, 20))


@pytest.fixture
def root(spark, tmp_dir):
    rows = [(1, 1, 0, "Same", None, "A '''good''' day.", OLD), (2, 1, 0, "Edited", None, "Bad.", OLD),
            (2, 2, 0, "Edited", None, "Better.", NEW), (3, 1, 0, "Added", None, "New.", NEW), (4, 1, 0, "Empty", None, None, OLD),
            (5, 1, 0, "Moved", None, "Talk.", OLD), (5, 2, 1, "Moved", None, "Talk.", NEW)]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{tmp_dir}/wiki_pages.parquet")
    spark.createDataFrame([("good", 1.9, 0.5, "[2]")], "term string, valence double, std_dev double, ratings string").write.parquet(
        f"{tmp_dir}/lexicon_terms.parquet")
    return tmp_dir


def test_compared_scorers_share_clean_texts(spark, root, monkeypatch):
    monkeypatch.setattr(model_jobs, "saved_model", lambda *_: None)
    monkeypatch.setattr(training, "score_model", lambda model, df, out="sentiment": df.withColumn(out, F.lit(0.0)))
    compared = model_jobs.compare_scorers(spark, root)
    assert not [f for f in compared.inputFiles() if "wiki_pages" in f]
    assert compared.count() == 4


def test_only_changed_pages_are_cleaned_again(spark, root, monkeypatch):
    cleaned = []

    def to_articles(pages):
        cleaned.append({r.page_id for r in pages.collect()})
        return articles(pages)

    articles = context.to_articles
    monkeypatch.setattr(context, "to_articles", to_articles)
    earlier = context.Workload(spark, root, CUTOFF)
    now = context.Workload(spark, root, earlier=earlier).cleaned
    assert sorted(cleaned, key=len) == [{2, 3, 5}, {1, 2, 4, 5}]
    assert sorted(now.collect()) == sorted(context.Workload(spark, root).cleaned.collect())


def test_requests_land_the_texts_that_they_searched(spark, root, monkeypatch):
    requests = [(1, "good", False, 2, None), (2, "better", False, 1, 5), (3, "Days", True, 2, None), (4, None, False, 2, None)]
    spark.createDataFrame(requests, "request_id long, request string, is_category boolean, batch_size int, max_pages int").write.parquet(
        f"{root}/search_requests.parquet")
    spark.createDataFrame([(2, "days"), (4, "Days"), (5, "Days")], "page_id long, category string").write.parquet(
        f"{root}/category_links.parquet")
    spark.createDataFrame([("Time", "Days")], "parent string, child string").write.parquet(f"{root}/category_tree.parquet")
    written = []
    write = io_jobs.files.write_batches
    monkeypatch.setattr(io_jobs.files, "write_batches", lambda rows, *to: (written.append(rows), write(rows, *to)))
    ranks = io_jobs.land_requests(context.Workload(spark, root), f"{root}/landed")
    assert not [f for f in written[0].inputFiles() if "wiki_pages" in f]
    landed = io_jobs.files.read_batches(spark, f"{root}/landed", io_jobs.REQUEST_FOLDERS)
    assert sorted((r.request_id, r.file_name, r.line_no, r.title, r.text) for r in landed.collect()) == [
        ("1", "1.json", 1, "Same", "A good day."), ("2", "1.json", 1, "Edited", "Better."),
        ("3", "2.json", 1, "Edited", "Better."), ("3", "2.json", 2, "Empty", None)]
    assert ranks.count() == 4
