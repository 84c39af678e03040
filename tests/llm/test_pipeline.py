"""The corpus pipeline and the training-data jobs, each over whole small tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tonerank.llm import queries
from tonerank.llm.common import read, stored

#: Columns of the documents that bear names which the stages use themselves.
CLASHING = ("order", "_blob", "_id", "_text", "_key", "key", "slot", "found", "blob", "doc", "id", "rest")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_all_stages_keep_extra_columns(spark, folder):
    docs = read(spark, folder, "documents")
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHING})
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stored(stage(spark, docs, folder), "stage")
        if name != "packing":
            assert docs.columns == columns
            assert docs.count() > 0
            assert docs.where(F.expr(" or ".join(f"{c} != concat('{c}', doc_id)" for c in CLASHING))).count() == 0
    assert docs.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()


def test_pipeline_runs(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() > 0


@pytest.mark.parametrize(("job", "columns"), [
    ("secrets", "doc_id n_assign n_access n_hex base_sha256 spans"),
    ("source_mixture", "doc_id size source_size target taken source first_slot"),
    ("similar_documents", "doc_id n_shingles component_id"),
    ("repeated_lines", "doc_id n_lines n_dropped kept_sha256"),
    ("token_counts", None), ("document_languages", None),
    ("repeated_passages", "doc_id n_bytes n_removed n_spans kept_sha256"),
])
def test_jobs_return_every_document(spark, folder, job, columns):
    found = getattr(queries, job)(spark, folder)
    assert columns is None or found.columns == columns.split()
    ids = sorted(r.doc_id for r in found.select("doc_id").collect())
    assert ids == sorted(r.doc_id for r in read(spark, folder, "documents").select("doc_id").collect())


def test_jobs_on_vectors_pages_and_sources(spark, folder):
    asked = read(spark, folder, "embeddings").where("vec_id % 50 = 0").count()
    assert queries.best_vectors(spark, folder).count() == queries.nearest_vectors(spark, folder).count() == 5 * asked
    pages = read(spark, folder, "pages").count()
    assert queries.judged_addresses(spark, folder).count() == queries.page_languages(spark, folder).count() == pages
    assert queries.source_differences(spark, folder).where("part = 'pair'").count() > 0
