"""Jobs that read and write the workload's files.

Folders the jobs write to are arguments; when a job is run as a query
without one, it writes into a new folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonerank.operators.lexicon import score_rows
from tonerank.operators.retrieval import multi_request_articles
from tonerank.plans.context import Workload
from tonerank.session import materialize, scratch_dir
from tonerank.sources import files, landing
from tonerank.sources.store import RequestStore, request_key

REQUEST_FOLDERS = ("request_key", "request_id")


def read_articles(spark: SparkSession, root: str) -> DataFrame:
    """Landed article lines parsed into title, url and text (valid lines only)."""
    return landing.parse_article_lines(Workload(spark, root).t.article_lines)


def quarantine_article_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Lines that cannot be scored, with a reason, written apart from scored ones."""
    bad = landing.quarantine_reasons(Workload(spark, root).t.article_lines)
    out_dir = out_dir or scratch_dir(spark, "quarantine")
    bad.write.mode("append").parquet(out_dir)
    return spark.read.parquet(out_dir).select("request", "file_name", "line_no", "reason", "value")


def approx_distinct_articles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed URLs per request.

    Counted exactly: repeats collapse where they are read, and the distinct
    (request, url) pairs are spread over all tasks whatever a request's size.
    """
    arts = landing.parse_article_lines(Workload(spark, root).t.article_lines).filter(F.col("url").isNotNull())
    return arts.select("request", "url").distinct().groupBy("request").agg(F.count(F.lit(1)).alias("urls"))


def read_article_files(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation files (one JSON object each) as articles, ``link`` renamed ``url``."""
    return landing.parse_eval_files(Workload(spark, root).t.eval_articles)


def land_eval_files(spark: SparkSession, root: str, out_dir: str | None = None) -> str:
    """Write each evaluation body as its own file ``file_name=<name>/part-*``."""
    out_dir = out_dir or scratch_dir(spark, "eval-files")
    (Workload(spark, root).t.eval_articles
     .repartition("file_name")
     .write.mode("append").partitionBy("file_name").text(out_dir))
    return out_dir


def read_eval_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, body`` of a folder of evaluation files (one file per row)."""
    return (spark.read.schema("value string, file_name string")
            .text(folder, wholetext=True)
            .select("file_name", F.col("value").alias("body")))


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score file lines parsed into request, path, title, url and sentiment."""
    return landing.parse_score_lines(Workload(spark, root).t.score_lines)


def reconcile_scores(spark: SparkSession, root: str) -> DataFrame:
    """Landed articles and written scores counted per request and url, to find what got lost between them."""
    t = Workload(spark, root).t
    sides = [landing.parse_article_lines(t.article_lines).select("request", "url", F.lit(1).alias("_a"), F.lit(0).alias("_s"),
                                                                 F.lit(0).alias("_scored")),
             landing.parse_score_lines(t.score_lines).select("request", "url", F.lit(0), F.lit(1),
                                                             F.col("sentiment").isNotNull().cast("int"))]
    counts = (sides[0].union(sides[1]).groupBy("request", F.coalesce("url", F.lit("")).alias("url"))
              .agg(F.sum("_a").alias("landed"), F.sum("_s").alias("scored"), F.max("_scored").alias("_scored")))
    status = F.when(F.col("landed") == 0, "orphan").when(F.col("_scored") == 0, "unscored").otherwise("scored")
    return counts.select("request", "url", "landed", "scored", status.alias("status"))


def write_scores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score landed articles with the lexicon, append them as score files, read back."""
    w = Workload(spark, root)
    arts = landing.parse_article_lines(w.t.article_lines)
    scored = score_rows(arts.select("request", "title", "url", "text"), "text", w.lexicon)
    out_dir = out_dir or scratch_dir(spark, "scores")
    files.write_scores(scored, out_dir)
    return files.read_scores_folder(spark, out_dir)


def _with_batches(rows: DataFrame, requests: DataFrame) -> DataFrame:
    totals = rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("_total"))
    rows = (rows.join(totals, "request_id")
            .join(requests.select("request_id", "request", "batch_size"), "request_id"))
    return files.batch_files(rows, F.col("batch_size"))


def write_article_batches(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each request's articles as JSON Lines files of batch_size lines, N.json by running count."""
    out_dir = out_dir or scratch_dir(spark, "batches")
    ranks = land_requests(Workload(spark, root), out_dir)
    back = files.read_batches(spark, out_dir, REQUEST_FOLDERS)
    return (back.join(ranks, ["request_id", "file_name", "line_no"])
            .groupBy(F.col("request_id").cast("long").alias("request_id"), "file_name")
            .agg(F.count(F.lit(1)).cast("int").alias("lines"),
                 F.min("rank").alias("first_rank"), F.max("rank").alias("last_rank")))


def land_requests(w: Workload, out_dir: str) -> DataFrame:
    """Write every request's articles as batch files; returns the place and rank of each line.

    The search and the files both go over the texts, which are cleaned once.
    """
    selection = multi_request_articles(w.requests, w.cleaned, w.t.category_links, w.t.category_tree, w.heads)
    ranks = _with_batches(selection.select("request_id", "rank", "page_id"), w.requests)
    ranks = materialize(ranks.select(request_key(F.col("request")).alias("request_key"),
                                     F.col("request_id").cast("string").alias("request_id"),
                                     "file_name", "line_no", "rank", "page_id"))
    files.write_batches(ranks.join(w.cleaned, "page_id"), out_dir, REQUEST_FOLDERS)
    return ranks.select("request_id", "file_name", "line_no", "rank")


def fetch_request_articles(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Reader job: write each request's articles as batch files in a request store.

    Request rows take their turns in order of submission. A request text
    already stored is reused unless the row forces a rewrite; a rewrite
    replaces its files completely, even by nothing. Returns, per request row,
    the articles stored for its text right after its turn, as read back. The
    files hold no page ids; a table beside them keeps the id of each line.
    """
    w = Workload(spark, root)
    store = RequestStore(spark, store_dir or scratch_dir(spark, "requests"))
    turns = materialize(store.turns(w.requests))
    folders = ["request_key", "write_id"]
    writing = turns.filter("writes").select("request_id", "request_key", "write_id")
    rows = materialize(_with_batches(w.selection.select("request_id", "rank", "page_id")
                                     .join(writing, "request_id"), w.requests)
                       .select(*folders, "file_name", "line_no", "page_id"))
    files.write_batches(rows.join(w.articles.select("page_id", "title", "url", "text"), "page_id"),
                        store.data_path, folders)
    rows.write.mode("append").parquet(f"{store.path}/lines")
    store.commit(turns.filter("last"))
    lines = spark.read.schema(rows.schema).parquet(f"{store.path}/lines")
    back = files.read_batches(spark, store.data_path, folders).join(lines, [*folders, "file_name", "line_no"])
    return (turns.select("request_id", "request_key", "write_id").join(back, ["request_key", "write_id"])
            .select("request_id", "file_name", "line_no", "page_id", "title", "url", "text"))


def materialize_request(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Store one selection per request text, reusing or replacing as requested."""
    w = Workload(spark, root)
    store = RequestStore(spark, store_dir or scratch_dir(spark, "selections"))
    writers = store.writers(w.requests)
    store.write(writers, w.selection.select("request_id", "rank", "page_id"))
    return store.read("request_id long, rank long, page_id long").select("request", "writer_id", "rank", "page_id")


def read_raw_labeled_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Labelled posts through the raw headerless ISO-8859-1 CSV and back."""
    out_dir = out_dir or scratch_dir(spark, "raw-csv")
    files.write_raw_labeled_csv(Workload(spark, root).t.labeled_posts, f"{out_dir}/posts")
    return files.read_raw_labeled_csv(spark, f"{out_dir}/posts")


# Reference SQL (DuckDB, tables as views under their names) for tests.
READ_ARTICLES_SQL = r"""
SELECT request, file_name, line_no,
       json_extract_string(value, '$.title') AS title,
       json_extract_string(value, '$.url') AS url,
       json_extract_string(value, '$.text') AS text
FROM article_lines
WHERE regexp_matches(value, '^\s*\{[\s\S]*\}\s*$') AND json_valid(value)
  AND json_type(value) = 'OBJECT'
"""

QUARANTINE_ARTICLE_LINES_SQL = r"""
SELECT request, file_name, line_no, reason, value FROM (
  SELECT request, file_name, line_no, value,
    CASE
      WHEN regexp_replace(value, '\s', '', 'g') = '' THEN 'blank'
      WHEN NOT (regexp_matches(value, '^\s*\{[\s\S]*\}\s*$') AND json_valid(value)
                AND json_type(value) = 'OBJECT') THEN 'malformed'
      WHEN json_extract_string(value, '$.title') IS NULL OR json_extract_string(value, '$.url') IS NULL
           OR json_extract_string(value, '$.text') IS NULL THEN 'missing_field'
    END AS reason
  FROM article_lines) WHERE reason IS NOT NULL
"""

APPROX_DISTINCT_ARTICLES_SQL = r"""
SELECT request, count(DISTINCT json_extract_string(value, '$.url')) AS urls
FROM article_lines
WHERE regexp_matches(value, '^\s*\{[\s\S]*\}\s*$') AND json_valid(value)
  AND json_type(value) = 'OBJECT' AND json_extract_string(value, '$.url') IS NOT NULL
GROUP BY request
"""

READ_ARTICLE_FILES_SQL = r"""
SELECT file_name, json_extract_string(body, '$.title') AS title,
       json_extract_string(body, '$.link') AS url, json_extract_string(body, '$.text') AS text
FROM eval_articles
WHERE suffix(file_name, '.json') AND regexp_matches(body, '^\s*\{[\s\S]*\}\s*$')
  AND json_valid(body) AND json_type(body) = 'OBJECT'
"""
