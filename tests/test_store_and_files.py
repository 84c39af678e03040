"""Request store reuse and replacement, batch files and landed-line parsing."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tonerank.sources import landing
from tonerank.sources.batch_files import write_named_lines
from tonerank.sources.store import RequestStore


def reqs(spark, rows):
    base = dt.datetime(2026, 2, 1)
    data = [(rid, text, force, base + dt.timedelta(hours=h)) for rid, text, force, h in rows]
    return spark.createDataFrame(data, "request_id long, request string, force_rewrite boolean, submitted_at timestamp")


def test_store_reuse_and_replace(spark, tmp_dir):
    store = RequestStore(spark, f"{tmp_dir}/store")
    first = reqs(spark, [(1, "a/..", False, 1), (2, "a/..", False, 2), (3, "", True, 3), (4, "b", True, 4)])
    results = spark.createDataFrame([(1, 1, 100), (2, 1, 200), (3, 1, 300), (4, 1, 400)],
                                    "request_id long, rank long, page_id long")
    store.write(store.writers(first), results)
    got = {(r["request"], r["writer_id"], r["page_id"]) for r in store.read("request_id long, rank long, page_id long").collect()}
    assert got == {("a/..", 1, 100), ("", 3, 300), ("b", 4, 400)}
    # A second run: 'a/..' is kept (no force), 'b' is replaced by an empty result.
    second = reqs(spark, [(5, "a/..", False, 5), (6, "b", True, 6)])
    empty = spark.createDataFrame([(5, 1, 500)], "request_id long, rank long, page_id long")
    store.write(store.writers(second), empty)
    got = {(r["request"], r["writer_id"], r["page_id"]) for r in store.read("request_id long, rank long, page_id long").collect()}
    assert got == {("a/..", 1, 100), ("", 3, 300)}


def test_batch_files_appear_all_or_none(spark, tmp_dir):
    failing = F.when(F.col("id") == 90, F.raise_error(F.lit("made to fail"))).otherwise(F.lit("line"))
    rows = spark.range(0, 100, numPartitions=4)
    names = F.concat((F.col("id") / 10).cast("int").cast("string"), F.lit(".json")).alias("file")
    with pytest.raises(PySparkException):
        write_named_lines(rows.select(names, failing.alias("line")), tmp_dir)
    assert not list(Path(tmp_dir).glob("[!_]*"))
    write_named_lines(rows.select(names, F.lit("é").alias("line")), tmp_dir)
    assert sorted(p.name for p in Path(tmp_dir).glob("[!_]*")) == [f"{k}.json" for k in range(10)]


def test_quarantine_and_parse(spark):
    # Made-up landed lines, including broken ones.
    values = ['{"title":"t","url":"u","text":"x"}', '{"title":"t","url":"u","te', '', '  ',
              '{"title":"t","url":"u"}', '{"title":"t","url":"u","text":null}', '[1]',
              '{"title":"t","url":"u","text":"y","page_id":3}', '{"title":"t"} tail']
    lines = spark.createDataFrame([("r", "1.json", i + 1, v) for i, v in enumerate(values)],
                                  "request string, file_name string, line_no int, value string")
    reasons = {r["line_no"]: r["reason"] for r in landing.quarantine_reasons(lines).collect()}
    assert reasons == {2: "malformed", 3: "blank", 4: "blank", 5: "missing_field",
                       6: "missing_field", 7: "malformed", 9: "malformed"}
    parsed = {r["line_no"]: r["text"] for r in landing.parse_article_lines(lines).collect()}
    assert parsed == {1: "x", 5: None, 6: None, 8: "y"}


def test_an_object_is_framed_by_braces_and_white_space_alone(spark):
    # Made-up lines with odd beginnings and ends.
    framed = ['{}', ' \t{"title":"a\\nb"}\r\n', '{"title":\n"x"}\n', '\n{"title":"}"}\n\n']
    other = ['}{', '{}\u0085', '{', '}', '\u00a0{}', '{}\u00a0', 'x{}', '{}x', '\ufeff{}', '{}\n;', '\x00', '\n', None]
    rows = spark.createDataFrame([(v,) for v in framed + other], "value string")
    found = rows.filter(landing.parse_object(F.col("value"), landing.ARTICLE_SCHEMA).isNotNull())
    assert {r.value for r in found.collect()} == set(framed)
    assert {r.value for r in rows.filter(landing.is_blank(F.col("value"))).collect()} == {"\n", None}


def test_read_scores_rules(spark):
    # Made-up score file lines.
    rows = [("responses/Req A/part-0.json", '{"title":"a","url":"","sentiment":0.5}'),
            ("responses/Req A/_temporary/part-1.json", '{"title":"b","url":"u","sentiment":0.1}'),
            ("responses/Req A/part-2.json.crc", 'x'),
            ("responses/Req A/_SUCCESS", ''),
            ("responses/r/part-3.json", '{"title":"c","url":"u","sentiment":NaN}\n\n{"title":"d"}\n{"cut'),
            ("responses/r/.hidden.json", '{"title":"e"}')]
    df = spark.createDataFrame(rows, "path string, line string")
    got = sorted((r["request"], r["title"], r["url"], r["sentiment"]) for r in landing.parse_score_lines(df).collect())
    assert got == [("Req A", "a", "", 0.5), ("r", "c", "u", None), ("r", "d", None, None)]
