"""Parsing landed files: article lines, evaluation files and score files.

Every parser declares its schema once (no inference per batch) and works on
columns, so the same code parses a static table of lines and a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARTICLE_FIELDS = ("title", "url", "text")
CORRUPT = "_corrupt"
ARTICLE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ARTICLE_FIELDS]
    + [T.StructField(CORRUPT, T.StringType())])
EVAL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("link", "title", "text")]
    + [T.StructField(CORRUPT, T.StringType())])
SCORE_SCHEMA = T.StructType(
    [T.StructField("title", T.StringType()), T.StructField("url", T.StringType()),
     T.StructField("sentiment", T.DoubleType()), T.StructField(CORRUPT, T.StringType())])
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                "allowSingleQuotes": "false"}
# An object: first and last non-blank characters are braces. One pattern for
# both would step through every character between them.
OBJECT_START, OBJECT_END = r"^\s*\{", r"\}\s*$"


def is_blank(value: Column) -> Column:
    return value.isNull() | ~value.rlike(r"\S")


def parse_object(value: Column, schema: T.StructType) -> Column:
    """The parsed object, or null when ``value`` is not one complete JSON object."""
    parsed = F.from_json(value, schema, JSON_OPTIONS)
    alone = F.size(F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)) == 1
    braces = value.rlike(OBJECT_START) & value.rlike(OBJECT_END)
    ok = (~is_blank(value)) & braces & alone & parsed.isNotNull() & parsed[CORRUPT].isNull()
    return F.when(ok, parsed)


def parse_article_lines(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``request, file_name, line_no, title, url, text`` and the ``carry`` columns for each valid line."""
    parsed = lines.select("request", "file_name", "line_no", *carry,
                          parse_object(F.col("value"), ARTICLE_SCHEMA).alias("j"))
    return (parsed.filter(F.col("j").isNotNull())
            .select("request", "file_name", "line_no", "j.title", "j.url", "j.text", *carry))


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Lines that cannot be scored, with ``reason`` blank, malformed or missing_field.

    Extra keys are allowed; a key is missing when absent or JSON null.
    """
    value = F.col("value")
    parsed = parse_object(value, ARTICLE_SCHEMA)
    missing = None
    for c in ARTICLE_FIELDS:
        term = parsed[c].isNull()
        missing = term if missing is None else missing | term
    reason = (F.when(is_blank(value), F.lit("blank"))
              .when(parsed.isNull(), F.lit("malformed"))
              .when(missing, F.lit("missing_field")))
    return (lines.select("request", "file_name", "line_no", reason.alias("reason"), "value")
            .filter(F.col("reason").isNotNull()))


def parse_eval_files(files: DataFrame) -> DataFrame:
    """``file_name, title, url, text`` for each ``.json`` file holding one object."""
    parsed = (files.filter(F.col("file_name").endswith(".json"))
              .select("file_name", parse_object(F.col("body"), EVAL_SCHEMA).alias("j")))
    return (parsed.filter(F.col("j").isNotNull())
            .select("file_name", "j.title", F.col("j.link").alias("url"), "j.text"))


def is_finished_score_file(path: Column) -> Column:
    """Last segment ends in ``.json`` and no segment starts with ``_`` or ``.``."""
    return path.rlike(r"\.json$") & ~path.rlike(r"(^|/)[_.]")


def request_of_path(path: Column) -> Column:
    """The path segment after ``responses/``."""
    return F.regexp_extract(path, r"(?:^|/)responses/([^/]*)", 1)


def parse_score_lines(score_lines: DataFrame) -> DataFrame:
    """``request, path, title, url, sentiment`` from finished score files.

    A stored line may hold several newline-separated records; each non-blank
    piece that is a JSON object gives a row. NaN scores become null.
    """
    rows = (score_lines.filter(is_finished_score_file(F.col("path")))
            .select("path", F.explode(F.split(F.col("line"), "\n")).alias("piece"))
            .filter(~is_blank(F.col("piece")))
            .select("path", parse_object(F.col("piece"), SCORE_SCHEMA).alias("j"))
            .filter(F.col("j").isNotNull()))
    s = F.col("j.sentiment")
    return rows.select(request_of_path(F.col("path")).alias("request"), "path",
                       "j.title", "j.url",
                       F.when(~F.isnan(s), s).alias("sentiment"))
