"""Name each text's language by weighing its letters against where it comes from.

A naive Bayes model over letter trigrams gives each text a likelihood per
language. Its votes, summed over the whole table, show how far declared
languages and address suffixes can be trusted and which languages a host
serves; a host with few texts leans on its domain, and that on the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonerank.llm.common import stored
from tonerank.llm.url_filter import host_and_path

BUCKETS = 1 << 15
#: Letters in lower case and all bytes beyond ASCII stay; anything else becomes a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
LETTER = r"[A-Za-z]|[^\x00-\x7F]"
#: Distinct texts, about, from which each label's trigrams are learnt.
LABEL_TEXTS = 1000
#: What of a page is not its text: comments, scripts, styles, tags and character references.
MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1|\z)|<[/!?a-z][^>]*+|&#?\w++;?"
#: Neighbouring trigrams share letters, so each counts for a part of its likelihood only.
WEIGHT = 0.2
SLICE = 1 << 20
#: Pseudo-counts: of texts in a declared language or suffix, and of a domain in its host's prior.
SMOOTH, LEAN = 1.0, 20.0


def trigrams(text: str | None) -> Iterator[np.ndarray]:
    """Bucket numbers of a text's trigrams that hold a letter, in slices of bounded size."""
    letters = b" ".join((text or "").encode().translate(LETTERS).split())
    data = np.frombuffer(b" " + letters + b" " if letters else b"", np.uint8)
    for at in range(0, max(len(data) - 2, 0), SLICE):
        part = data[at:at + SLICE + 2].astype(np.uint32)
        code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        yield (code * np.uint32(2654435761)) >> np.uint32(17)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihoods of trigram buckets, one column per language."""

    languages: tuple[str, ...]
    table: np.ndarray


def fit(docs: DataFrame, label: str = "lang", sample: int = LABEL_TEXTS) -> TextModel:
    """Learn trigram likelihoods of every label that has a text with letters.

    Each label gives about ``sample`` of its distinct texts, chosen by their
    hash, or all if it has fewer, so that rare ones are learnt in any table.
    """
    docs = docs.select("text", F.col(label).alias("label")).where(F.col("label").isNotNull() & F.col("text").rlike(LETTER))
    sizes = stored(docs.groupBy("label").agg(F.approx_count_distinct("text").alias("texts")), "label-sizes")
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.col("texts") < sample * (1 << 20)
    docs = docs.join(sizes, "label").where(chosen).select("text", "label").distinct().repartition(4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["label"], strict=True):
                held = sums.setdefault(lang.as_py(), np.zeros(BUCKETS, np.int64))
                for codes in trigrams(text.as_py()):
                    held += np.bincount(codes, minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"label": pa.array([*sums], pa.string()),
                                          "counts": pa.array([c.tobytes() for c in sums.values()], pa.binary())})

    found: dict[str, np.ndarray] = {}
    for row in docs.mapInArrow(run, "label string, counts binary").toLocalIterator():
        found[row.label] = found.get(row.label, 0) + np.frombuffer(row.counts, np.int64)
    languages = tuple(sorted(found))
    counts = np.array([found[k] for k in languages]).reshape(-1, BUCKETS) + 0.5
    return TextModel(languages, np.log(counts / counts.sum(1, keepdims=True)).T.astype(np.float32))


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """Add ``_scores`` to ``docs``, which has ``text`` and no columns to carry that are large.

    ``_scores`` is the weighted log-likelihood per language; null if the text has no letters.
    """
    kept = [c for c in docs.columns if c != "text"]
    schema = docs.select(*kept, F.lit(None).cast("array<double>").alias("_scores")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch["text"]:
                sums = [model.table[codes].sum(0, np.float64) for codes in trigrams(text.as_py())]
                scores.append(np.sum(sums, 0) * WEIGHT if sums else None)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores, pa.list_(pa.float64()))],
                                             names=[*kept, "_scores"])

    return docs.mapInArrow(run, schema)


def _normal(scores: Column) -> Column:
    """Probabilities from an array of logarithms."""
    powers = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def _votes(rows: DataFrame, keys: list[str], count: int, name: str) -> DataFrame:
    sums = F.array(*[F.coalesce(F.sum(F.col("_votes")[k]), F.lit(0.0)) for k in range(count)])
    return rows.groupBy(*keys).agg(sums.alias(name))


def _beside(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    table = table.withColumnRenamed(key, "_key")
    return rows.join(table, rows[key].eqNullSafe(table["_key"])).drop("_key")


def identify(docs: DataFrame, model: TextModel, declared: str | None = None, suffix: str | None = None,
             host: str | None = None) -> DataFrame:
    """Name the language of each row's ``text``, as ``language`` with its ``probability``.

    ``declared``, ``suffix`` and ``host`` name columns of further evidence: the
    language that markup or metadata states, the end of the address, and the
    host, whose domain is what follows its first dot. Null is a value like any
    other there. Texts without letters, null and empty ones among them, get a
    null language and probability 0. Ties go to the first language by name.

    Returns ``docs`` without ``text``, so select the columns to carry first.
    """
    count = len(model.languages)
    if not count:
        return docs.drop("text").withColumn("language", F.lit(None).cast("string")).withColumn("probability", F.lit(0.0))
    carried = [c for c in docs.columns if c != "text"]
    given = {"_declared": declared, "_suffix": suffix, "_host": host}
    rows = docs.select("*", *[(F.col(c) if c else F.lit(None)).cast("string").alias(k) for k, c in given.items()])
    rows = stored(score_texts(rows, model), "language-scores")
    rows = rows.withColumn("_votes", _normal(F.col("_scores"))).withColumn("_domain", F.regexp_extract("_host", r"\.(.*)", 1))
    everything = _votes(rows, [], count, "_all")
    total = everything.first()["_all"]
    size = sum(total)
    overall = F.array(*[F.lit((n + SMOOTH) / (size + SMOOTH * count)) for n in total])

    def trust(votes: Column) -> Column:  # how much likelier the value is in each language
        return F.transform(votes, lambda v, k: F.log((v + SMOOTH * F.get(overall, k)) / F.get(overall, k)))

    def leaning(votes: Column, on: Column) -> Column:
        n = F.aggregate(votes, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(votes, on, lambda v, p: (v + LEAN * p) / (n + LEAN))

    score = F.col("_scores")
    for key in ("_declared", "_suffix"):
        if given[key]:
            table = _votes(rows, [key], count, f"{key}_votes")
            rows = _beside(rows, table.withColumn(f"{key}_votes", trust(F.col(f"{key}_votes"))), key)
            score = F.zip_with(score, f"{key}_votes", lambda a, b: a + b)
    hosts = _votes(rows, ["_host", "_domain"], count, "_prior")
    domains = _votes(rows, ["_domain"], count, "_wide").withColumn("_wide", leaning(F.col("_wide"), overall))
    hosts = _beside(hosts, domains, "_domain").select("_host", leaning(F.col("_prior"), F.col("_wide")).alias("_prior"))
    rows = _beside(rows, hosts, "_host")
    score = F.zip_with(score, "_prior", lambda a, p: a + F.log(p))
    rows = rows.withColumn("_p", _normal(score))
    best = F.array_max("_p")
    names = F.array(*map(F.lit, model.languages))
    return rows.select(*carried, F.get(names, (F.array_position("_p", best) - 1).cast("int")).alias("language"),
                       F.coalesce(best, F.lit(0.0)).alias("probability"))


def in_languages(docs: DataFrame, wanted: tuple[str, ...] | None = None, least: float = 0.5) -> DataFrame:
    """``docs`` in one of the ``wanted`` languages (default: all that ``lang`` labels), with all columns.

    ``lang`` is taken as the declared language and ``source`` as the host.
    Texts without letters go, as do those whose language stays unsure.
    """
    key = F.xxhash64("doc_id", "text", "lang", "source")
    model = fit(docs)
    found = identify(docs.select("text", "lang", "source", key.alias("key")), model, declared="lang", host="source")
    kept = found.where(F.col("language").isin(*(wanted or model.languages)) & (F.col("probability") >= least))
    return docs.select(F.struct("*").alias("doc"), key.alias("key")).join(kept.select("key"), "key", "left_semi").select("doc.*")


def page_languages(pages: DataFrame) -> DataFrame:
    """Name the language of each page (``page_id``, ``url``, ``html``) from its text, markup and address.

    Returns ``page_id``, ``declared`` (the html element's language, without
    its region), ``suffix`` (the host's last label), ``host``, ``language`` and
    ``probability``. The letters are learnt from pages that declare a language.
    """
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1))
    suffix = F.regexp_extract("host", r"\.([^.:]+)(?::\d*)?$", 1)
    texts = host_and_path(pages.select("page_id", "url", "html")).select(
        "page_id", F.regexp_replace("html", MARKUP, " ").alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
        F.nullif(suffix, F.lit("")).alias("suffix"), "host")
    return identify(texts, fit(texts, "declared"), declared="declared", suffix="suffix", host="host")
