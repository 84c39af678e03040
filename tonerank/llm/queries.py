"""The training-data jobs over stored tables: each takes the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonerank.llm import (exact_search, jaccard_join, language_id, line_dedup, near_search, packing, passages,
                          secret_scan, source_audit, source_mix, unigram, url_filter)
from tonerank.llm.common import new_folder, read


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: their counts by kind and their positions."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"), new_folder(spark, "secret-ledger"))
    kinds = F.transform("found", lambda f: f["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}")
              for r in secret_scan.RULES]
    spans = F.array_join(F.transform("found", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    taken = source_mix.words_taken(source_mix.mix(read(spark, folder, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of up to 1,024."""
    return packing.pack(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    model = language_id.fit(docs)
    return language_id.identify(docs, model, declared="lang", host="source")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, from its text, its markup, the end of its address and its host."""
    return language_id.page_languages(read(spark, folder, "pages"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_groups(read(spark, folder, "documents"))


def judged_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block the address of each page."""
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    return url_filter.judge(read(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def best_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of the highest integer inner product with each query vector."""
    return exact_search.best_matches(read(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest by cosine to each query vector, as far as the index finds them."""
    return near_search.nearest(read(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur more than once."""
    return passages.without_repeats(read(spark, folder, "documents")).drop("kept")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram tokens of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return unigram.count_tokens(read(spark, folder, "documents"), model)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that each overuses."""
    return source_audit.audit(read(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that several documents share."""
    docs = read(spark, folder, "documents")
    index = line_dedup.LineIndex(spark, new_folder(spark, "line-index"))
    index.add(docs)
    return index.clean(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
