"""Prepare a training corpus: documents in, packed token sequences out.

STAGES are applied in order. Each takes the session, the documents that its
predecessor kept and the tables' folder, and its result is written before the
next one starts, so that a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tonerank.llm import jaccard_join, language_id, packing, secret_scan, source_mix
from tonerank.llm.common import new_folder, read, stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language is sure."""
    return language_id.in_languages(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return jaccard_join.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep all documents, with their secrets replaced."""
    return secret_scan.redact_documents(docs, new_folder(spark, "secret-ledger"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their shares."""
    return source_mix.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences; returns their pieces."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language ID", known_languages),
    ("n-gram Jaccard join", without_near_copies),
    ("secret scans", without_secrets),
    ("mixing sources to target weights", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
