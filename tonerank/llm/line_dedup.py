"""Remove lines that several documents share, from a corpus that gains and loses documents.

An index under a folder keeps, for every line, the documents that hold it and
an exact count of them, so that each addition can be taken back. The lines are
dealt over shards, each with a cuckoo filter of the lines it knows. A line
that the filter lacks is new and needs no look at the stored counts; only
lines that it may know are counted again from the stored references.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonerank.llm.common import stored
from tonerank.llm.cuckoo import CuckooFilter
from tonerank.sources.folders import exists

SPACE = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_DOCUMENTS = 20, 3
#: Lines that a shard is planned for. A filter that fills up gets another table.
SHARD_LINES = 500_000

REFERENCES = "a long, b long, doc_id long, change long"
COUNTS = "a long, b long, n long, last long, version int"
FILTERS = "shard long, tables array<binary>"
CHANGES = "version int, name string, shards long"


def line_key(line: Column) -> Column:
    """What equal lines have in common: the line without white space around it, A to Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(SPACE)), CAPITALS, SMALL)


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashed(rows: DataFrame) -> DataFrame:
    """``rows`` with long enough ``key`` columns replaced by two independent hashes, 128 bits together."""
    return (rows.where(F.length("key") >= LEAST_LETTERS)
            .withColumns({"a": F.xxhash64("key"), "b": F.xxhash64(F.lit(1), "key")}).drop("key"))


def _test(lines: pa.Table, filters: pa.Table) -> pa.Table:
    """Add to one shard's lines whether its filter may know them."""
    known = CuckooFilter(filters["tables"][0].as_py() if filters.num_rows else None).holds(lines["b"].to_numpy())
    return lines.drop_columns("shard").append_column("known", pa.array(known, pa.bool_()))


def _update(lines: pa.Table, filters: pa.Table) -> pa.Table:
    """One shard's filter with new lines added and lines without documents taken out."""
    held = CuckooFilter(filters["tables"][0].as_py() if filters.num_rows else None)
    if lines.num_rows:
        keys, gone = lines["b"].to_numpy(), lines["n"].to_numpy() == 0
        held.remove(keys[gone])
        held.add(keys[~gone])
    shard = (lines if lines.num_rows else filters)["shard"][0].as_py()
    return pa.table({"shard": pa.array([shard], pa.int64()), "tables": pa.array([held.to_bytes()], pa.list_(pa.binary()))})


class LineIndex:
    """Lines of a growing and shrinking corpus, kept under ``folder`` on shared storage.

    Every change writes tables of its own and counts once its name is listed,
    so that a run that fails leaves the index as it was. One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        found = self.spark.read.schema(CHANGES).parquet(f"{self.folder}/changes").collect() if exists(
            spark, f"{self.folder}/changes") else []
        self.changes = sorted(tuple(r) for r in found)

    def _read(self, table: str, schema: str, last: bool = False) -> DataFrame:
        names = [name for _, name, _ in self.changes[-1 if last else 0:]]
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.folder}/{n}/{table}" for n in names))

    def _live(self, references: DataFrame) -> DataFrame:
        """References that no later change took back: ``a``, ``b``, ``doc_id``, ``change``."""
        return references.groupBy("a", "b", "doc_id").agg(F.sum("change").alias("change")).where("change > 0")

    def add(self, docs: DataFrame) -> None:
        """Take in documents (``doc_id``, ``text``); each row counts as a document."""
        keys = F.array_distinct(F.transform(_lines("text"), line_key))
        self._change(_hashed(docs.select("doc_id", F.explode(keys).alias("key"))).withColumn("change", F.lit(1)))

    def remove(self, docs: DataFrame) -> None:
        """Forget all documents whose ``doc_id`` is in ``docs``; unknown ones are ignored."""
        gone = docs.select(F.col("doc_id").alias("gone")).distinct()
        held = self._read("references", REFERENCES).join(gone, F.col("doc_id").eqNullSafe(F.col("gone")), "left_semi")
        self._change(self._live(held).withColumn("change", -F.col("change")))

    def _change(self, references: DataFrame) -> None:
        name, version = uuid.uuid4().hex, len(self.changes) + 1
        path = f"{self.folder}/{name}"
        references.select("a", "b", "doc_id", F.col("change").cast("long").alias("change")).write.parquet(f"{path}/references")
        references = self.spark.read.schema(REFERENCES).parquet(f"{path}/references")
        shards = self.changes[0][2] if self.changes else 1 + references.count() // SHARD_LINES
        shard = F.pmod("a", F.lit(shards)).alias("shard")
        lines = references.groupBy("a", "b").agg(F.sum("change").alias("change"), F.max("doc_id").alias("last"))
        filters = self._read("filters", FILTERS, last=True)
        if self.changes:
            lines = stored(lines.select("*", shard).groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(
                _test, "a long, b long, change long, last long, known boolean"), "lines")
            known = lines.where("known").select("a", "b", "change")
            counted = self._live(self._read("references", REFERENCES).unionByName(references)
                                 .join(known, ["a", "b"], "left_semi"))
            counted = counted.groupBy("a", "b").agg(F.sum("change").alias("n"), F.max("doc_id").alias("last"))
            known = known.join(counted, ["a", "b"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
            lines = lines.where("not known").withColumn("n", F.col("change")).drop("known").unionByName(known)
        else:
            lines = lines.withColumn("n", F.col("change"))
        (lines.select("a", "b", "n", "last", F.lit(version).alias("version"), (F.col("n") - F.col("change")).alias("before"))
         .write.parquet(f"{path}/counts"))
        moved = (self.spark.read.schema(f"{COUNTS}, before long").parquet(f"{path}/counts")
                 .where("(before = 0) != (n = 0)").select(shard, "b", "n"))
        (moved.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_update, FILTERS)
         .write.parquet(f"{path}/filters"))
        change = (version, name, shards)
        self.spark.createDataFrame([change], CHANGES).coalesce(1).write.mode("append").parquet(f"{self.folder}/changes")
        self.changes.append(change)

    def repeated(self, least: int = LEAST_DOCUMENTS) -> DataFrame:
        """Lines of at least ``least`` documents: their hashes and ``last``, the largest ``doc_id``."""
        counts = self._read("counts", COUNTS)
        if len(self.changes) > 1:
            newest = F.max_by(F.struct("n", "last"), "version").alias("c")
            counts = counts.groupBy("a", "b").agg(newest).select("a", "b", "c.*")
        return counts.where(F.col("n") >= least).select("a", "b", "last")

    def clean(self, docs: DataFrame) -> DataFrame:
        """Add ``n_lines``, ``n_dropped`` and ``kept`` to documents (``doc_id``, ``text``) of the index.

        A line of at least 20 characters that at least 3 documents hold stays
        only in the one of the largest ``doc_id``; ``kept`` is the text of the
        lines that stay. A null or empty text is one empty line. Null ids come
        before all others, and rows of the same ``doc_id`` keep or lose a line
        together. Other columns are kept, but for those of the three names.
        """
        # A row's lines depend on its id and text alone, so that equal rows can share the result.
        rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"),
                           F.posexplode(F.transform(_lines("text"), line_key)).alias("at", "key"))
        dropped = (_hashed(rows).join(self.repeated(), ["a", "b"]).where(~F.col("id").eqNullSafe(F.col("last")))
                   .groupBy("id", "hash").agg(F.sort_array(F.collect_set("at")).alias("lines")))
        # A merge join whatever the size: texts are never held in memory for it.
        found = docs.drop("n_lines", "n_dropped", "kept").alias("docs").join(
            dropped.hint("merge").alias("gone"), F.col("docs.doc_id").eqNullSafe(F.col("gone.id"))
            & (F.xxhash64("docs.text") == F.col("gone.hash")), "left")
        lines, gone = _lines("docs.text"), F.coalesce("gone.lines", F.array().cast("array<int>"))
        # The lines between two dropped ones stay together.
        starts, ends = F.concat(F.array(F.lit(0)), F.transform(gone, lambda i: i + 1)), F.concat(gone, F.array(F.size(lines)))
        kept = F.flatten(F.transform(F.arrays_zip(starts.alias("s"), ends.alias("e")),
                                     lambda r: F.slice(lines, r["s"] + 1, r["e"] - r["s"])))
        text = F.when(F.size(gone) > 0, F.array_join(kept, "\n")).otherwise(F.coalesce("docs.text", F.lit("")))
        return found.select("docs.*", F.size(lines).cast("long").alias("n_lines"),
                            F.size(gone).cast("long").alias("n_dropped"), text.alias("kept"))
