"""Audit how far the sources of each language differ in the words that they use.

Every source has a column of word counts over its language's vocabulary. The
vocabulary is put in an order that brings equal counts together, so that a
column shrinks to a few runs. The difference between two sources is then
summed over the pieces between the run boundaries of both, each piece counted
once and multiplied by its length. Blocks of the vocabulary are compared on
their own and their sums added up, so that no task holds a whole language.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonerank.llm.common import stored

#: Letters of any script, in UTF-8: all but the other ASCII characters.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Counts of different terms that a task holds before it passes them on.
HELD_TERMS = 200_000
LEAST_DOCUMENTS, TOP_TERMS = 30, 50
#: Every term counts this often more than it occurs; shares are whole numbers of this part of one.
EXTRA, UNIT = 5, 1_000_000_000
#: Counts that one block of the vocabulary holds, and sources whose columns one task compares with as many others.
BLOCK_ROWS, TILE = 200_000, 64
#: Terms are ordered by the counts of this many of a block's largest sources.
SORTED_SOURCES = 16


def share(count: Column, total: Column, terms: Column) -> Column:
    """``count`` as a share of ``total``, smoothed over ``terms``: a whole number from 1, computed exactly."""
    whole = "decimal(38,0)"
    parts = (count + EXTRA).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", parts.cast(whole), (total + EXTRA * terms).cast(whole))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each group's terms, and the documents that hold them, over as many documents as fit in memory."""
    def counted() -> pa.RecordBatch:
        rows = [(*group, term, n, documents[term]) for group, (words, documents) in held.items()
                for term, n in words.items()]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(),) * 3 + (pa.int64(),) * 2)],
                                          ["lang", "source", "term", "n", "documents"])

    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    size = 0
    for batch in batches:
        for text, lang, source in zip(batch["text"].cast(pa.binary()), batch["lang"], batch["source"]):
            terms = TERM.findall(text.as_py().lower())  # bytes: only A to Z change
            words, documents = held[lang.as_py(), source.as_py()]
            size -= len(words)
            words.update(terms)
            documents.update(set(terms))
            size += len(words)
            if size > HELD_TERMS:
                yield counted()
                held.clear()
                size = 0
    yield counted()


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n``: occurrences of the terms that enough documents of the language hold."""
    found = stored(docs.select("text", "lang", "source").mapInArrow(
        _count, "lang string, source string, term string, n long, documents long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "all-terms")
    kept = found.groupBy("lang", "term").agg(F.sum("documents").alias("held")).where(F.col("held") >= LEAST_DOCUMENTS)
    return found.drop("documents").join(kept.select("lang", "term"), ["lang", "term"], "left_semi")


def run_columns(block: pa.Table) -> pa.Table:
    """One block's columns in runs: for each source, where its runs start and their share.

    Takes ``lang``, ``block``, ``source``, ``term``, ``share`` and ``rest``,
    the source's share of a term that it lacks.
    """
    term, source = (block[c].combine_chunks().dictionary_encode() for c in ("term", "source"))
    size, names = len(term.dictionary), source.dictionary
    term, source = term.indices.to_numpy(), source.indices.to_numpy()
    value, rest = block["share"].to_numpy(), block["rest"].to_numpy()
    largest = np.argsort(-np.bincount(source), kind="stable")[:SORTED_SOURCES]
    counts = np.zeros((len(largest), size), np.int64)
    for row, k in zip(counts, largest):
        row[term[source == k]] = value[source == k]
    place = np.empty(size, np.int64)
    place[np.lexsort(counts[::-1])] = np.arange(size)
    starts, shares = [], []
    rows = np.split(np.argsort(source, kind="stable"), np.cumsum(np.bincount(source))[:-1])
    for mine in rows:
        column = np.full(size, rest[mine[0]])
        column[place[term[mine]]] = value[mine]
        starts.append(np.flatnonzero(np.diff(column, prepend=-1)))
        shares.append(column[starts[-1]])
    count = len(names)
    return pa.table({"lang": block["lang"].slice(0, 1).take(pa.array([0] * count)),
                     "block": block["block"].slice(0, 1).take(pa.array([0] * count)), "source": names,
                     "size": pa.array([size] * count, pa.int64()), "starts": pa.array(starts, pa.list_(pa.int64())),
                     "shares": pa.array(shares, pa.list_(pa.int64()))})


def run_difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], size: int) -> int:
    """Sum of the absolute differences of two columns of ``size`` terms, each given as starts and shares of its runs."""
    cuts = np.union1d(a[0], b[0])
    x, y = (shares[np.searchsorted(starts, cuts, "right") - 1] for starts, shares in (a, b))
    return int(np.abs(x - y) @ np.diff(cuts, append=size))


def compare_tiles(table: pa.Table) -> pa.Table:
    """Differences of all pairs of sources of one block and two tiles (or within one tile)."""
    size, low, high = (table[c][0].as_py() for c in ("size", "low", "high"))
    columns = [(s, t, (np.array(a, np.int64), np.array(b, np.int64))) for s, t, a, b in
               zip(*(table[c].to_pylist() for c in ("source", "tile", "starts", "shares")))]
    pairs = combinations(columns, 2) if low == high else product(
        [c for c in columns if c[1] == low], [c for c in columns if c[1] == high])
    # The smaller name comes first, so that the sums of all blocks meet whatever order the rows arrive in.
    found = [(*sorted((a, b)), run_difference(x, y, size)) for (a, _, x), (b, _, y) in pairs]
    source, item, value = zip(*found) if found else ((), (), ())
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(found), pa.string()),
                     "source": pa.array(source, pa.string()), "item": pa.array(item, pa.string()),
                     "value": pa.array(value, pa.int64())})


def source_differences(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item``, ``value``: the difference of every source from every other of its language.

    ``counts`` has ``lang, source, term, share``; ``groups`` has a row with
    ``lang``, ``source`` and ``rest`` for every source, even without terms.
    """
    rows = counts.join(groups.select("lang", "source", "rest"), ["lang", "source"])
    # Terms of about the same frequency share blocks, as their counts are often equal.
    terms = counts.groupBy("lang", "term").agg(F.floor(F.log2(F.sum("n"))).alias("power"), F.count("*").alias("rows"))
    parts = terms.groupBy("lang", "power").agg(F.ceil(F.sum("rows") / BLOCK_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("term"), F.col("parts"))
    terms = terms.join(parts, ["lang", "power"]).select("lang", "term", F.concat_ws(":", "power", part).alias("block"))
    columns = stored(rows.join(terms, ["lang", "term"]).select("lang", "block", "source", "term", "share", "rest")
                     .groupBy("lang", "block").applyInArrow(
                         run_columns, "lang string, block string, source string, size long, "
                         "starts array<long>, shares array<long>"), "columns")
    # A source without a term of the block is one run, and a block without terms makes sure that every pair occurs.
    blocks = columns.groupBy("lang", "block").agg(F.first("size").alias("size")).unionByName(
        groups.select("lang", F.lit("").alias("block"), F.lit(0).cast("long").alias("size")).distinct())
    tiles = groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tile = F.pmod(F.xxhash64("source"), F.col("tiles"))
    full = (groups.join(tiles, "lang").withColumn("tile", tile).join(blocks, "lang")
            .join(columns.drop("size"), ["lang", "block", "source"], "left")
            .withColumn("starts", F.coalesce("starts", F.array(F.lit(0).cast("long"))))
            .withColumn("shares", F.coalesce("shares", F.array("rest")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))))
    sums = (full.select("lang", "block", "source", "size", "starts", "shares", "tile",
                        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
            .groupBy("lang", "block", "low", "high")
            .applyInArrow(compare_tiles, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return sums.select("lang", both.alias("p"), "value").select("lang", "p.source", "p.item", "value")


def audit(docs: DataFrame) -> DataFrame:
    """Compare the sources of ``docs`` (``text``, ``lang``, ``source``) within each language.

    Terms are the runs of letters that at least 30 documents of the language
    hold, A to Z lower-cased; shares are smoothed whole billionths. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part
    ``pair``, ``item`` is another source of the language and ``value`` the sum
    of the differences of all terms' shares. In part ``term``, ``item`` is one
    of the 50 terms that the source overuses most against the whole language,
    and ``value`` by how much.

    Null texts, languages and sources count as empty ones, and repeated rows
    as documents of their own. A source without terms is compared like any
    other; a language of one source has no pairs. Other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = stored(count_terms(docs), "term-counts")
    language = counts.groupBy("lang", "term").agg(F.sum("n").alias("all"))
    vocabulary = language.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("words"))
    groups = (docs.select("lang", "source").distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(vocabulary, "lang", "left").fillna(0, ["total", "terms", "words"]))
    rest = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    groups = stored(groups.withColumn("rest", rest), "sources")
    counts = (counts.join(groups.select("lang", "source", "total", "terms", "words"), ["lang", "source"])
              .withColumn("share", share(F.col("n"), F.col("total"), F.col("terms"))))
    pairs = source_differences(counts, groups).withColumn("part", F.lit("pair"))
    usual = share(F.col("all"), F.col("words"), F.col("terms"))
    terms = (counts.join(language, ["lang", "term"]).withColumn("value", F.col("share") - usual).where("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))
            .select("lang", "source", "part", "item", "value", "rank"))
