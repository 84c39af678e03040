"""Link documents whose sets of word shingles are similar, and label their groups.

Documents with equal sets form one class. Classes that could be similar are
brought together by the rarest hashes of a sketch of each set. A passage that
many documents share is frequent, so it brings none of them together unless it
makes up most of them. In each group of candidates a signature tree joins the
sets: its nodes hold the union of their documents' token bitmaps and the range
of their sizes, and a pair of nodes is left out when no two sets below it can
overlap enough. Documents that are connected already need no further
comparison, so that a group of n near copies costs about n comparisons, not n
squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonerank.llm.common import connected_components, stored

WORDS = 5
#: Two sets link if their overlap is at least PART hundredths of their union.
PART = 80
#: A set's sketch holds its SKETCH smallest hashes, or all of a set small enough to be similar to one of
#: that size. Sketches of similar sets share at least COMMON hashes: each of SKETCH hashes is common with a
#: probability of at least 0.8, so a borderline pair of large sets fails with one below 2e-8, a small one never.
SKETCH, COMMON = 64, 32
#: Shingles that one task joins at once. Larger groups are split and joined part by part.
GROUP_SHINGLES = 4_000_000
SLICE = 1 << 20
LEAF = 64

_rng = np.random.default_rng(20)
_BYTES = _rng.integers(1, 1 << 63, 256, np.uint64)
_STEP, _NEXT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _NEXT
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, base)]))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of ``text``, with A-Z in lower case."""
    data, found, at = (text or "").encode().lower(), [], 0
    while at < len(data):
        end = at + SLICE
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        part = np.frombuffer(data, np.uint8, min(end, len(data)) - at, at)
        inside = np.concatenate([[False], ~_SPACE[part], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        if len(starts):
            letters = part[inside[1:-1]]
            first = np.cumsum(lengths) - lengths
            place = np.arange(len(letters)) - np.repeat(first, lengths)
            found.append(_mixed(np.add.reduceat(_BYTES[letters] * _powers(_STEP, lengths.max())[place], first)
                                + lengths.astype(np.uint64)))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted hashes of a text's distinct ``words``-word shingles; a shorter text is one shingle."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    sums = np.full(len(hashes) - width + 1, width, np.uint64)
    for k, power in enumerate(_powers(_NEXT, width + 1)[1:]):
        sums += hashes[k:len(hashes) - width + 1 + k] * power
    return np.unique(_mixed(sums))


def sketch(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """Some hashes of a set, and how many of them the sketch of every similar set holds at least."""
    n = len(shingles)
    if n <= SKETCH:
        return shingles, -(-PART * n // 100)
    return shingles[:SKETCH] if PART * n > 100 * SKETCH else shingles, COMMON


def _profiles(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingle_set(text.as_py())
                hashes, common = sketch(s)
                rows.append((len(s), *(int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (s, _mixed(s))),
                             common, hashes.view(np.int64)))
            n, one, two, common, hashes = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(common, pa.int32()), pa.array(hashes, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "one", "two", "common", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, one long, two long, common int, sketch array<long>")


class SignatureTree:
    """Sets in an order that puts near copies side by side, under nodes of doubling width."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        bits = 1 << int(np.ceil(np.log2(8 * self.sizes.max() + 64)))
        while bits > 1024 and bits // 8 * len(sets) > 1 << 26:
            bits //= 2
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for row, s in zip(maps, sets, strict=True):
            at = s & np.uint64(bits - 1)
            np.bitwise_or.at(row, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        maps = maps.view(np.uint64)
        extra = self.sizes - np.bitwise_count(maps).sum(1, dtype=np.int64)
        self.leaves = maps, extra
        starts = np.arange(0, len(sets), LEAF)
        level = (np.bitwise_or.reduceat(maps, starts), np.maximum.reduceat(extra, starts),
                 np.minimum.reduceat(self.sizes, starts), np.maximum.reduceat(self.sizes, starts))
        self.levels = [level]
        while len(level[0]) > 1:
            starts = np.arange(0, len(level[0]), 2)
            level = tuple(f.reduceat(x, starts) for f, x in zip(
                (np.bitwise_or, np.maximum, np.minimum, np.maximum), level, strict=True))
            self.levels.append(level)

    def may_link(self, level: int, a: int, b: int) -> bool:
        """Whether sizes and the largest possible overlap allow a link between two nodes' sets."""
        maps, extra, low, high = self.levels[level]
        if 100 * min(high[a], high[b]) < PART * max(low[a], low[b]):
            return False
        overlap = int(np.bitwise_count(maps[a] & maps[b]).sum()) + min(extra[a], extra[b])
        return (100 + PART) * min(overlap, high[a], high[b]) >= PART * (low[a] + low[b])

    def components(self) -> np.ndarray:
        """A label for each set, equal for sets that links connect."""
        labels = np.arange(len(self.sets))
        todo = [(len(self.levels) - 1, 0, 0)]
        while todo:
            level, a, b = todo.pop()
            width = LEAF << level
            x, y = slice(a * width, (a + 1) * width), slice(b * width, (b + 1) * width)
            if labels[x].min() == labels[x].max() == labels[y].min() == labels[y].max() or not self.may_link(level, a, b):
                continue
            if level:
                count = len(self.levels[level - 1][0])
                below = [(level - 1, i, j) for i in (2 * a, 2 * a + 1) for j in (2 * b, 2 * b + 1)
                         if i <= j < count and i < count]
                todo += sorted(below, key=lambda t: t[1] == t[2])  # pairs of one node with itself come first
                continue
            self._join_leaves(labels, x, y)
        return labels

    def _join_leaves(self, labels: np.ndarray, x: slice, y: slice) -> None:
        maps, extra = self.leaves
        for i in range(x.start, min(x.stop, len(labels))):
            j = np.arange(max(i + 1, y.start), min(y.stop, len(labels)))
            j = j[labels[j] != labels[i]]
            overlap = np.bitwise_count(maps[j] & maps[i]).sum(1, dtype=np.int64) + np.minimum(extra[j], extra[i])
            for k in j[(100 + PART) * overlap >= PART * (self.sizes[j] + self.sizes[i])]:
                if labels[k] != labels[i] and similar(self.sets[i], self.sets[k]):
                    labels[labels == labels[k]] = labels[i]


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    both = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    return 100 * both >= PART * (len(a) + len(b) - both)


def _join_group(group: pa.Table) -> pa.Table:
    """Hang each document of a group onto the first of its component."""
    ids = group["doc_id"].to_numpy()
    sets = [shingle_set(t.as_py()) for t in group["text"]]
    order = sorted(range(len(ids)), key=lambda k: (sets[k][0], len(sets[k]), ids[k]))
    ids, labels = ids[order], SignatureTree([sets[k] for k in order]).components()
    first = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(first, labels, ids)
    return pa.table({"a": ids, "b": first[labels]})


def candidates(sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ids that connect all sets which could be similar.

    ``sets`` has the columns ``class_id``, ``one`` (a hash of the set),
    ``common`` and ``sketch``. Two sketches with c common hashes share one even
    if the c - 1 most frequent hashes of each are left out, as long as both are
    put in the same order. So only the other hashes bring sets together, each
    set with the smallest id that has the hash.
    """
    hashes = sets.select("class_id", "one", "common", F.explode("sketch").alias("hash"))
    shared = hashes.groupBy("hash").agg(
        F.count("*").alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    frequent_first = Window.partitionBy("class_id", "one").orderBy(F.desc("n"), F.desc("hash"))
    ranked = hashes.join(shared, "hash").withColumn("place", F.dense_rank().over(frequent_first))
    return ranked.where("place >= common").select(F.col("class_id").alias("a"), F.col("low").alias("b")).distinct()


def similar_groups(docs: DataFrame) -> DataFrame:
    """Label all documents (``doc_id``, ``text``) by the links between them.

    Words are runs without white space, with A-Z in lower case; a text's set
    holds its distinct shingles of five words, or all its words if there are
    fewer. Two documents link if their sets' overlap is at least 80 % of the
    union. Returns a row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id that links reach from there.

    Null texts and texts without words have no shingles and no links. Rows of
    one doc_id with different texts each have the component of their own text. A row without a
    doc_id has the component of the documents with an equal set, null if there
    is none. Other columns are ignored.
    """
    profiles = stored(_profiles(docs), "shingle-profiles")
    classes = profiles.where("n_shingles > 0").groupBy("one", "two").agg(F.min("doc_id").alias("class_id"))
    rows = profiles.join(classes, ["one", "two"], "left")
    near = connected_components(candidates(rows.where("doc_id = class_id")))
    near = near.union(near.select("component", "component").distinct())
    near = near.join(rows.where("doc_id = class_id").groupBy("class_id").agg(F.max("n_shingles").alias("n")),
                     near["node"] == F.col("class_id")).drop("class_id")
    near = stored(near, "similar-candidates")
    parts = near.groupBy("component").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    near = near.join(parts, "component").select(
        F.col("node").alias("doc_id"), "component", part.alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    links = (texts.join(near.hint("merge"), "doc_id")  # grows with the input: never broadcast
             .groupBy("component", F.least("part", "other"), F.greatest("part", "other"))
             .applyInArrow(_join_group, "a long, b long"))
    found = connected_components(links)
    label = F.coalesce("component", "class_id", "doc_id")
    return (rows.join(found, rows["class_id"] == found["node"], "left")
            .select("doc_id", "n_shingles", label.alias("component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each group of similar ones, and all its columns.

    Rows of one doc_id and text stay once, and so do texts without a doc_id.
    """
    kept = similar_groups(docs).where("doc_id = component_id").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text"))
    rows = rows.join(kept, F.col("doc.doc_id") == F.col("id"), "left").where("id is not null or doc.doc_id is null")
    return rows.dropDuplicates(["id", "text"]).select("doc.*")
