"""Group spelling variants: words one letter apart, hung onto their more frequent form.

Every word is a vector of letter-group counts, and the words are arranged in a
trie by one count after the other. Replacing a letter raises one count by one
and lowers another by one; adding a letter only raises one. A search therefore
walks down the trie with a budget of one surplus and one deficit, and only the
words of the leaves that it reaches are compared letter by letter.

The top of the trie is walked row by row, so that every subtree becomes a group
of rows: its own words and those that search it. A subtree with too many rows
is divided by its next levels; the others are searched in one task each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonerank.llm.common import stored

#: Letters, accented ones of Latin-1 included.
RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A letter's group is its code point modulo 32. Those of frequent letters divide the words best and come first.
GROUPS = 32
ORDER = np.array([ord(c) % GROUPS for c in "etaoinsrhldcumfpgwybvkxjqz"] + [0, 27, 28, 29, 30, 31])
#: Levels by which subtrees are divided at once, and the rows that a subtree may have in one task.
STEP, SUBTREE_ROWS = 4, 200_000
#: Below so many words, a subtree is compared count by count instead of walked.
LEAF_WORDS = 6
#: A subtree is named by the sum of its counts, each times its level's odd number.
LEVEL_KEYS = np.random.default_rng(32).integers(1 << 62, size=GROUPS, dtype=np.int64) | 1

#: What a search has spent: nothing, its surplus, or surplus and deficit.
NOTHING, SURPLUS, BOTH = range(3)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each frequent word of ``text`` occurs, A to Z lower-cased."""
    words = F.explode(F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(RUN), F.lit(0)))
    return (docs.select(words.alias("word")).where(F.length("word") >= LEAST_LETTERS)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))


def group_counts(words: list[str]) -> np.ndarray:
    """One row of letter-group counts for each word, in the order of the trie's levels."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8) % GROUPS
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(rows * GROUPS + letters, minlength=len(words) * GROUPS)
    return counts.reshape(-1, GROUPS)[:, ORDER].astype(np.int32)


def _descend(batch: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Follow each search ``STEP`` levels down, into every subtree that its budget allows."""
    counts = group_counts(batch["word"].to_pylist())
    spent, offset = batch["spent"].to_numpy(), batch["offset"].to_numpy()
    levels = range(depth, depth + STEP)
    rows = [np.arange(len(spent))]
    now, moved = [spent], [offset]
    for up in levels:
        free = np.flatnonzero(spent == NOTHING)
        rows.append(free), now.append(np.full(len(free), SURPLUS)), moved.append(offset[free] + LEVEL_KEYS[up])
        for down in levels:
            if down > up:
                some = free[counts[free, down] > 0]
                rows.append(some), now.append(np.full(len(some), BOTH))
                moved.append(offset[some] + LEVEL_KEYS[up] - LEVEL_KEYS[down])
        some = np.flatnonzero((spent == SURPLUS) & (counts[:, up] > 0))
        rows.append(some), now.append(np.full(len(some), BOTH)), moved.append(offset[some] - LEVEL_KEYS[up])
    row, shift = np.concatenate(rows), np.concatenate(moved)
    own = counts[:, :depth + STEP].astype(np.int64) @ LEVEL_KEYS[:depth + STEP]
    return pa.RecordBatch.from_arrays(
        [batch["word"].take(pa.array(row)), batch["n"].take(pa.array(row)),
         pa.array(np.concatenate(now), pa.int32()), pa.array(shift, pa.int64()), pa.array(own[row] + shift, pa.int64())],
        ["word", "n", "spent", "offset", "node"])


def _one_letter_apart(a: str, b: str) -> bool:
    """Whether ``b`` is ``a`` with one letter replaced or added; ``b`` is not the shorter one."""
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


def matches(words: list[str], spent: np.ndarray, depth: int) -> Iterator[tuple[int, int]]:
    """Walk one subtree: pairs (search, word found) that are one letter apart, each pair once.

    Rows that have spent nothing are the subtree's own words. All searches go
    down together; a branch is left once none of them can afford it.
    """
    counts = group_counts(words)
    own = np.flatnonzero(spent == NOTHING)
    own = own[np.lexsort(counts[own, depth:].T[::-1])]
    tree = counts[own]
    todo = [(0, len(own), depth, np.arange(len(words)), spent)]
    while todo:
        low, high, level, who, used = todo.pop()
        if high - low > LEAF_WORDS and level < GROUPS:
            column, mine = tree[low:high, level], counts[who, level]
            cuts = np.flatnonzero(np.diff(column)) + 1
            for a, b in zip([0, *cuts], [*cuts, high - low]):
                more = column[a] - mine
                up, down = (more == 1) & (used == NOTHING), (more == -1) & (used == SURPLUS)
                keep = np.flatnonzero((more == 0) | up | down)
                if len(keep):
                    todo.append((low + a, low + b, level + 1, who[keep], (used + up + down)[keep]))
            continue
        for k in range(low, high):
            more = tree[k, level:] - counts[who, level:]
            up, down = np.maximum(more, 0).sum(1), np.maximum(-more, 0).sum(1)
            fits = (up <= (used == NOTHING)) & (down <= np.where(used == NOTHING, up, used == SURPLUS))
            if level < GROUPS:  # a deficit before the surplus is found from the other word
                fits &= (up == 0) | (down == 0) | (more.argmax(1) < more.argmin(1))
            found, word = own[k], words[own[k]]
            same = (used == NOTHING) & (up == 0)
            for j in who[fits & (~same | (who < found))].tolist():
                if _one_letter_apart(words[j], word):
                    yield j, found


def _descending(depth: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    return lambda batches: (_descend(b, depth) for b in batches if b.num_rows)


def _searching(depth: int) -> Callable[[pa.Table], pa.Table]:
    """A search of one subtree that starts at ``depth``: its pairs, both ways."""
    def search(rows: pa.Table) -> pa.Table:
        found = np.array(list(matches(rows["word"].to_pylist(), rows["spent"].to_numpy(), depth)), np.int64)
        a, b = np.concatenate([found.reshape(-1, 2), found.reshape(-1, 2)[:, ::-1]]).T
        return pa.table({"word": rows["word"].take(pa.array(a)), "near": rows["word"].take(pa.array(b)),
                         "near_n": rows["n"].take(pa.array(b))})

    return search


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that are one letter apart: ``word``, ``near``, ``near_n``, both ways."""
    rows = words.select("word", "n", F.lit(NOTHING).alias("spent"), F.lit(0).cast("long").alias("offset"))
    pairs = None
    for depth in range(0, GROUPS, STEP):
        rows = stored(rows.mapInArrow(_descending(depth), "word string, n long, spent int, offset long, node long"), "spellings")
        sizes = rows.groupBy("node").agg(F.count("*").alias("size"), F.count_if(F.col("spent") == NOTHING).alias("own"))
        rows = rows.join(sizes.where("own > 0 and size > 1").select("node", "size"), "node")
        small = rows if depth + STEP == GROUPS else rows.where(F.col("size") <= SUBTREE_ROWS)
        found = small.groupBy("node").applyInArrow(_searching(depth + STEP), "word string, near string, near_n long")
        pairs = found if pairs is None else pairs.unionByName(found)
        rows = rows.where(F.col("size") > SUBTREE_ROWS)
        if rows.isEmpty():
            break
        rows = rows.drop("node", "size")
    return pairs


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the ``form`` of each word leads in the end.

    Each round doubles the steps that every word has taken. A form is at least
    twice as frequent as its word, so that few rounds do.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(links.join(further, "root", "left").select("word", "root", "next"), "roots")
        if joined.where("next is not null").isEmpty():
            return joined.select("word", "root")
        links = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Every frequent word of the documents' ``text`` with the form that it is a variant of.

    Words are runs of letters with A to Z lower-cased, of at least 5 letters
    and 3 occurrences. Returns ``word``; ``n``, its occurrences; ``n_near``,
    the words that one added, missing or replaced letter makes of it;
    ``form``, the most frequent of these (ties: the first by code point) if it
    occurs at least twice as often, with its occurrences ``form_n``; and
    ``root``, where following the forms ends, the word itself if it has none.

    A null or empty text has no words, repeated rows count as often as they
    occur, and columns other than ``text`` are ignored.
    """
    words = stored(count_words(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    is_form = -F.col("best.n") >= 2 * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(is_form, F.col("best.form")).alias("form"),
                                F.when(is_form, -F.col("best.n")).alias("form_n")), "spellings")
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
