"""Remove passages that occur more than once, to the byte.

Texts that share a long passage choose the same anchor in it: the position
with the smallest hash of a short string. Anchors whose string repeats bring
their surroundings together, aligned. There, a suffix order of all of them is
built column by column from the right: each round puts one symbol of every
passage in front of its suffix, reorders them by it and brings the common
prefixes of neighbours up to date. Where a prefix reaches the length, the
passage repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonerank.llm.common import stored

#: Bytes of a passage, and of the string that an anchor is chosen by.
LENGTH, GRAM = 400, 32
#: Any passage has this many such strings.
SPAN = LENGTH - GRAM + 1
SLICE = 1 << 20
#: Different surroundings that are ordered at once, if no anchor has more.
ROWS = 8192
OUTSIDE = 256

_LETTERS = np.random.default_rng(6).integers(1, 1 << 63, 256, np.uint64)
_STEP = np.full(1, 0x9E3779B97F4A7C15, np.uint64)  # an array, as its products wrap around


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all strings of GRAM bytes, joined from halves of doubling length."""
    sums, power, width = _LETTERS[data], _STEP, 1
    while width < GRAM:
        sums = sums[:-width] * power + sums[width:]
        power, width = power * power, width * 2
    sums = (sums ^ (sums >> np.uint64(31))) * _STEP
    return sums ^ (sums >> np.uint64(32))


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes that hold the smallest hash, the first of equals, of some passage."""
    places, found = [], []
    for at in range(0, len(data) - LENGTH + 1, SLICE - LENGTH):
        hashes = gram_hashes(data[at:at + SLICE])
        keys = hashes >> np.uint64(20) << np.uint64(20) | np.arange(len(hashes), dtype=np.uint64)
        whole = np.full(-(-len(keys) // SPAN) * SPAN, np.iinfo(np.uint64).max)
        whole[:len(keys)] = keys
        blocks = whole.reshape(-1, SPAN)
        left = np.minimum.accumulate(blocks, 1).ravel()
        right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        low = np.minimum(right[:len(keys) - SPAN + 1], left[SPAN - 1:len(keys)])
        chosen = np.unique(low & np.uint64((1 << 20) - 1)).astype(np.int64)
        places.append(chosen + at)
        found.append(hashes[chosen])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(found)[first].view(np.int64)


def repeated_starts(symbols: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which columns start a passage that another row of the group has in the same column.

    ``symbols`` holds a row per surrounding, OUTSIDE where a text has ended;
    ``group`` is sorted.
    """
    count, width = symbols.shape
    columns = np.ascontiguousarray(symbols.T)
    order, common = np.arange(count), np.zeros(count + 1, np.int32)  # common[k]: prefix of the k-th and the one before
    starts = np.zeros((width - LENGTH + 1, count), bool)
    base = group.astype(np.int64) * (OUTSIDE + 1)
    for column in range(width - 1, -1, -1):
        keys = base + columns[column][order]  # groups keep their places, so base needs no reordering
        moved = np.argsort(keys, kind="stable")
        keys = keys[moved]
        same = np.concatenate([[False], (keys[1:] == keys[:-1]) & (keys[1:] % (OUTSIDE + 1) != OUTSIDE)])
        prefix = np.where(same, common[moved], 0)
        far = np.flatnonzero(same & (np.concatenate([[0], np.diff(moved)]) > 1))
        if len(far):  # others stood between the two: the prefix is the smallest on the way
            ways = np.stack([moved[far - 1] + 1, moved[far] + 1], 1)
            by = np.argsort(ways[:, 0], kind="stable")
            prefix[far[by]] = np.minimum.reduceat(common, ways[by].ravel())[::2]
        order = order[moved]
        common[:count] = np.where(same, prefix + 1, 0)
        if column < len(starts):
            long = common >= LENGTH
            starts[column][order] = long[:-1] | long[1:]
    return starts.T


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each run of true values in a matrix."""
    edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, starts = np.nonzero(edges == 1)
    return rows, starts, np.nonzero(edges == -1)[1]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, places, hashes = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for key, text in zip(batch["key"], batch["text"], strict=True):
            place, found = anchors(np.frombuffer(text.as_py().encode(), np.uint8))
            keys += [key.as_py()] * len(place)
            places.append(place)
            hashes.append(found)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(np.concatenate(places)), pa.array(
            np.concatenate(hashes))], names=["key", "place", "anchor"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, text, found in zip(batch["key"], batch["text"], batch["found"], strict=True):
            data, found = text.as_py().encode(), found.as_py()
            places = [f["place"] for f in found]
            yield pa.RecordBatch.from_pydict({
                "anchor": [f["anchor"] for f in found], "key": [key.as_py()] * len(found), "place": places,
                "before": (before := [data[max(0, p - SPAN + 1):p] for p in places]),
                "after": (after := [data[p:p + LENGTH] for p in places]),
                "digest": [hashlib.md5(b"%d " % len(a) + a + b).digest() for a, b in zip(before, after, strict=True)]})


class _Surroundings:
    """Surroundings that wait to be compared; equal ones are held once, with all their places."""

    def __init__(self) -> None:
        self.rows: list[pa.RecordBatch] = []  # one per different surrounding
        self.places: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # its number, key and place of each
        self.count, self.last = 0, None

    def add(self, batch: pa.RecordBatch) -> None:
        digests = batch["digest"].to_pylist()
        new = np.array([a != b for a, b in zip(digests, [self.last, *digests], strict=False)], bool)
        self.places.append((self.count - 1 + np.cumsum(new), batch["key"].to_numpy(), batch["place"].to_numpy()))
        self.rows.append(batch.select(["anchor", "before", "after"]).filter(pa.array(new)))
        self.count, self.last = self.count + int(new.sum()), digests[-1]

    def compare(self, last: bool) -> pa.RecordBatch | None:
        """Spans that repeat, for all anchors but the last one, which may go on; for it too if ``last``."""
        rows = pa.Table.from_batches(self.rows).combine_chunks()
        number, key, place = (np.concatenate(x) for x in zip(*self.places, strict=True))
        anchor = rows["anchor"].to_numpy()
        cut = len(rows) if last else int(np.flatnonzero(anchor != anchor[-1])[-1] + 1) if anchor[0] != anchor[-1] else 0
        split = int(np.searchsorted(number, cut))
        self.rows, self.count = rows.slice(cut).to_batches(), len(rows) - cut
        self.places = [(number[split:] - cut, key[split:], place[split:])]
        if not cut:
            return None
        number, key, place = number[:split], key[:split], place[:split]
        symbols = np.full((cut, SPAN - 1 + LENGTH), OUTSIDE, np.int16)
        for row, before, after in zip(symbols, rows["before"].to_pylist(), rows["after"].to_pylist(), strict=False):
            row[SPAN - 1 - len(before):SPAN - 1] = np.frombuffer(before, np.uint8)
            row[SPAN - 1:SPAN - 1 + len(after)] = np.frombuffer(after, np.uint8)
        group = np.cumsum(np.concatenate([[0], anchor[1:cut] != anchor[:cut - 1]]))
        whole = (symbols[:, :SPAN] != OUTSIDE) & (symbols[:, LENGTH - 1:] != OUTSIDE)
        many = np.bincount(number, minlength=cut) > 1
        row, start, end = _runs(repeated_starts(symbols, group) | whole & many[:, None])
        first, runs = np.searchsorted(row, number), np.bincount(row, minlength=cut)[number]
        at = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())  # each place has its surrounding's runs
        place = np.repeat(place, runs) - (SPAN - 1)
        return pa.RecordBatch.from_pydict({"key": np.repeat(key, runs), "start": place + start[at], "end": place + end[at] + LENGTH - 1})


def _order_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the surroundings of each anchor; they come sorted by anchor and digest."""
    held, most = _Surroundings(), ROWS
    for batch in batches:
        if len(batch):
            held.add(batch)
        if held.count >= most:
            if found := held.compare(last=False):
                yield found
            most = max(ROWS, 2 * held.count)
    if held.count:
        yield held.compare(last=True)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, copies, spans in zip(batch["text"], batch["copies"], batch["spans"], strict=True):
            data = text.as_py().encode()
            steps = np.zeros(len(data) + 1, np.int32)
            if copies.as_py() > 1 and len(data) >= LENGTH:
                steps[[0, -1]] = 1, -1
            elif spans.is_valid:
                at = spans.values
                np.add.at(steps, at.field("start").to_numpy(), 1)
                np.add.at(steps, at.field("end").to_numpy(), -1)
            gone = np.cumsum(steps[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((len(data), int(gone.sum()), len(_runs(gone[None])[0]), hashlib.sha256(kept).hexdigest(), kept))
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds))],
                                         names=["doc_id", *names])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte that lies in a string of 400 bytes which also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``, taken as UTF-8. The other place may
    be in the same text and may overlap; all places lose their bytes, and what
    counts is the input, not what is left. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` and
    ``kept`` (the bytes left, which may cut a character).

    A null text is empty. Null and repeated ids are texts of their own, and
    other columns are ignored. Equal texts are compared with others once.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("text", F.length("text"), F.reverse("text")))
    copies = stored(docs.select("key").groupBy("key").agg(F.count("*").alias("copies")), "text-copies")
    long = docs.select("key", "text").where(F.octet_length("text") >= LENGTH)
    found = stored(long.mapInArrow(_find_anchors, "key long, place long, anchor long"), "anchors")
    where = F.struct("key", "place")  # equal texts have equal keys and count once
    common = found.groupBy("anchor").agg(F.min(where).alias("a"), F.max(where).alias("b")).where("a != b").select("anchor")
    found = found.join(common, "anchor").groupBy("key").agg(F.collect_set(F.struct("place", "anchor")).alias("found"))
    around = (long.join(found.hint("merge"), "key").dropDuplicates(["key"]).select("key", "text", "found")
              .mapInArrow(_surroundings, "anchor long, key long, place long, before binary, after binary, digest binary"))
    spans = (around.repartition("anchor").sortWithinPartitions("anchor", "digest")
             .mapInArrow(_order_groups, "key long, start long, end long"))
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = stored(copies.join(spans, "key", "left"), "repeated-spans")
    return docs.join(spans.hint("merge"), "key").select("doc_id", "text", "copies", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
