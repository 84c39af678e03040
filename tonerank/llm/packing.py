"""Pack tokenized documents into training sequences of several lengths.

Documents are cut into full windows of the longest length; what is left of
each goes to the shortest tier that holds it. Tiers are packed from the
longest to the shortest, and gaps in long windows are filled from shorter
documents. Each tier's sequences form step groups of equal token counts.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: How the byte-level vocabulary splits text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Between two letters, a space always starts a new token, so that long texts can be cut there.
SAFE_CUT = regex.compile(r"(?<=\p{L}) (?=\p{L})")
LONG_TEXT = 1_000_000
#: The fast encoder gives up on about a million white-space characters in a row.
SPACES, LONG_SPACE = regex.compile(r"\s++"), 100_000
TIERS = (1024, 512, 256, 128)
STEP_TOKENS = 65_536
#: Tails of documents that a task holds before it packs them.
HELD = 4096

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, tier int, step_id long")


def byte_bpe(folder: str) -> Callable[[str], np.ndarray]:
    """The encoder of ``byte_bpe_50k`` in ``folder``: text to token ids.

    The rank file holds the same vocabulary as the JSON file and gives the
    same ids several times faster; the JSON file itself encodes texts with very
    long white space. ``<|endoftext|>`` in a text is its own id, as in the JSON file.
    """
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    coder = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                              special_tokens={"<|endoftext|>": len(ranks)})

    @cache
    def patient_coder() -> Tokenizer:
        return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> np.ndarray:
        if len(text) > LONG_SPACE and any(m.end() - m.start() > LONG_SPACE for m in SPACES.finditer(text)):
            return np.array(patient_coder().encode(text, add_special_tokens=False).ids, "<u4")
        parts, at = [], 0
        while len(text) - at > LONG_TEXT and (cut := SAFE_CUT.search(text, at + LONG_TEXT)):
            parts.append(coder.encode_to_numpy(text[at:cut.start()], allowed_special="all"))
            at = cut.start()
        parts.append(coder.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(parts).astype("<u4")

    return encode


def fill_windows(lengths: list[int], tiers: tuple[int, ...] = TIERS,
                 last: bool = True) -> tuple[list[tuple[int, list[tuple[int, int, int]]]], dict[int, int]]:
    """Lay pieces of the given lengths into full windows.

    Each window starts with the longest piece left, which sets its tier, and
    takes the longest pieces that fit its gap; where none fits, the shortest
    one is cut. Returns windows as (tier, [(piece, start, length)]) and, for
    pieces not laid out in full, how many of their tokens are. Only the last
    window can stay short; it is returned if ``last`` is set.
    """
    pool = sorted((n, k) for k, n in enumerate(lengths) if n)
    done = dict.fromkeys(range(len(lengths)), 0)
    windows = []
    while pool:
        tier = min(t for t in tiers if t >= pool[-1][0])
        parts, gap, before = [], tier, {}
        while pool and gap:
            at = bisect_right(pool, (gap, len(lengths)))
            n, k = pool.pop(max(at - 1, 0))
            take = min(n, gap)
            before.setdefault(k, done[k])
            parts.append((k, done[k], take))
            done[k] += take
            gap -= take
            if n > take:
                insort(pool, (n - take, k))
        if gap and not last:
            done |= before
            break
        windows.append((tier, parts))
    return windows, {k: n for k, n in done.items() if n < lengths[k]}


class _Packer:
    """Packs the documents of one task and numbers its sequences and steps."""

    def __init__(self, tiers: tuple[int, ...], task: int):
        self.tiers, self.next_id = tiers, task << 33
        self.tails: list[tuple] = []  # id, tokens before the tail, ids of the tail, tokens of the document
        self.rows: list[tuple] = []
        self.steps = {t: (0, 0) for t in tiers}

    def sequence(self, tier: int, parts: list[tuple]) -> None:
        number, held = self.steps[tier]
        if held + tier > STEP_TOKENS:
            number, held = number + 1, 0
        self.steps[tier] = number, held + tier
        step = (self.next_id >> 33 << 33) + number * len(self.tiers) + self.tiers.index(tier)
        offset = 0
        for doc_id, start, ids, total in parts:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total,
                              self.next_id, offset, tier, step))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        width, total = self.tiers[0], len(ids)
        full = total // width * width
        for at in range(0, full, width):
            self.sequence(width, [(doc_id, at, ids[at:at + width], total)])
        if full < total:
            self.tails.append((doc_id, full, ids[full:].copy(), total))
        if len(self.tails) >= HELD:
            self.flush(last=False)

    def flush(self, last: bool) -> None:
        windows, rest = fill_windows([len(t[2]) for t in self.tails], self.tiers, last)
        for tier, parts in windows:
            self.sequence(tier, [(d, s + at, ids[at:at + n], total) for k, at, n in parts
                                 for d, s, ids, total in [self.tails[k]]])
        self.tails = [(d, s + rest[k], ids[rest[k]:], total)
                      for k, (d, s, ids, total) in enumerate(self.tails) if k in rest]

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * len(schema)
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack(docs: DataFrame, tokenizers: str, tiers: tuple[int, ...] = TIERS, end_id: int = 0) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of at most ``tiers[0]`` tokens.

    A document is its text's token ids and then ``end_id``; a null or empty
    text is that id alone. Every id lies in exactly one piece. Returns one row
    per piece: its document, position, length, CRC-32 of the ids, sequence and
    offset there, with the sequence's tier and step group. All sequences fill
    their tier except the last of each task. Null and repeated doc_ids are
    packed like any other row; other columns are ignored.

    ``tokenizers`` is a folder that every executor has. Each task packs its
    own share of the rows in one pass, without a shuffle.
    """
    kinds = {"long": pa.int64(), "int": pa.int32()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, SCHEMA.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = byte_bpe(tokenizers), _Packer(tiers, TaskContext.get().partitionId())
        end = np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                packer.add(doc_id.as_py(), np.concatenate([encode(text.as_py() or ""), end]))
            yield packer.batch(schema)
        packer.flush(last=True)
        yield packer.batch(schema)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
