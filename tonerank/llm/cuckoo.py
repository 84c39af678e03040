"""Cuckoo filters: small sets of hashes that also forget, at a false positive rate of about 1 in 8,000."""

from __future__ import annotations

import numpy as np

#: Fingerprints in a bucket, the share of places filled before a new table starts, and moves tried for a place.
PLACES, FULL, MOVES = 4, 0.8, 300


class Table:
    """One table of 16-bit fingerprints; a hash's fingerprint lies in one of two buckets."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, PLACES)

    @classmethod
    def sized(cls, keys: int) -> Table:
        """An empty table with room for ``keys``."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(keys, 1) / PLACES / FULL))))
        return cls(np.zeros(buckets * PLACES, np.uint16))

    def room(self) -> int:
        return int(self.slots.size * FULL) - int(np.count_nonzero(self.slots))

    def other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """The second bucket of a fingerprint that may lie in ``bucket``."""
        return bucket ^ ((mark.astype(np.int64) * 0x5BD1E995) & (len(self.slots) - 1))

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and first bucket of each hash."""
        bits = keys.astype(np.int64).view(np.uint64)
        mark = (bits >> np.uint64(48)).astype(np.uint16)
        return np.maximum(mark, 1), (bits & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        mark, bucket = self.places(keys)
        return ((self.slots[bucket] == mark[:, None]) | (self.slots[self.other(bucket, mark)] == mark[:, None])).any(1)

    def add(self, keys: np.ndarray) -> bool:
        """Put in all hashes at once; False, and nothing changed, if some find no place."""
        before = self.slots.copy()
        mark, bucket = self.places(keys)
        for move in range(MOVES):
            if not len(mark):
                return True
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            first = np.flatnonzero(np.diff(bucket, prepend=-1))
            turn = np.arange(len(bucket)) - np.repeat(first, np.diff(first, append=len(bucket)))
            free = self.slots[bucket] == 0
            count = free.sum(1)
            fits = turn < count
            place = np.argsort(~free, axis=1, kind="stable")[np.arange(len(turn)), np.minimum(turn, PLACES - 1)]
            self.slots[bucket[fits], place[fits]] = mark[fits]
            # The first that finds its bucket full takes the place of another one, which moves to its second bucket.
            swap = np.flatnonzero(turn == count)
            out = self.slots[bucket[swap], move % PLACES].copy()
            self.slots[bucket[swap], move % PLACES] = mark[swap]
            mark[swap] = out
            mark, bucket = mark[~fits], bucket[~fits]
            bucket = self.other(bucket, mark)
        self.slots = before
        return not len(mark)

    def remove(self, keys: np.ndarray) -> np.ndarray:
        """Take out one fingerprint for each hash; returns the hashes that have none here."""
        missing = []
        mark, bucket = self.places(keys)
        for k, (m, b) in enumerate(zip(mark, bucket)):
            for at in (b, self.other(b, m)):
                hit = np.flatnonzero(self.slots[at] == m)
                if len(hit):
                    self.slots[at, hit[0]] = 0
                    break
            else:
                missing.append(k)
        return keys[missing]


class CuckooFilter:
    """A set of 64-bit hashes that grows by further tables.

    Add each hash once. Taking one out is right only for a hash that was added.
    """

    def __init__(self, tables: list[bytes] | None = None):
        self.tables = [Table(np.frombuffer(t, np.uint16).copy()) for t in tables or []]

    def to_bytes(self) -> list[bytes]:
        return [t.slots.tobytes() for t in self.tables]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            found |= table.holds(keys)
        return found

    def add(self, keys: np.ndarray) -> None:
        if not len(keys):
            return
        if not self.tables or self.tables[-1].room() < len(keys) or not self.tables[-1].add(keys):
            size = max(len(keys), self.tables[-1].slots.size if self.tables else 0)
            while not (table := Table.sized(size)).add(keys):
                size *= 2
            self.tables.append(table)

    def remove(self, keys: np.ndarray) -> None:
        for table in reversed(self.tables):
            keys = table.remove(keys)
