"""Count a text's unigram tokens without building them.

For each word, an Aho-Corasick automaton lists the vocabulary's pieces in it,
and dynamic programming keeps, for each end, the best score and the number of
pieces on the way there. Words repeat, so each task remembers their counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import inf

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

#: Stands for a space; a word is some of them and what follows up to the next.
SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Below the worst piece's score, what a character that no piece holds costs.
UNKNOWN = 10
#: Words that a task remembers at most, and up to which length.
REMEMBERED, LONG = 500_000, 64


class PieceCounts(dict):
    """Number of pieces by word, worked out when first asked for.

    The best segmentation has the largest sum of scores; of equal ones, the
    one whose last piece is longer wins, at every end. A character that no piece holds counts as its UTF-8
    bytes if the vocabulary has pieces for bytes, else as one.
    """

    def __init__(self, model: str):
        super().__init__()
        coder = sentencepiece.SentencePieceProcessor(model_file=model)
        ids = range(coder.get_piece_size())
        pieces = {coder.id_to_piece(i): coder.get_score(i) for i in ids
                  if not (coder.is_control(i) or coder.is_unknown(i) or coder.is_byte(i) or coder.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("words can't be counted one by one: a piece spans two of them")
        self.bytes = any(coder.is_byte(i) for i in ids)
        self.unknown = min(pieces.values()) - UNKNOWN
        self.single = {p for p in pieces if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        count = self._known(word) if self.single.issuperset(word) else self._any(word)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= LONG:
            self[word] = count
        return count

    def _known(self, word: str) -> int:
        """For words without unknown characters: every end is reached."""
        best, counts = [0.0] + [-inf] * len(word), [0] * (len(word) + 1)
        for end, (length, score) in self.automaton.iter(word):  # by end, longer pieces first
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], counts[end + 1] = total, counts[end + 1 - length] + 1
        return counts[-1]

    def _any(self, word: str) -> int:
        best, counts = [0.0], [0]
        matches = self.automaton.iter(word)
        match = next(matches, None)
        for end, char in enumerate(word):
            top, count = -inf, 0
            while match and match[0] == end:
                length, score = match[1]
                if best[end + 1 - length] + score > top:
                    top, count = best[end + 1 - length] + score, counts[end + 1 - length] + 1
                match = next(matches, None)
            if char not in self.single and best[end] + self.unknown > top:
                top = best[end] + self.unknown
                count = counts[end] + (len(char.encode()) if self.bytes else 1)
            best.append(top)
            counts.append(count)
        return counts[-1]

    def tokens(self, text: str | None) -> int:
        """Tokens of a text, to which the tokenizer adds a space in front."""
        return sum(map(self.__getitem__, WORDS.findall(SPACE + text.replace(" ", SPACE)))) if text else 0


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row's whole ``text``, by the vocabulary file ``model``.

    The file's pieces and scores are taken as a unigram vocabulary. Null and empty texts have no tokens. Null and repeated ids are
    counted like any other row; other columns are ignored. ``model`` is a path
    that every executor can open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(model)
        for batch in batches:
            found = pa.array([counts.tokens(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], names=["doc_id", "n_tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")
