"""Spelling variants, source differences and shared lines, against brute-force versions. All texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tonerank.llm import line_dedup, source_audit, spelling
from tonerank.llm.common import new_folder
from tonerank.llm.cuckoo import CuckooFilter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected_spellings(texts):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    n = {w: k for w, k in n.items() if k >= 3 and len(w) >= 5}
    letters = set("".join(n))
    near = {w: edits(w, letters) & n.keys() for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


@pytest.mark.parametrize("most", [20_000, 40])
def test_spelling_groups(spark, monkeypatch, most):
    monkeypatch.setattr(spelling, "SUBTREE_ROWS", most)
    rng = random.Random(3)
    base = ["".join(rng.choices("aeinoé", k=rng.randint(4, 8))) for _ in range(120)]
    words = []
    for w in base:
        words += [w] * rng.choice([3, 8, 20, 50])
        for _ in range(3):
            at = rng.randrange(len(w))
            words += [w[:at] + rng.choice(["", "x", w[at] + "a", "é"]) + w[at + 1:]] * rng.choice([2, 3, 4, 9])
    words += ["aabbcc", "aabbcd", "abacbc", "É" * 300, "é" * 299] * 3 + ["Tower", "tower", "TOWER", "towers×"]
    rng.shuffle(words)
    texts = [" ".join(words[i::7]) + rng.choice(["", ".", "\n1"]) for i in range(7)] + [None, "", " 12 ... "]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    rows = spelling.spelling_groups(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(rows) > 200
    assert {tuple(r) for r in rows} == expected_spellings(texts)
    assert len(rows) == len({r.word for r in rows})


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("one two",)], "text string")
    assert spelling.spelling_groups(docs).count() == 0
    assert spelling.spelling_groups(docs.limit(0)).count() == 0


def expected_audit(docs, least, top):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    docs = [(x or "", y or "", z or "") for x, y, z in docs]
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = term.findall(text.translate(LOWER))
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    rows = []
    for lang in held:
        kept = [t for t, k in held[lang].items() if k >= least]
        groups = {s: c for (x, s), c in counts.items() if x == lang}
        groups[None] = sum(groups.values(), Counter())

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        for s in groups.keys() - {None}:
            pair = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in groups if o not in (None, s)]
            over = [(t, p[s][t] - p[None][t]) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
            for part, found, most in (("pair", pair, math.inf), ("term", over, top)):
                found.sort(key=lambda r: (-r[1], r[0].encode()))
                rows += [(lang, s, part, item, v, k) for k, (item, v) in enumerate(found, 1) if k <= most]
    return rows


@pytest.mark.parametrize(("block", "tile"), [(200_000, 64), (60, 2)])
def test_source_audit(spark, monkeypatch, block, tile):
    for name, value in {"LEAST_DOCUMENTS": 4, "TOP_TERMS": 7, "BLOCK_ROWS": block, "TILE": tile, "SORTED_SOURCES": 2}.items():
        monkeypatch.setattr(source_audit, name, value)
    rng = random.Random(5)
    words = ["Ab", "ab", "élan", "Élan", "漢字", "x", "don", "q"] + ["w" + chr(97 + k) for k in range(20)]
    docs = [(" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 60))) + "'1",
             rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", "dé", None, ""])) for _ in range(90)]
    docs += [(None, "en", "empty"), ("", "rare", "a"), ("zz", "rare", "b"), docs[0], docs[0]]
    df = spark.createDataFrame([(*d, 1, "t") for d in docs], "text string, lang string, source string, n int, term string")
    rows = [tuple(r) for r in source_audit.audit(df).collect()]
    assert sorted(rows) == sorted(expected_audit(docs, 4, 7))
    assert source_audit.audit(df.limit(0)).count() == 0


def test_source_pairs_have_one_direction():
    """Blocks whose rows arrive in another order name each pair alike, so that their sums meet."""
    rows = pa.table({"lang": ["en"] * 3, "source": ["b", "a", "c"], "size": [4] * 3, "tile": [0, 0, 0], "low": [0] * 3,
                     "high": [0] * 3, "starts": [[0], [0, 2], [0]], "shares": [[5], [5, 7], [9]]})
    want = [("a", "b", 4), ("a", "c", 12), ("b", "c", 16)]
    for order in ([0, 1, 2], [2, 1, 0], [1, 2, 0]):
        found = source_audit.compare_tiles(rows.take(pa.array(order)))
        assert sorted(zip(*(found[c].to_pylist() for c in ("source", "item", "value")))) == want


def test_cuckoo_filter_grows_and_forgets():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 30_000)
    held = CuckooFilter()
    for part in np.split(keys[:20_000], 4):
        held.add(part)
    held = CuckooFilter(held.to_bytes())
    assert held.holds(keys[:20_000]).all()
    assert held.holds(keys[20_000:]).mean() < 0.01
    held.remove(keys[:10_000])
    assert held.holds(keys[10_000:20_000]).all()
    assert held.holds(keys[:10_000]).mean() < 0.01


def expected_lines(docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(list)
    for doc_id, text in docs:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(doc_id)
    rows = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3
                or doc_id == max((h for h in holders[key(x)] if h is not None), default=None)]
        rows.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(rows, key=repr)


def test_line_index_is_reversible(spark):
    rng = random.Random(8)
    lines = [f"  Shared line number {k} é漢😀 of many" for k in range(12)] + ["short", "", " \t", "x" * 19, "Y" * 20 + "\r", "y" * 20]
    docs = [(k, "\n".join(rng.choices(lines, k=rng.randint(0, 9)))) for k in range(40)]
    docs += [(None, lines[0] + "\n" + lines[1]), (None, lines[0]), (50, None), (51, ""), (52, docs[3][1]), (52, docs[3][1]),
             (53, "\n".join(lines * 200))]
    schema = "doc_id long, text string, id long, kept string"

    def table(rows):
        return spark.createDataFrame([(*r, 0, "old") for r in rows], schema)

    folder = new_folder(spark, "lines")
    index = line_dedup.LineIndex(spark, folder)

    def check(rows):
        found = index.clean(table(rows))
        assert found.columns == ["doc_id", "text", "id", "n_lines", "n_dropped", "kept"]
        assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in found.collect()), key=repr) == expected_lines(rows)

    index.add(table(docs[:30]))
    check(docs[:30])
    index.add(table(docs[30:]))
    check(docs)
    index = line_dedup.LineIndex(spark, folder)  # as a later run opens it
    index.remove(table(docs[20:]).where("doc_id is null or doc_id >= 20"))
    check(docs[:20])
    index.add(table(docs[20:]))
    check(docs)


def test_empty_line_index(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = line_dedup.LineIndex(spark, new_folder(spark, "lines"))
    assert index.clean(docs).count() == 0
    index.add(docs)
    index.remove(docs)
    assert index.clean(docs).count() == 0
