"""The lexicon scorer against a direct Python reading of its rules."""

import math
import re

from pyspark.sql import functions as F

from tonerank.operators.articles import to_articles
from tonerank.operators.lexicon import hit_summary, one_word_terms, score_lexicon, score_rows

LEXICON = [("good", 1.9), ("bad", -2.5), ("great", 3.1), (":)", 2.0), ("meh", 0.0),
           ("ok-ish", 0.5), ("no fun", -1.6), ("nice", 0.3)]
UP = {"very", "extremely", "really", "deeply", "hugely"}
DOWN = {"slightly", "barely", "somewhat"}
NEG = {"not", "never", "no", "isn't", "doesn't", "don't", "without"}
WS = re.compile(r"[\t\n\x0b\f\r \x85\xa0  -     　]+")


def sign(x):
    return (x > 0) - (x < 0)


def key(tok):
    return re.sub(r"^[\W_]+|[\W_]+$", "", tok.lower())


def rule_by_rule_score(text, lexicon):
    if text is None:
        return None
    terms = {t: v for t, v in lexicon if " " not in t}
    toks = [t for t in WS.split(text) if t]
    keys = [key(t) for t in toks]
    has_lower = any(c.islower() for c in text)
    but = keys.index("but") if "but" in keys else -1
    total, hits = 0.0, 0
    contributions = []
    for i, tok in enumerate(toks):
        k = keys[i]
        if k in terms:
            v = terms[k]
        elif tok.lower() in terms:
            v = terms[tok.lower()]
        else:
            continue
        hits += 1
        if tok.upper() == tok and tok.lower() != tok and has_lower:
            v += 0.733 * sign(v)
        for d, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d >= 0:
                b = 0.293 if keys[i - d] in UP else -0.293 if keys[i - d] in DOWN else 0.0
                v = v + b * sign(v) * scale
        for d in (1, 2, 3):
            if i - d >= 0 and keys[i - d] in NEG:
                v = v * -0.74
        if but >= 0 and i < but:
            v *= 0.5
        elif but >= 0 and i > but:
            v *= 1.5
        contributions.append(v)
    if hits == 0:
        return 0.0
    total = sum(contributions)
    excl = min(4, text.count("!"))
    s = total + sign(total) * (0.292 * excl)
    return round(s / math.sqrt(s * s + 15), 4)


# Made-up texts exercising every rule, plus odd rows.
TEXTS = [
    "good", "GOOD day", "GOOD", "very good", "not good", "not very good", "slightly nice",
    "slightly slightly slightly nice", "good but bad", "bad, but GREAT!!!", "good!!!!!!",
    "never, ever good", "no fun", ":) ok-ish", "(good)", "Good.", "meh", "isn't bad at all",
    "", "   ", None, "nothing here", "good bad", "dr. good. bad!", "really really really bad",
    "good good bad bad", "extremely! good", "BAD but", "but good",
]


def test_matches_rule_by_rule_reading(spark):
    lex = spark.createDataFrame(LEXICON, "term string, valence double")
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    got = {r["id"]: r["sentiment"] for r in score_lexicon(df, ["id"], "text", one_word_terms(lex)).collect()}
    for i, text in enumerate(TEXTS):
        want = rule_by_rule_score(text, LEXICON)
        assert got[i] == want, (text, got[i], want)


def test_row_count_and_range(spark, data_root):
    lexicon = one_word_terms(spark.read.parquet(f"{data_root}/sf0.001/lexicon_terms.parquet"))
    arts = to_articles(spark.read.parquet(f"{data_root}/sf0.001/wiki_pages.parquet"))
    scored = score_lexicon(arts, ["page_id"], "text", lexicon)
    assert scored.count() == arts.count()
    bad = scored.filter(F.col("sentiment").isNotNull() & (F.abs("sentiment") > 1)).count()
    assert bad == 0


def test_real_text_matches_rule_by_rule_reading(spark, data_root):
    lex_rows = [(r["term"], r["valence"]) for r in
                spark.read.parquet(f"{data_root}/sf0.001/lexicon_terms.parquet").collect()]
    arts = to_articles(spark.read.parquet(f"{data_root}/sf0.001/wiki_pages.parquet"))
    lexicon = one_word_terms(spark.createDataFrame(lex_rows, "term string, valence double"))
    got = score_lexicon(arts, ["page_id"], "text", lexicon, carry=("text",)).collect()
    for r in got:
        assert r["sentiment"] == rule_by_rule_score(r["text"], lex_rows), r["page_id"]


def test_hit_summary(spark):
    lex = spark.createDataFrame(LEXICON, "term string, valence double")
    df = spark.createDataFrame([(1, "good bad  bad x"), (2, None), (3, "")], "id long, text string")
    rows = {r["id"]: r for r in hit_summary(df, ["id"], "text", one_word_terms(lex)).collect()}
    assert (rows[1]["tokens"], rows[1]["hits"], rows[1]["positive_hits"], rows[1]["negative_hits"]) == (4, 3, 1, 2)
    assert rows[1]["raw_sum"] == 1.9 - 5.0
    assert (rows[2]["tokens"], rows[2]["hits"], rows[2]["raw_sum"]) == (0, 0, 0.0)
    assert rows[3]["tokens"] == 0


def test_unread_texts_stay_out_of_the_shuffle(spark):
    lexicon = spark.createDataFrame([("good", 1.9)], "term string, valence double")
    rows = spark.createDataFrame([("a", "good day"), (None, None)], "title string, text string")
    scored = score_rows(rows, "text", lexicon)
    assert scored.columns == ["title", "text", "sentiment"]
    plan = scored.select("title", "sentiment")._jdf.queryExecution().optimizedPlan().toString()
    assert "_carried_title" in plan and "_carried_text" not in plan
