"""Markup cleaning and sentence splitting on hand-written cases."""

from pyspark.sql import functions as F

from tonerank.functions.markup import with_clean_text
from tonerank.operators.scoring import split_sentences

MARKUP = [
    ("a <!-- note --> b", "a  b"),
    ("x {{a|{{b|{{c}}}}}} y", "x  y"),
    ("keep {{ unclosed", "keep {{ unclosed"),
    ("t<ref>{{cite|u=1}}</ref>.", "t."),
    ("t<ref name=\"r\" />.", "t."),
    ("<small>Small</small>&mdash;x", "Small—x"),
    ("[[Page|label]] and [[Plain]]", "label and Plain"),
    ("[[File:A.png|thumb|A caption]]", "thumb|A caption"),
    ("[[Category:Some topic]]", "Category:Some topic"),
    ("[https://example.org/p Label] end", "Label end"),
    ("'''bold''' and ''it''", "bold and it"),
    ("== Heading ==\ntext", "Heading\ntext"),
    ("a&nbsp;b &amp;lt; &quot;q&quot; &gt;", "a b &lt; \"q\" >"),
    ("a\n\n\n\nb", "a\n\nb"),
    ("  padded  ", "padded"),
    ("", ""),
    (None, None),
    ("x {{a}} {{b}} {{c|{{d}}}} y", "x    y"),
]


def test_clean_markup(spark):
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(MARKUP)], "id long, w string")
    got = {r["id"]: r["text"] for r in with_clean_text(df, "w").collect()}
    for i, (_, want) in enumerate(MARKUP):
        assert got[i] == want, (MARKUP[i][0], got[i], want)


def test_deep_nesting(spark):
    depth = 60
    text = "s " + "{{t|" * depth + "x" + "}}" * depth + " e"
    df = spark.createDataFrame([(1, text)], "id long, w string")
    assert with_clean_text(df, "w").first()["text"] == "s  e"


SENTENCES = [
    ("One. Two! Three? Four", ["One.", "Two!", "Three?", "Four"]),
    ("J. Smith met Dr. Who. Then left", ["J. Smith met Dr. Who.", "Then left"]),
    ("Pi is 3.14 today. Yes", ["Pi is 3.14 today.", "Yes"]),
    ("Wait... what?! ok", ["Wait...", "what?!", "ok"]),
    ("e.g. this, i.e. that etc. more", ["e.g. this, i.e. that etc. more"]),
    ("Line one.\nLine two", ["Line one.", "Line two"]),
    ("inner\nnewline stays.", ["inner\nnewline stays."]),
    ("A.. B", ["A..", "B"]),
    ("   ", []),
    ("", []),
    (None, []),
]


def test_split_sentences(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SENTENCES)], "id long, text string")
    rows = split_sentences(df, ["id"]).orderBy("id", "sentence_no").collect()
    got = {}
    for r in rows:
        got.setdefault(r["id"], []).append(r["sentence"])
        assert r["sentence_no"] == len(got[r["id"]])
    for i, (_, want) in enumerate(SENTENCES):
        assert got.get(i, []) == want, (SENTENCES[i][0], got.get(i))


def test_long_links_and_templates_of_letters_and_emoji(spark):
    long = "a\U0001F600" * 200_000
    texts = [f"x{{{{{long}}}}}y", f"x[[A|{long}]]y", f"x[[{long}]]y"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, wikitext string")
    found = [r.t for r in with_clean_text(rows, "wikitext").orderBy("id").select(F.col("text").alias("t")).collect()]
    assert [len(t) for t in found] == [2, len(long) + 2, len(long) + 2]
