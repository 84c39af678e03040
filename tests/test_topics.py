"""Topic comparisons on small rows, worked out by hand."""

from pyspark.sql import functions as F

from tonerank.operators import topics


def test_deviation_from_the_other_members(spark):
    scores = spark.createDataFrame([(1, "a", 0.5), (2, "b", -0.5), (3, "c", 0.1), (4, "d", None), (5, "e", 0.9)],
                                   "page_id long, title string, sentiment double")
    members = spark.createDataFrame([(1, "x"), (2, "x"), (3, "x"), (4, "x"), (1, "y"), (3, "y"), (5, "alone"), (9, "x")],
                                    "page_id long, category string")
    got = {r.page_id: tuple(r)[1:] for r in topics.topic_bias(scores, members).collect()}
    assert got == {1: ("a", 2, 0.5, -0.05, 0.55), 2: ("b", 1, -0.5, 0.3, -0.8), 3: ("c", 2, 0.1, 0.25, -0.15)}
    same = topics.topic_bias(scores.withColumn("sentiment", F.lit(0.3)), members).collect()
    assert len(same) == 4 and all(r.deviation == 0.0 for r in same)


def test_sentences_count_for_every_concept_they_name(spark):
    texts = ["[[acme]] [[Acme Works|the works]] [[Acme#history]] [[Image:Acme]] [[#top]] [[a [b] c]]", "[[New  York-City]]", "", None]
    concepts = topics.linked_concepts(spark.createDataFrame([(t,) for t in texts], "wikitext string"))
    assert {tuple(r) for r in concepts.collect()} == {("Acme", "Acme", 1), ("Acme Works", "Acme", 2), ("New York City", "New", 3)}
    sentences = [(1, 1, "Acme, then Acme again.", 0.5), (1, 2, "The Acme-Works grew.", 0.2502), (2, 1, "acme works", 0.9),
                 (2, 2, "In New York", 0.1), (3, 1, "New York City", -0.3), (3, 2, "Acme", None), (4, 1, "", 0.0)]
    rows = spark.createDataFrame(sentences, "page_id long, sentence_no int, sentence string, sentiment double")
    got = {tuple(r) for r in topics.concept_sentiment(rows, concepts).collect()}
    assert got == {("Acme", 2, 3, 0.375), ("Acme Works", 1, 1, 0.25), ("New York City", 1, 1, -0.3)}
