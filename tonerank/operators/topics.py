"""How articles and sentences speak about a topic, compared with the rest of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonerank.functions.text import WORD

# A link's target: up to the next '|' or ']]', without brackets and ':'.
LINK_TARGET = r"\[\[([^\[\]|:]*)(?:\||\]\])"
# Sentence scores have 4 decimals, so that sums of this type are exact in any order.
SCORE_SUM = "decimal(20,4)"


def topic_bias(scores: DataFrame, members: DataFrame) -> DataFrame:
    """``page_id, title, categories, sentiment, expected, deviation`` of articles with company in a category.

    ``scores`` has ``page_id, title, sentiment``; ``members`` has distinct
    ``page_id, category``. What is expected of an article in a category is the
    mean of the category's other articles, taken from the category's sum and
    count, so that a category of any size costs one row for each member.
    """
    scored = scores.filter(F.col("sentiment").isNotNull())
    rows = members.join(scored.select("page_id", "sentiment"), "page_id")
    totals = rows.groupBy("category").agg(F.sum("sentiment").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    others = (rows.join(totals.filter("_n > 1"), "category")
              .groupBy("page_id").agg(F.count(F.lit(1)).alias("categories"),
                                      F.avg((F.col("_sum") - F.col("sentiment")) / (F.col("_n") - 1)).alias("_expected")))

    def to8(value: Column) -> Column:
        return F.round(value, 8) + F.lit(0.0)

    return scored.join(others, "page_id").select(
        "page_id", "title", "categories", to8(F.col("sentiment")).alias("sentiment"),
        to8(F.col("_expected")).alias("expected"), to8(F.col("sentiment") - F.col("_expected")).alias("deviation"))


def case_words(text: Column) -> Column:
    """Maximal runs of letters and digits, in the case they are written in."""
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), 1)


def linked_concepts(wikitexts: DataFrame) -> DataFrame:
    """Distinct ``concept, first, size`` of all link targets in ``wikitext``.

    A concept is its target's words joined by single spaces, starting with a
    capital; what follows a '#' doesn't count.
    """
    targets = wikitexts.select(F.explode(F.regexp_extract_all("wikitext", F.lit(LINK_TARGET), 1)).alias("_t")).distinct()
    name = F.array_join(case_words(F.regexp_extract("_t", "^[^#]*", 0)), " ")
    names = targets.select(name.alias("_c")).filter("_c <> ''").select(
        F.concat(F.upper(F.substring("_c", 1, 1)), F.expr("substring(_c, 2)")).alias("concept")).distinct()
    return names.select("concept", F.substring_index("concept", " ", 1).alias("first"),
                        F.size(F.split("concept", " ")).alias("size"))


def concept_sentiment(sentences: DataFrame, concepts: DataFrame) -> DataFrame:
    """``concept, articles, sentences, mean_sentiment`` over the sentences that name each concept.

    ``sentences`` has ``page_id, sentence_no, sentence, sentiment``; it is read
    twice, so pass a written table. A sentence is looked up only where one of its
    words begins a concept, once for each length that such concepts have: a
    frequent first word such as 'The' costs a few phrases, not all its concepts.
    """
    key = ["page_id", "sentence_no"]
    starts = (sentences.select(*key, F.posexplode(case_words(F.col("sentence"))).alias("_at", "first"))
              .join(concepts.select("first", "size").distinct(), "first")
              .groupBy(*key).agg(F.collect_list(F.struct("_at", "size")).alias("_starts")))
    phrases = (sentences.select(*key, "sentiment", case_words(F.col("sentence")).alias("_w")).join(starts, key)
               .select(*key, "sentiment", F.explode(F.array_distinct(F.transform(
                   # A phrase that the sentence's end cuts short is a shorter one, which counts only by its own length.
                   F.filter("_starts", lambda s: s["_at"] + s["size"] <= F.size("_w")),
                   lambda s: F.array_join(F.slice("_w", s["_at"] + 1, s["size"]), " ")))).alias("concept")))
    named = phrases.join(concepts.select("concept"), "concept")
    # Counted for each article first, so that a concept named everywhere sends one row per article.
    by_article = named.groupBy("concept", "page_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("sentiment").alias("_scored"), F.sum(F.col("sentiment").cast(SCORE_SUM)).alias("_sum"))
    mean = F.sum("_sum").cast("double") / F.nullif(F.sum("_scored"), F.lit(0))
    return by_article.groupBy("concept").agg(F.count(F.lit(1)).alias("articles"), F.sum("_n").alias("sentences"),
                                             (F.round(mean, 3) + F.lit(0.0)).alias("mean_sentiment"))
