"""Wiki markup to plain text, as column expressions.

Everything runs inside the JVM as ``regexp_replace`` calls, so cleaning a
corpus stays in whole-stage code generation with no Python round trip.

Nesting. Templates and links are removed innermost first: one pass removes
every template that contains no other template, so ``d`` passes remove
templates nested ``d`` deep. Passes repeat (``aggregate`` over a sequence as
long as the number of ``{{``, an upper bound on the depth) until a pass
changes nothing, so any depth is handled exactly at the cost of depth + 1
scans. An unclosed ``{{`` never finds its ``}}`` and stays as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The repeated groups never give back what they took: giving back needs a stack as
# deep as the text is long.
# Innermost template: '{{', then text with no '{{' and no '}}', then '}}'.
INNER_TEMPLATE = r"\{\{(?:(?!\{\{|\}\})[\s\S])*+\}\}"
# Innermost internal link with a label: text after the first '|' is kept.
PIPED_LINK = r"\[\[([^\[\]|]*)\|((?:(?!\[\[|\]\])[\s\S])*+)\]\]"
PLAIN_LINK = r"\[\[((?:(?!\[\[|\]\]|\|)[\s\S])*+)\]\]"
EXTERNAL_LINK = r"\[(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^\s\]]+\s+([^\]]*)\]"
COMMENT = r"<!--[\s\S]*?-->"
REF_PAIR = r"(?i)<ref(?:\s[^>]*)?(?<!/)>[\s\S]*?</ref\s*>"
REF_EMPTY = r"(?i)<ref(?:\s[^>]*)?/>"
TAG = r"</?[a-zA-Z][^<>]*>"
EMPHASIS = r"'{2,}"
HEADING = r"(?m)^[ \t]*(=+)[ \t]*(.*?)[ \t]*\1[ \t]*$"
# Entities decoded by the cleaner, in decoding order (&amp; last so that
# '&amp;lt;' becomes '&lt;' and not '<').
ENTITIES = (
    ("&nbsp;", "\u00a0"),
    ("&mdash;", "\u2014"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&amp;", "&"),
)


def _repeat(col: Column, count: Column, pattern: str, replacement: str) -> Column:
    """Apply ``regexp_replace`` until the text stops changing, at most ``count`` times.

    The fold carries the byte length of the previous pass; once a pass leaves
    the length unchanged the remaining steps are constant-time, so the cost is
    (nesting depth + 1) regex passes however many items the text holds.
    """
    start = F.struct(col.alias("t"), F.lit(-1).cast("int").alias("n"))

    def step(acc, _i):
        done = F.octet_length(acc["t"]) == acc["n"]
        return F.when(done | acc["t"].isNull(), acc).otherwise(
            F.struct(
                F.regexp_replace(acc["t"], F.lit(pattern), F.lit(replacement)).alias("t"),
                F.octet_length(acc["t"]).alias("n"),
            ))

    return F.aggregate(F.sequence(F.lit(0), F.greatest(count, F.lit(0))), start, step,
                       lambda acc: acc["t"])


def _occurrences(col: Column, token: str) -> Column:
    return F.size(F.split(col, F.lit(token.replace("[", r"\[").replace("{", r"\{")))) - 1


def with_clean_text(df: DataFrame, source: str, out: str = "text") -> DataFrame:
    """``df`` plus ``out``: the plain text of the wiki markup in ``source``.

    Comments, templates (any depth), references and other tags go; links keep
    their label, emphasis quotes go, heading markers go while the heading text
    stays; a few entities are decoded; three or more newlines become two and the
    result is trimmed. Null stays null.

    Each stage is its own projection so that a stage read twice (to count
    nesting, then to fold) is computed once.
    """
    src = F.col(source)
    df = df.withColumn("_m1", F.regexp_replace(src, COMMENT, ""))
    df = df.withColumn("_m2", _repeat(F.col("_m1"), _occurrences(F.col("_m1"), "{{"), INNER_TEMPLATE, ""))
    t = F.regexp_replace(F.col("_m2"), REF_PAIR, "")
    t = F.regexp_replace(t, REF_EMPTY, "")
    df = df.withColumn("_m3", F.regexp_replace(t, TAG, ""))
    df = df.withColumn("_m4", _repeat(F.col("_m3"), _occurrences(F.col("_m3"), "[["),
                                      PIPED_LINK + "|" + PLAIN_LINK, "$2$3"))
    t = F.regexp_replace(F.col("_m4"), EXTERNAL_LINK, "$1")
    t = F.regexp_replace(t, EMPHASIS, "")
    t = F.regexp_replace(t, HEADING, "$2")
    for entity, char in ENTITIES:
        t = F.replace(t, F.lit(entity), F.lit(char))
    t = F.regexp_replace(t, r"\n{3,}", "\n\n")
    t = F.regexp_replace(t, r"^\s+|\s+$", "")
    return (df.withColumn(out, F.when(src.isNull(), F.lit(None).cast("string")).otherwise(t))
            .drop("_m1", "_m2", "_m3", "_m4"))
