"""Rule-based lexicon scorer (VADER-style compound score) as a Spark job.

A text is split at white space into tokens. Each token is looked up in the
lexicon by its key (lower case, punctuation stripped at both ends) and, failing
that, by its lower-cased form. A hit's valence is then adjusted by rules:

1. all-capital token in a text that also has lower-case letters: +0.733 in
   magnitude;
2. a degree word among the three previous tokens: +-0.293 scaled by 1, 0.95 or
   0.9 with distance, applied nearest first;
3. each negation among the three previous tokens: times -0.74;
4. hits before the first ``but`` are halved, hits after it times 1.5.

The sum ``s`` gains 0.292 in magnitude per ``!`` (at most four) and the score is
``s / sqrt(s^2 + 15)`` rounded to 4 places: 0 without hits, null for null text.

Plan. Tokens never meet a window or a self join: each document's token array
is zipped with copies of itself shifted by 1, 2 and 3, so one row per token
already holds the codes of its three predecessors. The rows are exploded next
to the scan, joined to the lexicon (a broadcast, size checked), reduced to the
hits, and summed per document. All rows of a document are produced inside one
task, so the partial aggregate leaves about one row per document for the
shuffle. One extra sentinel row per document carries its other columns, so
documents without hits keep their place without a join back.
Valences are summed as decimals: the score does not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonerank.functions.text import WHITE_SPACE, token_key, ws_tokens

# Degree words that strengthen (+0.293) or weaken (-0.293) the next hits.
BOOSTERS_UP = ("very", "extremely", "really", "deeply", "hugely")
BOOSTERS_DOWN = ("slightly", "barely", "somewhat")
BOOST = 0.293
# Negations, which flip and damp the following hits.
NEGATIONS = ("not", "never", "no", "isn't", "doesn't", "don't", "without")
NEGATION_FACTOR = -0.74
# Distance weights for degree words at 1, 2 and 3 tokens back.
DISTANCE_SCALE = (1.0, 0.95, 0.9)
CAPS_BOOST = 0.733
CONTRAST_WORD = "but"
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
NORMALIZE_ALPHA = 15.0
SUM_TYPE = "decimal(24,12)"

CODE_NONE, CODE_UP, CODE_DOWN, CODE_NEGATION = 0, 1, 2, 3


def one_word_terms(lexicon_terms: DataFrame) -> DataFrame:
    """``(term, valence)`` for the lexicon entries that are single tokens."""
    return (lexicon_terms
            .filter(~F.col("term").rlike(WHITE_SPACE))
            .select("term", F.col("valence").cast("double").alias("valence")))


def _modifier_code(key: Column) -> Column:
    return (F.when(key.isin(*BOOSTERS_UP), F.lit(CODE_UP))
            .when(key.isin(*BOOSTERS_DOWN), F.lit(CODE_DOWN))
            .when(key.isin(*NEGATIONS), F.lit(CODE_NEGATION))
            .otherwise(F.lit(CODE_NONE)))


def _shift(arr: str, k: int) -> Column:
    """``arr`` moved right by ``k`` places, padded with CODE_NONE."""
    n = F.size(F.col(arr))
    pad = F.array_repeat(F.lit(CODE_NONE), F.least(F.lit(k), n))
    return F.concat(pad, F.slice(F.col(arr), 1, F.greatest(n - k, F.lit(0))))


def token_rows(df: DataFrame, key_cols: Sequence[str], text_col: str,
               lexicon: DataFrame, carry: Sequence[str] = (), both: bool = False) -> DataFrame:
    """One row per lexicon hit plus one sentinel row (``pos = -1``) per document.

    Hit rows hold ``pos`` (0-based token position), ``tok``, ``term``,
    ``valence`` and the contribution ``v`` after all rules. Sentinel rows hold
    the document's ``carry`` columns in ``_attrs``. Every row holds the key
    columns and the per-document values ``_excl`` and ``_null``.

    With ``both``, a token that equals one term by its key and another by its
    lower-cased form has a row for each: the second one's ``behind`` names the
    first, without which it would count.
    """
    key_cols = list(key_cols)
    text = F.col(text_col)
    base = df.select(
        *key_cols,
        F.struct(*[F.col(c) for c in carry]).alias("_attrs") if carry else F.lit(None).alias("_attrs"),
        text.isNull().alias("_null"),
        F.coalesce(text.rlike(r"\p{Ll}"), F.lit(False)).alias("_lower"),
        F.least(F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))),
                F.lit(MAX_EXCLAMATIONS)).alias("_excl"),
        F.coalesce(ws_tokens(text), F.array().cast("array<string>")).alias("_toks"),
    )
    attrs_type = base.schema["_attrs"].dataType
    if isinstance(attrs_type, T.NullType):
        attrs_type = T.StringType()
    # One projection per dependency level: each array is built once and read
    # by the next level from a column.
    base = base.withColumn("_keys", F.transform("_toks", token_key))
    base = base.withColumns({
        "_codes": F.transform("_keys", _modifier_code),
        "_but": F.array_position("_keys", CONTRAST_WORD).cast("int")})
    base = base.withColumns({f"_c{k}": _shift("_codes", k) for k in (1, 2, 3)})
    zipped = F.arrays_zip("_toks", "_keys", "_c1", "_c2", "_c3")
    items = F.transform(zipped, lambda z, i: F.struct(
        i.alias("pos"), z["_toks"].alias("tok"), z["_keys"].alias("key"),
        z["_c1"].alias("c1"), z["_c2"].alias("c2"), z["_c3"].alias("c3"),
        F.lit(None).cast(attrs_type).alias("attrs")))
    sentinel = F.struct(
        F.lit(-1).alias("pos"), F.lit(None).cast("string").alias("tok"),
        F.lit(None).cast("string").alias("key"), F.lit(None).cast("int").alias("c1"),
        F.lit(None).cast("int").alias("c2"), F.lit(None).cast("int").alias("c3"),
        F.col("_attrs").cast(attrs_type).alias("attrs"))
    rows = base.select(
        *key_cols, "_null", "_lower", "_excl", "_but",
        F.explode(F.concat(items, F.array(sentinel))).alias("t"))
    rows = rows.select(*key_cols, "_null", "_lower", "_excl", "_but", "t.*")

    lex = lexicon
    by_key = lex.select(F.col("term").alias("_kt"), F.col("valence").alias("_kv"))
    by_lower = lex.select(F.col("term").alias("_lt"), F.col("valence").alias("_lv"))
    joined = (rows
              .join(by_key, F.col("key") == F.col("_kt"), "left")
              .join(by_lower, (F.lit(both) | F.col("_kt").isNull()) & (F.lower(F.col("tok")) == F.col("_lt")), "left"))
    if both:
        hit = F.struct(F.coalesce("_kt", "_lt").alias("term"), F.coalesce("_kv", "_lv").alias("valence"),
                       F.lit(None).cast("string").alias("behind"))
        second = F.struct(F.col("_lt").alias("term"), F.col("_lv").alias("valence"), F.col("_kt").alias("behind"))
        hits = F.when(F.col("_kt") != F.col("_lt"), F.array(hit, second)).otherwise(F.array(hit))
        found = joined.select(*rows.columns, F.explode(hits).alias("_hit")).select(*rows.columns, "_hit.*")
        return _with_contribution(found.filter(F.col("term").isNotNull() | (F.col("pos") == -1)))
    rows = (joined
            .select(*[c for c in rows.columns],
                    F.coalesce("_kt", "_lt").alias("term"), F.coalesce("_kv", "_lv").alias("valence"))
            .filter(F.col("term").isNotNull() | (F.col("pos") == -1)))
    return _with_contribution(rows)


def _boost(code: Column, v: Column, scale: float) -> Column:
    b = F.when(code == CODE_UP, F.lit(BOOST)).when(code == CODE_DOWN, F.lit(-BOOST)).otherwise(F.lit(0.0))
    return v + b * F.signum(v) * F.lit(scale)


def _with_contribution(rows: DataFrame) -> DataFrame:
    """Add ``v``: the hit's valence after the caps, degree, negation and contrast rules.

    Each rule is a projection of its own, so the sign of the previous value is
    read from a column instead of re-deriving the whole chain.
    """
    tok = F.col("tok")
    val = F.col("valence")
    caps = (F.upper(tok) == tok) & (F.lower(tok) != tok) & F.col("_lower")
    rows = rows.withColumn("_v", val + F.when(caps, F.lit(CAPS_BOOST) * F.signum(val)).otherwise(F.lit(0.0)))
    for code, scale in zip(("c1", "c2", "c3"), DISTANCE_SCALE):
        rows = rows.withColumn("_v", _boost(F.col(code), F.col("_v"), scale))
    v = F.col("_v")
    for code in ("c1", "c2", "c3"):
        v = v * F.when(F.col(code) == CODE_NEGATION, F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
    but = F.col("_but")
    position = F.col("pos") + 1
    v = v * (F.when((but > 0) & (position < but), F.lit(BEFORE_CONTRAST))
             .when((but > 0) & (position > but), F.lit(AFTER_CONTRAST))
             .otherwise(F.lit(1.0)))
    return rows.withColumn("v", F.when(F.col("pos") >= 0, v)).drop("_v")


def compound(total: Column, exclamations: Column) -> Column:
    """Normalised score of a valence sum, with the exclamation emphasis."""
    s = total + F.signum(total) * (F.lit(EXCLAMATION_BOOST) * exclamations)
    return F.round(s / F.sqrt(s * s + F.lit(NORMALIZE_ALPHA)), 4)


def score_lexicon(df: DataFrame, key_cols: Sequence[str], text_col: str,
                  lexicon: DataFrame, carry: Sequence[str] = (),
                  out: str = "sentiment") -> DataFrame:
    """Score each row of ``df``; one output row per distinct key.

    ``key_cols`` must identify rows. The result holds the keys, the ``carry``
    columns and ``out``.
    """
    rows = token_rows(df, key_cols, text_col, lexicon, carry)
    agg = rows.groupBy(*key_cols).agg(
        F.sum(F.col("v").cast(SUM_TYPE)).cast("double").alias("_sum"),
        F.count("v").alias("_hits"),
        F.max("_excl").alias("_excl"),
        F.max(F.col("_null").cast("int")).alias("_null"),
        # One aggregate per column, so that Spark leaves out those that nobody reads, long texts among them.
        *[F.first(F.col("attrs")[c], ignorenulls=True).alias(f"_carried_{c}") for c in carry],
    )
    score = (F.when(F.col("_null") == 1, F.lit(None).cast("double"))
             .when(F.col("_hits") == 0, F.lit(0.0))
             .otherwise(compound(F.col("_sum"), F.col("_excl").cast("double"))))
    cols = [F.col(c) for c in key_cols] + [F.col(f"_carried_{c}").alias(c) for c in carry]
    return agg.select(*cols, (score + F.lit(0.0)).alias(out))


def score_rows(df: DataFrame, text_col: str, lexicon: DataFrame,
               out: str = "sentiment") -> DataFrame:
    """Score every row of an unkeyed DataFrame, keeping all its columns.

    Rows get a generated id for the regrouping; repeated rows stay separate.
    """
    carry = [c for c in df.columns]
    with_id = df.withColumn("_rid", F.monotonically_increasing_id())
    return score_lexicon(with_id, ["_rid"], text_col, lexicon, carry, out).drop("_rid")


def hit_summary(df: DataFrame, key_cols: Sequence[str], text_col: str,
                lexicon: DataFrame) -> DataFrame:
    """Per row: ``tokens``, ``hits``, ``positive_hits``, ``negative_hits`` and
    ``raw_sum`` (lexicon valences with no rules). Null text counts as empty."""
    counted = df.withColumn("_ntok", F.coalesce(F.size(ws_tokens(F.col(text_col))), F.lit(0)))
    rows = token_rows(counted, key_cols, text_col, lexicon, carry=("_ntok",))
    hit = F.col("pos") >= 0
    agg = rows.groupBy(*key_cols).agg(
        F.first(F.col("attrs")["_ntok"], ignorenulls=True).cast("long").alias("tokens"),
        F.count(F.when(hit, 1)).alias("hits"),
        F.count(F.when(hit & (F.col("valence") > 0), 1)).alias("positive_hits"),
        F.count(F.when(hit & (F.col("valence") < 0), 1)).alias("negative_hits"),
        F.coalesce(F.sum(F.when(hit, F.col("valence").cast(SUM_TYPE))), F.lit(0)).cast("double")
        .alias("raw_sum"))
    return agg.withColumn("raw_sum", F.col("raw_sum") + F.lit(0.0))


def term_counts(df: DataFrame, key_cols: Sequence[str], text_col: str,
                lexicon: DataFrame) -> DataFrame:
    """Per row and matched term: ``occurrences`` and the term's ``valence``."""
    rows = token_rows(df, key_cols, text_col, lexicon).filter(F.col("pos") >= 0)
    return rows.groupBy(*key_cols, "term").agg(
        F.count(F.lit(1)).alias("occurrences"), F.first("valence").alias("valence"))
