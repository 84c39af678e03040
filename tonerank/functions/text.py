"""Text splitting shared by search, scoring and sentences, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tab, newline, vertical tab, form feed, return, space,
# next line, no-break space and the other space separators).
WHITE_SPACE = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
# A word for search: a maximal run of Unicode letters and digits.
WORD = r"[\p{L}\p{N}]+"
# Characters stripped from both ends of a token to form its lookup key.
EDGE_PUNCTUATION = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def ws_tokens(text: Column) -> Column:
    """Non-empty pieces of ``text`` split at white space; null for null."""
    return F.filter(F.split(text, WHITE_SPACE + "+"), lambda t: t != F.lit(""))


def token_key(token: Column) -> Column:
    """Lower-cased token without non-alphanumeric characters at either end."""
    return F.regexp_replace(F.lower(token), EDGE_PUNCTUATION, "")


def words(text: Column) -> Column:
    """Maximal runs of letters and digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"), 1)


# Sentence ends: a run of '.', '!' or '?' followed by white space, except a
# lone '.' closing a one-letter token (an initial) or one of these
# abbreviations (compared without case).
ABBREVIATIONS = ("e.g", "i.e", "etc", "st", "mr", "mrs", "dr", "approx", "vs")


def _sentence_break() -> str:
    abbrev = "|".join(a.replace(".", r"\.") for a in ABBREVIATIONS)
    start = r"(?:^|" + WHITE_SPACE + ")"
    return ("(?i)(?<=[.!?])"
            + r"(?<!" + start + r"\p{L}\.)"
            + r"(?<!" + start + "(?:" + abbrev + r")\.)"
            + WHITE_SPACE + "+")


SENTENCE_BREAK = _sentence_break()


def sentences(text: Column) -> Column:
    """Ordered, trimmed, non-empty sentences of ``text`` (punctuation kept)."""
    pieces = F.split(text, SENTENCE_BREAK)
    edges = "^" + WHITE_SPACE + "+|" + WHITE_SPACE + "+$"
    trimmed = F.transform(pieces, lambda s: F.regexp_replace(s, edges, ""))
    return F.filter(trimmed, lambda s: s != F.lit(""))
