"""Find secrets in texts, scanning each distinct text once per rule version.

A ledger keeps, for every content hash, which rule versions have scanned it
and what they found. A run hashes all texts, scans only what the ledger lacks,
appends the findings and joins them back to every row that holds the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern``'s leftmost matches count if group ``value`` has ``least`` characters."""

    kind: str
    pattern: str
    least: int
    value: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


#: Assigned passwords and tokens, cloud access keys, long hexadecimal strings.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", "AKIA[A-Z0-9]{14,}", 18),
    Rule("hex", "[0-9a-f]{16,}", 16),
)
LEDGER = "blob string, rules array<string>, found array<struct<start:int,place:int,kind:string,end:int>>"


def _pieces(text: Column, rule: Rule, place: int) -> Column:
    """Each match of ``rule`` with the characters up to its start, up to its end, and of its value.

    A match is taken together with what lies between it and the match before,
    so that these pieces follow each other from the start of the text. The
    leading anchor ties each to the end of the last; without it, the search
    would read the rest of the text again from every character after the last
    match.
    """
    whole = rf"(?s)\G(.*?)(?:{rule.pattern})"
    lengths = [F.transform(F.regexp_extract_all(text, F.lit(whole), F.lit(g)), F.length)
               for g in (1, 0, *([rule.value + 1] if rule.value else []))]
    pieces = F.transform(F.arrays_zip(*lengths), lambda p, i: F.struct(
        F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), i.alias("i"),
        p["0"].alias("gap"), p["1"].alias("whole"),
        (p["2"] if rule.value else p["1"] - p["0"]).alias("value")))
    return F.when(text.rlike(rule.pattern), pieces)


def scan_texts(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for distinct texts: ``blob``, ``text`` and ``seen``, the keys of rules to leave out."""
    pieces = [F.when(~F.array_contains("seen", r.key), _pieces(F.col("text"), r, k)) for k, r in enumerate(rules)]
    none = F.array().cast("array<struct<place:int,kind:string,i:int,gap:int,whole:int,value:int>>")
    rows = blobs.select("blob", F.array_except(F.array(*[F.lit(r.key) for r in rules]), "seen").alias("rules"),
                        F.explode_outer(F.concat(*[F.coalesce(p, none) for p in pieces])).alias("p"))
    upto = F.sum("p.whole").over(Window.partitionBy("blob", "p.kind").orderBy("p.i"))
    least = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.least)])
    hit = F.when(F.col("p.value") >= least[F.col("p.kind")], F.struct(
        (F.col("upto") - F.col("p.whole") + F.col("p.gap")).cast("int").alias("start"), F.col("p.place").alias("place"),
        F.col("p.kind").alias("kind"), F.col("upto").cast("int").alias("end")))
    return (rows.withColumn("upto", upto).groupBy("blob", "rules")
            .agg(F.sort_array(F.collect_list(hit)).alias("found")))


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``found`` to every row of ``docs``: the secrets in its ``text``.

    ``found`` is an array of structs in the order of start and rule; ``start``
    and ``end`` count code points, the end exclusive. A null text holds none.
    Repeated rows and null ids stay as they are, and other columns are kept;
    a column named ``found`` is replaced.

    ``ledger`` is a folder on shared storage, made if it is missing. A run
    that fails leaves the ledger as it was; a run of the same input again
    scans nothing.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    known = _known(spark, ledger, rules)
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    blobs = docs.select(blob.alias("blob"), "text").groupBy("blob").agg(F.first("text").alias("text"))
    keys = F.array(*[F.lit(r.key) for r in rules])
    new = (blobs.join(known.select("blob", "seen"), "blob", "left")
           .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
           .where(F.size(F.array_except(keys, "seen")) > 0))
    scan_texts(new, rules).write.mode("append").parquet(ledger)
    found = _known(spark, ledger, rules).where(F.size("found") > 0).select("blob", "found")
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    return (docs.drop("found").select(F.struct("*").alias("doc"), blob.alias("blob")).join(found, "blob", "left")
            .select("doc.*", F.coalesce("found", none).alias("found")))


def _known(spark: SparkSession, ledger: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Per blob, the current rule versions that have scanned it and their findings."""
    keys = F.array(*[F.lit(r.key) for r in rules])
    current = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.key)])
    rows = spark.read.schema(LEDGER).parquet(ledger).select(
        "blob", F.array_intersect("rules", keys).alias("rules"),
        F.filter("found", lambda f: F.array_contains("rules", current[f["kind"]])).alias("found"))
    return rows.groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"))


def redacted(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """``text`` with each run of found secrets replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, f: Column) -> Column:
        fresh = f["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, F.greatest(f["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], f["end"]).alias("at"),
                        F.concat(done["out"], gap, F.when(fresh, mark).otherwise("")).alias("out"))

    return F.when(F.size(found) == 0, text).otherwise(F.aggregate(found, start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text)))))


def redact_documents(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced and ``n_chars``, if there, brought up to date."""
    others = docs.drop("text").columns
    rows = find_secrets(docs.select("text", F.struct(*[docs[f"`{c}`"] for c in others]).alias("rest")), ledger)
    text = redacted(F.col("text"), F.col("found"))
    columns = {c: F.col("rest").getField(c) for c in others} | {"text": text}
    if "n_chars" in others:
        columns["n_chars"] = F.when(F.size("found") == 0, columns["n_chars"]).otherwise(F.length(text))
    return rows.select(*[columns[c].alias(c) for c in docs.columns])
