"""Counts, means and extremes per request that follow a stream of scores, corrections included.

A line may be scored more than once, as a copy that landed earlier can arrive
later. Keyed state remembers, for every landed file, which copy of each line
counts. A copy that replaces another one sends two changes on: the old score
taken back and the new one added. Everything after that only applies changes:

* totals per request are sums, to which changes are added;
* the extremes keep a reserve below the best ``TOP_K``. A row taken back is
  followed by the next of the reserve. Once the reserve is used up, those
  requests alone are ranked again from the stored changes.

Every batch writes a new version of these small tables under its batch id; a
batch id that is already there is not applied again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tonerank.operators.ranking import rank_bounded
from tonerank.sources.folders import committed, newest_batch

IDENTITY = ["request", "file_name", "line_no"]
ROW = [*IDENTITY, "title", "url", "sentiment"]
CHANGES = "request string, file_name string, line_no int, title string, url string, sentiment double, change int"
TOTALS = "request string, rows long, scored long, neutral long, total decimal(38,12)"
EXTREMES = f"{CHANGES.removesuffix(', change int')}, rank long, side string"
TOP_K, RESERVE = 10, 40
NEUTRAL_BELOW = 0.25
REFRESH = {"processingTime": "3 seconds"}
#: Keeps state on the executors' disks instead of in their memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def file_number(file_name):
    """The running count N of a file named ``N.json``."""
    return F.regexp_extract(file_name, r"^(\d+)", 1).try_cast("long")


def _plain(value):
    return None if pd.isna(value) else value


def choose_copies(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes that new copies of one file's lines bring about.

    The state holds, for each line, the landing time, beginning and hash of
    the copy that counts, with its title, url and score.
    """
    held = json.loads(state.get[0]) if state.exists else {}
    replaced = {}
    for batch in batches:
        for line, *copy in zip(*(batch[c].tolist() for c in (
                "line_no", "landed", "beginning", "digest", "title", "url", "sentiment")), strict=True):
            copy, line = [*copy[:3], *map(_plain, copy[3:])], str(line)
            old = held.get(line)
            if old is None or copy[:3] < old[:3]:
                replaced.setdefault(line, old)
                held[line] = copy
    state.update((json.dumps(held),))
    rows = [(*key, int(line), *copy[3:], change) for line, old in replaced.items()
            for copy, change in ((old, -1), (held[line], 1)) if copy]
    yield pd.DataFrame(rows, columns=[*ROW, "change"])


def changes_of(copies: DataFrame) -> DataFrame:
    """A stream of scored copies as a stream of changes to the scores that count."""
    return copies.groupBy("request", "file_name").applyInPandasWithState(
        choose_copies, CHANGES, "lines string", "append", GroupStateTimeout.NoTimeout)


def current_rows(changes: DataFrame) -> DataFrame:
    """The rows that ``changes`` leave in place."""
    return changes.groupBy(*ROW).agg(F.sum("change").alias("n")).where("n > 0").drop("n")


def add_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """``totals`` with the changes' scores added or taken back."""
    s, n = F.col("sentiment"), F.col("change").cast("long")
    amount = F.coalesce(s.cast("decimal(38,12)"), F.lit(0))
    moved = changes.select("request", n.alias("rows"), F.when(s.isNotNull(), n).otherwise(0).alias("scored"),
                           F.when(F.abs(s) < NEUTRAL_BELOW, n).otherwise(0).alias("neutral"),
                           F.when(n > 0, amount).otherwise(-amount).cast("decimal(38,12)").alias("total"))
    return totals.unionByName(moved).groupBy("request").agg(
        *(F.sum(c).alias(c) for c in ("rows", "scored", "neutral")), F.sum("total").cast("decimal(38,12)").alias("total"))


def _standing(side: Column) -> Column:
    """What ranks a row on its side, the highest first (ties: file number, line)."""
    score = F.when(side == "positive", F.col("sentiment")).otherwise(-F.col("sentiment"))
    return F.struct(score.alias("score"), (-file_number(F.col("file_name"))).alias("file"), (-F.col("line_no")).alias("line"))


def _ranked(rows: DataFrame) -> DataFrame:
    """The best rows of both sides, reserve included; ``rows`` have a ``side``."""
    return rank_bounded(rows, ["request", "side"], [_standing(F.col("side")).desc()], TOP_K + RESERVE)


def _both_sides(rows: DataFrame) -> DataFrame:
    sides = F.explode(F.array(F.lit("positive"), F.lit("negative")))
    return rows.where("sentiment is not null").select(*ROW, sides.alias("side"))


def add_extremes(kept: DataFrame, scored: DataFrame, changes: DataFrame) -> DataFrame:
    """The ranked rows ``kept`` after ``changes``; ``scored`` counts each request's scores before them.

    Rows that are not kept rank below the last kept one. A new row below it
    is left out too, unless all of its request's rows are kept.
    """
    gone = changes.where("change < 0").select(*IDENTITY)
    new = _both_sides(changes.where("change > 0"))
    last = (kept.groupBy("request", "side").agg(F.min(_standing(F.col("side"))).alias("least"), F.count("*").alias("size"))
            .join(scored, "request").where("size < scored").select("request", "side", "least"))
    new = new.join(last, ["request", "side"], "left").where(
        F.col("least").isNull() | (_standing(F.col("side")) > F.col("least"))).drop("least")
    return _ranked(kept.drop("rank").join(gone, IDENTITY, "left_anti").unionByName(new))


class RunningResults:
    """Results under ``out_dir``: ``changes``, ``totals`` and ``extremes``, a folder per batch id each."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        #: Lines with a score, null ones included, per request.
        self.progress: dict[str, int] = {}

    def _version(self, table: str, schema: str, before: int | None = None) -> DataFrame:
        """The newest version of a table, or the newest from before a batch."""
        batch = newest_batch(self.spark, f"{self.out}/{table}", before)
        if batch is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.out}/{table}/batch_id={batch}")

    def totals(self) -> DataFrame:
        """``request``, ``rows``, ``scored`` (not null), ``neutral`` and the ``total`` of the scores."""
        return self._version("totals", TOTALS)

    def extremes(self) -> DataFrame:
        """The 10 best and worst rows of each request, by ``side`` and ``rank``."""
        return self._version("extremes", EXTREMES).where(F.col("rank") <= TOP_K)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write the next version of every table."""
        path = {t: f"{self.out}/{t}/batch_id={batch_id}" for t in ("changes", "totals", "extremes")}
        if committed(self.spark, path["changes"]):
            changes.write.format("noop").mode("overwrite").save()  # the keyed state takes part in a replay
        else:
            changes.write.mode("overwrite").parquet(path["changes"])
        changes = self.spark.read.schema(CHANGES).parquet(path["changes"])
        before = self._version("totals", TOTALS, batch_id)
        if not committed(self.spark, path["totals"]):
            add_totals(before, changes).coalesce(1).write.mode("overwrite").parquet(path["totals"])
        totals = self.spark.read.schema(TOTALS).parquet(path["totals"])
        if not committed(self.spark, path["extremes"]):
            kept = add_extremes(self._version("extremes", EXTREMES, batch_id), before.select("request", "scored"),
                                changes).persist()
            sizes = kept.groupBy("request").pivot("side", ["positive", "negative"]).count()
            short = totals.join(sizes, "request", "left").where(
                F.least(F.coalesce("positive", F.lit(0)), F.coalesce("negative", F.lit(0))) < F.least("scored", F.lit(TOP_K)))
            short = [r.request for r in short.select("request").collect()]
            if short:
                stored = self.spark.read.schema(f"{CHANGES}, batch_id int").parquet(f"{self.out}/changes")
                again = F.col("request").isin(short)
                kept = kept.where(~again).unionByName(_ranked(_both_sides(current_rows(
                    stored.where(again & (F.col("batch_id") <= batch_id))))))
            kept.write.mode("overwrite").parquet(path["extremes"])
            kept.unpersist()
        self.progress = {r.request: r.rows for r in totals.select("request", "rows").collect()}

    def start(self, copies: DataFrame, trigger: dict | None = None):
        """Follow a stream of scored copies, by default refreshed at most every 3 seconds."""
        self.progress = {r.request: r.rows for r in self.totals().select("request", "rows").collect()}
        name, provider = STATE_STORE
        before = self.spark.conf.get(name)
        self.spark.conf.set(name, provider)  # a query keeps the settings that it started with
        try:
            return (changes_of(copies).writeStream.outputMode("append").foreachBatch(self.apply)
                    .option("checkpointLocation", f"{self.out}/checkpoint").trigger(**(trigger or REFRESH)).start())
        finally:
            self.spark.conf.set(name, before)
