"""Ranking score files while a scorer still writes them.

Score rows arrive as a stream of ``request, path, title, url, sentiment``. Each
micro-batch ranks again only the requests that it has rows for: their last
ranking and the new rows give the next one, with the request's mean. A small
table says which batch ranked each request last. The trigger bounds how often
that happens. Only the stream's own checkpoint remembers which files were read;
a replayed batch replaces its own ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonerank.operators.ranking import rank_unbounded
from tonerank.operators.summary import round3
from tonerank.sources.folders import newest_batch

REFRESH = "3 seconds"
ROW = ["request", "path", "title", "url", "sentiment"]
RANKING = "request string, path string, rank long, title string, url string, sentiment double, mean_sentiment double"


def rank_observed(rows: DataFrame) -> DataFrame:
    """Rank score rows per request (nulls last; ties by url, title, path) with means."""
    means = rows.groupBy("request").agg(round3(F.avg("sentiment")).alias("mean_sentiment"))
    ranked = rank_unbounded(rows, ["request"],
                            [F.col("sentiment").desc_nulls_last(), F.col("url").asc_nulls_first(),
                             F.col("title").asc_nulls_first(), F.col("path").asc_nulls_first()])
    return (ranked.join(means, "request")
            .select("request", "path", "rank", "title", "url", "sentiment", "mean_sentiment"))


class ScoreObserver:
    """Keeps rankings under ``out_dir``, a folder per batch id in each table.

    ``rows`` holds a batch's score rows, ``rankings`` the requests that it ranked
    again, and ``versions`` the batch that ranked each request last.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")

    def _versions(self, before: int | None = None) -> DataFrame:
        batch = newest_batch(self.spark, f"{self.out}/versions", before)
        schema = "request string, batch_id long"
        if batch is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.out}/versions/batch_id={batch}/")

    def _rankings(self, versions: DataFrame) -> DataFrame:
        """The stored rankings that ``versions`` names; folders of other batches are not read."""
        batches = [r.batch_id for r in versions.select("batch_id").distinct().collect()]
        if not batches:
            return self.spark.createDataFrame([], RANKING)
        stored = (self.spark.read.schema(f"{RANKING}, batch_id long").option("basePath", f"{self.out}/rankings")
                  .parquet(*(f"{self.out}/rankings/batch_id={n}" for n in batches)))
        return stored.join(versions, ["request", "batch_id"], "left_semi").drop("batch_id")

    def ranking(self) -> DataFrame:
        """All requests as ranked last."""
        return self._rankings(self._versions()).drop("path")

    def observe(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch and rank its requests again."""
        path = {t: f"{self.out}/{t}/batch_id={batch_id}" for t in ("rows", "rankings", "versions")}
        batch.select(*ROW).write.mode("overwrite").parquet(path["rows"])
        new = self.spark.read.schema(batch.select(*ROW).schema).parquet(path["rows"])
        changed = new.select("request").distinct()
        before = self._versions(batch_id)
        old = self._rankings(before.join(changed, "request", "left_semi"))
        rank_observed(old.select(*ROW).unionByName(new)).write.mode("overwrite").parquet(path["rankings"])
        versions = before.join(changed, "request", "left_anti").unionByName(
            changed.withColumn("batch_id", F.lit(batch_id).cast("long")))
        versions.coalesce(1).write.mode("overwrite").parquet(path["versions"])

    def start(self, rows: DataFrame, trigger: dict | None = None):
        return (rows.select(*ROW).writeStream.foreachBatch(self.observe)
                .option("checkpointLocation", f"{self.out}/checkpoint")
                .trigger(**(trigger or {"processingTime": REFRESH})).start())

    def run_available(self, rows: DataFrame) -> DataFrame:
        """Take in what has appeared so far and return the complete ranking."""
        self.start(rows, {"availableNow": True}).awaitTermination()
        return self.ranking()
