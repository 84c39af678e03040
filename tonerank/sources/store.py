"""A result store keyed by request text, with reuse and replacement.

Layout under the store folder:

* ``data/request_key=<key>/write_id=<id>/...`` rows of each write, where
  ``key`` is ``q`` plus the URL-encoded request: any request text, including
  ``/``, ``..`` and the empty string, is one safe path segment;
* ``manifest/`` one row per write: request, key, writer request id, write id
  and sequence.

A request's current result is the data of its latest manifest row. Replacing a
request appends a new write and a manifest row; an empty result is a manifest
row without data. Nothing is deleted or renamed, so readers never see a half
replaced request, and Spark's commit protocol makes each write appear whole.

Which request rows write is decided declaratively: rows take their turns in
``submitted_at`` order (ties by ``request_id``); a row writes when its request
text is not stored yet or when it forces a rewrite. Only the last writing row
of each text matters for the final store, so one job writes all of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("request", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("writer_id", T.LongType()),
    T.StructField("write_id", T.StringType()),
    T.StructField("seq", T.LongType()),
])


def request_key(request):
    """One safe path segment for any request text.

    URL encoding with spaces as ``%20`` (not ``+``), so decoding a folder name
    gives the key back exactly.
    """
    return F.concat(F.lit("q"), F.replace(F.url_encode(request), F.lit("+"), F.lit("%20")))


class RequestStore:
    """Results stored per exact request text under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def manifest_path(self) -> str:
        return f"{self.path}/manifest"

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except Exception as err:  # a new store has no manifest yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], MANIFEST_SCHEMA)
            raise

    def current(self) -> DataFrame:
        """Latest manifest row of each stored request."""
        m = self.manifest()
        w = Window.partitionBy("request_key").orderBy(F.col("seq").desc())
        return (m.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n"))

    def turns(self, requests: DataFrame) -> DataFrame:
        """What each request row does to the store, and what it finds there after its turn.

        ``requests`` has ``request_id, request, force_rewrite, submitted_at``.
        Returns per row its ``request_id, request, request_key``, ``writes``
        (whether it writes), ``write_id`` (the write that is current after its
        turn) and ``last`` (whether its write stays the current one).
        """
        run = uuid.uuid4().hex
        stored = self.current().select("request_key", F.col("write_id").alias("_stored"))
        turn = Window.partitionBy("request").orderBy("submitted_at", "request_id")
        after = Window.partitionBy("request").orderBy(F.col("submitted_at").desc(), F.col("request_id").desc())
        later = after.rowsBetween(Window.unboundedPreceding, -1)
        own = F.concat(F.lit(f"w{run}-"), F.col("request_id").cast("string"))
        rows = (requests.select("request_id", "request", "force_rewrite", "submitted_at")
                .withColumn("request_key", request_key(F.col("request")))
                .join(stored, "request_key", "left")
                .withColumn("writes", F.col("force_rewrite")
                            | ((F.row_number().over(turn) == 1) & F.col("_stored").isNull())))
        written = F.last(F.when(F.col("writes"), own), ignorenulls=True).over(turn)
        rewritten = F.coalesce(F.max(F.col("writes")).over(later), F.lit(False))
        return (rows.withColumn("write_id", F.coalesce(written, F.col("_stored")))
                .withColumn("last", F.col("writes") & ~rewritten)
                .select("request_id", "request", "request_key", "writes", "write_id", "last"))

    def writers(self, requests: DataFrame) -> DataFrame:
        """The request rows whose result ends up stored, one per request text (see ``turns``)."""
        return self.turns(requests).filter("last").select("request_id", "request", "request_key", "write_id")

    def commit(self, writers: DataFrame) -> None:
        """Publish the writers' writes as the current results of their requests."""
        seq = F.unix_micros(F.current_timestamp())
        (writers.select("request", "request_key", F.col("request_id").alias("writer_id"), "write_id", seq.alias("seq"))
         .coalesce(1).write.mode("append").parquet(self.manifest_path))

    def write(self, writers: DataFrame, results: DataFrame) -> None:
        """Store ``results`` (keyed by ``request_id``) for the given writer rows.

        Rows of ``results`` for other request ids are ignored; writers without
        rows store an empty result.
        """
        data = results.join(writers.select("request_id", "request_key", "write_id"), "request_id")
        data.write.mode("append").partitionBy("request_key", "write_id").parquet(self.data_path)
        self.commit(writers)

    def read(self, columns: str) -> DataFrame:
        """Current rows of every stored request, with ``request`` and ``writer_id``.

        ``columns`` declares the stored ones (``"rank long, page_id long"``),
        so that a store that holds only empty results can be read too.
        """
        current = self.current()
        data = self.spark.read.schema(f"{columns}, request_key string, write_id string").parquet(self.data_path)
        return data.join(current, ["request_key", "write_id"]).drop("request_key", "write_id", "seq")
