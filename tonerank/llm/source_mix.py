"""Mix documents of many sources so that each source gets its target share of words.

Each source's documents stand in a shuffled order and are read as one stream,
up to three times over. The stream is cut into blocks of equal word counts. A
golden-ratio sequence, mapped through the sources' cumulative shares, gives
every slot of the mix a source, and the n-th slot of a source takes its n-th
block, so that any stretch of the mix holds the sources in their proportions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonerank.llm.common import WORD, stored

WEIGHTS = (1, 2, 3)
PASSES = 3
BLOCK_WORDS = 1024
GOLDEN = 0.6180339887498949
#: Rows that one window or rank handles at once.
CHUNK = 50_000
#: Slots of the mix that stay together in one partition.
STRETCH = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = PASSES) -> DataFrame:
    """Add ``target`` to sources with ``source`` and ``source_size``.

    Sources by code point, null last, weigh ``weights`` in turn and share the
    sum of all sizes. No target passes ``most`` times its source's size; what
    is cut off is shared again by weight. With the sources in the order of
    size by weight, those before some point are cut and the rest share one
    level per weight, found with running sums.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), number % len(weights) + 1))
    rows = rows.withColumn("cap", most * F.col("source_size"))
    by = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    every = Window.partitionBy()
    rest = F.sum("source_size").over(every) - F.sum("cap").over(by.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap")
    level = rest / F.sum("weight").over(by.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", level)
    shared = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(every)
    return (rows.withColumn("target", F.least(F.col("cap").cast("double"), shared * F.col("weight")))
            .drop("weight", "cap", "level"))


def _placed(rows: DataFrame, targets: DataFrame, chunks: int) -> DataFrame:
    """Give each row its first word's place in its source's shuffled stream."""
    rows = rows.withColumn("chunk", F.pmod("order", F.lit(chunks)))
    sums = rows.groupBy("source", "chunk").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("s"), F.col("chunk").alias("c"),
                       F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "chunk").orderBy("order", "doc_id", "size", "row").rowsBetween(
        Window.unboundedPreceding, 0)
    rows = rows.withColumn("upto", F.sum("size").over(inside))
    return (rows.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c"))).drop("s", "c")
            .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
            .withColumn("start", F.col("base") + F.col("upto") - F.col("size")).drop("base", "upto", "chunk"))


def _slots(targets: DataFrame, block: int) -> DataFrame:
    """``source``, ``block``, ``slot``: where the mix takes each block, from a golden-ratio sequence."""
    need = targets.select("source", F.ceil(F.round("target") / block).alias("blocks")).where("blocks > 0")
    total, count = need.agg(F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")).first()
    cells = max(1, 4 * count)
    upto = F.sum("blocks").over(Window.orderBy(F.asc_nulls_last("source")))
    shares = need.withColumn("high", upto / total).withColumn("low", (upto - F.col("blocks")) / total)
    shares = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
    points = need.sparkSession.range(total).select(
        F.col("id").alias("slot"), (F.col("id") * GOLDEN - F.floor(F.col("id") * GOLDEN)).alias("x"))
    points = points.withColumn("cell", F.floor(F.col("x") * cells)).join(shares, "cell").where("x >= low and x < high")
    points = points.select("source", "slot", "blocks", F.floor(F.col("slot") / CHUNK).alias("part"))
    inside = F.row_number().over(Window.partitionBy("source", "part").orderBy("slot")) - 1
    counts = points.groupBy("source", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.col("source").alias("s"), F.col("part").alias("p"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return (points.withColumn("n", inside)
            .join(counts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
            .select("source", (F.col("base") + F.col("n")).alias("block"), "slot", "blocks")
            .where("block < blocks").drop("blocks"))


def mix(docs: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The pieces of all documents (``doc_id``, ``text``, ``source``) in the mix.

    Returns a row for each piece: ``row`` (a number of the document's own), ``doc_id``, ``source``, ``size`` (words of
    the document), ``source_size``, ``target``, ``start`` (of the document in
    its source's stream), ``pass`` (0 for the first reading), ``slot`` and
    ``words``. A document that the mix leaves out has one row with null
    ``pass`` and ``slot`` and 0 words. A few blocks for which the sequence has
    no slot left follow at the end of the mix.

    A null text has no words, a null source is a source of its own, repeated
    rows are documents of their own; other columns are ignored. Equal tables
    give equal mixes.
    """
    rows = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("order"),
                              F.monotonically_increasing_id().alias("row")), "sizes")
    count = rows.count()
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    rows = _placed(rows, targets, 1 + count // CHUNK)
    end = F.round("target").cast("long")
    passes = F.transform(F.sequence(F.lit(0), F.lit(PASSES - 1)), lambda p: F.struct(
        p.alias("pass"), (p * F.col("source_size") + F.col("start")).alias("low"),
        F.least(p * F.col("source_size") + F.col("start") + F.col("size"), end).alias("high")))
    rows = rows.withColumn("p", F.explode_outer(F.filter(passes, lambda p: p["low"] < p["high"])))
    blocks = F.sequence(F.floor(F.col("p.low") / block), F.floor((F.col("p.high") - 1) / block))
    rows = rows.withColumn("block", F.explode_outer(blocks))
    words = F.least("p.high", (F.col("block") + 1) * block) - F.greatest("p.low", F.col("block") * block)
    slots = _slots(targets, block).select(F.col("source").alias("s"), F.col("block").alias("b"), "slot")
    last = F.lit(1 << 62) + F.col("block")
    return (rows.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left")
            .select("row", "doc_id", "source", "size", "source_size", "target", "start", "order", F.col("p.pass").alias("pass"),
                    F.when(F.col("block").isNotNull(), F.coalesce("slot", last)).alias("slot"),
                    F.coalesce(words, F.lit(0)).alias("words")))


def words_taken(pieces: DataFrame) -> DataFrame:
    """Per document, repeated ones included, the words that the mix takes, repeats counted, and its first slot."""
    return (pieces.groupBy("row", "doc_id", "source", "size", "source_size", "target", "start", "order")
            .agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each document as often as the mix starts it, whole and with all its columns.

    Stretches of the mix lie in one partition each, in the order of the mix,
    so that every part of the result holds the sources in their proportions.
    Documents of equal ``doc_id`` and text are taken from one of their rows.
    Documents without words are left out.
    """
    starts = mix(docs).where("words > 0").groupBy("order", "start", "pass").agg(F.min("slot").alias("slot"))
    first = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("order")).dropDuplicates(["order"])
    return (first.join(starts, "order").repartition(F.floor(F.col("slot") / STRETCH)).sortWithinPartitions("slot", "start")
            .select("doc.*"))
