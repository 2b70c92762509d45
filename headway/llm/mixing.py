"""Mixing of sources to target weights by weighted fair queueing.

Every document gets a virtual finish time: the words its source has given up
to and with it, divided by the source's weight. Sorted by that time, the
sources take turns in proportion to their weights, and the mix ends where the
budget is spent. A source that runs out starts again in the same order until
it has been taken ``repeats`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm import common

# Parts into which the shuffled order of a source is cut, so that no task adds up a whole source.
PARTS = 4096


def sizes_in_words(docs: DataFrame) -> DataFrame:
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(common.WORD)), F.lit(0)).cast("long"))


def targets(per_source: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0,
            repeats: float = 3.0) -> DataFrame:
    """Words to take from each source.

    ``per_source`` has one row for each ``source``, with ``source_size``.
    Weights go to sources in the order of their names, null last, and repeat.
    No source is to give more than ``repeats`` times its size; what it can't
    give goes to the others by weight. Sources without words get 0. Adds
    ``weight``, ``target`` and ``finish``, the virtual time at which the mix ends.
    """
    by_name = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    numbered = per_source.withColumn("weight", F.element_at(
        cycle, (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int")))
    # A source is full at this virtual time; those that fill up first are settled first.
    numbered = numbered.withColumn("full_at", F.lit(repeats) * F.col("source_size") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").cast("binary").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    settled = F.coalesce(F.sum(F.lit(repeats) * F.col("source_size")).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * F.lit(share) - settled) / F.sum("weight").over(after)
    leveled = numbered.withColumn("level", level)
    # The first source that is not full when all later ones stand at one level sets the end of the mix.
    end = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return leveled.withColumn("finish", F.coalesce(end, F.max("full_at").over(everything))).select(
        "source", "source_size", "weight", "finish",
        F.least(F.col("finish") * F.col("weight"), F.lit(repeats) * F.col("source_size")).alias("target"))


def taken(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, repeats: int = 3,
          seed: int = 0) -> DataFrame:
    """The virtual finish times at which the mix takes each document.

    ``docs`` has a unique ``doc_id``, ``source`` (null is a source of its own)
    and ``size``. The order within a source is a shuffle by hash, so reruns
    agree. A document is in the mix if at least half of it lies before the
    end, which keeps a source within half a document of its target. Adds
    ``source_size, target, weight, finish``, ``before`` (words of the source
    ahead of the document), ``finishes`` (one time for each round of the source
    in which the document is taken), and ``times``, their number.
    """
    docs = docs.withColumn("place", F.xxhash64(F.lit(seed), "doc_id"))
    docs = docs.withColumn("part", F.shiftrightunsigned("place", 64 - (PARTS.bit_length() - 1)))
    parts = docs.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    parts = parts.select("source", "part", (F.sum("part_size").over(
        Window.partitionBy("source").orderBy("part")) - F.col("part_size")).alias("ahead"))
    goals = targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats)
    parts = parts.alias("p").join(goals.alias("g"), F.col("p.source").eqNullSafe(F.col("g.source"))).select(
        "p.*", "source_size", "weight", "finish", "target")
    within = Window.partitionBy("source", "part").orderBy("place", "doc_id")
    placed = docs.withColumn("inside", F.sum("size").over(within) - F.col("size"))
    placed = placed.alias("d").join(parts.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                                    & (F.col("d.part") == F.col("p.part"))).select(
        "d.*", "source_size", "weight", "finish", "target", (F.col("ahead") + F.col("inside")).alias("before"))
    rounds = F.array(*map(F.lit, range(repeats))).cast("array<int>")
    ahead = lambda turn: turn * F.col("source_size") + F.col("before")
    inside = F.filter(rounds, lambda turn: (F.col("source_size") > 0) & (ahead(turn) + F.col("size") / 2 <= F.col("target")))
    finishes = F.transform(inside, lambda turn: (ahead(turn) + F.col("size")) / F.col("weight"))
    return placed.drop("place", "part", "inside").withColumn("finishes", finishes).withColumn("times", F.size("finishes"))


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, repeats: int = 3,
        seed: int = 0) -> DataFrame:
    """The mixed documents in the order of their virtual finish times.

    ``docs`` has a unique ``doc_id``, ``text`` and ``source``; all its columns
    are returned as they are. A document taken more than once has as many
    rows. Texts without words take no room and are left out. An empty table
    gives an empty one.
    """
    sized = common.store(sizes_in_words(docs.select("doc_id", "source", "text")).drop("text"), "sizes")
    chosen = taken(sized, weights, share, repeats, seed).where("times > 0 and size > 0")
    chosen = chosen.select("doc_id", F.explode("finishes").alias("at")).select(
        F.struct("at", "doc_id").alias("finish"))
    mixed = docs.select("doc_id", F.struct("*").alias("row")).join(
        chosen.select(F.col("finish.doc_id").alias("doc_id"), "finish"), "doc_id")
    return mixed.sort("finish").select("row.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = common.read(spark, sf_dir, "documents").select("doc_id", "source", "text")
    # Counted once; sums by source, by part and in order all read the written sizes.
    sized = common.store(sizes_in_words(docs).drop("text"), "sizes")
    return taken(sized).select("doc_id", "size", "source_size", "target",
                               (F.col("times") * F.col("size")).cast("long").alias("taken"), "source")
