"""Mixing document sources to target weights, with a cap on how often a source repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import read_table, written

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_EPOCHS = 2
#: Each source is cut into this many parts of random order, so that a large one spreads over tasks.
PARTS = 1024

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Split ``share`` times all words over the sources by weight, none above its cap.

    ``sizes`` has one row per source: ``source, source_size``. Weights repeat in
    the order of the source names, null last. A source that reaches ``max_epochs``
    times its size stays there, and the others share the excess by weight. The
    sources fill up in the order of cap over weight, so one pass in that order
    finds the common level of those that are not full.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    filling = Window.orderBy("ratio", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(by_name) - 1,
                                                                         F.lit(len(weights))) + 1)
    level = (F.col("budget") - F.coalesce("full_before", F.lit(0.0))) / F.col("weight_left")
    return (sizes.withColumns({"weight": weight, "cap": F.col("source_size") * float(max_epochs)})
            .withColumns({"ratio": F.col("cap") / F.col("weight"),
                          "budget": F.sum("source_size").over(everything) * float(share)})
            .withColumns({"full_before": F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)),
                          "weight_left": F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))})
            .withColumn("level", F.max(F.when(level <= F.col("ratio"), level)).over(everything))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")))
            .select("source", "source_size", "target"))


def mix(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add to every document how much of it the mix takes, as a struct ``mix``.

    Fields: ``size`` (words), ``source_size``, ``target`` (of its source) and
    ``taken`` (words, repeats counted). Every document of a source is taken
    whole as often as the target allows. The rest of the target goes to
    documents in a seeded random order; the last of these counts in part, so
    that the words taken equal the rounded target. Null and empty texts have no
    words and are taken 0 times. A column named ``mix`` is replaced.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    placed = documents.drop("mix").withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "_order": order,
        "_part": F.pmod(F.shiftright(order, 40), F.lit(PARTS)), "_size": F.coalesce(F.regexp_count("text", F.lit(WORD)).cast("long"), F.lit(0))})
    parts = written(placed.groupBy("_source", "source", "_part").agg(F.sum("_size").alias("part_size")), "source-parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    plan = (parts.withColumn("skipped", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
            .join(targets.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source"),
                  "_source")
            .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size")))
                        .otherwise(0))
            .withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
            .drop("source", "part_size"))
    running = Window.partitionBy("_source", "_part").orderBy("_order", "doc_id", "_size").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = F.col("skipped") + F.coalesce("_earlier", F.lit(0))
    extra = F.greatest(F.lit(0), F.least(F.col("_size"), F.col("rest") - earlier))
    return (placed.join(plan, ["_source", "_part"]).withColumn("_earlier", F.sum("_size").over(running))
            .withColumn("mix", F.struct(F.col("_size").alias("size"), "source_size", "target",
                                        (F.col("whole") * F.col("_size") + extra).cast("long").alias("taken")))
            .select(*(F.col(f"`{c}`") for c in documents.columns if c != "mix"), "mix"))


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, to the nearest whole time."""
    times = F.when(F.col("mix.size") > 0, F.round(F.col("mix.taken") / F.col("mix.size"))).otherwise(0).cast("int")
    return (mix(documents, seed).withColumn("mix", F.explode(F.array_repeat(F.lit(1), times))).drop("mix"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mix(read_table(spark, data_dir, "documents")).select("doc_id", "mix.*")
