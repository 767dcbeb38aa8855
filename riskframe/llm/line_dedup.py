"""Removing lines that many sites repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import read_table, written

#: A line on this many distinct sites is boilerplate.
MIN_SITES = 5
#: Sketches of 2**SKETCH_BITS registers err by less than this share, five standard errors.
SKETCH_BITS = 12
SKETCH_ERROR = 0.08


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines seen on ``min_sites`` sites or more, from ``lines(line, site)``.

    Lines of a single site drop out by comparing their smallest and largest site.
    For the others HyperLogLog sketches merge by aggregation; only where the
    estimate is too near the threshold to decide are the distinct sites counted.
    """
    several = (lines.groupBy("line").agg(F.min("site").alias("low"), F.max("site").alias("high"))
               .where("low <> high").select("line"))
    seen = written(lines.join(several, "line", "left_semi").distinct(), "line-sites")
    spread = seen.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    # One more site either way covers the rounding of small estimates.
    low, high = min_sites * (1 - SKETCH_ERROR) - 1, min_sites * (1 + SKETCH_ERROR) + 1
    near = spread.where(F.col("sites").between(low, high)).select("line")
    exact = (seen.join(near, "line", "left_semi").groupBy("line").agg(F.count("*").alias("sites"))
             .where(F.col("sites") >= min_sites).select("line"))
    return spread.where(F.col("sites") > high).select("line").unionByName(exact)


def remove_widespread_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Drop the lines that ``min_sites`` distinct sites share from every text.

    Adds ``lines_removed``. Lines are compared trimmed; blank lines always stay,
    and a null site counts as one site. A null text stays null with 0 removed.
    Repeated rows are treated alike. Existing columns named ``lines_removed`` are
    replaced.
    """
    documents = documents.drop("lines_removed")
    hashed = F.transform(F.split("text", "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))
    placed = documents.select("doc_id", F.coalesce(F.xxhash64(F.lit(1), site), F.lit(0)).alias("site"),
                              F.explode(hashed).alias("line")).where("line is not null")
    widespread = written(widespread_lines(placed.select("line", "site"), min_sites), "widespread-lines")
    # Per document only the hashes it must lose, at most one per line it has.
    lost = placed.join(widespread, "line").groupBy("doc_id").agg(F.collect_set("line").alias("_lost"))
    kept = F.filter(F.split("text", "\n"), lambda line: (F.trim(line) == "") | ~F.array_contains("_lost", F.xxhash64(F.trim(line))))
    joined = documents.join(lost, "doc_id", "left").withColumn("_kept", F.when(F.col("_lost").isNotNull(), kept))
    return joined.select(
        *(F.coalesce(F.array_join("_kept", "\n"), "text").alias("text") if c == "text" else F.col(f"`{c}`")
          for c in documents.columns),
        F.when(F.col("_kept").isNotNull(), F.size(F.split("text", "\n")) - F.size("_kept")).otherwise(0)
        .alias("lines_removed"))


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    return remove_widespread_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "lines_removed")
