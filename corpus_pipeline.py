"""From raw documents to shards of training tokens, in five stages.

Each stage takes the documents that the one before it kept, stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import decontamination, mixing, ngram_join, token_output, toxicity
from riskframe.llm.tables import read_table, written
from riskframe.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model fitted on the labels of the corpus finds harmless."""
    model = toxicity.fit(toxicity.training_sample(read_table(spark, sf_dir, "documents"),
                                                  read_table(spark, sf_dir, "labels")))
    return docs.where(toxicity.score(model, F.col("text"), spark) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Ids may be missing or repeated, so id and text together tell documents apart.
    """
    keyed = docs.withColumn("document_key", F.xxhash64("doc_id", "text"))
    groups = ngram_join.similar_documents(keyed.select(F.col("document_key").alias("doc_id"), "text"))
    members = (groups.select(F.col("doc_id").alias("document_key"), "component_id")
               .join(keyed.select("document_key", "doc_id").distinct(), "document_key"))
    kept = (members.groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document_key")).alias("first"),
                 F.min("document_key").alias("low"), F.max("document_key").alias("high"))
            .where("low <> high").select("component_id", F.col("first.document_key").alias("kept")))
    others = members.join(kept, "component_id").where("document_key <> kept").select("document_key")
    return keyed.join(others, "document_key", "left_anti").dropDuplicates(["document_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark passage."""
    return docs.where(F.size(decontamination.leaks(F.col("text"), read_table(spark, sf_dir, "benchmark"))) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards in training order and return the list of sequences in them."""
    path = scratch_dir(spark, "training-order")
    token_output.write_training_order(docs, path)
    return token_output.read_training_order(spark, path, with_tokens=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
