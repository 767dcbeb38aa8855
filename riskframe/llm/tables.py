"""Reading the corpus tables and writing intermediate results to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import scratch_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage, so that work done once survives lost executors and is
    not repeated by each later job.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
