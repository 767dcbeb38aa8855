"""Watch scores and decisions: weekly volume, ranking power and drift, fairness, expected loss."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.evaluation import decide, roc_auc

#: Lower edges of the score bands that drift is measured on; the first also takes anything below.
BAND_EDGES = [i / 10 for i in range(10)]


def monday_of(timestamp: str) -> Column:
    """The Monday, in UTC, on or before a timestamp."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))
    return F.date_sub(F.next_day(day, "Mon"), 7)


def weekly_monitoring(scores: DataFrame, labels: DataFrame, model: str = "MODEL_NAME", key: str = "SK_ID_CURR",
                      score: str = "SCORE", label: str = "TARGET") -> DataFrame:
    """Per model and week: scored and failed records, mean score, ROC AUC and drift.

    Records delivered more than once count once. Drift is the population stability index
    against the model's first week with a score; every band gets half a record more, so that
    an empty band doesn't make it infinite.
    """
    group = [model, "week"]
    records = scores.distinct().withColumn("week", monday_of("SCORED_AT"))
    band = reduce(lambda total, edge: total + (F.col(score) >= edge).cast("int"), BAND_EDGES[1:], F.lit(0))
    weeks = records.withColumn("_band", band).groupBy(*group).agg(
        F.count(score).alias("scored"), F.count_if(F.col(score).isNull()).alias("failed"), F.avg(score).alias("mean_score"),
        F.array(*[F.count_if(F.col("_band") == i) for i in range(len(BAND_EDGES))]).alias("_bands"))
    share = F.transform("_bands", lambda n: (n + 0.5) / (F.col("scored") + 0.5 * len(BAND_EDGES)))
    shares = weeks.withColumn("_share", F.when(F.col("scored") > 0, share))
    # One row per model and week from here on.
    first = F.first("_share", ignorenulls=True).over(
        Window.partitionBy(model).orderBy("week").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    terms = F.zip_with("_share", first, lambda p, q: (p - q) * F.ln(p / q))
    drift = shares.withColumn("psi", F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
    labelled = records.where(F.col(score).isNotNull()).select(*group, key, score).join(
        labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("y")), key)
    auc = roc_auc(labelled, group, score_col=score).select(*group, F.col("roc_auc").alias("auc"))
    return drift.join(auc, group, "left").select(*group, "scored", "failed", "mean_score", "auc", "psi")


def decision_rates(scored: DataFrame, attributes: Sequence[str], threshold: float = 0.5, model: str = "MODEL_NAME",
                   score: str = "SCORE", label: str = "y") -> DataFrame:
    """Per model and group of applicants: who is accepted, and which good and bad applicants are refused.

    ``scored`` has one row per model and applicant. Each attribute splits all of them into
    groups, a missing value being a group of its own. ``accept_ratio`` compares a group with the
    most accepted group of the same attribute.
    """
    refused = decide(score, threshold)
    groups = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("group_value"))
                                 for a in attributes]))
    rates = (scored.select(model, F.col(label).alias("_y"), refused.alias("_refused"), groups.alias("_group"))
             .groupBy(model, "_group.attribute", "_group.group_value")
             .agg(F.count(F.lit(1)).alias("applicants"), F.avg(1 - F.col("_refused")).alias("accept_rate"),
                  F.avg(F.when(F.col("_y") == 0, F.col("_refused"))).alias("good_reject_rate"),
                  F.avg(F.when(F.col("_y") == 1, F.col("_refused"))).alias("bad_reject_rate")))
    best = F.max("accept_rate").over(Window.partitionBy(model, "attribute"))
    return rates.withColumn("accept_ratio", F.try_divide("accept_rate", best))


def calibration_table(scored: DataFrame, model: str = "MODEL_NAME", score: str = "SCORE", label: str = "y") -> DataFrame:
    """Default rate that never falls as the score rises, least squares from the known outcomes.

    Rows are steps: a probability holds from its score up to the next one. Applicants of one
    score are counted before the fit. Probabilities are ratios of counts that rise from step to
    step, so n applicants give fewer than about n ** (2 / 3) steps, which is what a fit gathers.
    """
    spark = scored.sparkSession
    known = scored.where(F.col(label).isNotNull()).groupBy(model, score).agg(
        F.avg(F.col(label).cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("weight"))
    known = known.withColumn("features", array_to_vector(F.array(F.col(score)))).persist()
    steps = []
    for (name,) in known.select(model).distinct().collect():
        fit = IsotonicRegression(labelCol="rate", weightCol="weight").fit(known.where(F.col(model).eqNullSafe(F.lit(name))))
        steps.append(pd.DataFrame({model: name, score: fit.boundaries.toArray(), "default_probability": fit.predictions.toArray()}))
    known.unpersist()
    schema = f"{model} string, {score} double, default_probability double"
    return spark.createDataFrame(pd.concat(steps), schema) if steps else spark.createDataFrame([], schema)


def calibrated(scores: DataFrame, calibration: DataFrame, model: str = "MODEL_NAME", score: str = "SCORE") -> DataFrame:
    """Add ``default_probability``: the step each score stands on, the lowest one for scores below all steps."""
    tables = {name: (part[score].to_numpy(), part["default_probability"].to_numpy())
              for name, part in calibration.toPandas().sort_values(score, kind="stable").groupby(model)}
    shared = scores.sparkSession.sparkContext.broadcast(tables)

    @F.pandas_udf("double")
    def step(names: pd.Series, values: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=values.index)
        for name, rows in values.groupby(names):
            if name in shared.value:
                edges, rates = shared.value[name]
                out[rows.index] = rates[np.maximum(np.searchsorted(edges, rows.to_numpy(), side="right") - 1, 0)]
        return out

    probability = step(F.col(model), F.col(score))
    return scores.withColumn("default_probability", F.nanvl(probability, F.lit(None).cast("double")))
