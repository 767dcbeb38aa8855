"""Model evaluation over (group, label, score) tables: curves, AUC, thresholds, money value.

Everything here takes a DataFrame of labelled scores, not a model, so it
applies equally to external score logs and to our own models' predictions.
Scores are first aggregated to one row per distinct score (with positive and
negative counts), and running totals come from :mod:`riskframe.operators.ordering`,
so no curve is ever computed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ordering import cumulative_sums


def latest_scores(scores: DataFrame, group_cols: Sequence[str] = ("MODEL_NAME", "SK_ID_CURR"),
                  time_col: str = "SCORED_AT", score_col: str = "SCORE") -> DataFrame:
    """Latest non-null score per group; a tie on time goes to the higher score.

    A hash aggregate of ``max(struct(time, score))``: partial aggregation
    collapses redelivered copies before the shuffle, and no sort is needed.
    """
    best = (scores.where(F.col(score_col).isNotNull())
            .groupBy(*group_cols)
            .agg(F.max(F.struct(F.col(time_col), F.col(score_col))).alias("_best")))
    return best.select(*group_cols, F.col(f"_best.{score_col}").alias(score_col),
                       F.col(f"_best.{time_col}").alias(time_col))


def score_counts(scored: DataFrame, group_cols: Sequence[str], label_col: str = "y",
                 score_col: str = "SCORE") -> DataFrame:
    """One row per group and distinct score with its positive and negative counts."""
    y = F.col(label_col)
    return scored.groupBy(*group_cols, score_col).agg(
        F.count_if(y == 1).cast("long").alias("pos"),
        F.count_if(y == 0).cast("long").alias("neg"),
    )


def curve_points(scored: DataFrame, group_cols: Sequence[str], label_col: str = "y",
                 score_col: str = "SCORE") -> DataFrame:
    """Per group and distinct score t: tp and fp (rows with score >= t), P and N."""
    g = list(group_cols)
    counts = score_counts(scored, g, label_col, score_col)
    cum = cumulative_sums(counts, g, score_col, ["pos", "neg"], descending=True)
    totals = counts.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # One row per group.
    return cum.join(F.broadcast(totals), g).select(
        *g, F.col(score_col).alias("threshold"),
        F.col("pos_cum").cast("long").alias("tp"), F.col("neg_cum").cast("long").alias("fp"),
        F.col("P").cast("long").alias("P"), F.col("N").cast("long").alias("N"),
        F.col("pos").alias("pos_at"), F.col("neg").alias("neg_at"))


def roc_curve(scored: DataFrame, group_cols: Sequence[str], label_col: str = "y",
              score_col: str = "SCORE") -> DataFrame:
    pts = curve_points(scored, group_cols, label_col, score_col)
    return pts.select(*group_cols, "threshold", "tp", "fp",
                      F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
                      F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"))


def roc_auc(scored: DataFrame, group_cols: Sequence[str], label_col: str = "y",
            score_col: str = "SCORE") -> DataFrame:
    """Exact area under the ROC curve per group; tied scores count half.

    Sum over distinct scores of ``pos(t) * (negatives below t + neg(t) / 2)``,
    divided by ``P * N``.
    """
    g = list(group_cols)
    pts = curve_points(scored, g, label_col, score_col)
    below = F.col("N") - F.col("fp")
    contrib = F.col("pos_at").cast("double") * (below.cast("double")
                                                 + F.col("neg_at").cast("double") / 2)
    agg = pts.groupBy(*g).agg(F.sum(contrib).alias("_u"), F.first("P").alias("positives"),
                              F.first("N").alias("negatives"))
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*g, "positives", "negatives",
                      F.when(pn > 0, F.col("_u") / pn).alias("roc_auc"))


def approx_roc_auc(scored: DataFrame, group_cols: Sequence[str], label_col: str = "y",
                   score_col: str = "SCORE", bins: int = 100_000) -> DataFrame:
    """ROC AUC from equal-width score bins between each group's min and max score.

    Pairs falling in the same bin count half, so the error is bounded by the
    share of positive-negative pairs that share a bin; the bin table has at most
    ``bins`` rows per group whatever the input size.
    """
    g = list(group_cols)
    s = F.col(score_col).cast("double")
    rng = scored.groupBy(*g).agg(F.min(s).alias("_lo"), F.max(s).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = scored.join(F.broadcast(rng), g).withColumn(
        "_bin", F.when(width > 0, F.least(F.floor((s - F.col("_lo")) / width), F.lit(bins - 1)))
        .otherwise(F.lit(0)).cast("long"))
    counts = binned.groupBy(*g, "_bin").agg(
        F.count_if(F.col(label_col) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label_col) == 0).cast("long").alias("neg"))
    w = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    contrib = F.col("pos").cast("double") * (
        F.coalesce(F.sum("neg").over(w), F.lit(0)).cast("double") + F.col("neg") / 2)
    agg = counts.select(*g, "pos", "neg", contrib.alias("_c")).groupBy(*g).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum("_c").alias("_u"))
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*g, F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"),
                      F.when(pn > 0, F.least(F.greatest(F.col("_u") / pn, F.lit(0.0)),
                                             F.lit(1.0))).alias("approx_auc"))


def precision_recall_curve(scored: DataFrame, group_cols: Sequence[str], label_col: str = "y",
                           score_col: str = "SCORE") -> DataFrame:
    """Per group and distinct score t: tp, fp, fn, precision, recall and F1 of class 1."""
    pts = curve_points(scored, group_cols, label_col, score_col)
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    fn = (F.col("P") - F.col("tp"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.when(F.col("P") > 0, tp / F.col("P"))
    out = pts.select(*group_cols, "threshold", "tp", "fp", fn.cast("long").alias("fn"),
                     precision.alias("precision"), recall.alias("recall"))
    p, r = F.col("precision"), F.col("recall")
    return out.withColumn("f1", F.when(p.isNotNull() & r.isNotNull() & ((p + r) != 0),
                                       2 * p * r / (p + r)))


def best_f1_threshold(pr: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group, the threshold of highest non-null F1 (ties to the lowest threshold).

    Groups whose F1 is null everywhere get a row of nulls.
    """
    g = list(group_cols)
    cand = pr.where(F.col("f1").isNotNull()).groupBy(*g).agg(
        F.max(F.struct(F.col("f1"), -F.col("threshold"), F.col("precision"), F.col("recall")))
        .alias("_b"))
    groups = pr.select(*g).distinct()
    return groups.join(cand, g, "left").select(
        *g, (-F.col("_b.col2")).alias("threshold"), F.col("_b.precision").alias("precision"),
        F.col("_b.recall").alias("recall"), F.col("_b.f1").alias("f1"))


def threshold_for_recall(pr: DataFrame, group_cols: Sequence[str], target_recall: float = 0.70
                         ) -> DataFrame:
    """Per group, the threshold whose recall is nearest the target; ties to the lowest threshold."""
    g = list(group_cols)
    dist = F.abs(F.col("recall") - F.lit(target_recall))
    cand = pr.where(F.col("recall").isNotNull()).groupBy(*g).agg(
        F.min(F.struct(dist.alias("d"), F.col("threshold").alias("t"), F.col("precision"),
                       F.col("recall"))).alias("_b"))
    groups = pr.select(*g).distinct()
    return groups.join(cand, g, "left").select(
        *g, F.lit(float(target_recall)).alias("target_recall"),
        F.col("_b.t").alias("threshold"), F.col("_b.precision").alias("precision"),
        F.col("_b.recall").alias("recall"))


def decide(score_col: str, threshold: float):
    """1 (predicted default, reject) when the score is at least the threshold."""
    return F.when(F.col(score_col) >= F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0))


def classification_metrics(scored: DataFrame, group_cols: Sequence[str], threshold: float = 0.5,
                           label_col: str = "y", score_col: str = "SCORE") -> DataFrame:
    g = list(group_cols)
    yhat = F.col(score_col) >= F.lit(float(threshold))
    y = F.col(label_col) == 1
    agg = scored.groupBy(*g).agg(
        F.count_if(y & yhat).cast("long").alias("tp"),
        F.count_if(~y & yhat).cast("long").alias("fp"),
        F.count_if(y & ~yhat).cast("long").alias("fn"),
        F.count_if(~y & ~yhat).cast("long").alias("tn"))
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    return agg.select(
        *g, F.lit(float(threshold)).alias("threshold"), "tp", "fp", "fn", "tn",
        F.try_divide(tp, tp + fp).alias("precision"), F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"))


def confusion_matrix(scored: DataFrame, group_cols: Sequence[str], threshold: float = 0.5,
                     label_col: str = "y", score_col: str = "SCORE") -> DataFrame:
    """Four rows per group, (y, y_hat) in {0,1}², zero-filled, with the share within each y."""
    g = list(group_cols)
    yhat = F.col(score_col) >= F.lit(float(threshold))
    y = F.col(label_col) == 1
    agg = scored.groupBy(*g).agg(
        F.count_if(~y & ~yhat).cast("long").alias("c00"),
        F.count_if(~y & yhat).cast("long").alias("c01"),
        F.count_if(y & ~yhat).cast("long").alias("c10"),
        F.count_if(y & yhat).cast("long").alias("c11"))
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("y"), F.lit(b).alias("y_hat"), F.col(f"c{a}{b}").alias("n"),
                 (F.col(f"c{a}0") + F.col(f"c{a}1")).alias("tot"))
        for a in (0, 1) for b in (0, 1)]))
    return agg.select(*g, cells.alias("c")).select(
        *g, F.col("c.y").alias("y"), F.col("c.y_hat").alias("y_hat"),
        F.col("c.n").alias("applicants"),
        F.try_divide(F.col("c.n").cast("double"), F.col("c.tot")).alias("share_of_true"))


def credit_outcome_value(scored: DataFrame, group_cols: Sequence[str], threshold: float = 0.5,
                         label_col: str = "y", score_col: str = "SCORE",
                         amount_col: str = "AMT_CREDIT") -> DataFrame:
    """Money value of accept / reject decisions: credit per confusion cell, gained and lost."""
    g = list(group_cols)
    amt = F.coalesce(F.col(amount_col).cast("double"), F.lit(0.0))
    rej = F.col(score_col) >= F.lit(float(threshold))
    good = F.col(label_col) == 0
    bad = F.col(label_col) == 1

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, amt).otherwise(F.lit(0.0))), F.lit(0.0))

    agg = scored.groupBy(*g).agg(
        total(F.lit(True)).alias("total_credit"),
        total(good & ~rej).alias("good_issued"), total(good & rej).alias("good_rejected"),
        total(bad & ~rej).alias("bad_issued"), total(bad & rej).alias("bad_rejected"))
    return agg.select(*g, F.lit(float(threshold)).alias("threshold"), "total_credit",
                      "good_issued", "good_rejected", "bad_issued", "bad_rejected",
                      (F.col("good_issued") + F.col("bad_rejected")).alias("gained"),
                      (F.col("good_rejected") + F.col("bad_issued")).alias("lost"))


def credit_value_by_threshold(scored: DataFrame, group_cols: Sequence[str], steps: int = 100,
                              label_col: str = "y", score_col: str = "SCORE",
                              amount_col: str = "AMT_CREDIT") -> DataFrame:
    """Sweep thresholds k / steps, k = 0..steps: rejected count, recall, gained and lost.

    Each row lands in the grid cell of the highest threshold it still reaches
    (rows below 0 in none); per-cell totals are then summed from the top down,
    so the work is one aggregation plus a window over ``steps + 1`` rows per group.
    """
    g = list(group_cols)
    s = F.col(score_col).cast("double")
    amt = F.coalesce(F.col(amount_col).cast("double"), F.lit(0.0))
    good = F.col(label_col) == 0
    bad = F.col(label_col) == 1
    # Highest k with k / steps <= score, checked against the exact comparison.
    k0 = F.least(F.floor(s * steps), F.lit(steps)).cast("long")
    k = F.when(k0 + 1 <= steps, F.when((k0 + 1) / F.lit(float(steps)) <= s, k0 + 1)
               .otherwise(k0)).otherwise(k0)
    k = F.when(k0.isNull(), None).when(k / F.lit(float(steps)) <= s, k).otherwise(k - 1)
    rows = scored.select(*g, k.alias("_k"), good.alias("_good"), bad.alias("_bad"),
                         amt.alias("_amt"))
    totals = rows.groupBy(*g).agg(
        F.count_if(F.col("_bad")).alias("_P"),
        F.sum(F.when(F.col("_good"), F.col("_amt")).otherwise(0.0)).alias("_good_all"),
        F.sum(F.when(F.col("_bad"), F.col("_amt")).otherwise(0.0)).alias("_bad_all"))
    cells = rows.where(F.col("_k") >= 0).groupBy(*g, "_k").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_bad")).alias("_pos"),
        F.sum(F.when(F.col("_good"), F.col("_amt")).otherwise(0.0)).alias("_good_amt"),
        F.sum(F.when(F.col("_bad"), F.col("_amt")).otherwise(0.0)).alias("_bad_amt"))
    grid = totals.select(*g, F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("_k"),
                         "_P", "_good_all", "_bad_all")
    full = grid.join(cells.withColumn("_k", F.col("_k").cast("int")), g + ["_k"], "left")
    w = Window.partitionBy(*g).orderBy(F.col("_k").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    cum = full.select(
        *g, "_k", "_P", "_good_all", "_bad_all",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum("_pos").over(w), F.lit(0)).alias("_tp"),
        F.coalesce(F.sum("_good_amt").over(w), F.lit(0.0)).alias("_good_rej"),
        F.coalesce(F.sum("_bad_amt").over(w), F.lit(0.0)).alias("_bad_rej"))
    return cum.select(
        *g, (F.col("_k") / F.lit(float(steps))).alias("threshold"),
        F.col("rejected").cast("long").alias("rejected"),
        F.when(F.col("_P") > 0, F.col("_tp") / F.col("_P")).alias("recall"),
        (F.col("_good_all") - F.col("_good_rej") + F.col("_bad_rej")).alias("gained"),
        (F.col("_good_rej") + F.col("_bad_all") - F.col("_bad_rej")).alias("lost"))
