"""Modelling jobs: client feature table, encoded matrix, tree models, search, selection,
explanations, persistence, scoring and the end-to-end priced decision run.

Encodings are fitted on the training split only. What the steps of one job share (the
encoded rows, the chosen features, fitted models) lives in a :class:`ModelRun`; a job
makes its own unless it is given one, so it always works on the tables as they are.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import association as assoc
from riskframe.operators import evaluation as ev
from riskframe.operators import explain
from riskframe.operators import profiling as prof
from riskframe.operators import splitting
from riskframe.operators import training as tr
from riskframe.operators.cleaning import clean_application
from riskframe.operators.preprocessing import FeatureEncoder, FeatureEncoderModel
from riskframe.plans import features as feat
from riskframe.plans.loading import ingest_loan_tables
from riskframe.session import scratch_dir, stored
from riskframe.sources.tables import APPLICATIONS, KEY, LABEL, read_table

SPARSE_PCT = 75.0
COLLINEAR_R = 0.95
SEED = 1
FAMILIES = ("decision_tree", "boosted_unweighted", "boosted_weighted")
_REASONS = "ordinal int, feature string, kept boolean, reason string"


class ModelRun:
    """The shared steps of modelling one set of tables; each is worked out once, when first asked for."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self._boosted: dict = {}

    @cached_property
    def clients(self) -> DataFrame:
        """Client features of all applicants, infinities nulled, with the split of the labelled ones."""
        table = tr.finite_doubles(client_feature_table(self.spark, self.data_dir)).withColumn(LABEL, F.col(LABEL).cast("double"))
        return stored(splitting.assign_split(table, KEY, SEED), "client-features")

    @cached_property
    def labelled(self) -> DataFrame:
        return self.clients.where(F.col(LABEL).isNotNull())

    @cached_property
    def encoder(self) -> FeatureEncoderModel:
        train = self.labelled.where(F.col("split") == "train").drop("split")
        return FeatureEncoder(passthrough=[KEY, LABEL], exclude=[KEY, LABEL]).fit(train)

    @cached_property
    def candidates(self) -> list[str]:
        """Encoded features, in column order."""
        return self.encoder.feature_names()

    @cached_property
    def encoded(self) -> DataFrame:
        """Encoded labelled rows with split, class weight and, on the training split, the fold."""
        split = splitting.assign_split(self.encoder.transform(self.labelled), KEY, SEED)
        train = split.where(F.col("split") == "train")
        folds = splitting.stratified_folds(train.select(KEY, LABEL), KEY, LABEL, 5, SEED).select(KEY, "fold")
        return stored(tr.with_class_weights(split, train).join(folds, KEY, "left"), "encoded-features")

    @cached_property
    def encoded_train(self) -> DataFrame:
        return self.encoded.where(F.col("split") == "train")

    # -------------------------------------------------------------- choosing features

    @cached_property
    def sparse(self) -> set[str]:
        counts = prof.null_counts(self.encoded_train, self.candidates).collect()
        return {r["column_name"] for r in counts if r["rows"] and 100.0 * r["nulls"] / r["rows"] >= SPARSE_PCT}

    @cached_property
    def collinear(self) -> set[str]:
        """Candidates that aren't sparse and nearly repeat an earlier one, protected ones included."""
        pearson = assoc.pairwise_pearson(self.encoded_train, self.candidates)
        return {r["column_name"] for r in _first_partner(pearson, COLLINEAR_R).collect()} - self.sparse

    @cached_property
    def first_importances(self) -> dict[str, float]:
        """Share of each candidate in a boosted model that may use them all."""
        return self._importances(self.candidates)

    def training_vectors(self, features: list[str]) -> tuple[PipelineModel, DataFrame]:
        """Assembler of some candidates and the training rows it makes.

        The rows are written first: a fit is hundreds of short jobs, and each would carry the
        expressions of all columns along.
        """
        assembler = tr.fit_assembler(self.encoded_train, features)
        return assembler, stored(assembler.transform(self.encoded_train).select(*tr.CARRIED, tr.FEATURES), "training-vectors")

    def _importances(self, features: list[str]) -> dict[str, float]:
        assembler, vectors = self.training_vectors(features)
        with tr.training_rows(vectors) as rows:
            model = tr.boosted_trees(min_leaf=tr.leaf_rows(rows)).fit(rows)
        return dict(tr.importances(PipelineModel(stages=[*assembler.stages, model])))

    @cached_property
    def manifest(self) -> DataFrame:
        """Every candidate with the reason for dropping it, or none."""
        unprotected = {c for c in self.collinear if self.first_importances.get(c, 0.0) == 0.0}
        survivors = [c for c in self.candidates if c not in self.sparse and c not in unprotected]
        second = self._importances(survivors)
        reasons = ["sparse" if c in self.sparse else "collinear" if c in unprotected
                   else "unimportant" if second.get(c, 0.0) == 0.0 else None for c in self.candidates]
        return self.spark.createDataFrame([(i, c, reason is None, reason) for i, (c, reason) in enumerate(zip(self.candidates, reasons))],
                                          _REASONS)

    @cached_property
    def feature_lists(self) -> str:
        """Folder of the written keep and drop lists."""
        folder = scratch_dir(self.spark, "feature-lists")
        tr.write_feature_lists(self.manifest, folder)
        return folder

    # -------------------------------------------------------------- models

    @cached_property
    def assembler(self) -> PipelineModel:
        """From encoded rows to the vectors of the written keep list."""
        return tr.fit_assembler(self.encoded_train, tr.read_keep_list(self.spark, self.feature_lists))

    @cached_property
    def vectors(self) -> DataFrame:
        return stored(self.assembler.transform(self.encoded).select(*tr.CARRIED, tr.FEATURES), "model-vectors")

    def part(self, split: str) -> DataFrame:
        return self.vectors.where(F.col("split") == split)

    def boosted(self, **setting):
        name = json.dumps(setting, sort_keys=True)
        if name not in self._boosted:
            with tr.training_rows(self.part("train")) as rows:
                self._boosted[name] = tr.boosted_trees(min_leaf=tr.leaf_rows(rows), **setting).fit(rows)
        return self._boosted[name]

    def search(self, families: tuple[str, ...] = FAMILIES) -> dict[str, tuple[dict, float, object]]:
        """Best setting of each family, its mean fold AUC and its model refitted on the training split."""
        with tr.training_rows(self.part("train")) as rows:
            return tr.search(rows, families, 10, SEED)

    @cached_property
    def found(self) -> dict[str, tuple[dict, float, object]]:
        return self.search()

    def scoring_model(self, model=None) -> PipelineModel:
        """Encoder, chosen features and model as one saveable pipeline over client features."""
        return PipelineModel(stages=[self.encoder, *self.assembler.stages, model or self.boosted()])


# ------------------------------------------------------------------ client features

def client_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per application: cleaned and derived application columns plus the
    prior-application, instalment and bureau roll-ups."""
    return feat.client_feature_table(spark, data_dir)


def feature_matrix(spark: SparkSession, data_dir: str, run: ModelRun | None = None) -> DataFrame:
    """The model's numeric matrix: split, label and the features of the keep list, gaps filled."""
    run = run or ModelRun(spark, data_dir)
    selector, filler, _ = run.assembler.stages
    return filler.transform(selector.transform(run.encoded)).drop("fold", tr.WEIGHT)


def sparse_feature_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per client feature; at least 75% marks it sparse."""
    cft = client_feature_table(spark, data_dir)
    cols = [c for c in cft.columns if c not in (KEY, LABEL)]
    nc = prof.null_counts(cft, cols)
    pct = 100.0 * F.col("nulls") / F.col("rows")
    return nc.select("column_name", pct.alias("null_pct"), (pct >= 75).alias("sparse"))


def _first_partner(r: DataFrame, threshold: float) -> DataFrame:
    """Columns with |r| above the threshold against an earlier column, with the earliest one."""
    hits = r.where((F.col("ordinal_a") < F.col("ordinal_b")) & (F.abs("r") > threshold))
    best = hits.groupBy("col_b").agg(F.min(F.struct("ordinal_a", "col_a", F.abs("r").alias("a")))
                                     .alias("_p"))
    return best.select(F.col("col_b").alias("column_name"), F.col("_p.col_a").alias("partner"),
                       F.col("_p.a").alias("abs_r"))


def collinear_feature_flags(spark: SparkSession, data_dir: str, threshold: float = 0.95
                            ) -> DataFrame:
    """Client features almost perfectly correlated with an earlier feature."""
    # Means come before products, so the features are read twice.
    cft = stored(client_feature_table(spark, data_dir), "client-features")
    cols = [c for c in prof.numeric_columns(cft) if c not in (KEY, LABEL)]
    return _first_partner(assoc.pairwise_pearson(cft, cols), threshold)


# ------------------------------------------------------------------ feature selection

def feature_selection_manifest(spark: SparkSession, data_dir: str, run: ModelRun | None = None) -> DataFrame:
    """Keep or drop each encoded feature: sparse on train, collinear without being used by a model
    of all candidates, or unused by a model refitted on the survivors. Writes both lists."""
    run = run or ModelRun(spark, data_dir)
    lists = [spark.read.schema("ordinal int, feature string, reason string").csv(f"{run.feature_lists}/{name}", header=True)
             .withColumn("kept", F.lit(name == "keep")) for name in ("keep", "drop")]
    return lists[0].union(lists[1]).select("feature", "kept", "reason")


def flagged_feature_importance(spark: SparkSession, data_dir: str, run: ModelRun | None = None) -> DataFrame:
    """Each sparse or collinear feature with its share in a model fitted before anything was dropped.

    A collinear feature that this model uses is protected: it stays.
    """
    run = run or ModelRun(spark, data_dir)
    rows = [(c, "sparse" if c in run.sparse else "collinear", float(run.first_importances.get(c, 0.0)))
            for c in run.candidates if c in run.sparse or c in run.collinear]
    flagged = spark.createDataFrame(rows, "feature string, flag string, importance double")
    return flagged.withColumn("protected", (F.col("flag") == "collinear") & (F.col("importance") > 0))


def _probe_auc(run: ModelRun, features: list[str]) -> float:
    """Best mean fold AUC of ten quick boosted models on some of the encoded features."""
    with tr.training_rows(run.training_vectors(features)[1]) as rows:
        return max(tr.mean_fold_aucs(rows, tr.draw_settings("quick_probe", 10, SEED)))


def feature_selection_effect(spark: SparkSession, data_dir: str, run: ModelRun | None = None) -> DataFrame:
    """Cross-validated ROC AUC of a quick boosted model after each step of dropping features.

    The last set is the written keep list, read back and taken in its order.
    """
    run = run or ModelRun(spark, data_dir)
    reason = {r["feature"]: r["reason"] for r in run.manifest.collect()}
    sets = {"all": run.candidates,
            "not_sparse": [c for c in run.candidates if reason[c] != "sparse"],
            "not_collinear": [c for c in run.candidates if reason[c] not in ("sparse", "collinear")],
            "kept": tr.read_keep_list(spark, run.feature_lists)}
    return spark.createDataFrame([(name, len(features), _probe_auc(run, features)) for name, features in sets.items()],
                                 "feature_set string, n_features bigint, cv_auc double")


def feature_set_auc_comparison(spark: SparkSession, data_dir: str, run: ModelRun | None = None) -> DataFrame:
    """Cross-validated ROC AUC of a quick boosted model on four growing sets of source columns."""
    run = run or ModelRun(spark, data_dir)
    derived = feat.client_feature_table(spark, data_dir, with_bureau=False, with_history=False)
    bureau = set(feat.bureau_features(spark, data_dir).columns) - {KEY}
    sets = {"application": clean_application(read_table(spark, data_dir, APPLICATIONS)).columns, "derived": derived.columns,
            "history": [c for c in run.clients.columns if c not in bureau],
            "bureau": run.clients.columns}
    sources = run.encoder.feature_sources()
    rows = []
    for name, columns in sets.items():
        features = [c for c in run.candidates if sources[c] in set(columns)]
        rows.append((name, len(features), _probe_auc(run, features)))
    return spark.createDataFrame(rows, "feature_set string, n_features bigint, cv_auc double")


# ------------------------------------------------------------------ models

def _scores(model, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        KEY, vector_to_array(F.col("probability"))[1].alias("score"))


def decision_tree_model(spark: SparkSession, data_dir: str, depth: int = 6, min_leaf: int = 50,
                        run: ModelRun | None = None) -> DataFrame:
    """Class-weighted decision tree fitted on train; scores of the validation applicants."""
    run = run or ModelRun(spark, data_dir)
    with tr.training_rows(run.part("train")) as rows:
        return _scores(tr.decision_tree(depth, min_leaf).fit(rows), run.part("valid"))


def boosted_tree_model(spark: SparkSession, data_dir: str, depth: int = 5, trees: int = 30, rate: float = 0.05,
                       weighted: bool = True, run: ModelRun | None = None) -> DataFrame:
    """Gradient-boosted trees fitted on train; scores of the validation applicants."""
    run = run or ModelRun(spark, data_dir)
    return _scores(run.boosted(depth=depth, trees=trees, rate=rate, weighted=weighted), run.part("valid"))


def default_model_search(spark: SparkSession, data_dir: str, run: ModelRun | None = None) -> DataFrame:
    """Ten seeded settings per tree family scored by five-fold ROC AUC; the best refitted on
    train and scored on the validation split."""
    run = run or ModelRun(spark, data_dir)
    rows = [(family, json.dumps(setting, sort_keys=True), auc, tr.roc_auc(model, run.part("valid")))
            for family, (setting, auc, model) in run.found.items()]
    return spark.createDataFrame(rows, "model_family string, best_params string, "
                                       "cv_auc double, valid_auc double")


def feature_importance(spark: SparkSession, data_dir: str, top: int = 10, run: ModelRun | None = None) -> DataFrame:
    """The most important named features of each model kept by the search."""
    run = run or ModelRun(spark, data_dir)
    names = tr.feature_names(run.assembler)
    rows = []
    for family, (_, _, model) in run.found.items():
        ranked = sorted(zip(names, model.featureImportances.toArray()), key=lambda t: (-t[1], t[0]))[:top]
        rows += [(family, i + 1, n, float(v)) for i, (n, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model_family string, rank int, feature string, "
                                       "importance double")


def score_explanations(spark: SparkSession, data_dir: str, run: ModelRun | None = None) -> DataFrame:
    """Per validation applicant and model feature: TreeSHAP contribution, base value, margin."""
    run = run or ModelRun(spark, data_dir)
    trees = explain.load_trees(spark, run.boosted(), scratch_dir(spark, "gbt-trees"))
    return explain.explain_frame(run.part("valid"), KEY, tr.FEATURES, trees, tr.feature_names(run.assembler))


# ------------------------------------------------------------------ persistence and scoring

def save_scoring_model(run: ModelRun) -> str:
    """Save preprocessing, chosen features and boosted model together as one pipeline folder."""
    folder = scratch_dir(run.spark, "scoring-model")
    run.scoring_model().write().save(folder)
    return folder


def _scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.finite_doubles(client_feature_table(spark, data_dir)).withColumn(LABEL, F.col(LABEL).cast("double"))


def _valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = splitting.assign_split(_scoring_rows(spark, data_dir).where(F.col(LABEL).isNotNull()), KEY, SEED)
    return rows.where(F.col("split") == "valid").drop("split")


def model_persistence_roundtrip(spark: SparkSession, data_dir: str, run: ModelRun | None = None) -> DataFrame:
    """Scores of the validation split before saving, and after loading the saved folder in a
    new session that reads the tables itself."""
    run = run or ModelRun(spark, data_dir)
    before = tr.score(run.scoring_model(), _valid_rows(spark, data_dir), "score_before")
    fresh = spark.newSession()
    after = tr.score(PipelineModel.load(save_scoring_model(run)), _valid_rows(fresh, data_dir), "score_after")
    handoff = scratch_dir(spark, "rescored")
    after.write.parquet(handoff)
    return before.join(spark.read.parquet(handoff), KEY)


def score_applications(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                       run: ModelRun | None = None) -> DataFrame:
    """Score every applicant with a saved pipeline; write and return probability and class.

    The pipeline takes the features of the keep list in its order. Without ``model_dir``
    a model is trained and saved first.
    """
    model = PipelineModel.load(model_dir or save_scoring_model(run or ModelRun(spark, data_dir)))
    scored = tr.score(model, _scoring_rows(spark, data_dir), "probability")
    return stored(scored.select(KEY, "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction")),
                  "application-scores")


# ------------------------------------------------------------------ end-to-end run

def credit_decision_run(spark: SparkSession, data_dir: str, target_recall: float = 0.70) -> DataFrame:
    """Raw tables to priced decisions: ingest, features, the best boosted family of the search,
    a threshold for the target recall on validation, decisions and money value on test."""
    root = scratch_dir(spark, "decision-run")
    ingest_loan_tables(spark, data_dir, f"{root}/ingest").collect()
    run = ModelRun(spark, f"{root}/ingest/curated")
    found = run.search(("boosted_unweighted", "boosted_weighted"))
    _, _, best = max(found.values(), key=lambda f: f[1])
    run.scoring_model(best).write().save(f"{root}/model")
    scored = (_scores(best, run.vectors).withColumnRenamed("score", "SCORE")
              .join(run.labelled.select(KEY, "split", F.col(LABEL).cast("long").alias("y"), "AMT_CREDIT"), KEY)
              .withColumn("run", F.lit(1)))
    scored = stored(scored, "decision-scores")
    valid = scored.where(F.col("split") == "valid")
    test = scored.where(F.col("split") == "test")
    pr = ev.precision_recall_curve(valid, ["run"])
    chosen = ev.threshold_for_recall(pr, ["run"], target_recall).first()
    threshold = chosen["threshold"]
    decisions = test.select(KEY, "SCORE", ev.decide("SCORE", threshold).alias("rejected"))
    decisions.write.parquet(f"{root}/test_decisions.parquet")
    metrics = ev.classification_metrics(test, ["run"], threshold).first()
    value = ev.credit_outcome_value(test, ["run"], threshold).drop("run", "threshold",
                                                                  "total_credit")
    summary = value.select(
        F.lit(threshold).cast("double").alias("threshold"),
        F.lit(chosen["recall"]).cast("double").alias("valid_recall"),
        F.lit(metrics["recall"]).cast("double").alias("test_recall"),
        F.lit(metrics["precision"]).cast("double").alias("test_precision"),
        "good_issued", "good_rejected", "bad_issued", "bad_rejected", "gained", "lost")
    summary.write.parquet(f"{root}/priced_outcome.parquet")
    return spark.read.parquet(f"{root}/priced_outcome.parquet")
