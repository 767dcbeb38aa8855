"""Fitted preprocessing as ``pyspark.ml`` estimators with saveable models.

Each estimator learns a small set of statistics on the fit rows (medians,
quartiles, modes, category levels) with distributed aggregations, and its model
applies them as a single projection of native expressions. Fitted values live in
a JSON parameter, so a ``PipelineModel`` holding these stages saves and loads
with the standard ML writers and scores without the training data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.text import sanitize_name
from riskframe.operators import profiling as prof

NAN_LEVEL = "nan"
RARE_LEVEL = "Rare"


# ------------------------------------------------------------------ statistics

def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]
                     ) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of each column's non-null values."""
    if not columns:
        return {}
    long = prof.melt(df, columns).select("column_name", F.col("num").alias("v"))
    rows = prof.exact_quantiles(long, ["column_name"], "v", probs).collect()
    out = {c: [None] * len(probs) for c in columns}
    for r in rows:
        out[r["column_name"]] = [r[f"q{i}"] for i in range(len(probs))]
    return out


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column; ties go to the smallest value."""
    if not columns:
        return {}
    counts = prof.value_counts(prof.melt(df, columns)).where(F.col("value").isNotNull())
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("rows")).alias("r"), F.col("num").alias("n"),
                       F.col("value").alias("v"))).alias("_m"))
    found = {r["column_name"]: r["_m"]["v"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def column_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Per column: non-null level counts and whether a null was seen.

    Used only for columns whose levels are bounded: binary columns, and columns
    already reduced to their frequent levels plus 'Rare'.
    """
    if not columns:
        return {}
    counts = prof.value_counts(prof.melt(df, columns)).collect()
    out = {c: {"levels": {}, "has_null": False} for c in columns}
    for r in counts:
        if r["value"] is None:
            out[r["column_name"]]["has_null"] = True
        else:
            out[r["column_name"]]["levels"][r["value"]] = r["rows"]
    return out


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Number of distinct non-null values per column (one small row per column)."""
    if not columns:
        return {}
    counts = (prof.melt(df, columns).where(F.col("value").isNotNull())
              .select("column_name", "value").distinct()
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect())
    found = {r["column_name"]: r["n"] for r in counts}
    return {c: found.get(c, 0) for c in columns}


def frequent_levels(df: DataFrame, columns: Sequence[str], tol: float) -> dict[str, list[str]]:
    """Levels holding at least ``tol`` of each column's non-null values (at most 1 / tol)."""
    if not columns:
        return {}
    counts = prof.value_counts(prof.melt(df, columns)).where(F.col("value").isNotNull())
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("column_name"))
    kept = counts.select("column_name", "value", share.alias("_s")).where(
        F.col("_s") >= F.lit(tol)).collect()
    out = {c: [] for c in columns}
    for r in kept:
        out[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in out.items()}


def feature_roles(df: DataFrame, exclude: Sequence[str] = ()) -> dict[str, list[str]]:
    """Split columns into numeric, binary text (at most 2 levels) and high-cardinality text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    strings = [c for c in df.columns if isinstance(types[c], T.StringType) and c not in exclude]
    distinct = distinct_counts(df, strings)
    return {
        "numeric": [c for c in df.columns if prof.is_numeric(types[c]) and c not in exclude],
        "binary": [c for c in strings if distinct[c] <= 2],
        "high_cardinality": [c for c in strings if distinct[c] > 2],
    }


# ------------------------------------------------------------------ base classes

class _Fitted(Params):
    state = Param(Params._dummy(), "state", "fitted statistics as JSON",
                  typeConverter=TypeConverters.toString)

    def _state(self) -> dict:
        return json.loads(self.getOrDefault(self.state))


class _ColumnsEstimator(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _model(self, state: dict):
        raise NotImplementedError

    def _fit(self, dataset: DataFrame):
        return self._model(self._statistics(dataset))

    def _statistics(self, dataset: DataFrame) -> dict:
        raise NotImplementedError


class _ColumnsModel(Model, HasInputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, state: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _replace(self, df: DataFrame, new: dict[str, Column], drop: Sequence[str] = ()
                 ) -> DataFrame:
        """One projection: replaced columns in place, new ones appended, dropped ones removed."""
        out = []
        for c in df.columns:
            if c in drop:
                continue
            out.append(new.pop(c).alias(c) if c in new else F.col(c))
        out += [v.alias(k) for k, v in new.items()]
        return df.select(*out)


# ------------------------------------------------------------------ imputation

class MedianModeImputer(_ColumnsEstimator):
    """Fill numeric nulls with the fit median and text nulls with the fit mode."""

    def _statistics(self, dataset):
        cols = self.getInputCols()
        types = {f.name: f.dataType for f in dataset.schema.fields}
        nums = [c for c in cols if prof.is_numeric(types[c])]
        strs = [c for c in cols if c not in nums]
        med = {c: q[0] for c, q in column_quantiles(dataset, nums, [0.5]).items()}
        return {"numeric": med, "text": column_modes(dataset, strs)}

    def _model(self, state):
        return MedianModeImputerModel(inputCols=self.getInputCols(), state=json.dumps(state))


class MedianModeImputerModel(_ColumnsModel):
    def _transform(self, dataset):
        st = self._state()
        new = {c: F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double"))
               for c, v in st["numeric"].items()}
        new.update({c: F.coalesce(F.col(c), F.lit(v).cast("string"))
                    for c, v in st["text"].items()})
        return self._replace(dataset, new)


# ------------------------------------------------------------------ scaling

class RobustScaler(_ColumnsEstimator):
    """``num__<col> = (x - median) / IQR`` with interpolated quartiles; a zero IQR divides by 1."""

    def _statistics(self, dataset):
        return column_quantiles(dataset, self.getInputCols(), [0.25, 0.5, 0.75])

    def _model(self, state):
        return RobustScalerModel(inputCols=self.getInputCols(), state=json.dumps(state))


class RobustScalerModel(_ColumnsModel):
    def expressions(self) -> dict[str, Column]:
        out = {}
        for c, (q1, q2, q3) in self._state().items():
            x = F.col(c).cast("double")
            if q2 is None:
                out[f"num__{c}"] = F.lit(None).cast("double")
                continue
            iqr = (q3 - q1) if q3 != q1 else 1.0
            out[f"num__{c}"] = (x - F.lit(q2)) / F.lit(iqr)
        return out

    def _transform(self, dataset):
        return self._replace(dataset, self.expressions())


# ------------------------------------------------------------------ ordinal codes

class OrdinalEncoder(_ColumnsEstimator):
    """``bin__<col>``: fitted levels sorted by code point coded 0..k-1; unseen -1; a null stays
    null when the fit rows held a null in that column, else -1."""

    def _statistics(self, dataset):
        lv = column_levels(dataset, self.getInputCols())
        return {c: {"levels": sorted(v["levels"]), "has_null": v["has_null"]}
                for c, v in lv.items()}

    def _model(self, state):
        return OrdinalEncoderModel(inputCols=self.getInputCols(), state=json.dumps(state))


class OrdinalEncoderModel(_ColumnsModel):
    def expressions(self) -> dict[str, Column]:
        out = {}
        for c, st in self._state().items():
            x = F.col(c)
            expr = F.when(x.isNull(), F.lit(None if st["has_null"] else -1.0).cast("double"))
            for i, level in enumerate(st["levels"]):
                expr = expr.when(x == F.lit(level), F.lit(float(i)))
            out[f"bin__{c}"] = expr.otherwise(F.lit(-1.0))
        return out

    def _transform(self, dataset):
        return self._replace(dataset, self.expressions())


# ------------------------------------------------------------------ rare levels

class RareLevelGrouper(_ColumnsEstimator):
    """Keep levels holding at least ``tol`` of a column's non-null fit values; other non-null
    values (unseen ones included) become 'Rare'; nulls stay null."""

    tol = Param(Params._dummy(), "tol", "minimum share of a kept level",
                typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, tol: float = 0.02):
        super(_ColumnsEstimator, self).__init__()
        self._setDefault(tol=0.02)
        self._set(**self._input_kwargs)

    def _statistics(self, dataset):
        return frequent_levels(dataset, self.getInputCols(), self.getOrDefault(self.tol))

    def _model(self, state):
        return RareLevelGrouperModel(inputCols=self.getInputCols(), state=json.dumps(state))


class RareLevelGrouperModel(_ColumnsModel):
    def expressions(self) -> dict[str, Column]:
        out = {}
        for c, kept in self._state().items():
            x = F.col(c)
            out[c] = F.when(x.isNull(), x).when(
                x.isin(*kept) if kept else F.lit(False), x).otherwise(F.lit(RARE_LEVEL))
        return out

    def _transform(self, dataset):
        return self._replace(dataset, self.expressions())


# ------------------------------------------------------------------ one-hot

def indicator_name(column: str, level: str) -> str:
    return f"cat__{column}_{level}"


class OneHotLevels(_ColumnsEstimator):
    """One 0/1 indicator per fitted level (null fitted as level 'nan'), none dropped;
    a value outside the fitted levels sets no indicator."""

    def _statistics(self, dataset):
        out = {}
        for c, v in column_levels(dataset, self.getInputCols()).items():
            levels = list(v["levels"]) + ([NAN_LEVEL] if v["has_null"] else [])
            out[c] = sorted(set(levels))
        return out

    def _model(self, state):
        return OneHotLevelsModel(inputCols=self.getInputCols(), state=json.dumps(state))


class OneHotLevelsModel(_ColumnsModel):
    def indicator_names(self) -> list[str]:
        return [indicator_name(c, lv) for c, levels in self._state().items() for lv in levels]

    def hot_column(self, column: str) -> Column:
        """Name of the indicator set for the row's value, NULL when none is."""
        levels = self._state()[column]
        x = F.coalesce(F.col(column), F.lit(NAN_LEVEL)) if NAN_LEVEL in levels else F.col(column)
        return F.when(x.isin(*levels), F.concat(F.lit(f"cat__{column}_"), x))

    def expressions(self) -> dict[str, Column]:
        out = {}
        for c, levels in self._state().items():
            x = F.col(c)
            for lv in levels:
                hit = (x.isNull() | (x == F.lit(lv))) if lv == NAN_LEVEL else (x == F.lit(lv))
                out[indicator_name(c, lv)] = F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0))
        return out

    def _transform(self, dataset):
        return self._replace(dataset, self.expressions(), drop=list(self._state()))


# ------------------------------------------------------------------ combined encoder

def _column_names(features: Sequence[str]) -> list[str]:
    """Sanitised names; one that equals an earlier one, ignoring case, gets a number."""
    taken: set[str] = set()
    names = []
    for feature in features:
        name = base = sanitize_name(feature)
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{base}_{number}"
        taken.add(name.lower())
        names.append(name)
    return names


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Scale numeric columns, code binary text columns and one-hot encode rare-grouped
    high-cardinality columns into one numeric table of ``num__``, ``bin__`` and ``cat__``
    columns; everything else except the pass-through columns is dropped.

    Roles are learned on the fit rows. Output names are sanitised so model tooling
    accepts them.
    """

    passthrough = Param(Params._dummy(), "passthrough", "columns carried unchanged",
                        typeConverter=TypeConverters.toListString)
    exclude = Param(Params._dummy(), "exclude", "columns never encoded",
                    typeConverter=TypeConverters.toListString)
    tol = Param(Params._dummy(), "tol", "minimum share of a kept level",
                typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, passthrough: list[str] | None = None,
                 exclude: list[str] | None = None, tol: float = 0.02):
        super().__init__()
        self._setDefault(passthrough=[], exclude=[], tol=0.02)
        self._set(**self._input_kwargs)

    def _fit(self, dataset):
        keep = self.getOrDefault(self.passthrough)
        skip = set(keep) | set(self.getOrDefault(self.exclude))
        roles = feature_roles(dataset, exclude=sorted(skip))
        scaler = RobustScaler(inputCols=roles["numeric"]).fit(dataset)
        ordinal = OrdinalEncoder(inputCols=roles["binary"]).fit(dataset)
        rare = RareLevelGrouper(inputCols=roles["high_cardinality"],
                                tol=self.getOrDefault(self.tol)).fit(dataset)
        onehot = OneHotLevels(inputCols=roles["high_cardinality"]).fit(rare.transform(dataset))
        state = {"passthrough": keep, "roles": roles, "scaler": scaler._state(),
                 "ordinal": ordinal._state(), "rare": rare._state(), "onehot": onehot._state()}
        return FeatureEncoderModel(state=json.dumps(state))


class FeatureEncoderModel(Model, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, state: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _parts(self):
        st = self._state()
        return (st,
                RobustScalerModel(inputCols=st["roles"]["numeric"], state=json.dumps(st["scaler"])),
                OrdinalEncoderModel(inputCols=st["roles"]["binary"],
                                    state=json.dumps(st["ordinal"])),
                RareLevelGrouperModel(inputCols=st["roles"]["high_cardinality"],
                                      state=json.dumps(st["rare"])),
                OneHotLevelsModel(inputCols=st["roles"]["high_cardinality"],
                                  state=json.dumps(st["onehot"])))

    def raw_feature_names(self) -> list[str]:
        st, scaler, ordinal, _, onehot = self._parts()
        return (list(scaler.expressions()) + list(ordinal.expressions())
                + onehot.indicator_names())

    def feature_names(self) -> list[str]:
        return _column_names(self.raw_feature_names())

    def feature_sources(self) -> dict[str, str]:
        """The column that each encoded feature is made from."""
        st = self._state()
        columns = [*st["scaler"], *st["ordinal"], *(c for c, levels in st["onehot"].items() for _ in levels)]
        return dict(zip(self.feature_names(), columns))

    def _transform(self, dataset):
        st, scaler, ordinal, rare, onehot = self._parts()
        grouped = dataset.select(*[F.col(c) for c in dataset.columns
                                   if c not in rare._state()],
                                 *[e.alias(c) for c, e in rare.expressions().items()])
        exprs = {**scaler.expressions(), **ordinal.expressions(), **onehot.expressions()}
        return grouped.select(*[F.col(c) for c in st["passthrough"]],
                              *[e.alias(n) for n, e in zip(_column_names(list(exprs)), exprs.values())])
