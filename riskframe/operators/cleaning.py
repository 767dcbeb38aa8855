"""Application cleaning and derived features, as column expressions over one projection.

The steps, in order: a zero building-age share means missing; day offsets are
negated so they count forward; the pensioner placeholder in days employed is
flagged and nulled; employer-type text is grouped; external scores are
summarised; money ratios are added; age and employment features are derived.
All are native expressions, so the whole step stays in one codegen stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.arith import null_if_zero, signed_div
from riskframe.functions.text import normalize_text, substring_similarity

EXT_SOURCES = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")

#: Money-ratio tokens and the expression each stands for.
RATIO_TOKENS = {
    "income": "AMT_INCOME_TOTAL",
    "credit": "AMT_CREDIT",
    "annuity": "AMT_ANNUITY",
    "goods_price": "AMT_GOODS_PRICE",
    "children": "CNT_CHILDREN + 1",
    "family_members": "CNT_FAM_MEMBERS",
}

#: Denominator and its numerators, in output order: amt_<numerator>_<denominator>_ratio.
RATIO_LAYOUT = [
    ("income", ["credit", "annuity", "goods_price"]),
    ("annuity", ["credit", "goods_price"]),
    ("credit", ["goods_price"]),
    ("children", ["income", "credit", "annuity", "goods_price"]),
    ("family_members", ["income", "credit", "annuity", "goods_price"]),
]

#: Canonical employer groups: normalised dictionary key and the group it maps to, in
#: priority order (an earlier key wins a tied score).
ORGANIZATION_GROUPS = [
    ("business entity", "Business Entity Type"),
    ("xna", "XNA"),
    ("self employed", "Self-employed"),
    ("other", "Other"),
    ("medicine", "Medicine"),
    ("government", "Government"),
    ("school", "School"),
    ("trade", "Trade: type"),
    ("kindergarten", "Kindergarten"),
    ("construction", "Construction"),
    ("transport", "Transport: type"),
    ("industry", "Industry: type"),
    ("security", "Security"),
    ("housing", "Housing"),
    ("military", "Military"),
    ("bank", "Bank"),
]

AGE_BIN_EDGES = list(range(20, 75, 5))


def age_bin_labels() -> list[str]:
    return [f"({lo}, {hi}]" for lo, hi in zip(AGE_BIN_EDGES[:-1], AGE_BIN_EDGES[1:])]


def right_closed_bin(c: Column, edges: Sequence[float] = AGE_BIN_EDGES) -> Column:
    """Label '(lo, hi]' of the right-closed bin holding the value; NULL outside."""
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        label = F.lit(f"({lo}, {hi}]")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def age_years(days_birth: Column) -> Column:
    """Completed years from a (negative) birth offset in days."""
    return F.floor(-days_birth.cast("double") / 365).cast("long")


def organization_group(c: Column, threshold: float = 70.0,
                       groups: Sequence[tuple[str, str]] = ORGANIZATION_GROUPS) -> Column:
    """Canonical employer group of free text by substring similarity, else 'Other'.

    The text is normalised, scored against every dictionary key and mapped to
    the best key's group when the score reaches ``threshold``; the earlier key
    wins ties. Null and empty text map to 'Other'.
    """
    v = normalize_text(c)
    scored = [F.struct(F.coalesce(substring_similarity(v, key), F.lit(-1.0)).alias("s"),
                       F.lit(-i).alias("p"), F.lit(out).alias("g"))
              for i, (key, out) in enumerate(groups)]
    best = F.greatest(*scored)
    return F.when(v.isNull() | (F.length(v) == 0), F.lit("Other")) \
        .when(best["s"] >= F.lit(threshold), best["g"]).otherwise(F.lit("Other"))


def organization_type_grouping(applications: DataFrame, column: str = "ORGANIZATION_TYPE",
                               threshold: float = 70.0) -> DataFrame:
    """One row per distinct raw employer text (null included) with its group.

    Only distinct values are scored, so the similarity work is bounded by the
    number of spellings, not by the number of applications.
    """
    distinct = applications.select(column).distinct()
    return distinct.select(F.col(column),
                           organization_group(F.col(column), threshold).alias(f"{column}_Grouped"))


def external_score_features(sources: Sequence[str] = EXT_SOURCES) -> dict[str, Column]:
    """Product, sum and mean of the non-null external scores, and the three pair means.

    With no score present the product is 1, the sum 0 and the mean NULL.
    """
    present = F.filter(F.array(*[F.col(s).cast("double") for s in sources]),
                       lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    out = {
        "EXT_SOURCES_prod": F.aggregate(present, F.lit(1.0), lambda acc, x: acc * x),
        "EXT_SOURCES_sum": total,
        "EXT_SOURCES_mean": F.when(F.size(present) > 0, total / F.size(present)),
    }
    for a, b in ((1, 2), (2, 3), (1, 3)):
        x, y = F.col(f"EXT_SOURCE_{a}"), F.col(f"EXT_SOURCE_{b}")
        out[f"EXT_SOURCE_{a}_{b}_mean"] = (
            F.when(x.isNotNull() & y.isNotNull(), (x + y) / 2).when(x.isNotNull(), x)
            .otherwise(y).cast("double"))
    return out


def money_ratio_features() -> dict[str, Column]:
    """The fourteen ``amt_<a>_<b>_ratio`` columns; nonzero x / 0 is a signed infinity."""
    out = {}
    for den, nums in RATIO_LAYOUT:
        for num in nums:
            out[f"amt_{num}_{den}_ratio"] = signed_div(F.expr(RATIO_TOKENS[num]),
                                                       F.expr(RATIO_TOKENS[den]))
    return out


def clean_application(df: DataFrame) -> DataFrame:
    """Cleaning steps only: zero share to null, negated day offsets, employment placeholder."""
    days = [c for c in df.columns if c.startswith("DAYS_")]
    cols = {}
    if "YEARS_BEGINEXPLUATATION_MEDI" in df.columns:
        cols["YEARS_BEGINEXPLUATATION_MEDI"] = null_if_zero(F.col("YEARS_BEGINEXPLUATATION_MEDI"))
    for c in days:
        cols[c] = -F.col(c)
    df = df.withColumns(cols)
    if "DAYS_EMPLOYED" in df.columns:
        emp = F.col("DAYS_EMPLOYED")
        df = df.withColumns({
            "DAYS_EMPLOYED_anom": F.when(emp < 0, F.lit(1)).otherwise(F.lit(0)),
            "DAYS_EMPLOYED": F.when(emp >= 0, emp),
        })
    return df


def application_derived_features(df: DataFrame, group_organizations: bool = True,
                                 threshold: float = 70.0) -> DataFrame:
    """Clean the application table and add the derived columns, keeping all others.

    With ``group_organizations`` the employer text is replaced by
    ``ORGANIZATION_TYPE_Grouped``. Each distinct spelling is scored once and joined back.
    """
    df = clean_application(df)
    if group_organizations and "ORGANIZATION_TYPE" in df.columns:
        groups = organization_type_grouping(df, threshold=threshold).withColumnRenamed(
            "ORGANIZATION_TYPE", "_employer")
        df = df.join(groups, F.col("ORGANIZATION_TYPE").eqNullSafe(F.col("_employer")), "left"
                     ).drop("ORGANIZATION_TYPE", "_employer")
    derived = {**external_score_features(), **money_ratio_features()}
    birth = F.col("DAYS_BIRTH").cast("double")
    employed = F.col("DAYS_EMPLOYED").cast("double")
    derived["age"] = F.floor(birth / 365).cast("long")
    derived["years_worked"] = F.floor(employed / 365).cast("long")
    df = df.withColumns(derived)
    return df.withColumns({
        "age_binned": right_closed_bin(F.col("age")),
        "days_employed_percent": signed_div(employed, birth),
    })


#: Output columns of the application-features report, in order.
APPLICATION_DERIVED_COLUMNS = [
    "SK_ID_CURR", "YEARS_BEGINEXPLUATATION_MEDI", "DAYS_BIRTH", "DAYS_EMPLOYED",
    "DAYS_REGISTRATION", "DAYS_ID_PUBLISH", "DAYS_LAST_PHONE_CHANGE", "DAYS_EMPLOYED_anom",
    "EXT_SOURCES_prod", "EXT_SOURCES_sum", "EXT_SOURCES_mean", "EXT_SOURCE_1_2_mean",
    "EXT_SOURCE_2_3_mean", "EXT_SOURCE_1_3_mean",
    *[f"amt_{n}_{d}_ratio" for d, ns in RATIO_LAYOUT for n in ns],
    "age", "years_worked", "age_binned", "days_employed_percent",
]
