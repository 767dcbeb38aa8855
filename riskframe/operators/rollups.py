"""Roll the one-to-many history tables up to one row per applicant.

Counts, means and extremes come from one ``groupBy(SK_ID_CURR).agg(...)`` per history
table, with partial aggregation before the shuffle. Exact medians come from a client's
ordered values; those of a client with very many rows are found from counted values,
spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.arith import finite_div, finite_or_null, flag, signed_div
from riskframe.sources.tables import KEY

STATS = ("median", "mean", "max", "min")
#: Rows of one client that a single task may gather.
MANY_ROWS = 1000


def _rank_bucket(value: Column) -> Column:
    """A whole number that never falls as the value rises: about 64 per factor of e, NaN last."""
    return F.when(F.isnan(value), F.lit(2**62)).otherwise(F.floor(F.signum(value) * F.log1p(F.abs(value) * 1000) * 64))


def client_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact median of each column per client, nulls skipped; even counts average the middle pair.

    Equal values are counted first. Running counts over coarse buckets of the value then
    tell which one or two hold the middle, and only the values in these are put in order.
    No task holds all values of a client, however many rows the client has.
    """
    cells = rows.select(KEY, F.posexplode(F.array(*[F.col(c).cast("double") for c in columns])).alias("_c", "_v"))
    counts = (cells.where(F.col("_v").isNotNull()).groupBy(KEY, "_c", "_v").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_b", _rank_bucket(F.col("_v"))))
    whole = Window.partitionBy(KEY, "_c")
    low, high = F.floor((F.col("_total") - 1) / 2), F.floor(F.col("_total") / 2)
    middle = (counts.groupBy(KEY, "_c", "_b").agg(F.sum("_n").alias("_rows"))
              .withColumns({"_total": F.sum("_rows").over(whole),
                            "_before": F.sum("_rows").over(whole.orderBy("_b")) - F.col("_rows")})
              .where((F.col("_before") <= high) & (F.col("_before") + F.col("_rows") > low)).drop("_rows"))
    end = F.col("_before") + F.sum("_n").over(Window.partitionBy(KEY, "_c", "_b").orderBy("_v"))
    placed = counts.join(middle, [KEY, "_c", "_b"]).withColumn("_end", end)

    def at(place: Column) -> Column:
        return (F.col("_end") > place) & (F.col("_end") - F.col("_n") <= place)

    below, above = F.max(F.when(at(low), F.col("_v"))), F.max(F.when(at(high), F.col("_v")))
    medians = placed.groupBy(KEY, "_c").agg(F.when(below == above, below).otherwise(0.5 * below + 0.5 * above).alias("_m"))
    return medians.groupBy(KEY).agg(*[F.max(F.when(F.col("_c") == i, F.col("_m"))).alias(c) for i, c in enumerate(columns)])


def _middle(ordered: Column) -> Column:
    """Median of an ordered array, NULL for an empty one; adding zero turns -0.0 into 0.0."""
    below, above = [F.get(ordered, F.floor(place / 2).cast("int")) for place in (F.size(ordered) - 1, F.size(ordered))]
    return F.when(below == above, below).otherwise(0.5 * below + 0.5 * above) + F.lit(0.0)


def with_client_stats(rows: DataFrame, measures: Sequence[tuple[str, str]], others: Sequence[Column] = ()) -> DataFrame:
    """One row per client: ``others``, and median, mean, max and min of each measure.

    ``measures`` are pairs of output prefix and column; a column behind several
    prefixes is summarised once. The values of clients with at most :data:`MANY_ROWS` rows are
    gathered to find their medians; only larger ones go through :func:`client_medians`.
    """
    columns = list(dict.fromkeys(column for _, column in measures))
    place = {column: i for i, column in enumerate(columns)}
    sums = rows.groupBy(KEY).agg(*others, *[f(F.col(c).cast("double")).alias(f"_{name}{i}") for i, c in enumerate(columns)
                                            for name, f in (("mean", F.avg), ("max", F.max), ("min", F.min))])
    if not columns:
        return sums
    # At most one key for every MANY_ROWS rows.
    large = F.broadcast(rows.groupBy(KEY).count().where(F.col("count") > MANY_ROWS).select(KEY))
    ordered = rows.join(large, KEY, "left_anti").groupBy(KEY).agg(
        *[F.sort_array(F.collect_list(F.col(c).cast("double"))).alias(c) for c in columns])
    medians = (ordered.select(KEY, *[_middle(F.col(c)).alias(c) for c in columns])
               .unionByName(client_medians(rows.join(large, KEY, "left_semi"), columns))
               .select(KEY, *[F.col(c).alias(f"_median{i}") for i, c in enumerate(columns)]))
    return sums.join(medians, KEY, "left").select(
        *[c for c in sums.columns if not c.startswith("_")],
        *[F.col(f"_{stat}{place[column]}").alias(f"{prefix}_{stat}") for prefix, column in measures for stat in STATS])


def mode_flag(flag_col: Column) -> Column:
    """1 when at least half of the group's rows carry flag 1 (a tie counts as 1)."""
    return F.when(2 * F.sum(flag_col) >= F.count(F.lit(1)), F.lit(1)).otherwise(F.lit(0))


def level_name(prefix: str, level: str) -> str:
    """Column name for a pivoted level: lower-cased, spaces turned into '_'."""
    return f"{prefix}{level.lower().replace(' ', '_')}"


def distinct_levels(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null levels of a categorical column (a small fitted list)."""
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().collect()
    return sorted(r[0] for r in rows)


def level_counts(status: Column, levels: Sequence[str], prefix: str) -> list[Column]:
    """Per-level row counts; NULL (not 0) where the group has no row of that level."""
    return [F.sum(F.when(status == F.lit(lv), F.lit(1))).cast("long").alias(level_name(prefix, lv))
            for lv in levels]


# ---------------------------------------------------------------- instalments

def payment_row_features(payments: DataFrame, recent_days: float = -365.0) -> DataFrame:
    """Per payment: paid / due ratio, day difference between due and paid day and two flags.

    ``delayed_days`` = due day - payment day, so a positive value means the
    payment came **before** it was due; ``delayed_payment_flag`` marks those rows.
    """
    ratio = finite_div("AMT_PAYMENT", "AMT_INSTALMENT")
    delayed = F.col("DAYS_INSTALMENT").cast("double") - F.col("DAYS_ENTRY_PAYMENT").cast("double")
    return (
        payments
        .withColumn("amt_payment_installment_ratio", ratio)
        .withColumn("paid_less_flag", flag(F.col("amt_payment_installment_ratio") < 0.95))
        .withColumn("delayed_days", delayed)
        .withColumn("delayed_payment_flag", flag(F.col("delayed_days") > 0))
    )


INSTALLMENT_FEATURE_COLUMNS = [
    KEY,
    *[f"INST_amt_payment_installment_ratio_{s}" for s in STATS],
    "INST_paid_less_flag_mode", "INST_paid_less_flag_any",
    *[f"INST_delayed_days_{s}" for s in STATS],
    "INST_delayed_payment_flag_mode", "INST_delayed_payment_flag_any",
    *[f"INST_delayed_days_365_{s}" for s in STATS],
]


def installment_features(payments: DataFrame, recent_days: float = -365.0) -> DataFrame:
    """One row per client: ratio statistics, paid-less and early-payment flags, day-difference
    statistics overall and for payments made within ``recent_days`` of the application."""
    rows = payment_row_features(
        payments.select(KEY, "AMT_PAYMENT", "AMT_INSTALMENT", "DAYS_INSTALMENT",
                        "DAYS_ENTRY_PAYMENT").where(F.col(KEY).isNotNull()))
    rows = rows.withColumn("recent", F.when(F.col("DAYS_ENTRY_PAYMENT") >= F.lit(recent_days), F.col("delayed_days")))
    flags = [agg for name in ("paid_less_flag", "delayed_payment_flag")
             for agg in (mode_flag(F.col(name)).alias(f"INST_{name}_mode"), F.max(name).cast("int").alias(f"INST_{name}_any"))]
    measures = [("INST_amt_payment_installment_ratio", "amt_payment_installment_ratio"),
                ("INST_delayed_days", "delayed_days"), ("INST_delayed_days_365", "recent")]
    return with_client_stats(rows, measures, flags).select(*INSTALLMENT_FEATURE_COLUMNS)


# ---------------------------------------------------------- prior applications

def double_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.DoubleType) and f.name not in exclude]


def previous_application_features(prior: DataFrame, statuses: Sequence[str] | None = None
                                  ) -> DataFrame:
    """One row per client: loan count, count per contract status, four stats of every double.

    Status levels are learned from the whole table unless given.
    """
    prior = prior.where(F.col(KEY).isNotNull())
    if statuses is None:
        statuses = distinct_levels(prior, "NAME_CONTRACT_STATUS")
    doubles = double_columns(prior)
    aggs = [F.count(F.lit(1)).alias("PREV_previous_loan_counts")]
    aggs += level_counts(F.col("NAME_CONTRACT_STATUS"), statuses, "PREV_name_contract_")
    return with_client_stats(prior, [(f"PREV_{c.lower()}", c) for c in doubles], aggs)


# ---------------------------------------------------------------------- bureau

#: Bureau ratio features: output name and (numerator, denominator), in output order.
#: Two names share one formula and several names do not describe their formula;
#: the names are kept as the established feature names.
BUREAU_RATIOS = [
    ("max_overdue_prolong_ratio", "AMT_CREDIT_MAX_OVERDUE", "CNT_CREDIT_PROLONG"),
    ("max_overdue_credit_sum_ratio", "AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM"),
    ("max_overdue_debt_ratio", "AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM_DEBT"),
    ("max_overdue_overdue_ratio", "AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM_OVERDUE"),
    ("annuity_prolong_ratio", "AMT_ANNUITY", "CNT_CREDIT_PROLONG"),
    ("annuity_credit_sum_ratio", "AMT_ANNUITY", "AMT_CREDIT_SUM"),
    ("annuity_update_ratio", "AMT_ANNUITY", "DAYS_CREDIT_UPDATE"),
    ("annuity_overdue_ratio", "AMT_ANNUITY", "AMT_CREDIT_SUM_OVERDUE"),
    ("annuity_debt_limit_ratio", "AMT_ANNUITY", "AMT_CREDIT_SUM_DEBT"),
    ("prolong_ratio", "CNT_CREDIT_PROLONG", "AMT_CREDIT_SUM"),
    ("prolong_credit_sum_ratio", "CNT_CREDIT_PROLONG", "AMT_CREDIT_SUM"),
    ("debt_prolong_ratio", "AMT_CREDIT_SUM_DEBT", "CNT_CREDIT_PROLONG"),
    ("limit_prolong_ratio", "AMT_CREDIT_SUM_LIMIT", "CNT_CREDIT_PROLONG"),
    ("prolong_overdue_ratio", "CNT_CREDIT_PROLONG", "AMT_CREDIT_SUM_OVERDUE"),
    ("limit_debt_ratio", "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_DEBT"),
    ("debt_credit_sum_ratio", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM"),
    ("debt_limit_overdue_ratio", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_OVERDUE"),
    ("overdue_ratio", "AMT_CREDIT_SUM_OVERDUE", "AMT_CREDIT_SUM"),
    ("credit_sum_limit_ratio", "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM"),
    ("credit_sum_overdue_ratio", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_OVERDUE"),
    ("limit_overdue_ratio", "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_OVERDUE"),
]

#: Raw bureau columns summarised next to the ratios, under their own names.
BUREAU_RATIO_INPUTS = [
    "AMT_CREDIT_MAX_OVERDUE", "CNT_CREDIT_PROLONG", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT",
    "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_OVERDUE", "DAYS_CREDIT_UPDATE", "AMT_ANNUITY",
]


def bureau_features(bureau: DataFrame, prefix: str = "BU", statuses: Sequence[str] | None = None
                    ) -> DataFrame:
    """One row per client from credit-bureau records.

    Four stats of every double column (``BU_<col>_<stat>``), the record count,
    a count per credit status, and four stats of the ratio inputs and of the 21
    ratios. Ratios divide with floating-point meaning (``x / 0`` is infinite and
    takes part in the aggregate, ``0 / 0`` is skipped); infinite aggregates are
    then turned into NULL.
    """
    bureau = bureau.where(F.col(KEY).isNotNull())
    if statuses is None:
        statuses = distinct_levels(bureau, "CREDIT_ACTIVE")
    doubles = double_columns(bureau)
    ratios = {(num, den): f"{num}/{den}" for _, num, den in BUREAU_RATIOS}
    rows = bureau.select("*", *[signed_div(num, den).alias(name) for (num, den), name in ratios.items()])
    counts = [F.count(F.lit(1)).alias(f"{prefix}_application_counts"),
              *level_counts(F.col("CREDIT_ACTIVE"), statuses, f"{prefix}_credit_active_")]
    plain = [(f"{prefix}_{c.lower()}", c) for c in doubles]
    divided = [(c, c) for c in BUREAU_RATIO_INPUTS] + [(f"{prefix}_{name}", ratios[num, den]) for name, num, den in BUREAU_RATIOS]
    stats = with_client_stats(rows, plain + divided, counts)
    finite = {f"{name}_{stat}" for name, _ in divided for stat in STATS}
    own = [f"{name}_{stat}" for name, _ in plain for stat in STATS]
    order = [KEY, *own, *[c for c in stats.columns if c != KEY and c not in own]]
    return stats.select(*[finite_or_null(c).alias(c) if c in finite else F.col(c) for c in order])
