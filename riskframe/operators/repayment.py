"""How earlier loans were repaid: settled instalments, arrears over time and vintages.

Payments are first summed per instalment and day, so the windows below run over the
distinct days of one instalment or one loan, never over all payments of a client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import spread

LOAN = "SK_ID_PREV"
NUMBER = "NUM_INSTALMENT_NUMBER"
INSTALMENT = [LOAN, "NUM_INSTALMENT_VERSION", NUMBER]

#: Amounts this close to the amount due count as paid in full.
SETTLED_WITHIN = 0.0005


def instalment_ledger(payments: DataFrame) -> DataFrame:
    """One row per instalment: what was due and paid, when it was fully paid and how late.

    Records delivered more than once count once. A record without a payment day or amount
    pays nothing but still shows that the instalment exists. ``settled_day`` is the first day
    by whose end the amount due had been paid; refunds after it don't undo it. ``days_late``
    of an unsettled instalment counts up to today (day 0).
    """
    made = F.col("DAYS_ENTRY_PAYMENT").isNotNull() & F.col("AMT_PAYMENT").isNotNull()
    # By whole numbers only: Spark shuffles again for a grouping on doubles such as the version.
    days = (spread(payments, payments.count(), LOAN, NUMBER).distinct()
            .groupBy(*INSTALMENT, F.when(made, F.col("DAYS_ENTRY_PAYMENT")).alias("_day"))
            .agg(F.max("DAYS_INSTALMENT").alias("_due_day"), F.max("AMT_INSTALMENT").alias("_due"),
                 F.count_if(made).alias("_payments"), F.sum(F.when(made, F.col("AMT_PAYMENT"))).alias("_paid")))
    instalment = Window.partitionBy(*INSTALMENT)
    enough = F.sum("_paid").over(instalment.orderBy("_day")) >= F.max("_due").over(instalment) - SETTLED_WITHIN
    ledger = (days.withColumn("_settled", F.when(F.col("_day").isNotNull() & enough, F.col("_day")))
              .groupBy(*INSTALMENT)
              .agg(F.max("_due_day").alias("due_day"), F.max("_due").alias("amount_due"),
                   F.sum("_payments").alias("payments"), F.coalesce(F.sum("_paid"), F.lit(0.0)).alias("amount_paid"),
                   F.min("_settled").alias("settled_day")))
    return ledger.withColumn("days_late", F.coalesce("settled_day", F.lit(0.0)) - F.col("due_day"))


def vintage_report(ledger: DataFrame, loans: DataFrame, late_after: int = 30) -> DataFrame:
    """Per loan age in years and instalment number: loans, amounts and how many ever fell behind.

    ``loans`` has a row per loan with its DAYS_DECISION; ledger rows of other loans are left out.
    """
    rows = ledger.count()
    vintages = loans.select(LOAN, F.floor(-F.col("DAYS_DECISION") / 365).alias("vintage"))
    aged = spread(ledger, rows, LOAN).join(spread(vintages, rows, LOAN), LOAN)
    steps = aged.groupBy("vintage", LOAN, NUMBER).agg(
        F.sum("amount_due").alias("amount_due"), F.sum("amount_paid").alias("amount_paid"),
        F.coalesce(F.max(F.col("days_late") > late_after), F.lit(False)).alias("_late"))
    loan = Window.partitionBy("vintage", LOAN)
    first = F.col(NUMBER) == F.min(NUMBER).over(loan)
    first_late = F.col(NUMBER) == F.min(F.when(F.col("_late"), F.col(NUMBER))).over(loan)
    table = (steps.withColumns({"_first": first, "_first_late": first_late}).groupBy("vintage", NUMBER)
             .agg(F.count(F.lit(1)).alias("loans"), F.sum("amount_due").alias("amount_due"),
                  F.sum("amount_paid").alias("amount_paid"), F.count_if("_late").alias("late_loans"),
                  F.count_if("_first").alias("_first"), F.count_if("_first_late").alias("_first_late")))
    # From here on one row per vintage and instalment number.
    vintage = Window.partitionBy("vintage")
    return (table.withColumns({"vintage_loans": F.sum("_first").over(vintage),
                               "_ever_late": F.sum("_first_late").over(vintage.orderBy(NUMBER))})
            .withColumn("ever_late_pct", 100.0 * F.col("_ever_late") / F.col("vintage_loans"))
            .drop("_first", "_first_late", "_ever_late"))


def _band(arrears: Column) -> Column:
    return (F.when(arrears.isNull() | (arrears <= 0), "current").when(arrears <= 30, "1-30")
            .when(arrears <= 60, "31-60").when(arrears <= 90, "61-90").otherwise("90+"))


def arrears_states(ledger: DataFrame, every: int = 30) -> DataFrame:
    """State of every loan on each reporting day since its first instalment fell due.

    Reporting days are 0, -every, -2 * every and so on. A loan is ``settled`` once nothing is
    open any more, else ``current`` or in the arrears band of its oldest open instalment.
    """
    last = F.floor(-F.col("due_day") / every)
    since = F.coalesce(F.greatest(F.floor(-F.col("settled_day") / every) + 1, F.lit(0)), F.lit(0))
    # An instalment appears on the reporting days on which it was due and open.
    oldest = (ledger.where(last >= since).select(LOAN, "due_day", F.explode(F.sequence(since, last)).alias("_report"))
              .groupBy(LOAN, "_report").agg(F.min("due_day").alias("_oldest")))
    loans = ledger.groupBy(LOAN).agg(F.max(last).alias("_first"), F.max("settled_day").alias("_end"),
                                     F.count_if(F.col("settled_day").isNull()).alias("_unsettled"))
    reports = loans.where("_first >= 0").withColumn("_report", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_first"))))
    day = -F.col("_report") * every
    settled = (F.col("_unsettled") == 0) & (F.col("_end") <= day)
    return reports.join(oldest, [LOAN, "_report"], "left").select(
        LOAN, day.alias("reporting_day"), F.when(settled, "settled").otherwise(_band(day - F.col("_oldest"))).alias("state"))


def roll_rates(states: DataFrame) -> DataFrame:
    """How often loans move from one state to another by the next reporting day; settled loans stay out."""
    following = F.lead("state").over(Window.partitionBy(LOAN).orderBy("reporting_day"))
    moves = (states.withColumn("to_state", following).where((F.col("state") != "settled") & F.col("to_state").isNotNull())
             .groupBy(F.col("state").alias("from_state"), "to_state").agg(F.count(F.lit(1)).alias("moves")))
    total = F.sum("moves").over(Window.partitionBy("from_state"))
    return moves.withColumn("share_pct", 100.0 * F.col("moves") / total)


def history_before_decisions(prior: DataFrame, payments: DataFrame, bureau: DataFrame) -> DataFrame:
    """For every earlier application, what was known about the client before the day it was decided.

    Events are summed per client and day first. Running totals then go over a client's distinct
    days, however many records the client has, and each application takes those of its own day.
    """
    client = "SK_ID_CURR"
    money = "decimal(28,10)"  # exact, so that credits opened and closed cancel out
    amount = F.coalesce(F.col("AMT_CREDIT_SUM"), F.lit(0.0)).cast(money)
    opened = bureau.select(client, F.col("DAYS_CREDIT").alias("_day"), F.lit(1).alias("credits"), amount.alias("credit_sum"))
    # A credit stops counting once it is both opened and ended.
    ended = bureau.where("DAYS_ENDDATE_FACT IS NOT NULL AND DAYS_CREDIT IS NOT NULL").select(
        client, F.greatest("DAYS_CREDIT", "DAYS_ENDDATE_FACT").alias("_day"), F.lit(-1).alias("credits"),
        (-amount).cast(money).alias("credit_sum"))
    decided = prior.select(client, F.col("DAYS_DECISION").alias("_day"), F.lit(1).alias("applications"),
                           F.when(F.col("NAME_CONTRACT_STATUS") == "Refused", 1).alias("refused"))
    paid = payments.distinct().select(
        client, F.col("DAYS_ENTRY_PAYMENT").alias("_day"), F.lit(1).alias("payments"),
        F.when(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT"), 1).alias("late"), F.col("AMT_PAYMENT").alias("paid"))
    events = decided
    for more in (opened, ended, paid):
        events = events.unionByName(more, allowMissingColumns=True)
    sums = ["applications", "refused", "credits", "credit_sum", "payments", "late", "paid"]
    days = (events.where(F.col("_day").isNotNull()).groupBy(client, F.col("_day").cast("double").alias("_day"))
            .agg(*[F.sum(c).alias(c) for c in sums]))
    ordered = Window.partitionBy(client).orderBy("_day")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    own_late = F.coalesce("late", F.lit(0))
    known = days.select(
        client, F.col("_day").cast("long").alias("DAYS_DECISION"), "applications",
        *[F.sum(c).over(before).alias(f"_{c}") for c in sums],
        (F.coalesce(F.sum("late").over(ordered.rangeBetween(-365, 0)), F.lit(0)) - own_late).alias("_late_365"),
        F.max(F.when(F.col("applications") > 0, F.col("_day"))).over(before).alias("_last"),
    ).where(F.col("applications") > 0).drop("applications")

    def total(column: str, kind: str = "long") -> Column:
        return F.coalesce(F.col(column).cast(kind), F.lit(0).cast(kind))

    return prior.select("SK_ID_PREV", client, "NAME_CONTRACT_STATUS", "DAYS_DECISION").join(
        known, [client, "DAYS_DECISION"], "left").select(
        "SK_ID_PREV", client, "NAME_CONTRACT_STATUS", "DAYS_DECISION",
        total("_applications").alias("earlier_applications"), total("_refused").alias("earlier_refused"),
        (F.col("DAYS_DECISION") - F.col("_last")).cast("long").alias("days_since_last"),
        total("_credits").alias("open_credits"), total("_credit_sum", "double").alias("open_credit_sum"),
        total("_payments").alias("payments"), total("_late").alias("late_payments"),
        total("_late_365").alias("late_payments_365"), total("_paid", "double").alias("amount_paid"))
