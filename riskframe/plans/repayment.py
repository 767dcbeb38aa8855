"""Jobs on how earlier loans were repaid.

Each job takes ``(spark, data_dir)``. Jobs that write tables take ``out_dir`` and replace
what an earlier run wrote there. The SQL constants state the same results in plain SQL; the
tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.finance import implied_monthly_rate
from riskframe.operators import repayment
from riskframe.session import scratch_dir, spread
from riskframe.sources.tables import BUREAU_RECORDS, INSTALMENT_PAYMENTS, PRIOR_APPLICATIONS, read_table


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def instalment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instalment with what was due and paid, the day it was fully paid and how late that was."""
    return repayment.instalment_ledger(read_table(spark, data_dir, INSTALMENT_PAYMENTS))


def repayment_vintage_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From payment records to a report of how many loans of each age ever fell behind.

    Writes ``ledger``, ``quarantine`` (instalments of unknown loans) and ``vintages``.
    """
    out = out_dir or scratch_dir(spark, "vintages")
    loans = read_table(spark, data_dir, PRIOR_APPLICATIONS)
    ledger = _written(instalment_ledger(spark, data_dir), f"{out}/ledger")
    rows = ledger.count()
    known = spread(loans.select(repayment.LOAN), rows, repayment.LOAN)
    _written(spread(ledger, rows, repayment.LOAN).join(known, repayment.LOAN, "left_anti"), f"{out}/quarantine")
    return _written(repayment.vintage_report(ledger, loans), f"{out}/vintages")


def delinquency_roll_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How often loans recover, stay or slide into the next arrears band within thirty days.

    Writes ``states`` (each loan on each reporting day) and ``moves``.
    """
    out = out_dir or scratch_dir(spark, "roll-rates")
    ledger = _written(instalment_ledger(spark, data_dir), f"{out}/ledger")
    states = _written(repayment.arrears_states(ledger), f"{out}/states")
    return _written(repayment.roll_rates(states), f"{out}/moves")


def history_at_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about the client on the day each earlier application was decided."""
    return repayment.history_before_decisions(*[read_table(spark, data_dir, t) for t in
                                                (PRIOR_APPLICATIONS, INSTALMENT_PAYMENTS, BUREAU_RECORDS)])


def loan_interest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and yearly interest rate implied by each earlier loan's amount, instalment and term."""
    rate = implied_monthly_rate(F.col("AMT_CREDIT"), F.col("AMT_ANNUITY"), F.col("CNT_PAYMENT"))
    return (read_table(spark, data_dir, PRIOR_APPLICATIONS).select("SK_ID_PREV", "SK_ID_CURR", rate.alias("monthly_rate"))
            .withColumn("yearly_pct", 100 * F.expm1(12 * F.log1p("monthly_rate"))))


# ------------------------------------------------------------------ the same results in SQL

INSTALMENT_LEDGER_SQL = """
WITH p AS (SELECT DISTINCT * FROM instalment_payments),
made AS (SELECT * FROM p WHERE DAYS_ENTRY_PAYMENT IS NOT NULL AND AMT_PAYMENT IS NOT NULL),
due AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER,
         max(DAYS_INSTALMENT) AS due_day, max(AMT_INSTALMENT) AS amount_due
  FROM p GROUP BY ALL),
paid AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, count(*) AS payments, sum(AMT_PAYMENT) AS amount_paid
  FROM made GROUP BY ALL),
running AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_ENTRY_PAYMENT AS day,
         sum(AMT_PAYMENT) OVER (PARTITION BY SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER
                                ORDER BY DAYS_ENTRY_PAYMENT) AS so_far
  FROM made),
settled AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, min(day) AS settled_day
  FROM running JOIN due USING (SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER)
  WHERE so_far >= amount_due - 0.0005 GROUP BY ALL)
SELECT SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, due_day, amount_due,
       CAST(coalesce(payments, 0) AS BIGINT) AS payments, coalesce(amount_paid, 0.0) AS amount_paid, settled_day,
       coalesce(settled_day, 0) - due_day AS days_late
FROM due LEFT JOIN paid USING (SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER)
LEFT JOIN settled USING (SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER)
"""

REPAYMENT_VINTAGE_RUN_SQL = f"""
WITH rows AS (
  SELECT l.*, CAST(floor(-p.DAYS_DECISION / 365.0) AS BIGINT) AS vintage
  FROM ({INSTALMENT_LEDGER_SQL}) l JOIN prior_applications p ON p.SK_ID_PREV = l.SK_ID_PREV),
sizes AS (SELECT vintage, count(DISTINCT SK_ID_PREV) AS vintage_loans FROM rows GROUP BY vintage),
cells AS (
  SELECT vintage, NUM_INSTALMENT_NUMBER, count(DISTINCT SK_ID_PREV) AS loans, sum(amount_due) AS amount_due,
         sum(amount_paid) AS amount_paid, count(DISTINCT SK_ID_PREV) FILTER (WHERE days_late > 30) AS late_loans
  FROM rows GROUP BY ALL),
ever AS (
  SELECT c.vintage, c.NUM_INSTALMENT_NUMBER, count(DISTINCT r.SK_ID_PREV) AS n
  FROM cells c LEFT JOIN rows r ON r.vintage = c.vintage AND r.NUM_INSTALMENT_NUMBER <= c.NUM_INSTALMENT_NUMBER
       AND r.days_late > 30
  GROUP BY ALL)
SELECT vintage, NUM_INSTALMENT_NUMBER, loans, amount_due, amount_paid, late_loans, vintage_loans,
       100.0 * n / vintage_loans AS ever_late_pct
FROM cells JOIN sizes USING (vintage) JOIN ever USING (vintage, NUM_INSTALMENT_NUMBER)
"""

DELINQUENCY_ROLL_RATES_SQL = f"""
WITH ledger AS ({INSTALMENT_LEDGER_SQL}),
reports AS (SELECT CAST(-30 * range AS BIGINT) AS t FROM range(0, 400)),
rows AS (
  SELECT l.SK_ID_PREV, r.t, l.due_day, l.due_day <= r.t AS due, l.settled_day IS NULL OR l.settled_day > r.t AS unpaid
  FROM ledger l, reports r),
arrears AS (
  SELECT SK_ID_PREV, t, bool_or(unpaid) AS unpaid, t - min(due_day) FILTER (WHERE due AND unpaid) AS days
  FROM rows GROUP BY SK_ID_PREV, t HAVING bool_or(due)),
states AS (
  SELECT SK_ID_PREV, t, CASE WHEN NOT unpaid THEN 'settled' WHEN days IS NULL OR days = 0 THEN 'current'
         WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE '90+' END AS state
  FROM arrears)
SELECT a.state AS from_state, b.state AS to_state, count(*) AS moves,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS share_pct
FROM states a JOIN states b ON b.SK_ID_PREV = a.SK_ID_PREV AND b.t = a.t + 30
WHERE a.state <> 'settled' GROUP BY a.state, b.state
"""

HISTORY_AT_DECISION_SQL = """
WITH apps AS (SELECT SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_STATUS, DAYS_DECISION AS d FROM prior_applications),
earlier AS (
  SELECT a.SK_ID_PREV, count(*) AS n, count(*) FILTER (WHERE b.NAME_CONTRACT_STATUS = 'Refused') AS refused, max(b.d) AS last
  FROM apps a JOIN apps b ON b.SK_ID_CURR = a.SK_ID_CURR AND b.d < a.d GROUP BY ALL),
credits AS (
  SELECT a.SK_ID_PREV, count(*) AS n, sum(coalesce(b.AMT_CREDIT_SUM, 0)) AS total
  FROM apps a JOIN bureau_records b ON b.SK_ID_CURR = a.SK_ID_CURR AND b.DAYS_CREDIT < a.d
       AND (b.DAYS_ENDDATE_FACT IS NULL OR b.DAYS_ENDDATE_FACT >= a.d)
  GROUP BY ALL),
paid AS (
  SELECT a.SK_ID_PREV, count(*) AS n, count(*) FILTER (WHERE p.DAYS_ENTRY_PAYMENT > p.DAYS_INSTALMENT) AS late,
         count(*) FILTER (WHERE p.DAYS_ENTRY_PAYMENT > p.DAYS_INSTALMENT AND p.DAYS_ENTRY_PAYMENT >= a.d - 365) AS late_365,
         sum(coalesce(p.AMT_PAYMENT, 0)) AS total
  FROM apps a JOIN (SELECT DISTINCT * FROM instalment_payments) p
       ON p.SK_ID_CURR = a.SK_ID_CURR AND p.DAYS_ENTRY_PAYMENT < a.d
  GROUP BY ALL)
SELECT a.SK_ID_PREV, a.SK_ID_CURR, a.NAME_CONTRACT_STATUS, a.d AS DAYS_DECISION,
       coalesce(e.n, 0) AS earlier_applications, coalesce(e.refused, 0) AS earlier_refused, a.d - e.last AS days_since_last,
       coalesce(c.n, 0) AS open_credits, coalesce(c.total, 0.0) AS open_credit_sum, coalesce(p.n, 0) AS payments,
       coalesce(p.late, 0) AS late_payments, coalesce(p.late_365, 0) AS late_payments_365, coalesce(p.total, 0.0) AS amount_paid
FROM apps a LEFT JOIN earlier e ON e.SK_ID_PREV = a.SK_ID_PREV LEFT JOIN credits c ON c.SK_ID_PREV = a.SK_ID_PREV
LEFT JOIN paid p ON p.SK_ID_PREV = a.SK_ID_PREV
"""
