"""riskframe: credit-risk profiling, feature engineering and scoring on Spark.

Every job is a DataFrame-in, DataFrame-out function. History tables are rolled
up to one row per applicant with single aggregations, reports are computed with
a fixed number of scans whatever the column count, learned preprocessing is a
``pyspark.ml`` estimator, and model evaluation works from (label, score) tables
with distributed running sums instead of driver-side loops.
"""

from riskframe.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
