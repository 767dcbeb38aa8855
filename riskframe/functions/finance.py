"""Loan arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def implied_monthly_rate(credit: Column, instalment: Column, months: Column, steps: int = 40) -> Column:
    """Monthly interest rate at which ``months`` equal instalments are worth ``credit``.

    A fraction above -1, negative when less is paid back than was lent. Null unless both
    amounts are positive and ``months`` is a whole number of at least 1.

    With u = ln(1 + rate), the logarithm of the instalments' worth is a falling convex
    function of u whose slope stays between -months and -1, so Newton's method reaches the
    root from any start. It settles in about ten steps.
    """
    n = months.cast("double")
    wanted = F.ln(credit) - F.ln(instalment)

    def step(u: Column, _: Column) -> Column:
        v = F.abs(u)
        flat = v < 1e-8
        # Worth of the instalments for a positive v, and its slope; a negative u mirrors both.
        worth = F.when(flat, F.ln(n) - (n + 1) / 2 * v).otherwise(
            F.ln(-F.expm1(-n * v)) - F.ln(-F.expm1(-v)) - v)
        slope = F.when(flat, -(n + 1) / 2).otherwise(n / F.expm1(n * v) - 1 / F.expm1(v) - 1)
        worth = F.when(u < 0, worth - (n + 1) * u).otherwise(worth)
        slope = F.when(u < 0, -(n + 1) - slope).otherwise(slope)
        return u - (worth - wanted) / slope

    root = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(0.0), step)
    return F.when((credit > 0) & (instalment > 0) & (n >= 1) & (n == F.floor(n)), F.expm1(root))
