"""Division and missing-value rules as Spark column expressions.

Three division rules appear in the credit features and all of them must work
with ANSI mode on, where a plain ``/`` by zero raises:

* :func:`signed_div` keeps the floating-point meaning: nonzero ``x / 0`` is an
  infinity signed like ``x``; ``0 / 0`` and a null operand give NULL.
* :func:`finite_div` gives NULL whenever the result is not a finite number.
* :func:`finite_or_null` removes infinities and NaN after the fact, for example
  after aggregating values that may hold infinities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, with nonzero ``x / 0`` = ±infinity and ``0 / 0`` = NULL."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.when(n > 0, F.lit(INF)).when(n < 0, F.lit(-INF)))
        .otherwise(F.try_divide(n, d))
    )


def finite_or_null(c: str | Column) -> Column:
    """The value when it is a finite number, else NULL."""
    v = col(c).cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(INF)), v)


def finite_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when undefined or infinite."""
    return finite_or_null(F.try_divide(col(num).cast("double"), col(den).cast("double")))


def null_if_zero(c: str | Column) -> Column:
    """Treat an exact 0 as missing."""
    return F.nullif(col(c), F.lit(0))


def flag(cond: Column) -> Column:
    """0/1 integer flag; a NULL condition counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
