"""Text normalisation, name sanitising and substring similarity as column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(c: Column) -> Column:
    """Lower-case, strip leading and trailing white space (tabs included), map '-' and '_' to spaces."""
    stripped = F.regexp_replace(F.lower(c), r"^\s+|\s+$", "")
    return F.translate(stripped, "-_", "  ")


def _substr(s: Column, start: Column, length: Column) -> Column:
    return F.call_function("substring", s, start, length)


def substring_similarity(value: Column, key: str) -> Column:
    """Similarity in [0, 100] of a text column to a fixed key.

    ``m`` is the length of the shorter string and ``d`` the least Levenshtein
    distance between the shorter string and any ``m``-character slice of the
    longer one; the score is ``100 * (m - d) / m``. Empty values give NULL.
    Runs as a JVM higher-order expression, so no Python is involved.
    """
    k = F.lit(key)
    klen = F.lit(len(key))
    vlen = F.length(value)
    # The value is the shorter string: slide it over the key.
    over_key = F.array_min(F.transform(
        F.sequence(F.lit(1), F.greatest(klen - vlen + 1, F.lit(1))),
        lambda i: F.levenshtein(value, _substr(k, i, vlen)),
    ))
    # The key is the shorter string: slide it over the value.
    over_value = F.array_min(F.transform(
        F.sequence(F.lit(1), F.greatest(vlen - klen + 1, F.lit(1))),
        lambda i: F.levenshtein(_substr(value, i, klen), k),
    ))
    m = F.least(vlen, klen)
    d = F.when(vlen <= klen, over_key).otherwise(over_value)
    return F.when(vlen > 0, F.lit(100.0) * (m - d) / m)


_UNSAFE_RUN = re.compile(r"[^A-Za-z0-9_]+")


def sanitize_name(name: str) -> str:
    """Replace each run of characters outside A-Z, a-z, 0-9 and '_' by one '_'."""
    return _UNSAFE_RUN.sub("_", name)


def sanitize_name_col(c: Column) -> Column:
    """Column form of :func:`sanitize_name`."""
    return F.regexp_replace(c, r"[^A-Za-z0-9_]+", "_")
