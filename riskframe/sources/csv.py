"""Headed CSV export and import that lose nothing.

Plain CSV cannot tell a null from an empty string, and Spark's writer trims
white space by default. Here nulls are written as the token ``\\N`` and empty
strings as ``\\E``; any text value starting with a backslash gets one more
backslash, so no real value can read back as either token. White space is
kept and quotes are doubled. Doubles are written in Java's round-trip form and read
back bit for bit. Files are read with ``multiLine`` (text may hold line breaks),
which reads each file in one task; writing many files keeps that parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"
EMPTY_TOKEN = "\\E"

_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def _strings(schema: T.StructType) -> set[str]:
    return {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files, replacing the folder."""
    text = _strings(df.schema)
    out = df.select(*[
        F.when(F.col(c) == F.lit(""), F.lit(EMPTY_TOKEN))
        .when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c))
        .alias(c) if c in text else F.col(c) for c in df.columns])
    out.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files written by :func:`write_csv` with a declared schema."""
    raw = spark.read.schema(schema).options(multiLine=True, **_OPTIONS).csv(path)
    text = _strings(schema)
    return raw.select(*[
        F.when(F.col(c) == F.lit(EMPTY_TOKEN), F.lit(""))
        .when(F.col(c).startswith("\\"), F.call_function("substring", F.col(c), F.lit(2)))
        .otherwise(F.col(c)).alias(c) if c in text else F.col(c) for c in raw.columns])


#: Texts that other tools write for a missing value.
MISSING_MARKERS = ("", "#N/A", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def read_plain_csv(spark: SparkSession, path: str, schema: T.StructType | str, encoding: str = "UTF-8",
                   multi_line: bool = False, missing: Sequence[str] = ()) -> DataFrame:
    """Read ordinary headed CSV files, as other tools export them, with a declared schema.

    Text is taken as it stands: backslashes and white space are kept and doubled
    quotes read as one. An empty field is null, quoted or not, and so is one that
    equals a text in ``missing`` exactly. With ``missing`` given, a field that is not of
    its declared type is an error; without, it is null. Large files are split over
    tasks unless ``multi_line`` is set, which fields with line breaks need.
    """
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in declared.fields])
    rows = spark.read.schema(as_text if missing else declared).options(
        header=True, encoding=encoding, multiLine=multi_line, quote='"', escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    if not missing:
        return rows
    # Markers stand for missing numbers as well, so they go before the types are applied.
    return rows.select(*[F.when(~F.col(f"`{f.name}`").isin(*missing), F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name)
                         for f in declared.fields])
