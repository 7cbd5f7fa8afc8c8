"""Headed CSV snapshots that round-trip every value.

A snapshot is one folder of part files, each with a header line, written in
parallel.  Values with commas, double quotes, line breaks and outer spaces are
quoted and kept; NULL is an empty field and the empty string is ``""``, so a
read with the declared schema returns the input exactly.  Reading does not
split files (``multiLine``), so a snapshot keeps one file per writing task to
stay parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Texts that the source's CSV reader treats as a missing value, compared exactly.
MISSING_VALUE_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# An unquoted empty field is NULL; a quoted empty field is the empty string.
_NULL_SENTINEL = "\u0000"
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_SENTINEL,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_csv_snapshot(df: DataFrame, path: str) -> int:
    """Write ``df`` as a headed CSV snapshot at ``path``, replacing any previous one; return the rows that it holds."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return read_csv_snapshot(df.sparkSession, path, df.schema).count()


def read_csv_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot back with a declared schema (no type inference)."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def null_missing_tokens(df: DataFrame) -> DataFrame:
    """Turn string values that are exactly a missing-value token into NULL."""
    tokens = F.array(*[F.lit(t) for t in MISSING_VALUE_TOKENS])
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(~F.array_contains(tokens, c) | c.isNull(), c).alias(field.name)
        cols.append(c)
    return df.select(*cols)
