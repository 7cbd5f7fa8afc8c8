"""Readers for the source extracts, stored as one parquet table per name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from circdesk.sources.schemas import RAW_SCHEMAS


class RawExtracts(NamedTuple):
    books: DataFrame
    patrons: DataFrame
    loans: DataFrame


def source_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (``<base>/<name>.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, on whatever storage Spark reads it from."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(location)


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one extract with its declared schema (no inference)."""
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(source_path(base, name))


def read_raw(spark: SparkSession, base: str) -> RawExtracts:
    """The three raw extracts under ``base``."""
    return RawExtracts(*(read_source(spark, base, n) for n in ("books", "patrons", "loans")))
