"""Readers of text files in other charsets than UTF-8."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_charset(spark: SparkSession, path: str, charset: str = "ISO-8859-1") -> DataFrame:
    """One row per line of text files in a single-byte charset (``value``), blank lines included."""
    return spark.read.text(path).select(F.decode(F.col("value").cast("binary"), charset).alias("value"))
