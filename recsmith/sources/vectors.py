"""Sparse vectors as LIBSVM text, as wide as the data need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_libsvm(entries: DataFrame, path: str) -> None:
    """Write one line per ``label`` from rows of ``(label, index, value)``, with indices from 1.

    Zeros and null values are left out, but not their label. An index must occur once for each label.
    """
    pair = F.when(F.col("value") != 0, F.struct("index", "value"))
    rows = entries.groupBy("label").agg(F.array_sort(F.collect_list(pair)).alias("pairs"))
    text = F.transform("pairs", lambda p: F.concat_ws(":", p["index"].cast("string"), p["value"].cast("string")))
    rows.select(F.concat_ws(" ", F.col("label").cast("string"), F.array_join(text, " ")).alias("value")).write.mode("errorifexists").text(path)


def read_libsvm(spark: SparkSession, path: str) -> DataFrame:
    """``(label, features)`` with sparse vectors, whose width is the largest index in the files."""
    return spark.read.format("libsvm").option("vectorType", "sparse").load(path)
