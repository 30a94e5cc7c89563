"""Rows of any table carried through a job as one column, so that no working column can clash with a caller's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def row() -> Column:
    """All columns of a table as the one column ``row``."""
    return F.struct("*").alias("row")


def fields(df: DataFrame, *replaced: str) -> list[Column]:
    """The columns of ``df`` out of the column ``row``, without those that are about to be replaced."""
    gone = {name.lower() for name in replaced}
    return [F.col("row").getField(name).alias(name) for name in df.columns if name.lower() not in gone]
