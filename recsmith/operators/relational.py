"""Relational building blocks whose semantics differ from a bare Spark call.

Plain projections, filters, sorts and limits are Spark's own ``select``,
``where``, ``orderBy`` and ``limit``; the functions here add a rule on top
(null handling, presence checks, literal-safe matching, a size-checked
broadcast, an equi-join in place of an OR-join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recsmith.functions.text import INTEGER_PATTERN, trim_spaces


def join_any_of(
    lists: DataFrame,
    list_col: str,
    dim: DataFrame,
    dim_id: str,
    n: int = 3,
    out: str = "matched_id",
) -> DataFrame:
    """Rows of ``lists`` joined to ``dim`` where the id equals any of the first n list elements.

    Written as an equi-join on the exploded, de-duplicated first n elements
    (a repeated element matches once); the dimension id is text and matches
    when, space-trimmed, it is a base-10 integer equal to the element.
    """
    firsts = F.array_distinct(F.filter(F.slice(F.coalesce(F.col(list_col), F.array()), 1, n), lambda x: x.isNotNull()))
    others = [c for c in lists.columns if c != list_col]
    wanted = lists.select(*others, F.explode(firsts).alias(out))
    trimmed = trim_spaces(dim_id)
    keyed = dim.where(trimmed.rlike(INTEGER_PATTERN) & trimmed.try_cast("bigint").isNotNull()).withColumn(
        out, trimmed.cast("bigint")
    )
    return wanted.join(keyed, out)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def flag_broken_ids(df: DataFrame, id_col: str = "id", pattern: str = "[a-zA-Z]*") -> DataFrame:
    """Rows whose whole id matches ``pattern`` (by default: empty or ASCII letters only)."""
    return df.where(F.col(id_col).rlike("^(?:" + pattern + r")\z"))


def cast_columns(df: DataFrame, types: dict[str, str], on_error: str = "null") -> DataFrame:
    """Cast columns to the given types without failing the job on bad values.

    ``on_error='null'`` turns a bad value into null; ``'fail'`` raises a
    named error for the first bad value met; ``'drop'`` removes its row.
    """
    cols, bad = [], F.lit(False)
    for c in df.columns:
        if c not in types:
            cols.append(F.col(c))
            continue
        converted = F.col(c).try_cast(types[c])
        failed = F.col(c).isNotNull() & converted.isNull()
        bad = bad | failed
        if on_error == "fail":
            converted = F.when(failed, F.raise_error(F.concat(F.lit(f"bad value in {c}: "), F.col(c).cast("string")))).otherwise(converted)
        cols.append(converted.alias(c))
    if on_error == "drop":
        return df.where(~bad).select(*cols)
    return df.select(*cols)


def map_rows(df: DataFrame, fn, schema: str) -> DataFrame:
    """Apply a Python function to each pandas batch of rows (Arrow-batched, never row by row).

    ``fn`` takes and returns a pandas DataFrame; prefer column expressions
    whenever the logic can be written with them.
    """

    def run(batches):
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema=schema)
