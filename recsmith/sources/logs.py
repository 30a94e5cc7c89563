"""Parsers for raw delimited logs.

Each parser returns a *tagged* frame: the typed columns plus ``line`` (the raw
text) and ``error`` (null for a valid line, else a short reason). ``valid`` and
``malformed`` split it, so a job can write both sides from one scan. Every
check is a native expression; bad text never fails the job.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recsmith.functions.text import is_decimal, is_int64, split_fields


@dataclass(frozen=True)
class Field:
    """One positional field: its output name, kind and Spark type.

    kind is ``int64`` (base-10 integer), ``decimal`` (no exponent) or ``number``
    (exponent allowed).
    """

    name: str
    kind: str
    spark_type: str


# Text shape of each field kind (no anchors); none of them can contain a separator.
_SHAPES = {
    "int64": r"-?[0-9]+",
    "decimal": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)",
    "number": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
}


def _check(text: Column, kind: str) -> Column:
    if kind == "int64":
        return is_int64(text)
    if kind == "decimal":
        return is_decimal(text)
    if kind == "number":
        return is_decimal(text, exponent=True)
    raise ValueError(f"unknown field kind {kind!r}")


def _value_ok(text: Column, field: Field) -> Column:
    """Range checks left after the shape matched: 64-bit fit, or a number that is finite in the field's type."""
    if field.kind == "int64":
        return text.try_cast("bigint").isNotNull()
    if field.spark_type.startswith("decimal"):
        return text.try_cast(field.spark_type).isNotNull()
    d = text.try_cast("double").cast(field.spark_type)
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def line_pattern(sep: str, kinds: list[str], exact_arity: bool = True) -> str:
    """Whole-line pattern equal to: split on ``sep``, drop trailing empty fields, check arity and shapes.

    Exact arity allows only further separators at the end (the dropped empty
    fields); otherwise anything may follow a separator after the last field.
    """
    q = re.escape(sep)
    body = q.join("(" + _SHAPES[k] + ")" for k in kinds)
    tail = f"(?:{q})*" if exact_arity else f"(?:{q}.*)?"
    return "(?s)^" + body + tail + r"\z"


def parse_delimited(
    lines: DataFrame,
    sep: str,
    fields: list[Field],
    exact_arity: bool = True,
    line_col: str = "line",
) -> DataFrame:
    """Split each line on the literal ``sep`` and type the leading fields.

    With ``exact_arity`` a line must have exactly ``len(fields)`` fields after
    trailing empty fields are dropped; otherwise at least that many, extras
    ignored. A valid line is recognised by one whole-line pattern plus range
    checks; the step-by-step split that names the reason runs only for
    rejected lines.
    """
    line = F.col(line_col)
    shape_ok = line.rlike(line_pattern(sep, [f.kind for f in fields], exact_arity))
    # ``stack`` makes a row of its own, so the optimizer can't repeat the match and the split in every use of a field.
    lines = lines.select(line.alias("line"), F.stack(F.lit(1), F.when(shape_ok, F.split(line, re.escape(sep), -1))).alias("fields"))
    line, plain = F.col("line"), F.col("fields")
    ok = plain.isNotNull()
    for i, f in enumerate(fields):
        ok = ok & _value_ok(F.get(plain, i), f)
    ok = F.coalesce(ok, F.lit(False))
    parts = split_fields(line, sep)
    n = len(fields)
    arity_ok = (F.size(parts) == n) if exact_arity else (F.size(parts) >= n)
    reason = F.when(line.isNull(), F.lit("null line")).when(~arity_ok, F.lit("field count"))
    for i, f in enumerate(fields):
        reason = reason.when(~_check(F.get(parts, i), f.kind), F.lit(f"field {i + 1}"))
    reason = reason.otherwise(F.lit("malformed"))
    typed = [F.when(ok, F.get(plain, i).cast(f.spark_type)).alias(f.name) for i, f in enumerate(fields)]
    return lines.select(*typed, line, F.when(~ok, reason).alias("error"))


def valid(tagged: DataFrame) -> DataFrame:
    """Rows of a tagged frame that parsed, without the bookkeeping columns."""
    return tagged.where(F.col("error").isNull()).drop("line", "error")


def malformed(tagged: DataFrame) -> DataFrame:
    """Quarantine rows: the raw line and why it was rejected."""
    return tagged.where(F.col("error").isNotNull()).select("line", "error")


RATING_FIELDS = [
    Field("user", "int64", "bigint"),
    Field("movie", "int64", "bigint"),
    Field("rating", "decimal", "float"),
    Field("ts", "int64", "bigint"),
]


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``user::movie::rating::epoch`` lines with exactly four fields (tagged)."""
    return parse_delimited(lines, "::", RATING_FIELDS, exact_arity=True)


def parse_rating_lines_loose(lines: DataFrame) -> DataFrame:
    """``user::movie::rating[::...]``: the first three fields, extras ignored (tagged)."""
    fields = [
        Field("user", "int64", "bigint"),
        Field("movie", "int64", "bigint"),
        Field("rating", "decimal", "double"),
    ]
    return parse_delimited(lines, "::", fields, exact_arity=False)


def parse_play_lines(lines: DataFrame) -> DataFrame:
    """``user artist count`` lines split on single spaces, exactly three fields (tagged)."""
    fields = [
        Field("user", "int64", "bigint"),
        Field("artist", "int64", "bigint"),
        Field("count", "number", "float"),
    ]
    return parse_delimited(lines, " ", fields, exact_arity=True)


def parse_rating_csv(lines: DataFrame) -> DataFrame:
    """Headerless, unquoted ``userId,hotelId,rating`` lines (tagged)."""
    fields = [
        Field("userId", "int64", "bigint"),
        Field("hotelId", "int64", "bigint"),
        Field("rating", "number", "double"),
    ]
    return parse_delimited(lines, ",", fields, exact_arity=True)


def parse_catalog_lines(raw: DataFrame, charset: str = "ISO-8859-1") -> DataFrame:
    """Decode catalog bytes and split at the first tab into ``id`` and ``name``.

    Nothing is trimmed; further tabs stay in the name; a line with no tab gives
    the whole line as both id and name.
    """
    text = F.decode(F.col("line"), charset)
    decoded = raw.select(text.alias("_text"))
    has_tab = F.instr(F.col("_text"), "\t") > 0
    ident = F.when(has_tab, F.substring_index(F.col("_text"), "\t", 1)).otherwise(F.col("_text"))
    name = F.when(has_tab, F.substr(F.col("_text"), F.instr(F.col("_text"), "\t") + 1)).otherwise(
        F.col("_text")
    )
    return decoded.select(ident.alias("id"), name.alias("name"))


POINT_DIM = 8


def parse_libsvm_lines(lines: DataFrame, dim: int = POINT_DIM) -> DataFrame:
    """``label index:value ...`` lines into a label and a dense ``dim``-vector (tagged).

    Indices are 1-based and strictly increasing; absent indices are 0.0; a line
    with a label and no pairs is the zero vector. A valid line is recognised by
    one whole-line pattern and finite numbers, and each value is read straight
    from the text; the steps that name the reason run only for rejected lines.
    """
    line, number = F.col("line"), _SHAPES["number"]
    pairs = "".join(f"(?: 0*{i}:{number})?" for i in range(1, dim + 1))
    label = F.regexp_extract(line, "^[^ ]*", 0).try_cast("double")
    texts = [F.regexp_extract(line, f" 0*{i}:([^ ]*)", 1) for i in range(1, dim + 1)]
    # A failed cast is far slower than a comparison, so absent values are never cast.
    values = [F.when(text == "", 0.0).otherwise(text.try_cast("double")) for text in texts]
    finite = F.greatest(*[F.abs(v) for v in [label, *values]]) < float("inf")
    ok = F.coalesce(line.rlike(f"^{number}{pairs} *\\z") & finite, F.lit(False))
    return lines.select(
        F.when(ok, label).alias("label"), F.when(ok, F.array(*values)).alias("features"), "line", F.when(~ok, _libsvm_fault(line, dim)).alias("error")
    )


def _libsvm_fault(line: Column, dim: int) -> Column:
    """Why a LIBSVM line is rejected."""
    parts = split_fields(line, " ")
    pairs = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    idx = F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("int"))
    vals = F.transform(pairs, lambda p: F.substring_index(p, ":", -1).try_cast("double"))
    shape_ok = F.forall(pairs, lambda p: p.rlike(f"^[0-9]+:{_SHAPES['number']}\\z"))
    range_ok = F.forall(idx, lambda i: i.isNotNull() & (i >= 1) & (i <= dim))
    finite_ok = F.forall(vals, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return (
        F.when(F.size(parts) < 1, F.lit("empty"))
        .when(~is_decimal(F.get(parts, 0), exponent=True), F.lit("label"))
        .when(~F.coalesce(shape_ok, F.lit(False)), F.lit("pair shape"))
        .when(~F.coalesce(range_ok, F.lit(False)), F.lit("index range"))
        .when(~F.coalesce(finite_ok, F.lit(False)), F.lit("value"))
        .otherwise(F.lit("index order"))
    )
