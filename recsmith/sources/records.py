"""Delimited lines as records whose fields are only known at run time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, IntegralType, StringType, StructType

from recsmith.functions.text import INTEGER_PATTERN, NUMBER_PATTERN, split_fields

# Space and all control characters, which number fields may be padded with.
PADDING = "".join(map(chr, range(33)))


def record_type(fields: str | list[str]) -> StructType:
    """``fields`` as a record type: a schema text such as ``id bigint, name string``, or names of text fields."""
    return StructType.fromDDL(fields) if isinstance(fields, str) else StructType([]) if not fields else StructType.fromDDL(", ".join(f"`{name.replace('`', '``')}` string" for name in fields))


def parse_records(lines: DataFrame, sep: str, fields: str | list[str], rest_in_last: bool = False, padding: str = PADDING, line_col: str = "line") -> DataFrame:
    """Lines under the literal ``sep`` as records of :func:`record_type`, with ``line`` and ``error``.

    Text fields are taken as they are. Around other fields ``padding`` characters are removed; what is left must be a
    number, date or truth value that the field's type can hold. Trailing empty fields don't count. A line with another
    number of fields, or with a field that doesn't fit, has nulls and says why in ``error``. With ``rest_in_last`` all
    text after the last expected separator belongs to the last field, further separators and empty ends included.
    """
    record, line = record_type(fields), F.col(line_col)
    n = len(record)
    parts = F.split(line, "\\Q" + sep + "\\E", n) if rest_in_last else split_fields(line, sep)
    read = lines.select(line.alias("line"), parts.alias("parts"))
    values = [_value(F.get("parts", F.lit(i)), field.dataType, padding) for i, field in enumerate(record)]
    error = F.when(F.col("line").isNull(), "null line").when(F.size("parts") != n, "field count")
    for i, (field, value) in enumerate(zip(record, values)):
        error = error.when(value.isNull(), f"field {i + 1}")
    tagged = read.withColumn("error", error)
    return tagged.select(*[F.when(F.col("error").isNull(), value).alias(field.name) for field, value in zip(record, values)], "line", "error")


def _value(text: Column, kind: DataType, padding: str) -> Column:
    """The text as a value of the type, or null."""
    if isinstance(kind, StringType):
        return text
    bare = F.btrim(text, F.lit(padding))
    if isinstance(kind, IntegralType):
        return F.when(bare.rlike(INTEGER_PATTERN), bare.try_cast(kind))
    if isinstance(kind, (DoubleType, FloatType, DecimalType)):
        value = F.when(bare.rlike(NUMBER_PATTERN), bare.try_cast(kind))
        return value if isinstance(kind, DecimalType) else F.when(F.abs(value) < float("inf"), value)
    return bare.try_cast(kind)
