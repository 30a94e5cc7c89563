"""String functions as native Spark column expressions (no Python UDFs).

Separators are always literals, never patterns, and splitting drops trailing
empty fields the way line-oriented log parsers usually do (``a::b::`` has two
fields, ``a::::b`` has three).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer: optional leading minus, digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Plain decimal: optional sign, digits with an optional fraction (no exponent).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Decimal with an optional exponent, such as 1.5e2.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _java_literal(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on the literal ``sep`` and drop trailing empty fields.

    A line made only of separators (or empty) gives an empty array after the
    drop, except that an empty line keeps its single empty field, as Java's
    ``String.split`` does.
    """
    parts = F.split(_as_col(c), _java_literal(sep), -1)
    last_filled = F.array_position(F.reverse(F.transform(parts, lambda x: x != F.lit(""))), True)
    keep = F.when(last_filled == 0, F.when(F.size(parts) == 1, 1).otherwise(0)).otherwise(
        F.size(parts) - last_filled + 1
    )
    return F.slice(parts, 1, keep)


def is_int64(c: Column | str) -> Column:
    """True when the text is a base-10 integer that fits in a signed 64-bit long."""
    c = _as_col(c)
    return F.coalesce(c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull(), F.lit(False))


def _finite(d: Column) -> Column:
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def is_decimal(c: Column | str, exponent: bool = False) -> Column:
    """True for a finite decimal number; ``exponent`` also allows forms like ``1.5e2``."""
    c = _as_col(c)
    pattern = NUMBER_PATTERN if exponent else DECIMAL_PATTERN
    return F.coalesce(c.rlike(pattern) & _finite(c.try_cast("double")), F.lit(False))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters only."""
    return F.btrim(_as_col(c), F.lit(" "))
