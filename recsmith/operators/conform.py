"""Tables brought to an expected record type, fields inside lists and records included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, DoubleType, FloatType, IntegralType, LongType, MapType, StructType

# Digits that each whole-number type can have, from the narrowest to the widest.
DIGITS = {"byte": 3, "short": 5, "integer": 10, "long": 19}


def conform_schema(df: DataFrame, schema: str, names: dict[str, str] | None = None) -> DataFrame:
    """``df`` with exactly the fields of ``schema``, matched by name at every depth, in the schema's order.

    Numbers are widened where no value can change. A missing field, or one whose type doesn't fit, raises a ValueError
    that names it, before any job starts; other fields are left out. ``names`` maps paths in ``schema``, such as
    ``items.score``, to the field's name in ``df`` where that differs.
    """
    wanted = StructType.fromDDL(schema)
    fields = _fields(lambda name: F.col(f"`{name.replace('`', '``')}`"), df.schema, wanted, "", names or {})
    return df.select(*fields)


def _fields(get, have: StructType, wanted: StructType, path: str, names: dict[str, str]) -> list[Column]:
    out = []
    for field in wanted:
        place = f"{path}{field.name}"
        source = names.get(place, field.name)
        if source not in have.names:
            raise ValueError(f"no field {source!r} for {place!r}")
        out.append(_converted(get(source), have[source].dataType, field.dataType, place, names).alias(field.name))
    return out


def _converted(value: Column, have: DataType, wanted: DataType, place: str, names: dict[str, str]) -> Column:
    if isinstance(have, StructType) and isinstance(wanted, StructType):
        return F.when(value.isNotNull(), F.struct(*_fields(value.getField, have, wanted, f"{place}.", names)))
    if isinstance(have, ArrayType) and isinstance(wanted, ArrayType):
        return F.transform(value, lambda x: _converted(x, have.elementType, wanted.elementType, place, names))
    if isinstance(have, MapType) and isinstance(wanted, MapType) and have.keyType == wanted.keyType:
        return F.transform_values(value, lambda _, x: _converted(x, have.valueType, wanted.valueType, place, names))
    if have == wanted:
        return value
    if _widens(have, wanted):
        return value.cast(wanted)
    raise ValueError(f"{place!r} is {have.simpleString()}, not {wanted.simpleString()}")


def _widens(have: DataType, wanted: DataType) -> bool:
    digits = DIGITS.get(have.typeName(), 0)
    if isinstance(have, IntegralType):
        if isinstance(wanted, IntegralType):
            return DIGITS[wanted.typeName()] > digits
        if isinstance(wanted, DecimalType):
            return wanted.precision - wanted.scale >= digits
        return isinstance(wanted, DoubleType) and not isinstance(have, LongType) or isinstance(wanted, FloatType) and digits < 7
    if isinstance(have, DecimalType) and isinstance(wanted, DecimalType):
        return wanted.scale >= have.scale and wanted.precision - wanted.scale >= have.precision - have.scale
    return isinstance(have, FloatType) and isinstance(wanted, DoubleType)
