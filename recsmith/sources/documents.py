"""JSON lines whose fields nobody has declared: what they hold, and a schema that fits them all.

Lines are parsed into VARIANT values, which keep whatever structure each document has.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recsmith.session import materialize


def json_value(line: Column) -> Column:
    """The line as a VARIANT; null unless the whole line is one JSON value.

    The parser stops after the first value. Inside a list, and inside an object, anything that
    follows would be an error in at least one of them.
    """
    listed, named = (F.try_parse_json(F.concat(F.lit(a), line, F.lit(b))) for a, b in ("[]", ('{"v":', "}")))
    return F.when(listed.isNotNull(), F.try_variant_get(named, "$.v", "variant"))


def kind(value: Column) -> Column:
    """The JSON type of a VARIANT: object, array, string, number, boolean or null; ``unreadable`` if there is no value."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    known = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    named = reduce(lambda found, item: found.when(name == item[0], item[1]), known.items(), F.when(value.isNull(), "unreadable"))
    return named.otherwise("number")


def path_types(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(path, type, n_lines, n_values)``: every path in the documents with each type that it has.

    ``$`` is the whole line, ``.key`` a member of an object and ``[]`` an element of a list. Documents are
    opened one level after another, however deep they are.
    """
    level = lines.select(F.monotonically_increasing_id().alias("id"), F.lit("$").alias("path"), json_value(F.col(line_col)).alias("value"))
    reports = []
    while True:
        level = materialize(level.withColumn("type", kind(F.col("value"))))
        in_line = level.groupBy("path", "type", "id").agg(F.count("*").alias("n"))
        reports.append(in_line.groupBy("path", "type").agg(F.count("*").alias("n_lines"), F.sum("n").alias("n_values")))
        holders = level.where(F.col("type").isin("object", "array")).withColumnRenamed("value", "holder")
        if holders.isEmpty():
            return reduce(DataFrame.unionByName, reports)
        inner = holders.lateralJoin(lines.sparkSession.tvf.variant_explode(F.col("holder").outer()))
        step = F.when(F.col("type") == "array", "[]").otherwise(F.concat(F.lit("."), F.col("key")))
        level = inner.select("id", F.concat("path", step).alias("path"), "value")


def merged_schema(lines: DataFrame, line_col: str = "line") -> StructType:
    """A schema for ``from_json`` that every line with an object fits, with all keys of all documents.

    A field that has several types, or was never anything but null, is a VARIANT. Lines without an object don't count.
    """
    values = lines.select(json_value(F.col(line_col)).alias("value"))
    found = values.where(kind(F.col("value")) == "object").agg(F.schema_of_variant_agg("value")).first()[0]
    types = {"OBJECT": "STRUCT", "VOID": "VARIANT"}
    # Names in back quotes stay as they are.
    ddl = re.sub(r"`(?:[^`]|``)*`|\bOBJECT(?=<)|\bVOID(?=[,>])", lambda m: types.get(m[0], m[0]), found)
    return StructType.fromDDL(f"doc {ddl}")["doc"].dataType if ddl.startswith("STRUCT<") else StructType()
