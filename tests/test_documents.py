"""Undeclared JSON documents, against a walk over each parsed line."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recsmith.plans import movies
from recsmith.sources.documents import merged_schema, path_types

# Feed lines made up for the test: fields that change their type, odd names, and deliberately broken text.
LINES = [
    '{"id": 1, "tags": ["a", "b"], "by": {"name": "x", "age": null}}', '{"id": "1", "tags": [], "by": {"name": "y", "age": 3.5}}', '{"id": null, "by": null}',
    '{"we ird`k": true, "VOID": 1, "OBJECT": {}}', ' {"id": 1} \r', '{"id": 1}', '{"id": 1}', "[[1, [2, {}]], null]", "null", "{}", "[]", '"text"', "12", "-0.5e3",
    '{"id": 1} x', '{"id": 1}{"id": 2}', "1, 2", '1, "w": 2', "1],[2", "1},{2", "", " ", "// note", "# note", '{"id": 1', '{"id": 1,}', "{'id': 1}", "NaN", "nul", None,
]
NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def refuse(text: str):
    raise ValueError(text)


def walk(value, path: str = "$"):
    yield path, NAMES[type(value)]
    for inner, step in [(v, f".{k}") for k, v in value.items()] if isinstance(value, dict) else [(v, "[]") for v in value] if isinstance(value, list) else []:
        yield from walk(inner, path + step)


def brute_force(lines: list[str | None]) -> list[tuple]:
    n_lines, n_values = Counter(), Counter()
    for line in lines:
        try:
            found = Counter(walk(json.loads(line or "", parse_constant=refuse)))
        except ValueError:
            found = Counter([("$", "unreadable")])
        n_lines.update(found.keys())
        n_values.update(found)
    return sorted((*key, n_lines[key], n_values[key]) for key in n_values)


def test_every_path_and_type_is_counted(spark):
    lines = spark.createDataFrame([(line,) for line in LINES], "line string")
    assert sorted(map(tuple, path_types(lines).collect())) == brute_force(LINES)


def test_merged_schema_keeps_every_key(spark):
    objects = [line for line in LINES[:7] if line]
    schema = merged_schema(spark.createDataFrame([(line,) for line in LINES], "line string"))
    assert {f.name: f.dataType.typeName() for f in schema} == {"id": "variant", "tags": "array", "by": "struct", "we ird`k": "boolean", "VOID": "long", "OBJECT": "struct"}
    assert {f.name: f.dataType.typeName() for f in schema["by"].dataType} == {"name": "string", "age": "decimal"}
    read = spark.createDataFrame([(line,) for line in objects], "line string").select(F.to_json(F.from_json("line", schema, {"mode": "FAILFAST"})).alias("again"))
    full = lambda value: {k: full(v) for k, v in value.items() if v is not None and v != {}} if isinstance(value, dict) else value
    assert [full(json.loads(r["again"])) for r in read.collect()] == [full(json.loads(line)) for line in objects]


def test_without_documents(spark):
    lines = spark.createDataFrame([("x",)], "line string")
    assert merged_schema(lines) == StructType() and path_types(lines.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_movie_feed(spark, data_root, folder, tmp_path):
    sf = f"{data_root}/{folder}"
    got = movies.movie_feed_schema(spark, sf, out_dir=str(tmp_path / "feed")).collect()
    lines = [r["line"] for r in spark.read.parquet(f"{sf}/movie_docs.parquet").collect()]
    assert sorted(map(tuple, got)) == brute_force(lines)
    schema = StructType.fromJson(json.loads(spark.read.text(str(tmp_path / "feed/schema")).first()[0]))
    assert {"movieId", "title", "year", "genres", "credits", "updated"} <= set(schema.names)
