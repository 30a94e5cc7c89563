"""Records with run-time fields, schemas brought together, and the store built from both. Lines are made up for the tests."""

from __future__ import annotations

import re

import pytest

from recsmith.operators.conform import conform_schema
from recsmith.plans import store
from recsmith.sources.records import parse_records

PEOPLE = ["Ann, 30,1.5", "Bob,\t41 \r,2e3", " Cy ,-3,.5", "Di,x,1", "Ed,1", "Flo,2,3,4", "Gil,3,NaN", "Hal,99999999999,1", "Ina,4,5,,", "", ",5,6", None]


def test_typed_fields(spark):
    lines = spark.createDataFrame([(line,) for line in PEOPLE], "line string")
    rows = parse_records(lines, ",", "name string, age int, `score of` double").collect()
    assert [tuple(r)[:3] for r in rows if r["error"] is None] == [("Ann", 30, 1.5), ("Bob", 41, 2000.0), (" Cy ", -3, 0.5), ("Ina", 4, 5.0), ("", 5, 6.0)]
    assert [(r["line"], r["error"]) for r in rows if r["error"]] == [
        ("Di,x,1", "field 2"), ("Ed,1", "field count"), ("Flo,2,3,4", "field count"), ("Gil,3,NaN", "field 3"), ("Hal,99999999999,1", "field 2"), ("", "field count"), (None, "null line")]
    assert all(tuple(r)[:3] == (None, None, None) for r in rows if r["error"])


def test_named_text_fields(spark):
    lines = spark.createDataFrame([("Ann, 30",), ("a,b,c",)], "line string")
    found = parse_records(lines, ",", ["name", "odd `name`"])
    assert found.columns == ["name", "odd `name`", "line", "error"]
    assert [tuple(r) for r in found.collect()] == [("Ann", " 30", "Ann, 30", None), (None, None, "a,b,c", "field count")]


def test_the_last_field_can_hold_separators(spark):
    lines = spark.createDataFrame([("1|a||b|",), ("2|",), ("3",)], "line string")
    rows = parse_records(lines, "|", "id int, day string", rest_in_last=True).collect()
    assert [tuple(r)[:2] for r in rows] == [(1, "a||b|"), (2, ""), (None, None)]


def test_fields_are_matched_and_widened_at_every_depth(spark):
    rows = [(1, [(2, 0.5, "x"), None], {"k": 3}), (None, None, None)]
    table = spark.createDataFrame(rows, "who int, recs array<struct<id:int,rating:float,more:string>>, m map<string,smallint>")
    got = conform_schema(table, "items array<struct<score:double,item:bigint>>, who bigint, m map<string,int>", {"items": "recs", "items.item": "id", "items.score": "rating"})
    assert got.schema.simpleString() == "struct<items:array<struct<score:double,item:bigint>>,who:bigint,m:map<string,int>>"
    assert [tuple(r) for r in got.collect()] == [([(0.5, 2), None], 1, {"k": 3}), (None, None, None)]


@pytest.mark.parametrize("schema,told", [
    ("a bigint, b int", "'b'"), ("l array<struct<x:int,y:int>>", "'l.y'"), ("a smallint", "'a' is int"), ("a string", "'a' is int"), ("l array<int>", "'l'"), ("d double", "'d' is bigint"),
])
def test_what_does_not_fit_is_refused(spark, schema, told):
    with pytest.raises(ValueError, match=told):
        conform_schema(spark.createDataFrame([], "a int, l array<struct<x:int>>, d bigint"), schema)


def expected_store(spark, folder: str) -> dict:
    read = lambda table: spark.read.parquet(f"{folder}/{table}.parquet").collect()
    entries = [("music", *(line.partition("\t")[::2] if "\t" in line else (line, line))) for line in (bytes(r["line"]).decode("latin-1") for r in read("artist_lines"))]
    entries += [("hotel", r["HotelInfo"]["HotelID"], r["HotelInfo"]["Name"]) for r in read("hotel_docs")]
    names: dict = {}
    for source, key, name in entries:
        if name is not None and re.fullmatch(r"-?[0-9]+", (key or "").strip(" ")):
            names[source, int(key)] = min(name, names.get((source, int(key)), name))
    lists = {}
    for source, table, user, item in [("music", "artist_recs", "userid", "singerid"), ("hotel", "hotel_recs", "userID", "itemID")]:
        for row in read(table):
            kept: dict = {}
            for x in row["recommendations"] or []:
                if x is not None and x[item] is not None:
                    kept.setdefault(x[item], (x[item], names.get((source, x[item])), x["rating"]))
            lists[source, row[user]] = list(kept.values())
    return lists


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_store_serves_other_sessions(spark, data_root, folder):
    for _ in range(2):  # a later build replaces the view
        built = store.recommendation_store_build(spark, f"{data_root}/{folder}")
    rows = spark.newSession().sql("SELECT source, user, items FROM global_temp.recommendation_store").collect()
    assert built.count() == len(rows)
    assert {(r["source"], r["user"]): [tuple(x) for x in r["items"]] for r in rows} == expected_store(spark, f"{data_root}/{folder}")


def test_store_refuses_lists_without_scores(spark, tmp_path):
    spark.createDataFrame([(1, [(2,)])], "userid long, recommendations array<struct<singerid:long>>").write.parquet(str(tmp_path / "artist_recs.parquet"))
    with pytest.raises(ValueError, match="items.score"):
        store.recommendation_store_build(spark, str(tmp_path))
