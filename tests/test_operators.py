"""Operators on small inputs with known answers, edge cases and brute-force comparisons."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from recsmith.functions.keys import md5_bucket, parse_day_date, parse_month_date
from recsmith.functions.text import is_decimal, is_int64, split_fields
from recsmith.operators.curves import adjacent_pairs, trapezoid_area
from recsmith.operators.factors import solve_factors, solve_rank2
from recsmith.operators.ids import assign_dense_ids, number_in_order
from recsmith.operators.relational import cast_columns, flag_broken_ids, join_any_of, map_rows
from recsmith.sources.files import scan_text_charset
from recsmith.operators import topk
from recsmith.operators import topk
from recsmith.operators.topk import top_k_by_dot, top_k_per_group
from recsmith.sources import logs


def test_split_drops_trailing_empty_fields(spark):
    # Separator-heavy lines made up for the test.
    df = spark.createDataFrame([("a::b::",), ("a::::b",), ("::::",), ("",), ("a:::",)], "line string")
    got = [r[0] for r in df.select(split_fields("line", "::")).collect()]
    assert got == [["a", "b"], ["a", "", "b"], [], [""], ["a", ":"]]


def test_number_checks(spark):
    # Well-formed and deliberately broken number texts, made up for the test.
    df = spark.createDataFrame(
        [("12",), ("-3",), ("+3",), (" 3",), ("99999999999999999999",), ("4.0",), ("1.5e2",), ("NaN",), ("",)],
        "s string",
    )
    rows = df.select(is_int64("s"), is_decimal("s"), is_decimal("s", exponent=True)).collect()
    assert [tuple(r) for r in rows] == [
        (True, True, True), (True, True, True), (False, True, True), (False, False, False),
        (False, True, True), (False, True, True), (False, False, True), (False, False, False),
        (False, False, False),
    ]


def test_play_line_arity(spark):
    # One good play line and four deliberately malformed ones, made up for the test.
    df = spark.createDataFrame([("1 2 3 ",), ("1 2",), ("x 2 3",), ("1  2 3",), ("1\t2\t3",)], "line string")
    tagged = logs.parse_play_lines(df)
    assert [tuple(r) for r in logs.valid(tagged).collect()] == [(1, 2, 3.0)]
    assert logs.malformed(tagged).count() == 4


def _area(spark, pts):
    df = spark.createDataFrame([(1, i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "k long, i long, x double, y double")
    pairs = adjacent_pairs(df, "k", ["i"])
    flat = pairs.select("k", F.col("cur.x").alias("x1"), F.col("cur.y").alias("y1"), F.col("nxt.x").alias("x2"), F.col("nxt.y").alias("y2"))
    rows = trapezoid_area(flat, "k", "x1", "y1", "x2", "y2").collect()
    return rows[0]["area"] if rows else 0.0


def test_trapezoid_area_in_given_order(spark):
    assert _area(spark, [(0, 0), (0.5, 1), (1, 1)]) == pytest.approx(0.75)
    assert _area(spark, [(1, 1), (0.5, 1), (0, 0)]) == pytest.approx(-0.75)
    assert _area(spark, [(0, 0)]) == 0.0


def test_adjacent_pairs_across_partitions_with_a_hot_key(spark):
    rows = [(1, i, float(i)) for i in range(2000)] + [(k, i, float(i)) for k in range(2, 40) for i in range(3)]
    df = spark.createDataFrame(rows, "k long, t long, v double").repartition(13)
    pairs = adjacent_pairs(df, "k", ["t"], num_partitions=16)
    got = {(r["k"], r["ord"]): (r["cur"]["t"], r["nxt"]["t"]) for r in pairs.collect()}
    assert len(got) == 1999 + 38 * 2
    assert all(got[(1, o)] == (o - 1, o) for o in range(1, 2000))
    assert all(got[(k, o)] == (o - 1, o) for k in range(2, 40) for o in (1, 2))


def test_rank2_solve_closed_form(spark):
    df = spark.createDataFrame([(1, 1.0, 0.0, 2.0), (1, 2.0, 0.0, 4.0)], "e long, v0 double, v1 double, r double")
    row = solve_rank2(df, "e", "v0", "v1", "r", 0.01).first()
    assert row["f0"] == pytest.approx(10 / 5.02) and row["f1"] == pytest.approx(0.0)


def test_join_any_of_matches_first_three_once(spark):
    lists = spark.createDataFrame([(1, [7, 7, 8, 9])], "userid long, ids array<bigint>")
    # Catalog ids made up for the test: two numeric, one past the first three, one not a number.
    dim = spark.createDataFrame([("7", "a"), ("8", "b"), ("9", "c"), ("abc", "d")], "id string, name string")
    got = sorted(r["id"] for r in join_any_of(lists, "ids", dim, "id", n=3).collect())
    assert got == ["7", "8"]
    plan = join_any_of(lists, "ids", dim, "id")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_broken_id_audit(spark):
    df = spark.createDataFrame([("12",), ("abc",), ("",), ("a b",), ("ab1",)], "id string")
    assert sorted(r["id"] for r in flag_broken_ids(df).collect()) == ["", "abc"]


def test_dense_ids_ignore_partitioning(spark):
    keys = [f"k{random.Random(i).randint(0, 10**6):07d}" for i in range(3000)] + [None]
    a = spark.createDataFrame([(k,) for k in keys], "key string")
    b = a.repartition(7).union(a.limit(10))
    ids_a = {r["key"]: r["id"] for r in assign_dense_ids(a, "key", num_partitions=5).collect()}
    ids_b = {r["key"]: r["id"] for r in assign_dense_ids(b, "key", num_partitions=11).collect()}
    assert ids_a == ids_b
    assert sorted(ids_a.values()) == list(range(len(ids_a)))
    assert [k for k, _ in sorted(ids_a.items(), key=lambda kv: kv[1])] == sorted(ids_a)


def test_number_in_order_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i % 17, i) for i in range(500)], "g long, i long").repartition(9)
    rows = number_in_order(df, [F.col("g").desc(), F.col("i")], "pos").orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(1, 501))
    assert [(r["g"], r["i"]) for r in rows] == sorted(((r["g"], r["i"]) for r in rows), key=lambda t: (-t[0], t[1]))


def test_md5_bucket_is_stable_across_partitioning(spark):
    df = spark.createDataFrame([(u, m) for u in range(50) for m in range(20)], "user long, movie long")
    a = {(r[0], r[1]): r[2] for r in df.select("user", "movie", md5_bucket(42, "user", "movie")).collect()}
    b = {(r[0], r[1]): r[2] for r in df.repartition(7).select("user", "movie", md5_bucket(42, "user", "movie")).collect()}
    assert a == b and all(0 <= v < 10_000 for v in a.values())


def test_date_forms(spark):
    # Date texts in accepted and rejected forms, made up for the test.
    df = spark.createDataFrame(
        [("March 3, 2010",), ("March 03, 2010",), ("march 3, 2010",), ("February 30, 2010",), ("",), (None,)], "d string"
    )
    got = [r[0] for r in df.select(parse_day_date("d")).collect()]
    assert str(got[0]) == "2010-03-03" and got[1:] == [None] * 5
    m = spark.createDataFrame([("March 2010",), ("Mar 2010",)], "d string").select(parse_month_date("d")).collect()
    assert str(m[0][0]) == "2010-03-01" and m[1][0] is None


def test_top_k_per_group_orders_ties_and_nan_last(spark):
    df = spark.createDataFrame(
        [(1, 5, 1.0), (1, 3, 1.0), (1, 4, float("nan")), (1, 2, 0.5), (1, 1, None)], "g long, item long, s double"
    )
    got = [r["item"] for r in top_k_per_group(df, "g", "s", 4, "item").orderBy("rank").collect()]
    assert got == [3, 5, 2, 1]


@pytest.mark.parametrize("block_size", [7, 4096])
def test_top_k_by_dot_matches_brute_force(spark, block_size):
    rnd = random.Random(5)
    users = [(u, [float(rnd.randint(-2, 2)), float(rnd.randint(-2, 2))]) for u in range(40)]
    items = [(i, [float(rnd.randint(-2, 2)), float(rnd.randint(-2, 2))]) for i in range(60)]
    q = spark.createDataFrame(users, "id long, features array<double>")
    c = spark.createDataFrame(items, "id long, features array<double>")
    got = {(r["query"], r["rank"]): (r["candidate"], r["score"]) for r in top_k_by_dot(q, c, 5, block_size=block_size).collect()}
    for u, uv in users:
        scored = sorted(((-(uv[0] * iv[0] + uv[1] * iv[1]), i) for i, iv in items))
        for rank, (neg, i) in enumerate(scored[:5], start=1):
            assert got[(u, rank)] == (i, -neg)


def test_each_vector_travels_to_few_tasks():
    """600,000 queries and 1.2 million candidates make less than 20 million rows to send."""
    parts, blocks = topk._grid(600_000, 1_200_000, 4096)
    assert parts * blocks >= 48 and 600_000 * blocks + 1_200_000 * parts < 20_000_000


@pytest.mark.parametrize("block_size", [7, 4096])
def test_excluded_candidates_make_room_for_the_next_best(spark, block_size):
    rnd = random.Random(6)
    vectors = lambda n: [(i, [float(rnd.randint(-3, 3)) for _ in range(3)]) for i in range(n)]
    users, items = vectors(30), vectors(50)
    # User 0 has seen all but two, user 1 all; the others a few, some of them twice or unknown.
    seen = {(0, i) for i in range(48)} | {(1, i) for i in range(50)} | {(rnd.randrange(2, 30), rnd.randrange(50)) for _ in range(300)}
    table = lambda rows: spark.createDataFrame(rows, "id long, features array<double>")
    exclude = spark.createDataFrame([*seen, *list(seen)[:9], (2, 999), (999, 2)], "query long, candidate long")
    got = top_k_by_dot(table(users), table(items), 5, block_size=block_size, exclude=exclude)
    want = []
    for u, a in users:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in items if (u, i) not in seen)
        want += [(u, rank, i, -score) for rank, (score, i) in enumerate(scored[:5], start=1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_scores_of_all_queries_are_not_gathered_in_the_driver(spark):
    q = spark.createDataFrame([(u, [1.0], 1.0) for u in range(5)], "qid long, qv array<double>, reach double")
    c = spark.createDataFrame([(0, 0, 2.0), (1, 1, 1.0)], "cid long, block long, size double")
    found = spark.createDataFrame([(u, 0, 0.5) for u in range(5)], "qid long, cid long, score double")
    asking = topk._within_reach(q, found, c, 1)
    assert "Broadcast" not in asking._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["qid"], r["block"], r["least"]) for r in asking.collect()) == [(u, 1, 0.5) for u in range(5)]


def test_blocks_out_of_reach_are_not_multiplied(spark):
    rnd = random.Random(7)
    item = lambda i: (i, [rnd.uniform(0.5, 1) * 0.9**i, rnd.uniform(0.5, 1) * 0.9**i])
    users, items = [(u, [rnd.random(), rnd.random()]) for u in range(20)] + [(20, [0.0, 0.0])], [item(i) for i in range(100)]
    query = spark.createDataFrame(users, "qid long, qv array<double>").withColumn("reach", F.sqrt(F.col("qv")[0] ** 2 + F.col("qv")[1] ** 2))
    blocks = spark.createDataFrame([(i, i // 10, (v[0] ** 2 + v[1] ** 2) ** 0.5) for i, v in items], "cid long, block long, size double")
    first = [(u, i, a[0] * b[0] + a[1] * b[1]) for u, a in users for i, b in items[:10]]
    needed = topk._within_reach(query, spark.createDataFrame(first, "qid long, cid long, score double"), blocks, 10).collect()
    assert len([r for r in needed if r["qid"] == 20]) == 9  # all scores are equal, so every block counts
    assert 0 < len(needed) - 9 < 20 * 9 / 2


def test_general_solve_matches_rank2_closed_form(spark):
    rnd = random.Random(3)
    rows = [(e, rnd.uniform(-1, 1), rnd.uniform(-1, 1), float(rnd.randint(1, 5))) for e in range(30) for _ in range(rnd.randint(1, 9))]
    df = spark.createDataFrame(rows, "e long, v0 double, v1 double, r double")
    closed = {r["e"]: (r["f0"], r["f1"]) for r in solve_rank2(df, "e", "v0", "v1", "r", 0.01).collect()}
    general = solve_factors(df.withColumn("v", F.array("v0", "v1")), "e", "v", "r", 0.01).collect()
    assert len(general) == len(closed)
    for r in general:
        assert r["features"] == pytest.approx(list(closed[r["e"]]), rel=1e-9, abs=1e-9)


def test_cast_columns_policies(spark):
    df = spark.createDataFrame([("1", "a"), ("x", "b"), (None, "c")], "n string, s string")
    assert [r["n"] for r in cast_columns(df, {"n": "int"}).collect()] == [1, None, None]
    assert [r["s"] for r in cast_columns(df, {"n": "int"}, on_error="drop").collect()] == ["a", "c"]
    with pytest.raises(Exception, match="bad value in n"):
        cast_columns(df, {"n": "int"}, on_error="fail").collect()


def test_map_rows_runs_python_per_batch(spark):
    df = spark.range(10).select(F.col("id").cast("double").alias("x"))
    out = map_rows(df, lambda pdf: pdf.assign(y=pdf["x"] * 2), "x double, y double").collect()
    assert sorted(r["y"] for r in out) == [2.0 * i for i in range(10)]


def test_charset_lines_round_trip(spark, tmp_path):
    path = tmp_path / "latin1.txt"
    # Made-up catalog lines in ISO-8859-1.
    path.write_bytes("1\tCafé\n\n2\tNaïve\n \n".encode("iso-8859-1"))
    got = [r["value"] for r in scan_text_charset(spark, str(path)).collect()]
    assert got == ["1\tCafé", "", "2\tNaïve", " "]


def test_excluded_pairs_are_held_as_ids_alone():
    import numpy as np
    import pyarrow as pa

    n = 1000
    columns = {"cell": np.zeros(n, np.int32), "kind": np.full(n, topk.EXCLUDED, np.int32), "id": np.arange(n), "other": np.arange(n), "size": np.zeros(n)}
    before = pa.total_allocated_bytes()
    batch = pa.RecordBatch.from_pandas(pa.table(columns).to_pandas())
    cell = topk._Cell(3)
    cell.hold(topk.EXCLUDED, batch)
    del batch
    assert pa.total_allocated_bytes() == before
    assert [pairs.nbytes for pairs in cell.held[topk.EXCLUDED]] == [16 * n]
