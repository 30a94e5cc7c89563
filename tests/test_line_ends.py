"""Values must match their form to the very end: a final line break is not ignored."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recsmith.functions.keys import parse_day_date, parse_month_date
from recsmith.functions.text import is_decimal, is_int64
from recsmith.operators.relational import flag_broken_ids
from recsmith.plans.models import ranking_on_holdout
from recsmith.sources import logs

PARSERS = {
    "1::2::3::4": logs.parse_rating_lines,
    "1 2 3": logs.parse_play_lines,
    "1,2,3": logs.parse_rating_csv,
    "3 1:1.5": logs.parse_libsvm_lines,
}


@pytest.mark.parametrize("line", PARSERS)
@pytest.mark.parametrize("end", ["\r", "\n"])
def test_parsers_reject_a_final_line_break(spark, line, end):
    df = spark.createDataFrame([(line,), (line + end,)], "line string")
    tagged = PARSERS[line](df)
    assert logs.valid(tagged).count() == 1
    assert [r["line"] for r in logs.malformed(tagged).collect()] == [line + end]


@pytest.mark.parametrize("end", ["\r", "\n"])
def test_dates_numbers_and_ids_reject_a_final_line_break(spark, end):
    row = spark.range(1).select(
        parse_day_date(F.lit("March 3, 2010" + end)), parse_month_date(F.lit("March 2010" + end)),
        is_int64(F.lit("12" + end)), is_decimal(F.lit("1.5" + end)),
    ).first()
    assert list(row) == [None, None, False, False]
    assert flag_broken_ids(spark.createDataFrame([("abc" + end,), ("abc",)], "id string")).count() == 1


def test_ignored_fields_may_hold_line_breaks(spark):
    df = spark.createDataFrame([("1::2::3::a\nb",)], "line string")
    assert logs.valid(logs.parse_rating_lines_loose(df)).count() == 1


def test_csv_ratings_accept_exponents_and_counts_must_fit_a_float(spark):
    csv = spark.createDataFrame([("1,2,1.0E-4",), ("1,2,1.2345678E7",)], "line string")
    assert sorted(r["rating"] for r in logs.valid(logs.parse_rating_csv(csv)).collect()) == [0.0001, 12345678.0]
    assert logs.valid(logs.parse_play_lines(spark.createDataFrame([("1 2 1e39",)], "line string"))).count() == 0


def test_ranking_on_holdout_by_hand(spark):
    train = spark.createDataFrame([(1, 9, 5.0), (2, 9, 5.0)], "user long, movie long, rating double")
    test = spark.createDataFrame([(1, 1, 4.0), (2, 2, 1.0), (3, 1, 5.0)], "user long, movie long, rating double")
    lists = spark.createDataFrame([(1, 1, 1), (1, 2, 9), (2, 1, 2)], "user long, rank int, movie long")
    got = {(r["metric"], r["k"]): (r["value"], r["n_users"]) for r in ranking_on_holdout(lists, train, test).collect()}
    assert got[("precision", 1)] == (0.5, 2) and got[("map", 0)] == (0.5, 2) and len(got) == 7
