"""The shared feedback table: values as written, quarantine, and no line lost."""

from __future__ import annotations

import os
from decimal import Decimal

from recsmith.plans import feedback
from recsmith.sources.tables import read_table


def test_values_are_rounded_from_the_text(spark):
    # Log lines made up for the test; the last three are deliberately broken.
    lines = ["1 2 3.5", "1 2 1.5e2", "1 2 0.005", "1 2 -2.675", "1 2 999999999999.99", "1 2 1e12", "1 2", "1 2 x"]
    rows = feedback.load_feedback(spark.createDataFrame([(t,) for t in lines], "line string"), "music", " ", "number").collect()
    assert [r["value"] for r in rows] == [Decimal(v) for v in ("3.50", "150.00", "0.01", "-2.68", "999999999999.99")] + [None] * 3
    assert [r["error"] is None for r in rows] == [True] * 5 + [False] * 3


def test_every_line_is_a_row_or_quarantined(spark, sf001, tmp_path):
    rows = feedback.feedback_table_build(spark, sf001, out_dir=str(tmp_path / "out"))
    found = {r["source"]: r["count"] for r in spark.read.parquet(str(tmp_path / "out" / "feedback")).groupBy("source").count().collect()}
    assert found["movie"] == read_table(spark, sf001, "rating_lines").count()
    assert found["music"] == read_table(spark, sf001, "play_lines").count()
    assert found["hotel"] == rows.where("source = 'hotel'").count() > 0
    assert spark.sql("SELECT count(*) FROM feedback WHERE source = 'movie' AND ts IS NULL").first()[0] == 0
    assert os.path.isdir(tmp_path / "out" / "feedback" / "status=malformed")
