"""Streaming jobs over files that arrive in several parts, with a restart in between."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recsmith.plans import hotels
from recsmith.plans.common import strict_ratings, valid_plays
from recsmith.sources import logs
from recsmith.sources.tables import read_table
from recsmith.streaming import ingest


def _split_table(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(dest, f"part-{i}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _stage(folder: str, files: list[str]) -> None:
    for f in files:
        os.replace(f, os.path.join(folder, os.path.basename(f)))


def test_rating_ingest_resumes_without_loss_or_duplicates(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    incoming, staging, out = (os.path.join(work, d) for d in ("in", "staging", "out"))
    os.makedirs(incoming)
    os.makedirs(staging)
    parts = _split_table(os.path.join(sf001, "rating_lines.parquet"), staging, 3)
    _stage(incoming, parts[:2])
    first = ingest.rating_stream_ingest(spark, incoming, out_dir=out, pattern="*.parquet", max_files=1).count()
    _stage(incoming, parts[2:])
    rows = ingest.rating_stream_ingest(spark, incoming, out_dir=out, pattern="*.parquet", max_files=1)
    expected = Counter(tuple(r) for r in strict_ratings(spark, sf001).collect())
    assert 0 < first < sum(expected.values())
    assert Counter(tuple(r) for r in rows.collect()) == expected
    bad = logs.malformed(logs.parse_rating_lines(read_table(spark, sf001, "rating_lines"))).count()
    assert ingest.rating_stream_quarantine(spark, out).count() == bad


@pytest.mark.parametrize("snapshot_every", [10, 2])
def test_play_totals_resume_without_double_counting(spark, sf001, monkeypatch, snapshot_every):
    monkeypatch.setattr(ingest, "SNAPSHOT_EVERY", snapshot_every)
    work = tempfile.mkdtemp(prefix="stream-")
    incoming, staging, out = (os.path.join(work, d) for d in ("in", "staging", "out"))
    os.makedirs(incoming)
    os.makedirs(staging)
    parts = _split_table(os.path.join(sf001, "play_lines.parquet"), staging, 5)
    _stage(incoming, parts[:2])
    ingest.play_stream_totals(spark, incoming, out_dir=out, pattern="*.parquet", max_files=1)
    _stage(incoming, parts[2:])
    got = {(r["user"], r["artist"]): (r["plays"], r["lines"]) for r in
           ingest.play_stream_totals(spark, incoming, out_dir=out, pattern="*.parquet", max_files=1).collect()}
    want = {
        (r["user"], r["artist"]): (r["plays"], r["lines"])
        for r in valid_plays(spark, sf001).groupBy("user", "artist").agg(
            F.sum(F.col("count").cast("double")).alias("plays"), F.count(F.lit(1)).alias("lines")
        ).collect()
    }
    assert got == want


@pytest.mark.parametrize("snapshot_every", [10, 2])
def test_review_counts_ignore_late_copies(spark, sf001, monkeypatch, snapshot_every):
    monkeypatch.setattr(ingest, "SNAPSHOT_EVERY", snapshot_every)
    work = tempfile.mkdtemp(prefix="stream-")
    incoming, staging, out = (os.path.join(work, d) for d in ("in", "staging", "out"))
    os.makedirs(incoming)
    os.makedirs(staging)
    src = os.path.join(sf001, "hotel_reviews.parquet")
    parts = _split_table(src, staging, 3)
    # The whole dump again as a late fourth file: every id has been seen before.
    late = os.path.join(staging, "part-late.parquet")
    pq.write_table(pq.read_table(src), late)
    _stage(incoming, parts)
    ingest.review_stream_hotel_counts(spark, incoming, out_dir=out, pattern="*.parquet", max_files=1)
    _stage(incoming, [late])
    got = {(r["offering_id"], r["month"]): r["n_reviews"] for r in
           ingest.review_stream_hotel_counts(spark, incoming, out_dir=out, pattern="*.parquet").collect()}
    want = {(r["offering_id"], r["month"]): r["n_reviews"] for r in hotels.monthly_review_volume(spark, sf001).collect()}
    assert got == want


def test_play_totals_survive_a_damaged_newest_snapshot(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "SNAPSHOT_EVERY", 2)
    incoming = str(tmp_path / "play_lines.parquet")
    spark.read.parquet(os.path.join(sf001, "play_lines.parquet")).repartition(4).write.parquet(incoming)
    out = str(tmp_path / "out")
    whole = {tuple(r) for r in ingest.play_stream_totals(spark, str(tmp_path), out_dir=out, max_files=1).collect()}
    assert whole == {tuple(r) for r in ingest.play_stream_totals(spark, sf001, out_dir=str(tmp_path / "single")).collect()}
    # As after a crash while the last batch was being committed: part of its snapshot is missing.
    snapshot = sorted((tmp_path / "out" / "snapshots").glob("v=*"), key=lambda p: int(p.name[2:]))[-1]
    next(snapshot.glob("part-*")).unlink()
    newest = max((p for p in (tmp_path / "out" / "checkpoint" / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    newest.unlink()
    newest.with_name(f".{newest.name}.crc").unlink(missing_ok=True)
    assert {tuple(r) for r in ingest.play_stream_totals(spark, str(tmp_path), out_dir=out, max_files=1).collect()} == whole
