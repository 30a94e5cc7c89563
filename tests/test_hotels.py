"""Hotel-document and review-dump jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from recsmith.plans import hotels, reference_sql
from tests.oracle import assert_same, duck

EXACT = [
    "hotel_docs_flatten", "hotel_docs_dedupe", "author_ids_assign", "author_ids_extend",
    "hotel_docs_to_ratings", "hotel_ratings_csv_load", "hotel_name_lookup", "hotel_named_recommendations",
    "hotel_review_stats", "author_activity", "review_dump_load", "review_feature_table",
    "review_location_counts", "monthly_review_volume", "hotel_aspect_scores",
]


# Crawls of one hotel, made up for the test, with the review ids of the one that must stay first.
@pytest.mark.parametrize("crawls", [
    [["UR12", "x"], ["UR123", "a"]], [[None], [""]], [[None, "z"], ["a", "a"]], [["a", None], ["a", ""], ["a", "b"]], [["b", "b"], ["a"], None], [["é"], ["日"]],
])
def test_review_ids_decide_between_equally_full_crawls(spark, tmp_path, crawls):
    from recsmith.sources.tables import HOTEL_DOCS_SCHEMA

    review = lambda i: (i, None, None, None, None, None, None)
    rows = [(("7", str(i), None, None), None if ids is None else [review(x) for x in ids]) for i, ids in reversed(list(enumerate(crawls)))]
    spark.createDataFrame(rows, HOTEL_DOCS_SCHEMA).write.parquet(str(tmp_path / "hotel_docs.parquet"))
    (kept,) = hotels.hotel_docs_dedupe(spark, str(tmp_path)).collect()
    assert (kept["Name"], kept["n_reviews"]) == ("0", len(crawls[0]))
    (want,) = duck(str(tmp_path)).execute(reference_sql("hotel_docs_dedupe")).fetchall()
    assert want[1] == "0"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hotel_profiles(spark, data_root, folder, tmp_path):
    sf_dir = os.path.join(data_root, folder)
    got = {r["hotel"]: r for r in hotels.hotel_profile_publish(spark, sf_dir, out_dir=str(tmp_path / "profiles")).collect()}
    scores, latest, counts, names = {}, {}, {}, {}
    for r in hotels.hotel_aspect_scores(spark, sf_dir).collect():
        scores.setdefault(r["hotel"], {})[r["aspect"]] = pytest.approx(r["mean_score"])
    for r in hotels.load_reviews(spark.read.parquet(f"{sf_dir}/hotel_reviews.parquet")).select("offering_id", "review_date", "id", "title").collect():
        counts[r[0]] = counts.get(r[0], 0) + 1
        if r["review_date"]:
            latest.setdefault(r[0], []).append(tuple(r)[1:])
    for r in hotels.hotel_docs_dedupe(spark, sf_dir).collect():
        if (r["HotelID"] or "").isascii() and (r["HotelID"] or "").isdigit():
            counts[int(r["HotelID"])] = counts.get(int(r["HotelID"]), 0) + r["n_reviews"]
    for r in spark.read.parquet(f"{sf_dir}/hotel_docs.parquet").select("HotelInfo.*").collect():
        if r["Name"] is not None and (r["HotelID"] or "").isdigit():
            names[int(r["HotelID"])] = min(r["Name"], names.get(int(r["HotelID"]), r["Name"]))
    counts.pop(None, None)
    assert {h: r["n_reviews"] for h, r in got.items()} == counts
    for hotel, r in got.items():
        newest = sorted(latest.get(hotel, []), key=lambda x: x[:2], reverse=True)[:5]
        assert [(x["date"], x["id"], x["title"]) for x in r["latest"]] == newest
        assert r["name"] == names.get(hotel) and r["scores"] == scores.get(hotel, {})


def test_more_reviews_make_more_tasks(spark, sf001, monkeypatch):
    counted = []
    materialize = hotels.materialize
    monkeypatch.setattr(hotels, "REVIEWS_PER_TASK", 10)
    monkeypatch.setattr(hotels, "materialize", lambda df: counted.append(materialize(df)) or counted[-1])
    hotels.hotel_distinctive_words(spark, sf001)
    n = spark.read.parquet(f"{sf001}/hotel_reviews.parquet").count()
    assert n > 100 and counted[0].rdd.getNumPartitions() == -(-n // 10)
