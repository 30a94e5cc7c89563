"""Shared inputs of the jobs: parsed logs and their written forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.session import write_parquet
from recsmith.sources import logs
from recsmith.sources.tables import read_table

# Reference presets: rank, iterations, regularisation (and alpha for implicit feedback).
MOVIE_PRESET = {"rank": 20, "max_iter": 10, "reg": 0.01}
HOTEL_PRESET = {"rank": 30, "max_iter": 10, "reg": 0.01}
RANKING_PRESET = {"rank": 10, "max_iter": 10, "reg": 0.01}
STORE_PRESET = {"rank": 10, "max_iter": 10, "reg": 0.01}
MUSIC_PRESET = {"rank": 10, "max_iter": 10, "reg": 1.0, "alpha": 40.0}
MODEL_SEED = 42
SPLIT_SEED = 42
SAMPLE_SEED = 7
FOLD_SEED = 11
TRAIN_BUCKETS = 8000


def rating_tagged(spark: SparkSession, sf_dir: str) -> DataFrame:
    return logs.parse_rating_lines(read_table(spark, sf_dir, "rating_lines"))


def strict_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid ``(user, movie, rating float, ts)`` rows of the rating log, repeats kept."""
    return logs.valid(rating_tagged(spark, sf_dir))


def loose_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid ``(user, movie, rating double)`` rows using only the first three fields."""
    return logs.valid(logs.parse_rating_lines_loose(read_table(spark, sf_dir, "rating_lines")))


def play_tagged(spark: SparkSession, sf_dir: str) -> DataFrame:
    return logs.parse_play_lines(read_table(spark, sf_dir, "play_lines"))


def valid_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid ``(user, artist, count float)`` rows of the play log, repeats kept."""
    return logs.valid(play_tagged(spark, sf_dir))


def catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(id, name)`` per catalog line, decoded as ISO-8859-1, nothing trimmed."""
    return logs.parse_catalog_lines(read_table(spark, sf_dir, "artist_lines"))


def point_tagged(spark: SparkSession, sf_dir: str) -> DataFrame:
    return logs.parse_libsvm_lines(read_table(spark, sf_dir, "point_lines"))


def write_tagged(tagged: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed rows and quarantined lines in one pass over the input.

    The table is partitioned by ``status`` ('valid' or 'malformed'); valid
    rows drop the raw text. Returns (rows, quarantine) read back.
    """
    typed = [c for c in tagged.columns if c not in ("line", "error")]
    out = tagged.select(
        *typed,
        F.when(F.col("error").isNotNull(), F.col("line")).alias("line"),
        "error",
        F.when(F.col("error").isNull(), F.lit("valid")).otherwise(F.lit("malformed")).alias("status"),
    )
    written = write_parquet(out, path, partition_by=["status"])
    rows = written.where(F.col("status") == "valid").select(*typed)
    quarantine = written.where(F.col("status") == "malformed").select("line", "error")
    return rows, quarantine
