"""One typed table of feedback events from logs of different formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.plans.common import write_tagged
from recsmith.plans.hotels import hotel_docs_to_ratings
from recsmith.session import output_path
from recsmith.sources.logs import Field, parse_delimited
from recsmith.sources.tables import read_table, read_text

VALUE = "decimal(14,2)"
VIEW = "feedback"


def load_feedback(lines: DataFrame, source: str, sep: str, value_kind: str, with_time: bool = False) -> DataFrame:
    """Lines of ``user, item, value[, time]`` under ``sep`` as tagged feedback rows of ``source``."""
    fields = [Field("user", "int64", "bigint"), Field("item", "int64", "bigint"), Field("value", value_kind, VALUE)]
    tagged = parse_delimited(lines, sep, fields + [Field("ts", "int64", "bigint")] * with_time)
    time = F.col("ts") if with_time else F.lit(None).cast("bigint").alias("ts")
    return tagged.select(F.lit(source).alias("source"), "user", "item", "value", time, "line", "error")


def feedback_table_build(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Movie ratings, play counts and hotel ratings as ``(source, user, item, value, ts)``.

    Values are taken from the text and rounded to two decimals. Lines that don't fit go to a quarantine with
    their source. The written table is also offered to SQL as the temporary view ``feedback``.
    """
    path = output_path(spark, "feedback_table_build", out_dir)
    hotel_docs_to_ratings(spark, sf_dir, out_dir=f"{path}/hotels")
    movies = load_feedback(read_table(spark, sf_dir, "rating_lines"), "movie", "::", "decimal", with_time=True)
    music = load_feedback(read_table(spark, sf_dir, "play_lines"), "music", " ", "number")
    hotels = load_feedback(read_text(spark, f"{path}/hotels/ratings"), "hotel", ",", "number")
    rows, _ = write_tagged(movies.union(music).union(hotels), f"{path}/feedback")
    rows.createOrReplaceTempView(VIEW)
    return spark.table(VIEW)
