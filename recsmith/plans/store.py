"""One store of all recommendation lists, for an application that serves them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.functions.text import trim_spaces
from recsmith.operators.conform import conform_schema
from recsmith.plans.hotels import docs, hotel_number
from recsmith.session import output_path, write_parquet
from recsmith.sources.records import parse_records
from recsmith.sources.tables import read_table, table_path

LISTS = "user bigint, items array<struct<item:bigint,score:double>>"
VIEW = "recommendation_store"


def artist_names(lines: DataFrame) -> DataFrame:
    """``(item, name)`` of the raw catalog's readable lines; a line without a tab is both id and name."""
    text = lines.select(F.decode("line", "ISO-8859-1").alias("line"))
    both = text.select(F.when(F.instr("line", "\t") > 0, F.col("line")).otherwise(F.concat("line", F.lit("\t"), "line")).alias("line"))
    records = parse_records(both, "\t", "item bigint, name string", rest_in_last=True, padding=" ")
    return records.where("error is null").select("item", "name")


def named_lists(lists: DataFrame, names: DataFrame) -> DataFrame:
    """``lists`` of ``(source, user, items)`` without null and repeated items, each with its smallest name.

    ``names`` holds ``(source, item, name)``. Every list stays, even if nothing remains in it.
    """
    known = F.filter(F.coalesce("items", F.array()), lambda x: x["item"].isNotNull())
    once = F.filter("items", lambda x, i: F.array_position(F.col("items.item"), x["item"]) == i + 1)
    rows = lists.withColumn("items", known).withColumn("items", once).withColumn("row", F.monotonically_increasing_id())
    each = rows.select("row", "source", "user", F.posexplode_outer("items").alias("pos", "x")).select("row", "source", "user", "pos", "x.item", "x.score")
    smallest = names.groupBy("source", "item").agg(F.min("name").alias("name"))
    named = each.join(smallest, ["source", "item"], "left")
    element = F.when(F.col("pos").isNotNull(), F.struct("pos", "item", "name", "score"))
    lists = named.groupBy("row", "source", "user").agg(F.array_sort(F.collect_list(element)).alias("items"))
    return lists.select("source", "user", F.transform("items", lambda x: F.struct(x["item"].alias("item"), x["name"].alias("name"), x["score"].alias("score"))).alias("items"))


def recommendation_store_build(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored artist and hotel lists in one table ``(source, user, items)``, with the items' names.

    A list table that lacks an expected field is refused. The written store is also offered to every session of the
    application as the view ``global_temp.recommendation_store``, which a later build replaces.
    """
    # The files' own types are read, not declared ones, which would turn a missing field into nulls.
    stored = lambda table: spark.read.parquet(table_path(sf_dir, table))
    artists = conform_schema(stored("artist_recs"), LISTS, {"user": "userid", "items": "recommendations", "items.item": "singerid", "items.score": "rating"})
    hotels = conform_schema(stored("hotel_recs"), LISTS, {"user": "userID", "items": "recommendations", "items.item": "itemID", "items.score": "rating"})
    hotel_names = docs(spark, sf_dir).select(hotel_number(trim_spaces("HotelInfo.HotelID")).alias("item"), F.col("HotelInfo.Name").alias("name"))
    of = lambda source, table: table.select(F.lit(source).alias("source"), "*")
    names = of("music", artist_names(read_table(spark, sf_dir, "artist_lines"))).union(of("hotel", hotel_names))
    store = named_lists(of("music", artists).union(of("hotel", hotels)), names)
    write_parquet(store, output_path(spark, "recommendation_store_build", out_dir)).createOrReplaceGlobalTempView(VIEW)
    return spark.table(f"global_temp.{VIEW}")
