"""Readers for the input tables, each with a declared schema.

A declared schema skips inference, and for nested documents lets the Parquet
reader prune to the leaves a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "line string"
BYTES_LINE_SCHEMA = "line binary"

HOTEL_DOCS_SCHEMA = (
    "HotelInfo struct<HotelID:string,Name:string,Price:string,Address:string>,"
    "Reviews array<struct<ReviewID:string,Author:string,AuthorLocation:string,Title:string,"
    "Content:string,Date:string,Ratings:struct<Overall:string,Value:string,Rooms:string,"
    "Location:string,Cleanliness:string,Service:string>>>"
)

HOTEL_REVIEWS_SCHEMA = (
    "id bigint, offering_id bigint, num_helpful_votes bigint,"
    "author struct<username:string,location:string,num_cities:bigint,num_helpful_votes:bigint,"
    "num_reviews:bigint,num_type_reviews:bigint,id:string>,"
    "ratings struct<overall:double,service:double,cleanliness:double,value:double,"
    "location:double,sleep_quality:double,rooms:double>,"
    "title string, text string, date string, date_stayed string, via_mobile boolean"
)

ARTIST_RECS_SCHEMA = "userid bigint, recommendations array<struct<singerid:bigint,rating:double>>"
HOTEL_RECS_SCHEMA = "userID bigint, recommendations array<struct<itemID:bigint,rating:double>>"
HOTEL_USERS_SCHEMA = "userID bigint, Author string"

SCHEMAS = {
    "rating_lines": LINE_SCHEMA,
    "play_lines": LINE_SCHEMA,
    "point_lines": LINE_SCHEMA,
    "movie_docs": LINE_SCHEMA,
    "artist_lines": BYTES_LINE_SCHEMA,
    "hotel_docs": HOTEL_DOCS_SCHEMA,
    "hotel_reviews": HOTEL_REVIEWS_SCHEMA,
    "artist_recs": ARTIST_RECS_SCHEMA,
    "hotel_recs": HOTEL_RECS_SCHEMA,
    "hotel_users": HOTEL_USERS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of plain text files, in a column named ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")
