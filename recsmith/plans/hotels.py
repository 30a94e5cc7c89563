"""Jobs over hotel review documents, the review dump and stored hotel lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recsmith.functions.keys import parse_day_date, parse_month_date
from recsmith.functions.text import INTEGER_PATTERN, is_decimal, is_int64, trim_spaces
from recsmith.operators.ids import assign_dense_ids
from recsmith.operators.relational import broadcast_if_small
from recsmith.operators.topk import top_k_per_group
from recsmith.session import materialize, output_path, write_parquet
from recsmith.sources.logs import parse_rating_csv
from recsmith.sources.tables import read_table, read_text

HOTEL_ID_SCHEMA = "userId bigint, hotelId bigint, rating double"
# Largest lookup table (rows) that a job broadcasts instead of shuffling.
LOOKUP_BROADCAST_ROWS = 2_000_000
# Reviews whose words a task counts at a time.
REVIEWS_PER_TASK = 20_000


def docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "hotel_docs")


def hotel_number(c) -> F.Column:
    """A HotelID text read as a base-10 64-bit integer, or null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def flatten_reviews(documents: DataFrame) -> DataFrame:
    """One row per review element with its hotel, position and review struct ``r``."""
    return documents.select(
        F.col("HotelInfo.HotelID").alias("HotelID"),
        F.col("HotelInfo.Name").alias("hotel_name"),
        F.posexplode("Reviews").alias("pos", "r"),
    )


def hotel_docs_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per nested review, hotel and review fields lifted by path, copied verbatim."""
    return flatten_reviews(docs(spark, sf_dir)).select(
        "HotelID", "hotel_name", F.col("pos").cast("int"),
        F.col("r.ReviewID").alias("ReviewID"), F.col("r.Author").alias("Author"),
        F.col("r.AuthorLocation").alias("AuthorLocation"), F.col("r.Date").alias("Date"),
        F.col("r.Content").alias("Content"), F.col("r.Ratings.Overall").alias("Overall"),
    )


def _fullness(review_ids: Column) -> tuple[Column, Column]:
    """What decides between crawls of a hotel: the number of reviews, ``_n``, then their ids in list order, ``_ids``."""
    n = F.when(review_ids.isNull(), F.lit(0)).otherwise(F.size(review_ids))
    return n.alias("_n"), F.coalesce(review_ids, F.array().cast("array<string>")).alias("_ids")


def dedupe_documents(documents: DataFrame) -> DataFrame:
    """Keep one document per HotelID: the one with the most reviews (null counts as 0).

    Among equally full crawls the one whose review ids come first wins, compared
    one by one as text; a missing id comes before any other.

    ``min_by`` aggregates partially, so each map task ships at most one
    document per hotel into the shuffle.
    """
    keyed = documents.select(
        F.col("HotelInfo.HotelID").alias("_hid"), F.struct("HotelInfo", "Reviews").alias("_doc"),
        *_fullness(F.col("Reviews.ReviewID")),
    )
    kept = keyed.groupBy("_hid").agg(
        F.min_by("_doc", F.struct(-F.col("_n"), F.col("_ids"))).alias("_doc"), F.max("_n").alias("n_reviews")
    )
    return kept.select("_doc.HotelInfo", "_doc.Reviews", F.col("n_reviews").cast("int"))


def hotel_docs_dedupe(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """One document per hotel, the fullest crawl; the kept documents are written whole."""
    path = output_path(spark, "hotel_docs_dedupe", out_dir)
    kept = write_parquet(dedupe_documents(docs(spark, sf_dir)), path)
    return kept.select(
        F.col("HotelInfo.HotelID").alias("HotelID"), F.col("HotelInfo.Name").alias("Name"),
        F.col("HotelInfo.Price").alias("Price"), F.col("HotelInfo.Address").alias("Address"), "n_reviews",
    )


def author_dictionary(documents: DataFrame, start: int = 0) -> DataFrame:
    """Dense ids for the distinct non-null review Authors, in code-point order of the exact text."""
    authors = flatten_reviews(documents).select(F.col("r.Author").alias("Author"))
    return assign_dense_ids(authors, "Author", "userId", start=start)


def author_ids_assign(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The author dictionary ``(Author, userId)``, written as a table."""
    path = output_path(spark, "author_ids_assign", out_dir)
    return write_parquet(author_dictionary(docs(spark, sf_dir)), path)


def extend_dictionary(existing: DataFrame, documents: DataFrame) -> DataFrame:
    """Keep every existing entry; give unseen Authors ids after the largest existing id.

    Re-applying it to its own output with the same documents adds nothing.
    """
    kept = existing.select("userID", "Author", F.lit(False).alias("is_new"))
    seen = existing.where(F.col("Author").isNotNull()).select("Author").distinct()
    authors = flatten_reviews(documents).select(F.col("r.Author").alias("Author")).where(F.col("Author").isNotNull())
    fresh = authors.distinct().join(seen, "Author", "left_anti")
    top = existing.agg(F.max("userID").alias("m")).first()["m"]
    start = 0 if top is None else int(top) + 1
    added = assign_dense_ids(fresh, "Author", "userID", start=start).select(
        "userID", "Author", F.lit(True).alias("is_new")
    )
    return kept.unionByName(added)


def author_ids_extend(
    spark: SparkSession, sf_dir: str, dictionary_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Merge newly seen authors into the user dictionary and write the new version.

    ``dictionary_dir`` holds an earlier version ``(userID, Author[, is_new])``;
    by default the input folder's ``hotel_users`` table is the current version.
    """
    existing = (
        spark.read.parquet(dictionary_dir).select("userID", "Author")
        if dictionary_dir
        else read_table(spark, sf_dir, "hotel_users")
    )
    path = output_path(spark, "author_ids_extend", out_dir)
    return write_parquet(extend_dictionary(existing, docs(spark, sf_dir)), path)


def review_ratings(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Tag every review with a null-Author review dropped: (userId, hotelId, rating) or an error."""
    rows = flatten_reviews(documents).select(
        F.col("HotelID"), F.col("r.Author").alias("Author"), F.col("r.Ratings.Overall").alias("Overall"),
    ).where(F.col("Author").isNotNull())
    hid = trim_spaces("HotelID")
    overall = trim_spaces("Overall")
    error = F.when(~is_int64(hid), F.lit("HotelID")).when(~is_decimal(overall), F.lit("Overall"))
    # Generic author names are hot keys: broadcast the dictionary when a count proves it small.
    tagged = rows.join(broadcast_if_small(dictionary, LOOKUP_BROADCAST_ROWS), "Author").withColumn("error", error)
    return tagged.select(
        F.col("userId").cast("bigint"),
        F.when(F.col("error").isNull(), hid.cast("bigint")).alias("hotelId"),
        F.when(F.col("error").isNull(), overall.cast("double")).alias("rating"),
        F.col("HotelID").alias("raw_hotel_id"), F.col("Overall").alias("raw_overall"), "error",
    )


def hotel_docs_to_ratings(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviews to ``(userId, hotelId, rating)`` with dense author ids, written as headerless CSV.

    Writes ``dictionary/`` (the author ids), ``quarantine/`` (reviews whose
    HotelID or Overall is not a number) and ``ratings/`` (CSV), and returns
    the ratings read back from the CSV folder.
    """
    path = output_path(spark, "hotel_docs_to_ratings", out_dir)
    documents = docs(spark, sf_dir)
    dictionary = write_parquet(author_dictionary(documents), f"{path}/dictionary")
    tagged = write_parquet(review_ratings(documents, dictionary), f"{path}/tagged", partition_by=None)
    tagged.where(F.col("error").isNotNull()).select("userId", "raw_hotel_id", "raw_overall", "error").write.mode(
        "errorifexists"
    ).parquet(f"{path}/quarantine")
    tagged.where(F.col("error").isNull()).select("userId", "hotelId", "rating").write.mode("errorifexists").csv(
        f"{path}/ratings", header=False
    )
    return spark.read.schema(HOTEL_ID_SCHEMA).csv(f"{path}/ratings", header=False)


def hotel_ratings_csv_load(spark: SparkSession, sf_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Typed rows from a headerless ratings CSV folder; malformed lines are quarantined.

    By default the folder is produced from the input's hotel documents by
    ``hotel_docs_to_ratings``. Lines are split on a literal comma (no
    quoting), trailing empty fields dropped.
    """
    if csv_dir is None:
        base = output_path(spark, "hotel_ratings_csv_load")
        hotel_docs_to_ratings(spark, sf_dir, out_dir=f"{base}/source")
        csv_dir = f"{base}/source/ratings"
    else:
        base = output_path(spark, "hotel_ratings_csv_load")
    tagged = write_parquet(parse_rating_csv(read_text(spark, csv_dir)), f"{base}/tagged")
    tagged.where(F.col("error").isNotNull()).select("line", "error").write.mode("errorifexists").parquet(
        f"{base}/quarantine"
    )
    return tagged.where(F.col("error").isNull()).select("userId", "hotelId", "rating")


def hotel_name_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every review of the dump with its hotel's document name (null when unmatched).

    A left join on offering_id; a hotel whose document appears twice gives
    the review twice. Adaptive execution splits the hot hotel's partition.
    """
    reviews = read_table(spark, sf_dir, "hotel_reviews").select("id", "offering_id")
    names = docs(spark, sf_dir).select(
        hotel_number("HotelInfo.HotelID").alias("_hid"), F.col("HotelInfo.Name").alias("hotel_name")
    ).where(F.col("_hid").isNotNull())
    # One row per crawled document: broadcast when a count proves it small, which also
    # spreads the hottest hotel's reviews over every task; otherwise adaptive execution
    # splits the hot partition of the sort-merge join.
    names = broadcast_if_small(names, LOOKUP_BROADCAST_ROWS)
    return reviews.join(names, reviews["offering_id"] == names["_hid"], "left").select("id", "offering_id", "hotel_name")


def hotel_named_recommendations(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored top-5 hotel lists expanded and named, written as JSON lines.

    Two inner joins: unmatched elements vanish and duplicate keys multiply.
    """
    recs = read_table(spark, sf_dir, "hotel_recs")
    users = read_table(spark, sf_dir, "hotel_users")
    items = recs.select("userID", F.explode("recommendations").alias("e")).select(
        "userID", F.col("e.itemID").alias("itemID")
    )
    names = docs(spark, sf_dir).select(
        hotel_number("HotelInfo.HotelID").alias("itemID"), F.col("HotelInfo.Name").alias("itemName")
    ).where(F.col("itemID").isNotNull())
    names = broadcast_if_small(names, LOOKUP_BROADCAST_ROWS)
    out = items.join(users, "userID").join(names, "itemID").select("Author", "userID", "itemName", "itemID")
    path = output_path(spark, "hotel_named_recommendations", out_dir)
    out.write.mode("errorifexists").json(path)
    return spark.read.schema("Author string, userID bigint, itemName string, itemID bigint").json(path)


def kept_review_fields(documents: DataFrame, fields: dict[str, str]) -> DataFrame:
    """The documents that ``dedupe_documents`` keeps, with an array for each of the named review fields.

    ``fields`` maps output names to paths below ``Reviews``. Only these leaves are read and shuffled, not
    the review texts. Also returns ``HotelID``, ``hotel_name`` and ``n_reviews``; one row per hotel.
    """
    lifted = [F.col(f"Reviews.{path}").alias(name) for name, path in fields.items()]
    keyed = documents.select(
        F.col("HotelInfo.HotelID").alias("HotelID"), F.struct(F.col("HotelInfo.Name").alias("hotel_name"), *lifted).alias("_doc"),
        *_fullness(F.col("Reviews.ReviewID")),
    )
    kept = keyed.groupBy("HotelID").agg(
        F.min_by("_doc", F.struct(-F.col("_n"), F.col("_ids"))).alias("_doc"), F.max("_n").cast("bigint").alias("n_reviews")
    )
    return kept.select("HotelID", "n_reviews", "_doc.*")


def hotel_review_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per deduplicated hotel: reviews, distinct authors, mean overall and review date range."""
    kept = kept_review_fields(docs(spark, sf_dir), {"authors": "Author", "dates": "Date", "scores": "Ratings.Overall"})
    authors = F.filter(F.array_distinct("authors"), lambda a: a.isNotNull())
    numbers = F.transform(F.transform("scores", trim_spaces), lambda s: F.when(is_decimal(s), s.try_cast("double")))
    days = F.transform("dates", parse_day_date)
    typed = kept.select(
        "HotelID", "hotel_name", "n_reviews", F.coalesce(F.size(authors), F.lit(0)).cast("bigint").alias("n_authors"),
        F.filter(numbers, lambda x: x.isNotNull()).alias("_numbers"), days.alias("_days"),
    )
    total = F.aggregate("_numbers", F.lit(0.0), lambda t, x: t + x)
    return typed.select(
        "HotelID", "hotel_name", "n_reviews", F.when(F.col("n_reviews") > 0, F.col("n_authors")).otherwise(0).alias("n_authors"),
        F.when(F.size("_numbers") > 0, total / F.size("_numbers")).alias("mean_overall"),
        F.array_min("_days").alias("first_date"), F.array_max("_days").alias("last_date"),
    )


def author_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per exact-text Author of deduplicated documents: reviews, distinct hotels, first and last date."""
    kept = kept_review_fields(docs(spark, sf_dir), {"Author": "Author", "Date": "Date"})
    rows = kept.select("HotelID", F.inline(F.arrays_zip("Author", "Date"))).where(F.col("Author").isNotNull())
    day = parse_day_date("Date")
    return rows.groupBy("Author").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"),
        F.count_distinct("HotelID").cast("bigint").alias("n_hotels"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )


ASPECTS = ["overall", "value", "rooms", "location", "cleanliness", "service"]


def _aspect_scores(hotel: Column, scores: dict[str, Column], from_dump: bool) -> list[Column]:
    """Select list that turns a review's scores into rows of ``(hotel, from_dump, aspect, score)``."""
    pairs = F.array(*[F.struct(F.lit(a).alias("aspect"), score.alias("score")) for a, score in scores.items()])
    return [hotel.alias("hotel"), F.lit(from_dump).alias("from_dump"), F.inline(pairs)]


def hotel_aspect_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean score per hotel and aspect, over crawled documents and the review dump together.

    Only scores from 1 to 5 count. ``n_docs`` and ``n_dump`` tell how many came from each source.
    """
    kept = kept_review_fields(docs(spark, sf_dir), {a: f"Ratings.{a.capitalize()}" for a in ASPECTS})
    crawled = kept.select("HotelID", F.inline(F.arrays_zip(*ASPECTS)))
    texts = {a: trim_spaces(a) for a in ASPECTS}
    from_docs = _aspect_scores(hotel_number("HotelID"), {a: F.when(is_decimal(t), t.try_cast("double")) for a, t in texts.items()}, False)
    dump = read_table(spark, sf_dir, "hotel_reviews").select("id", "offering_id", *[F.col(f"ratings.{a}").alias(a) for a in ASPECTS])
    from_dump = _aspect_scores(F.col("offering_id"), {a: F.col(a) for a in ASPECTS}, True)
    scores = crawled.select(*from_docs).union(dump.dropDuplicates(["id"]).select(*from_dump))
    counted = scores.where(F.col("hotel").isNotNull() & F.col("score").between(1, 5))
    return counted.groupBy("hotel", "aspect").agg(
        F.count_if(~F.col("from_dump")).alias("n_docs"), F.count_if("from_dump").alias("n_dump"), F.avg("score").alias("mean_score")
    )


def hotel_distinctive_words(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The k words that set a hotel's reviews apart most from those of all other hotels.

    A word counts once for each review that has it. Words that are more frequent in the hotel's reviews than in all
    reviews are ranked by the log-likelihood ratio of hotel and word being independent.
    """
    reviews = read_table(spark, sf_dir, "hotel_reviews").select("id", F.col("offering_id").alias("hotel"), "text")
    # More reviews make more tasks, not larger ones: each holds the words of so many reviews.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-reviews.count() // REVIEWS_PER_TASK))
    once = reviews.where("hotel is not null and text is not null").repartition(tasks, "id").dropDuplicates(["id"])
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(r"(\p{L}+)")), F.lower))
    # The empty word stands for the review itself, so that its counts are the numbers of reviews.
    found = once.select("hotel", F.explode(F.concat(words, F.array(F.lit("")))).alias("word"))
    counts = materialize(found.repartition(tasks, "hotel", "word").groupBy("hotel", "word").agg(F.count("*").alias("n_with")))
    totals = counts.groupBy("word").agg(F.sum("n_with").alias("with_word"))
    sizes = counts.where("word = ''").select("hotel", F.col("n_with").alias("own"))
    everywhere = sizes.agg(F.sum("own")).first()[0] or 0
    known = counts.where("word != ''").join(totals, "word").join(broadcast_if_small(sizes, LOOKUP_BROADCAST_ROWS), "hotel")
    c, n, total, reviews_n = F.col("n_with"), F.col("own"), F.col("with_word"), F.lit(everywhere).cast("bigint")
    exact = lambda count: count.cast("decimal(19,0)")
    typical = known.where(exact(c) * exact(reviews_n) > exact(total) * exact(n))
    cells = [(c, n, total), (n - c, n, reviews_n - total), (total - c, reviews_n - n, total), (reviews_n - n - total + c, reviews_n - n, reviews_n - total)]
    terms = [F.when(seen > 0, seen * F.log(seen / (row.cast("double") * column / reviews_n))).otherwise(0.0) for seen, row, column in cells]
    scored = typical.select("hotel", "word", "n_with", (2 * (terms[0] + terms[1] + terms[2] + terms[3])).alias("score"))
    return top_k_per_group(scored, "hotel", "score", k, "word").select("hotel", F.col("rank").cast("int").alias("rank"), "word", "n_with", "score")


def hotel_profile_publish(spark: SparkSession, sf_dir: str, newest: int = 5, out_dir: str | None = None) -> DataFrame:
    """One profile per hotel, written as JSON lines: name, review count, a map of aspect scores, the newest reviews.

    Hotels come from the crawled documents and the review dump; reviews of both count. Aspects without a score are
    not in the map. ``latest`` holds dated reviews of the dump, the newest first.
    """
    crawled = kept_review_fields(docs(spark, sf_dir), {}).select(hotel_number("HotelID").alias("hotel"), F.col("n_reviews").alias("n"))
    dump = load_reviews(read_table(spark, sf_dir, "hotel_reviews")).select(F.col("offering_id").alias("hotel"), "id", F.col("review_date").alias("date"), "title")
    counts = crawled.union(dump.groupBy("hotel").agg(F.count("*").alias("n"))).where("hotel is not null").groupBy("hotel").agg(F.sum("n").alias("n_reviews"))
    names = docs(spark, sf_dir).groupBy(hotel_number("HotelInfo.HotelID").alias("hotel")).agg(F.min("HotelInfo.Name").alias("name"))
    scores = hotel_aspect_scores(spark, sf_dir).groupBy("hotel").agg(F.map_from_entries(F.collect_list(F.struct("aspect", "mean_score"))).alias("scores"))
    in_time = Window.partitionBy("hotel").orderBy(F.desc("date"), F.desc("id"))
    last = dump.where("date is not null").withColumn("rank", F.row_number().over(in_time)).where(F.col("rank") <= newest)
    lists = last.groupBy("hotel").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "date", "title"))).alias("latest"))
    latest = F.transform(F.coalesce("latest", F.array()), lambda r: F.struct(r["id"].alias("id"), r["date"].alias("date"), r["title"].alias("title")))
    joined = counts.join(names, "hotel", "left").join(scores, "hotel", "left").join(lists, "hotel", "left")
    profiles = joined.select("hotel", "name", "n_reviews", F.coalesce("scores", F.create_map().cast("map<string,double>")).alias("scores"), latest.alias("latest"))
    path = output_path(spark, "hotel_profile_publish", out_dir)
    profiles.write.mode("errorifexists").json(path)
    return spark.read.schema(profiles.schema).json(path)


def load_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id (copies are identical) with author fields flattened and dates parsed."""
    once = reviews.dropDuplicates(["id"])
    return once.select(
        "id", "offering_id", "num_helpful_votes",
        F.col("author.username").alias("username"), F.col("author.location").alias("location"),
        F.col("author.num_cities").alias("num_cities"), F.col("author.num_helpful_votes").alias("author_votes"),
        F.col("author.num_reviews").alias("num_reviews"), F.col("author.num_type_reviews").alias("num_type_reviews"),
        F.col("ratings.overall").alias("overall"),
        parse_day_date("date").alias("review_date"), parse_month_date("date_stayed").alias("stay_month"),
        "via_mobile", "title", "text",
    )


def review_dump_load(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The review dump once per id, written with title and text; returns the loaded columns."""
    path = output_path(spark, "review_dump_load", out_dir)
    loaded = write_parquet(load_reviews(read_table(spark, sf_dir, "hotel_reviews")), path)
    return loaded.drop("title", "text")


FEATURE_COLUMNS = [
    "num_cities", "num_helpful_votes", "num_reviews", "num_type_reviews", "itemID", "helpful_votes", "offering_id",
]


def review_features(reviews: DataFrame) -> DataFrame:
    """Seven int features per review with a known author city count; nulls become 0."""
    kept = reviews.where(F.col("author").isNotNull() & F.col("author.num_cities").isNotNull())
    sources = {
        "num_cities": "author.num_cities", "num_helpful_votes": "author.num_helpful_votes",
        "num_reviews": "author.num_reviews", "num_type_reviews": "author.num_type_reviews",
        "itemID": "id", "helpful_votes": "num_helpful_votes", "offering_id": "offering_id",
    }
    return kept.select(*[F.coalesce(F.col(sources[c]), F.lit(0)).cast("int").alias(c) for c in FEATURE_COLUMNS])


def review_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return review_features(read_table(spark, sf_dir, "hotel_reviews"))


def review_location_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reviews per exact author location; null location and null author form one group."""
    reviews = read_table(spark, sf_dir, "hotel_reviews")
    return reviews.groupBy(F.col("author.location").alias("location")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def monthly_review_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reviews and mean overall rating per (hotel, month of review date); late rows count in their month."""
    loaded = load_reviews(read_table(spark, sf_dir, "hotel_reviews")).where(F.col("review_date").isNotNull())
    return loaded.groupBy("offering_id", F.trunc("review_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"), F.avg("overall").alias("mean_overall")
    )
