"""Jobs over the movie rating log (``user::movie::rating::epoch`` lines)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.functions.keys import md5_bucket
from recsmith.functions.text import INTEGER_PATTERN
from recsmith.operators.curves import adjacent_pairs, trapezoid_area
from recsmith.operators.factors import fixed_item_factor, fixed_user_factor, solve_rank2
from recsmith.operators.ids import number_in_order
from recsmith.operators.relational import broadcast_if_small
from recsmith.operators.metrics import regression_metrics
from recsmith.operators.topk import top_k_by_dot
from recsmith.operators.traits import most_alike
from recsmith.plans.common import SPLIT_SEED, TRAIN_BUCKETS, loose_ratings, rating_tagged, strict_ratings, write_tagged
from recsmith.session import materialize, output_path, write_parquet
from recsmith.sources.documents import merged_schema, path_types
from recsmith.sources.tables import read_table

REG = 0.01
# Largest number of rows a lookup table may have and still be broadcast.
BROADCAST_ROWS = 2_000_000


def rating_lines_strict(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ``(user, movie, rating, ts)`` rows; malformed lines go to a quarantine.

    The log is read with a one-column schema and scanned once: rows and
    quarantine are written together, partitioned by status.
    """
    path = output_path(spark, "rating_lines_strict", out_dir)
    rows, _ = write_tagged(rating_tagged(spark, sf_dir), path)
    return rows


def rating_lines_loose(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(user, movie, rating double)`` from the first three fields; extra fields ignored."""
    return loose_ratings(spark, sf_dir)


def latest_per_pair(rows: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Merge rating versions into one current row per (user, movie).

    The current version has the largest ts, then the largest rating, so the
    result does not depend on arrival order. ``target`` is an existing
    current table ``(user, movie, rating, ts, n_versions)`` to merge into.
    """
    incoming = rows.select("user", "movie", "rating", "ts", F.lit(1).cast("bigint").alias("n_versions"))
    if target is not None:
        incoming = target.select("user", "movie", "rating", "ts", "n_versions").unionByName(incoming)
    merged = incoming.groupBy("user", "movie").agg(
        F.max(F.struct("ts", "rating")).alias("_v"), F.sum("n_versions").alias("n_versions")
    )
    return merged.select(
        "user", "movie", F.col("_v.rating").alias("rating"), F.col("_v.ts").alias("ts"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
    )


def latest_ratings_upsert(
    spark: SparkSession, sf_dir: str, target_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Upsert the log into the current-ratings table (latest version per pair).

    ``target_dir`` names an existing current table to merge into; the merged
    result is written as a new version, and malformed lines to a quarantine.
    """
    path = output_path(spark, "latest_ratings_upsert", out_dir)
    rows, _ = write_tagged(rating_tagged(spark, sf_dir), f"{path}/parsed")
    target = spark.read.parquet(target_dir) if target_dir else None
    return write_parquet(latest_per_pair(rows, target), f"{path}/current")


def split_ratings(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add a repeatable ``bucket`` (md5 of 'seed:user:movie') and an 80/20 ``split``."""
    b = md5_bucket(seed, "user", "movie")
    return rows.withColumn("bucket", b).withColumn(
        "split", F.when(F.col("bucket") < TRAIN_BUCKETS, F.lit("train")).otherwise(F.lit("test"))
    )


def rating_split_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every valid rating row with its seeded train/test bucket."""
    return split_ratings(strict_ratings(spark, sf_dir)).select("user", "movie", "rating", "ts", "bucket", "split")


def centre_and_binarise(rows: DataFrame, offset: float = 2.5) -> DataFrame:
    """Subtract a constant offset (not a mean) and flag strictly positive results."""
    centred = F.col("rating").cast("double") - F.lit(offset)
    return rows.select(
        "user", "movie", centred.alias("centred"), F.when(centred > 0, 1.0).otherwise(0.0).alias("binary")
    )


def centred_binary_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return centre_and_binarise(loose_ratings(spark, sf_dir))


def movie_rating_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings, exact distinct users and exact distinct movies, in one aggregation."""
    return loose_ratings(spark, sf_dir).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
        F.count_distinct("user").cast("bigint").alias("n_users"),
        F.count_distinct("movie").cast("bigint").alias("n_items"),
    )


def relevant_lists(rows: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Per user, the ascending distinct items rated above ``threshold``; empty when none."""
    positive = F.when(F.col("rating") > threshold, F.col("movie"))
    return rows.groupBy("user").agg(F.array_sort(F.collect_set(positive)).alias("items"))


def user_relevant_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return relevant_lists(loose_ratings(spark, sf_dir))


def rating_year_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings per (UTC calendar year of ts, rating value)."""
    days = F.floor(F.col("ts") / 86400).try_cast("int")
    year = F.year(F.date_from_unix_date(days))
    return (
        strict_ratings(spark, sf_dir)
        .groupBy(year.cast("int").alias("year"), "rating")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def approx_movie_rating_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per movie: exact n, approximate median and 90th percentile (rank error n / accuracy).

    The quantile sketch aggregates partially, so a hot movie is summarised per
    map task before the shuffle.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    a = strict_ratings(spark, sf_dir).groupBy("movie").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return a.select(
        "movie", F.col("n").cast("bigint"), F.get("_q", 0).cast("float").alias("median"),
        F.get("_q", 1).cast("float").alias("p90"),
    )


def with_fixed_factors(rows: DataFrame) -> DataFrame:
    u0, u1 = fixed_user_factor("user")
    m0, m1 = fixed_item_factor("movie")
    return rows.withColumns({"u0": u0, "u1": u1, "m0": m0, "m1": m1})


def fixed_dot() -> F.Column:
    return F.col("u0") * F.col("m0") + F.col("u1") * F.col("m1")


def fixed_factor_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dot product of the formula factors for every distinct rated (user, movie)."""
    pairs = strict_ratings(spark, sf_dir).select("user", "movie").distinct()
    return with_fixed_factors(pairs).select("user", "movie", fixed_dot().alias("prediction"))


def regression_metrics_fixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """n, RMSE, MSE and R2 of the formula-factor predictions against every valid rating row."""
    scored = with_fixed_factors(strict_ratings(spark, sf_dir)).withColumn("prediction", fixed_dot())
    return regression_metrics(scored, "rating", "prediction").select("n", "rmse", "mse", "r2")


def item_factor_solve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per movie, the regularised least-squares rank-2 factor given the formula user factors."""
    rows = with_fixed_factors(strict_ratings(spark, sf_dir)).withColumn("r", F.col("rating").cast("double"))
    return solve_rank2(rows, "movie", "u0", "u1", "r", REG)


def user_fold_in(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user, the regularised least-squares rank-2 factor given the formula movie factors."""
    rows = with_fixed_factors(strict_ratings(spark, sf_dir)).withColumn("r", F.col("rating").cast("double"))
    return solve_rank2(rows, "user", "m0", "m1", "r", REG)


def _rank2_with_residual(rows: DataFrame, entity: str, v0: str, v1: str, r: str, reg: float) -> DataFrame:
    """Rank-2 solve that also returns each entity's squared residual, from the same sums.

    sum (r - x.v)^2 = sum r^2 - 2 x.b + x^T S x, so no second pass or join is needed.
    """
    a = rows.groupBy(entity).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(v0) * F.col(v0)).alias("s00"),
        F.sum(F.col(v0) * F.col(v1)).alias("s01"),
        F.sum(F.col(v1) * F.col(v1)).alias("s11"),
        F.sum(F.col(r) * F.col(v0)).alias("b0"),
        F.sum(F.col(r) * F.col(v1)).alias("b1"),
        F.sum(F.col(r) * F.col(r)).alias("rr"),
    )
    d00 = F.col("s00") + F.lit(reg) * F.col("n")
    d11 = F.col("s11") + F.lit(reg) * F.col("n")
    det = d00 * d11 - F.col("s01") * F.col("s01")
    a = a.withColumns(
        {
            "f0": (d11 * F.col("b0") - F.col("s01") * F.col("b1")) / det,
            "f1": (d00 * F.col("b1") - F.col("s01") * F.col("b0")) / det,
        }
    )
    resid = (
        F.col("rr")
        - 2 * (F.col("f0") * F.col("b0") + F.col("f1") * F.col("b1"))
        + F.col("f0") * F.col("f0") * F.col("s00")
        + 2 * F.col("f0") * F.col("f1") * F.col("s01")
        + F.col("f1") * F.col("f1") * F.col("s11")
    )
    return a.select(entity, F.col("n").cast("bigint").alias("n"), "f0", "f1", resid.alias("sq_err"))


def current_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One (user, movie, rating double) cell per pair: the latest version."""
    return latest_per_pair(strict_ratings(spark, sf_dir)).select(
        "user", "movie", F.col("rating").cast("double").alias("r")
    )


def reconstruction_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fold users in against the formula movie factors; RMSE over every current cell."""
    m0, m1 = fixed_item_factor("movie")
    cells = current_cells(spark, sf_dir).withColumns({"m0": m0, "m1": m1})
    per_user = _rank2_with_residual(cells, "user", "m0", "m1", "r", REG)
    a = per_user.agg(F.sum("n").alias("n_cells"), F.sum("sq_err").alias("_sse"))
    return a.select(
        F.coalesce(F.col("n_cells"), F.lit(0)).cast("bigint").alias("n_cells"),
        F.sqrt(F.greatest(F.col("_sse"), F.lit(0.0)) / F.col("n_cells")).alias("rmse"),
    )


def als_iteration_trace(spark: SparkSession, sf_dir: str, rounds: int = 5) -> DataFrame:
    """Alternating least squares from the formula factors; RMSE after every round.

    Each round solves every movie from the current user factors, then every
    user from the new movie factors. Cells are materialised once and each
    round's user factors are checkpointed, so lineage stays one round deep.
    """
    cells = materialize(current_cells(spark, sf_dir))
    u0, u1 = fixed_user_factor("user")
    users = materialize(cells.select("user").distinct().select("user", u0.alias("f0"), u1.alias("f1")))
    # Factor tables have one row per entity; when counted small they are broadcast, so a
    # popular movie or a heavy user never concentrates the join in one task.
    small_users = users.count() <= BROADCAST_ROWS
    small_movies = cells.select("movie").distinct().count() <= BROADCAST_ROWS
    results = []
    for r in range(1, rounds + 1):
        user_f = users.select("user", F.col("f0").alias("v0"), F.col("f1").alias("v1"))
        by_movie = cells.join(F.broadcast(user_f) if small_users else user_f, "user")
        movies = solve_rank2(by_movie, "movie", "v0", "v1", "r", REG)
        movie_f = movies.select("movie", F.col("f0").alias("v0"), F.col("f1").alias("v1"))
        by_user = cells.join(F.broadcast(movie_f) if small_movies else movie_f, "movie")
        solved = materialize(_rank2_with_residual(by_user, "user", "v0", "v1", "r", REG))
        users = solved.select("user", "f0", "f1")
        results.append(
            solved.agg(F.sqrt(F.greatest(F.sum("sq_err"), F.lit(0.0)) / F.sum("n")).alias("rmse")).select(
                F.lit(r).cast("int").alias("round"), "rmse"
            )
        )
    return reduce(DataFrame.unionByName, results)


def _with_factors(ids: DataFrame, column: str, factors) -> DataFrame:
    """The factor table of all ids, as a fitted model would hold it."""
    return ids.select(F.col(column).alias("id"), F.array(*factors(column)).alias("features"))


def _distinct_users_and_movies(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct users and distinct movies of the valid rows, from one scan and one shuffle."""
    rows = strict_ratings(spark, sf_dir)
    keys = materialize(
        rows.select(
            F.explode(F.array(F.struct(F.lit("u").alias("side"), F.col("user").alias("id")),
                              F.struct(F.lit("m").alias("side"), F.col("movie").alias("id")))).alias("k")
        ).select("k.side", "k.id").distinct()
    )
    users = keys.where(F.col("side") == "u").select(F.col("id").alias("user"))
    items = keys.where(F.col("side") == "m").select(F.col("id").alias("movie"))
    return users, items


def fixed_factor_top_items(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Top k movies per user under the formula factors (rated movies included)."""
    users, items = _distinct_users_and_movies(spark, sf_dir)
    users, items = _with_factors(users, "user", fixed_user_factor), _with_factors(items, "movie", fixed_item_factor)
    return top_k_by_dot(users, items, k, out_query="user", out_candidate="movie")


def fixed_factor_top_users(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Top k users per movie under the formula factors."""
    users, items = _distinct_users_and_movies(spark, sf_dir)
    users, items = _with_factors(users, "user", fixed_user_factor), _with_factors(items, "movie", fixed_item_factor)
    return top_k_by_dot(items, users, k, out_query="movie", out_candidate="user")


def cold_start_policies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score distinct test pairs with factors known only for ids seen in training.

    Policy 'nan' keeps every test pair (NaN when an id is unknown); 'drop'
    keeps only pairs whose user and movie both occur in training rows.
    """
    rows = materialize(split_ratings(strict_ratings(spark, sf_dir)).select("user", "movie", "split"))
    train = rows.where(F.col("split") == "train")
    known_users = train.select("user").distinct().withColumn("_ku", F.lit(True))
    known_movies = train.select("movie").distinct().withColumn("_km", F.lit(True))
    pairs = rows.where(F.col("split") == "test").select("user", "movie").distinct()
    # One row per known id: broadcast when counted small, so a heavy user or popular movie stays spread out.
    known_users = broadcast_if_small(known_users, BROADCAST_ROWS)
    known_movies = broadcast_if_small(known_movies, BROADCAST_ROWS)
    flagged = pairs.join(known_users, "user", "left").join(known_movies, "movie", "left")
    both = F.coalesce(F.col("_ku"), F.lit(False)) & F.coalesce(F.col("_km"), F.lit(False))
    scored = with_fixed_factors(flagged).withColumn(
        "prediction", F.when(both, fixed_dot()).otherwise(F.lit(float("nan")))
    )
    scored = scored.withColumn("_both", both)
    nan_policy = scored.select("user", "movie", F.lit("nan").alias("policy"), "prediction")
    drop_policy = scored.where("_both").select("user", "movie", F.lit("drop").alias("policy"), "prediction")
    return nan_policy.unionByName(drop_policy)


def curve_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each user's distinct (ts, movie, rating) points."""
    return strict_ratings(spark, sf_dir).select("user", "ts", "movie", "rating").distinct()


def rating_curve_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consecutive points of each user's rating-over-time curve, across partition boundaries."""
    pairs = adjacent_pairs(curve_points(spark, sf_dir), "user", ["ts", "movie", "rating"])

    def x(point: str) -> F.Column:
        return (F.col(point + ".ts") - F.col("first.ts")).cast("double")

    return pairs.select(
        "user", "ord",
        x("cur").alias("x1"), F.col("cur.rating").cast("double").alias("y1"),
        x("nxt").alias("x2"), F.col("nxt.rating").cast("double").alias("y2"),
    )


def rating_curve_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trapezoid area of each user's curve in point order; a single point has area 0."""
    points = curve_points(spark, sf_dir)
    pairs = rating_curve_pairs(spark, sf_dir)
    area = trapezoid_area(pairs, "user", "x1", "y1", "x2", "y2")
    counts = points.groupBy("user").agg(F.count(F.lit(1)).cast("bigint").alias("n_points"))
    return counts.join(area, "user", "left").select(
        "user", "n_points", F.coalesce(F.col("area"), F.lit(0.0)).alias("area")
    )


def movie_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per movie: raters with a current rating, their mean current rating, all versions, and a rank.

    Current ratings are the latest version per (user, movie); rank orders
    movies by raters descending, then movie ascending, without ties.
    """
    cells = latest_per_pair(strict_ratings(spark, sf_dir))
    per_movie = cells.groupBy("movie").agg(
        F.count(F.lit(1)).cast("bigint").alias("raters"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.sum("n_versions").cast("bigint").alias("n_versions"),
    )
    return number_in_order(per_movie, [F.col("raters").desc(), F.col("movie").asc()], "rank").select(
        "movie", "raters", "mean_rating", "n_versions", "rank"
    )


def movie_rating_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per movie and UTC calendar year of the rating time: current ratings and their mean.

    Current ratings are the latest version per (user, movie), counted in the
    year of that version; repeats and superseded versions do not count.
    """
    cells = latest_per_pair(strict_ratings(spark, sf_dir))
    year = F.year(F.date_from_unix_date(F.floor(F.col("ts") / 86400).try_cast("int"))).cast("int")
    return cells.groupBy("movie", year.alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )


MOVIE_DOC_SCHEMA = (
    "array<struct<movieId:string,title:string,year:int,genres:array<string>,"
    "credits:array<struct<name:string,role:string>>,updated:bigint>>"
)
CATALOG_VIEW = "movie_catalog"


def parse_movie_documents(lines: DataFrame) -> DataFrame:
    """JSON lines as a struct ``doc``, a number ``movie``, the raw ``line`` and an ``error`` (null if readable).

    A readable line is one complete object with an integer ``movieId``. Read as the only element of
    a list, a line with a cut-off end or anything after the object fails as a whole.
    """
    text = F.btrim("line", F.lit(" \t\r\n"))
    documents = F.from_json(F.concat(F.lit("["), text, F.lit("]")), MOVIE_DOC_SCHEMA, {"allowSingleQuotes": "false"})
    whole = text.startswith("{") & text.endswith("}") & (F.size("_docs") == 1)
    read = lines.withColumn("_docs", documents).select("line", F.when(whole, F.get("_docs", F.lit(0))).alias("doc"))
    movie = F.when(F.col("doc.movieId").rlike(INTEGER_PATTERN), F.col("doc.movieId").try_cast("bigint"))
    return read.withColumn("movie", movie).withColumn("error", F.when(F.col("movie").isNull(), F.lit("no movie")))


def newest_documents(parsed: DataFrame) -> DataFrame:
    """``(movie, doc)``: of each movie's readable documents the one that was updated last."""
    newest = F.max_by("doc", F.struct("doc.updated", "line")).alias("doc")
    return parsed.where(F.col("error").isNull()).groupBy("movie").agg(newest)


def movie_catalog_load(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest delivery of every movie's document: title, year, genres and directors.

    Unreadable lines go to a quarantine. The written catalog is also offered to SQL as the temporary
    view ``movie_catalog``.
    """
    path = output_path(spark, "movie_catalog_load", out_dir)
    parsed = write_parquet(parse_movie_documents(read_table(spark, sf_dir, "movie_docs")), f"{path}/parsed")
    parsed.where(F.col("error").isNotNull()).select("line", "error").write.mode("errorifexists").parquet(f"{path}/quarantine")
    current = newest_documents(parsed)
    directors = F.transform(F.filter("doc.credits", lambda c: c["role"] == "director"), lambda c: c["name"])
    catalog = current.select("movie", "doc.title", "doc.year", "doc.genres", F.coalesce(directors, F.array().cast("array<string>")).alias("directors"))
    write_parquet(catalog, f"{path}/catalog").createOrReplaceTempView(CATALOG_VIEW)
    return spark.table(CATALOG_VIEW)


def movie_similar_titles(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """For every catalog movie the k most similar ones by genres and credits, so that unrated movies get neighbours too.

    A shared genre or credit counts the more, the fewer movies have it. Movies that share nothing have no row.
    """
    current = materialize(newest_documents(parse_movie_documents(read_table(spark, sf_dir, "movie_docs"))))
    genres = F.transform("doc.genres", lambda g: F.to_json(F.array(g)))
    credits = F.transform("doc.credits", lambda c: F.to_json(F.array(c["role"], c["name"])))
    none = F.array().cast("array<string>")
    traits = current.select("movie", F.explode(F.concat(F.coalesce(genres, none), F.coalesce(credits, none))).alias("trait"))
    titles = current.select(F.col("movie").alias("similar"), F.col("doc.title").alias("similar_title"))
    similar = most_alike(traits, "movie", "trait", k).withColumnRenamed("other", "similar")
    return similar.join(titles, "similar").select("movie", "rank", "similar", "similar_title", "score")


def movie_feed_schema(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which fields and types the movie feed really holds, counted in all documents.

    Writes the report, and beside it, as JSON in a text file, a schema that fits every readable document.
    """
    lines = read_table(spark, sf_dir, "movie_docs")
    path = output_path(spark, "movie_feed_schema", out_dir)
    schema = merged_schema(lines)
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("errorifexists").text(f"{path}/schema")
    return write_parquet(path_types(lines), f"{path}/report")


__all__ = [
    "rating_lines_strict", "rating_lines_loose", "latest_ratings_upsert", "rating_split_assign",
    "centred_binary_ratings", "movie_rating_summary", "user_relevant_items", "rating_year_distribution",
    "approx_movie_rating_quantiles", "fixed_factor_predictions", "regression_metrics_fixed",
    "item_factor_solve", "user_fold_in", "reconstruction_rmse", "als_iteration_trace",
    "fixed_factor_top_items", "fixed_factor_top_users", "cold_start_policies", "rating_curve_pairs",
    "rating_curve_area", "movie_popularity", "movie_rating_trend", "movie_catalog_load", "movie_similar_titles",
    "movie_feed_schema",
]
