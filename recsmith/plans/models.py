"""Jobs that fit factor models: hold-out scores, published top-N lists, tuning, offers.

Every fit passes a fixed seed. Top-N lists come from the factor tables through
the blocked scorer, which gives a total order (score, then id) that MLlib's
own top-N does not promise at the cut-off.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.functions.keys import md5_bucket
from recsmith.operators.factors import (
    FactorModel, fit_als, load_factor_model, needs_renumbering, predict_pairs, save_factor_model, solve_factors,
)
from recsmith.operators.ids import assign_dense_ids
from recsmith.operators.metrics import PercentileRankEvaluator, ranking_rows, regression_metrics
from recsmith.operators.reasons import strongest_reasons
from recsmith.operators.topk import nest_ranked, top_k_by_dot
from recsmith.operators.tuning import best_point, cross_validate
from recsmith.plans.common import (
    FOLD_SEED, HOTEL_PRESET, MODEL_SEED, MOVIE_PRESET, MUSIC_PRESET, RANKING_PRESET, SPLIT_SEED, STORE_PRESET,
    TRAIN_BUCKETS, loose_ratings, strict_ratings, valid_plays,
)
from recsmith.plans.hotels import hotel_docs_to_ratings
from recsmith.plans.movies import centre_and_binarise, movie_catalog_load, split_ratings
from recsmith.plans.music import downsample_plays
from recsmith.session import materialize, output_path, write_parquet
from recsmith.sources.tables import read_table


def _fit(rows: DataFrame, user: str, item: str, rating: str, preset: dict, implicit: bool = False) -> FactorModel:
    return fit_als(
        rows, user, item, rating, rank=preset["rank"], max_iter=preset["max_iter"], reg=preset["reg"],
        seed=MODEL_SEED, implicit=implicit, alpha=preset.get("alpha", 1.0),
    )


def holdout_report(train: DataFrame, test: DataFrame, model: FactorModel, user: str, item: str, label: str) -> DataFrame:
    """n_train, n_test, n_scored and RMSE over test rows whose ids both occur in training.

    Train rows and scored test rows are stacked and summarised in one
    aggregation (no join of one-row results).
    """
    scored = predict_pairs(model, test, user, item, cold_start="nan")
    stacked = train.select(F.lit(True).alias("_train"), F.lit(None).cast("double").alias("_err")).unionByName(
        scored.select(
            F.lit(False).alias("_train"),
            F.when(~F.isnan("prediction"), F.col(label).cast("double") - F.col("prediction").cast("double")).alias("_err"),
        )
    )
    a = stacked.agg(
        F.count(F.when(F.col("_train"), 1)).alias("n_train"),
        F.count(F.when(~F.col("_train"), 1)).alias("n_test"),
        F.count("_err").alias("n_scored"),
        F.avg(F.col("_err") * F.col("_err")).alias("_mse"),
    )
    return a.select(
        F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"), F.col("n_scored").cast("bigint"),
        F.when(F.col("n_scored") > 0, F.sqrt("_mse")).alias("rmse"),
    )


def _movie_split(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = materialize(split_ratings(strict_ratings(spark, sf_dir), SPLIT_SEED))
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def movie_ratings_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movie preset (rank 20, 10 iterations, reg 0.01) on the 80% side; RMSE on the 20% side."""
    train, test = _movie_split(spark, sf_dir)
    model = _fit(train, "user", "movie", "rating", MOVIE_PRESET)
    return holdout_report(train, test, model, "user", "movie", "rating")


def movie_model_vs_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """RMSE of the movie-preset model and of three averages of the train rows, on the same held-out ratings.

    The averages are the mean of all ratings, the movie's mean, and the movie's mean plus how far
    the user's ratings lie above their movies' means.
    """
    train, test = _movie_split(spark, sf_dir)
    model = _fit(train, "user", "movie", "rating", MOVIE_PRESET)
    rating = F.col("rating").cast("double")
    overall = train.agg(F.avg(rating)).first()[0]
    by_movie = materialize(train.groupBy("movie").agg(F.avg(rating).alias("movie_mean")))
    by_user = train.join(by_movie, "movie").groupBy("user").agg(F.avg(rating - F.col("movie_mean")).alias("offset"))
    scored = predict_pairs(model, test, "user", "movie", cold_start="drop").join(by_movie, "movie").join(by_user, "user")
    guesses = {
        "mean": F.lit(overall), "movie": F.col("movie_mean"), "offset": F.col("movie_mean") + F.col("offset"),
        "factors": F.col("prediction").cast("double"),
    }
    errors = [F.sqrt(F.avg((rating - guess) * (rating - guess))).alias(f"rmse_{name}") for name, guess in guesses.items()]
    return scored.agg(F.count(F.lit(1)).alias("n_scored"), *errors)


def _publish(ranked: DataFrame, key: str, item: str, out_key: str, out_item: str, path: str) -> DataFrame:
    lists = nest_ranked(ranked, key, item, "score", out_item, "rating").withColumnRenamed(key, out_key)
    return write_parquet(lists, path)


def movie_top10_items(spark: SparkSession, sf_dir: str, n: int = 10, out_dir: str | None = None) -> DataFrame:
    """The n best training movies for every training user, from the movie-preset model, written as a table."""
    train, _ = _movie_split(spark, sf_dir)
    model = _fit(train, "user", "movie", "rating", MOVIE_PRESET)
    ranked = top_k_by_dot(model.users, model.items, n, out_query="user", out_candidate="movie", score_type="float")
    return _publish(ranked, "user", "movie", "user", "movie", output_path(spark, "movie_top10_items", out_dir))


def movie_top10_users(spark: SparkSession, sf_dir: str, n: int = 10, out_dir: str | None = None) -> DataFrame:
    """The n training users most likely to rate each training movie highly, written as a table."""
    train, _ = _movie_split(spark, sf_dir)
    model = _fit(train, "user", "movie", "rating", MOVIE_PRESET)
    ranked = top_k_by_dot(model.items, model.users, n, out_query="movie", out_candidate="user", score_type="float")
    return _publish(ranked, "movie", "user", "movie", "user", output_path(spark, "movie_top10_users", out_dir))


def movie_unseen_offers(spark: SparkSession, sf_dir: str, n: int = 10, out_dir: str | None = None) -> DataFrame:
    """The n best movies that each user has not rated, with their catalog titles, written as JSON lines.

    The model is the movie preset's on all ratings. Movies without a title are offered too. A user who
    has rated nearly everything gets what is left.
    """
    _, _, best = _unseen_movies(spark, sf_dir, n)
    titles = movie_catalog_load(spark, sf_dir).select("movie", "title")
    offers = best.join(titles, "movie", "left").select("user", "rank", "movie", "title", "score")
    return _publish_lines(offers, output_path(spark, "movie_unseen_offers", out_dir))


def _unseen_movies(spark: SparkSession, sf_dir: str, n: int) -> tuple[DataFrame, FactorModel, DataFrame]:
    """All ratings, the movie preset's model of them, and the n best unrated movies of each user."""
    rows = materialize(strict_ratings(spark, sf_dir))
    model = _fit(rows, "user", "movie", "rating", MOVIE_PRESET)
    rated = rows.select(F.col("user").alias("query"), F.col("movie").alias("candidate"))
    best = top_k_by_dot(model.users, model.items, n, out_query="user", out_candidate="movie", score_type="float", exclude=rated)
    return rows, model, best


def _publish_lines(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("errorifexists").json(path)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def movie_offer_reasons(spark: SparkSession, sf_dir: str, n: int = 10, out_dir: str | None = None) -> DataFrame:
    """The offers of unseen movies, each with the movie the user rated that speaks most for it, written as JSON lines.

    ``contribution`` is the part of the score that comes from the user's ratings of that movie.
    """
    rows, model, best = _unseen_movies(spark, sf_dir, n)
    best = materialize(best)
    ratings = rows.select("user", F.col("movie").alias("item"), "rating")
    reasons = strongest_reasons(best.withColumnRenamed("movie", "item"), ratings, model.items, MOVIE_PRESET["reg"])
    titles = movie_catalog_load(spark, sf_dir).select("movie", "title")
    named = best.join(reasons, ["user", "rank"]).join(titles, "movie", "left")
    named = named.join(titles.select(F.col("movie").alias("because"), F.col("title").alias("because_title")), "because", "left")
    offers = named.select("user", "rank", "movie", "title", "score", "because", "because_title", "contribution")
    return _publish_lines(offers, output_path(spark, "movie_offer_reasons", out_dir))


def movie_model_train_store(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on all rows, report training MSE, save the model, reload it and check predictions agree."""
    rows = materialize(strict_ratings(spark, sf_dir))
    model = _fit(rows, "user", "movie", "rating", STORE_PRESET)
    path = output_path(spark, "movie_model_train_store", out_dir)
    save_factor_model(model, path)
    reloaded = load_factor_model(spark, path)
    pairs = rows.select("user", "movie").distinct()
    p1 = predict_pairs(model, pairs, "user", "movie", cold_start="nan").withColumnRenamed("prediction", "p1")
    p2 = predict_pairs(reloaded, pairs, "user", "movie", cold_start="nan").withColumnRenamed("prediction", "p2")
    checks = [p1.join(p2, ["user", "movie"]).where(~F.col("p1").eqNullSafe(F.col("p2")))]
    if model.als is not None and model.user_map is None and model.item_map is None:
        loaded = ALSModel.load(f"{path}/als")
        als_pairs = pairs.select(F.col("user").cast("int").alias("u"), F.col("movie").cast("int").alias("i"))
        a1 = model.als.transform(als_pairs).withColumnRenamed("prediction", "a1")
        a2 = loaded.transform(als_pairs).withColumnRenamed("prediction", "a2")
        checks.append(a1.join(a2, ["u", "i"]).where(~F.col("a1").eqNullSafe(F.col("a2"))))
    differing = sum(c.count() for c in checks)
    if differing:
        raise RuntimeError(f"reloaded model changed {differing} predictions")
    before = predict_pairs(model, rows, "user", "movie", cold_start="nan")
    m = regression_metrics(before, "rating", "prediction")
    return m.select(F.col("n").cast("bigint"), "mse")


def movie_user_fold_in(spark: SparkSession, sf_dir: str, reg: float = MOVIE_PRESET["reg"]) -> DataFrame:
    """Fold every user into the movie-preset model without refitting.

    The model is fitted on the 80% side; each user's factor then solves
    (S + reg * n * I) x = b over all of the user's rows whose movie has a
    factor, so users seen only in the 20% side get factors too. Returns
    ``(user, n, features)``.
    """
    train, _ = _movie_split(spark, sf_dir)
    model = _fit(train, "user", "movie", "rating", MOVIE_PRESET)
    rows = strict_ratings(spark, sf_dir).join(
        model.items.select(F.col("id").alias("movie"), F.col("features").alias("v")), "movie"
    )
    return solve_factors(rows, "user", "v", "rating", reg)


def _factor_tables(model: FactorModel, user_side: str, item_side: str) -> DataFrame:
    return model.users.select(F.lit(user_side).alias("side"), "id", "features").unionByName(
        model.items.select(F.lit(item_side).alias("side"), "id", "features")
    )


def movie_factor_model(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Movie-preset factors from all valid rows, written as one table with a side column."""
    model = _fit(strict_ratings(spark, sf_dir), "user", "movie", "rating", MOVIE_PRESET)
    path = output_path(spark, "movie_factor_model", out_dir)
    return write_parquet(_factor_tables(model, "user", "movie"), path, partition_by=["side"]).select(
        "side", "id", "features"
    )


def play_factor_model(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Music-preset implicit factors from the whole play log, written with a side column."""
    model = _fit(valid_plays(spark, sf_dir), "user", "artist", "count", MUSIC_PRESET, implicit=True)
    path = output_path(spark, "play_factor_model", out_dir)
    return write_parquet(_factor_tables(model, "user", "artist"), path, partition_by=["side"]).select(
        "side", "id", "features"
    )


def movie_ranking_report(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """Fit on centred ratings; precision/NDCG at 1, 3, 5, MAP of each user's top n; RMSE and R2.

    The metrics score the model's own training rows; ``movie_ranking_holdout``
    measures generalisation.
    """
    rows = materialize(centre_and_binarise(loose_ratings(spark, sf_dir)))
    model = _fit(rows, "user", "movie", "centred", RANKING_PRESET)
    top = top_k_by_dot(model.users, model.items, n, out_query="user", out_candidate="item", score_type="float")
    ranked = top.select("user", F.col("rank").alias("pos"), "item")
    relevant = rows.where(F.col("centred") > 0).select("user", F.col("movie").alias("item")).distinct()
    users = rows.select("user").distinct()
    scored = predict_pairs(model, rows, "user", "movie", cold_start="drop")
    reg = regression_metrics(scored, "centred", "prediction")
    parts = [
        ranking_rows(ranked, relevant, users).drop("n_users"),
        reg.select(F.lit("rmse").alias("metric"), F.lit(0).alias("k"), F.col("rmse").alias("value")),
        reg.select(F.lit("r2").alias("metric"), F.lit(0).alias("k"), F.col("r2").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ranking_on_holdout(lists: DataFrame, train: DataFrame, test: DataFrame, liked: float = 2.5) -> DataFrame:
    """Precision and NDCG at 1, 3 and 5, and MAP, of published lists against held-out ratings.

    ``lists`` has ``(user, rank, movie)``; ``train`` and ``test`` have ``(user, movie, rating)``. Users with rows on
    both sides count; relevant are their test movies with a rating above ``liked``, possibly none.
    """
    sides = train.select("user", F.lit(0).alias("side")).unionByName(test.select("user", F.lit(1).alias("side")))
    users = sides.where("user is not null").groupBy("user").agg(F.min("side").alias("low"), F.max("side").alias("high")).where("low < high").select("user")
    relevant = test.where(F.col("rating") > liked).select("user", F.col("movie").alias("item")).distinct()
    ranked = lists.select("user", F.col("rank").alias("pos"), F.col("movie").alias("item"))
    return ranking_rows(ranked, relevant, users)


def movie_ranking_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well the published movie top-10 lists rank what users liked among their held-out ratings."""
    train, test = _movie_split(spark, sf_dir)
    lists = movie_top10_items(spark, sf_dir).select("user", F.posexplode("recommendations").alias("pos", "offer"))
    return ranking_on_holdout(lists.select("user", (F.col("pos") + 1).alias("rank"), "offer.movie"), train, test)


def _hotel_split(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    ratings = hotel_docs_to_ratings(spark, sf_dir)
    b = md5_bucket(SPLIT_SEED, "userId", "hotelId")
    rows = materialize(ratings.withColumn("bucket", b))
    return rows.where(F.col("bucket") < TRAIN_BUCKETS), rows.where(F.col("bucket") >= TRAIN_BUCKETS)


def hotel_ratings_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hotel preset (rank 30, 10 iterations, reg 0.01) on review-derived ratings; hold-out RMSE."""
    train, test = _hotel_split(spark, sf_dir)
    model = _fit(train, "userId", "hotelId", "rating", HOTEL_PRESET)
    return holdout_report(train, test, model, "userId", "hotelId", "rating")


def hotel_top5_publish(spark: SparkSession, sf_dir: str, n: int = 5, out_dir: str | None = None) -> DataFrame:
    """Each training user's n best hotels from the hotel-preset model, written as JSON lines."""
    train, _ = _hotel_split(spark, sf_dir)
    model = _fit(train, "userId", "hotelId", "rating", HOTEL_PRESET)
    ranked = top_k_by_dot(model.users, model.items, n, out_query="userID", out_candidate="itemID", score_type="float")
    lists = nest_ranked(ranked, "userID", "itemID", "score", "itemID", "rating")
    path = output_path(spark, "hotel_top5_publish", out_dir)
    lists.write.mode("errorifexists").json(path)
    return spark.read.schema(
        "userID bigint, recommendations array<struct<itemID:bigint,rating:float>>"
    ).json(path)


def _play_split(spark: SparkSession, sf_dir: str, fraction: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    rows = materialize(downsample_plays(valid_plays(spark, sf_dir), fraction).withColumn("_split", md5_bucket(SPLIT_SEED, "user", "artist")))
    return rows, rows.where(F.col("_split") < TRAIN_BUCKETS), rows.where(F.col("_split") >= TRAIN_BUCKETS)


def play_counts_holdout(spark: SparkSession, sf_dir: str, fraction: float = 1.0) -> DataFrame:
    """Music preset (implicit, rank 10, reg 1, alpha 40) on 80% of the play log; RMSE against raw counts.

    The RMSE compares preference scores with play counts; it is not a quality measure.
    ``fraction`` below 1 takes a hashed sample first.
    """
    sample, train, test = _play_split(spark, sf_dir, fraction)
    n_sampled = F.lit(sample.count()).cast("bigint").alias("n_sampled")
    if train.isEmpty():
        return test.agg(
            n_sampled, F.lit(0).cast("bigint").alias("n_train"), F.count(F.lit(1)).cast("bigint").alias("n_test"),
            F.lit(0).cast("bigint").alias("n_scored"), F.lit(None).cast("double").alias("rmse"),
        )
    model = _fit(train, "user", "artist", "count", MUSIC_PRESET, implicit=True)
    report = holdout_report(train, test, model, "user", "artist", "count")
    return report.select(n_sampled, "n_train", "n_test", "n_scored", "rmse")


def artist_top3_publish(
    spark: SparkSession, sf_dir: str, n: int = 3, fraction: float = 1.0, out_dir: str | None = None
) -> DataFrame:
    """Each training listener's n best artists from the music-preset model, written as JSON lines."""
    _, train, _ = _play_split(spark, sf_dir, fraction)
    path = output_path(spark, "artist_top3_publish", out_dir)
    schema = "userid bigint, recommendations array<struct<singerid:bigint,rating:float>>"
    if train.isEmpty():
        spark.createDataFrame([], schema).write.mode("errorifexists").json(path)
        return spark.read.schema(schema).json(path)
    model = _fit(train, "user", "artist", "count", MUSIC_PRESET, implicit=True)
    ranked = top_k_by_dot(model.users, model.items, n, out_query="userid", out_candidate="singerid", score_type="float")
    nest_ranked(ranked, "userid", "singerid", "score", "singerid", "rating").write.mode("errorifexists").json(path)
    return spark.read.schema(schema).json(path)


def _small_ids(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with 32-bit ids, which MLlib needs; a column with larger or negative ones is numbered anew."""
    for column in columns:
        if needs_renumbering(rows, column):
            ids = assign_dense_ids(rows, column, "_idx")
            rows = rows.join(ids, column).drop(column).withColumnRenamed("_idx", column)
    return rows.withColumns({column: F.col(column).cast("int") for column in columns})


def _als(user: str, item: str, rating: str, preset: dict, **options) -> ALS:
    return ALS(rank=preset["rank"], maxIter=preset["max_iter"], regParam=preset["reg"], seed=MODEL_SEED, userCol=user, itemCol=item, ratingCol=rating, **options)


def play_counts_tuning(
    spark: SparkSession, sf_dir: str, fraction: float = 1.0, k: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Three-fold cross-validation of implicit ALS over reg x alpha by play-weighted MPR at k.

    Folds are md5 buckets of (user, artist); held-out rows are summed per
    pair and scored (unscored pairs rank last). The best point (lowest MPR,
    ties to the earlier point) is refitted on all train rows and saved.
    """
    _, train, _ = _play_split(spark, sf_dir, fraction)
    fold = F.pmod(md5_bucket(FOLD_SEED, "user", "artist"), F.lit(3))
    rows = materialize(_small_ids(train.select("user", "artist", F.col("count").cast("double").alias("plays"), fold.alias("fold")), "user", "artist"))
    als = _als("user", "artist", "plays", MUSIC_PRESET, implicitPrefs=True, coldStartStrategy="nan")
    grid = ParamGridBuilder().addGrid(als.regParam, [0.01, 0.1]).addGrid(als.alpha, [40.0, 1.0]).build()
    evaluator = PercentileRankEvaluator(
        k=k, queryCol="user", labelCol="artist", predictionCol="prediction", weightCol="plays", distinctPairs=True
    )
    values = cross_validate(rows, als, grid, evaluator)
    best = best_point(values, evaluator)
    if best is not None:
        als.fit(rows, grid[best]).write().save(f"{output_path(spark, 'play_counts_tuning', out_dir)}/best_model")
    table = [(point[als.regParam], point[als.alpha], value, i == best) for i, (point, value) in enumerate(zip(grid, values))]
    return spark.createDataFrame(table, "reg double, alpha double, mpr double, best boolean")


def movie_model_tuning(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Choose the movie model's rank and regularisation by cross-validation on the train side.

    The best point (lowest mean RMSE over three folds, ties to the earlier point) and the preset are then compared
    on the held-out 20%, which no choice has seen. The best point is refitted on all ratings and saved.
    """
    train, test = _movie_split(spark, sf_dir)
    fold = F.pmod(md5_bucket(FOLD_SEED, "user", "movie"), F.lit(3))
    rows = materialize(_small_ids(train.select("user", "movie", "rating", fold.alias("fold")), "user", "movie"))
    als = _als("user", "movie", "rating", MOVIE_PRESET, coldStartStrategy="drop")
    grid = ParamGridBuilder().addGrid(als.rank, [10, MOVIE_PRESET["rank"]]).addGrid(als.regParam, [MOVIE_PRESET["reg"], 0.1]).build()
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")
    values = cross_validate(rows, als, grid, evaluator)
    best = best_point(values, evaluator)
    # A row can be scored if its user and its movie both occur in other folds.
    elsewhere = lambda column: rows.groupBy(column).agg(F.min("fold").alias("low"), F.max("fold").alias("high")).where("low < high").select(column)
    n_scored = rows.join(elsewhere("user"), "user", "left_semi").join(elsewhere("movie"), "movie", "left_semi").count()

    def preset(point: dict) -> dict:
        return MOVIE_PRESET | {"rank": point[als.rank], "reg": point[als.regParam]}

    def test_rmse(point: dict) -> float | None:
        return holdout_report(train, test, _fit(train, "user", "movie", "rating", preset(point)), "user", "movie", "rating").first()["rmse"]

    table = []
    for i, (point, value) in enumerate(zip(grid, values)):
        compared = not train.isEmpty() and (i == best or preset(point) == MOVIE_PRESET)
        table.append((point[als.rank], point[als.regParam], n_scored, value, i == best, test_rmse(point) if compared else None))
    if best is not None:
        final = _fit(train.unionByName(test), "user", "movie", "rating", preset(grid[best]))
        save_factor_model(final, output_path(spark, "movie_model_tuning", out_dir))
    return spark.createDataFrame(table, "rank int, reg double, n_scored bigint, cv_rmse double, best boolean, test_rmse double")


def customer_part_offers(spark: SparkSession, sf_dir: str, n: int = 5, preset: dict | None = None) -> DataFrame:
    """Offer each customer n parts: ratings from order lines, seeded ALS, names attached.

    rating = ceil(max(quantity) / 10) per (customer, part). Ties at the cut
    go to the smaller part key.
    """
    preset = preset or MOVIE_PRESET
    orders = read_table(spark, sf_dir, "orders").select("o_orderkey", "o_custkey")
    lines = read_table(spark, sf_dir, "lineitem").select("l_orderkey", "l_partkey", "l_quantity")
    ratings = (
        lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"])
        .groupBy(F.col("o_custkey").alias("user"), F.col("l_partkey").alias("item"))
        .agg(F.ceil(F.max("l_quantity") / 10).cast("float").alias("rating"))
    )
    ratings = materialize(ratings)
    model = _fit(ratings, "user", "item", "rating", preset)
    top = top_k_by_dot(model.users, model.items, n, out_query="c_custkey", out_candidate="p_partkey", score_type="float")
    customers = read_table(spark, sf_dir, "customer").select("c_custkey", "c_name")
    parts = read_table(spark, sf_dir, "part").select("p_partkey", "p_name")
    return top.join(customers, "c_custkey", "left").join(parts, "p_partkey", "left").select(
        "c_custkey", "c_name", "rank", "p_partkey", "p_name", "score"
    )
