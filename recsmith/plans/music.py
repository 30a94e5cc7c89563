"""Jobs over the music logs: play counts, the artist catalog and stored artist lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.functions.keys import md5_bucket
from recsmith.functions.text import INTEGER_PATTERN, trim_spaces
from recsmith.operators.factors import fixed_item_factor, fixed_user_factor
from recsmith.operators.metrics import percentile_rank_summary, ranking_metrics
from recsmith.operators.ids import number_in_order
from recsmith.operators.overlap import most_overlapping
from recsmith.operators.relational import flag_broken_ids, join_any_of
from recsmith.plans.common import SAMPLE_SEED, catalog, play_tagged, valid_plays, write_tagged
from recsmith.session import materialize, output_path
from recsmith.sources.tables import read_table

# Catalog ids that are empty or made only of ASCII letters.
BROKEN_ID_PATTERN = "[a-zA-Z]*"


def play_lines_parse(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ``(user, artist, count)`` rows; malformed lines go to a quarantine, in one pass."""
    path = output_path(spark, "play_lines_parse", out_dir)
    rows, _ = write_tagged(play_tagged(spark, sf_dir), path)
    return rows


def artist_catalog_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(id, name)`` per catalog line: ISO-8859-1 text split at the first tab, untrimmed."""
    return catalog(spark, sf_dir)


def artist_id_audit(spark: SparkSession, sf_dir: str, pattern: str = BROKEN_ID_PATTERN) -> DataFrame:
    """Catalog lines whose whole id matches ``pattern`` (by default: empty or letters only)."""
    return flag_broken_ids(catalog(spark, sf_dir), "id", pattern)


def numeric_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalog rows whose space-trimmed id is a base-10 64-bit integer, with that number as ``artist``."""
    cat = catalog(spark, sf_dir)
    trimmed = trim_spaces("id")
    return cat.where(trimmed.rlike(INTEGER_PATTERN) & trimmed.try_cast("bigint").isNotNull()).withColumn(
        "artist", trimmed.cast("bigint")
    )


def downsample_plays(rows: DataFrame, fraction: float = 0.0001, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep rows whose md5 bucket of 'seed:user:artist' is below fraction x 10,000."""
    b = md5_bucket(seed, "user", "artist")
    return rows.withColumn("bucket", b).where(F.col("bucket") < F.lit(fraction * 10_000))


def play_downsample(spark: SparkSession, sf_dir: str, fraction: float = 0.0001) -> DataFrame:
    """A repeatable sample of play rows chosen by a seeded hash of (user, artist)."""
    return downsample_plays(valid_plays(spark, sf_dir), fraction).select("user", "artist", "count", "bucket")


def play_global_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole-log sum, count and mean of play counts (null sum and mean on no rows)."""
    a = valid_plays(spark, sf_dir).agg(
        F.sum(F.col("count").cast("double")).alias("total"), F.count(F.lit(1)).alias("n")
    )
    return a.select(
        "total", F.col("n").cast("bigint"), F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean")
    )


def user_listening_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user: lines, total plays, distinct artists and the most played artist.

    Rows are first summed per (user, artist), which spreads a hot user over
    many tasks; the per-user step then sees one row per artist.
    """
    pairs = valid_plays(spark, sf_dir).groupBy("user", "artist").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("count").cast("double")).alias("plays")
    )
    return pairs.groupBy("user").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("plays").alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("n_artists"),
        F.min_by(F.col("artist"), F.struct(-F.col("plays"), F.col("artist"))).alias("top_artist"),
    )


# HLL sketch size (log2 of buckets): relative standard error about 1.04 / 2**7 = 0.8% for large
# sets; small sets stay in the sketch's exact list mode and take little memory per group.
HLL_LG_K = 14


def approx_distinct(col: str) -> F.Column:
    """Mergeable HLL estimate of the distinct values of ``col`` (partially aggregated)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")


def approx_play_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact line count and HLL sketch estimates of distinct users and artists."""
    return valid_plays(spark, sf_dir).agg(
        F.count(F.lit(1)).cast("double").alias("n_lines"),
        approx_distinct("user").alias("n_users"),
        approx_distinct("artist").alias("n_artists"),
    )


def approx_artist_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per artist: exact plays and an HLL estimate of distinct listeners.

    The sketches merge across map tasks, so the artist holding a tenth of all
    plays ships one sketch per task rather than its listener ids.
    """
    return valid_plays(spark, sf_dir).groupBy("artist").agg(
        F.sum(F.col("count").cast("double")).alias("plays"),
        F.greatest(approx_distinct("user"), F.lit(1.0)).alias("listeners"),
    )


def artist_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Artists ranked by total plays, with listeners, lines and the smallest catalog name."""
    pairs = valid_plays(spark, sf_dir).groupBy("artist", "user").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("count").cast("double")).alias("plays")
    )
    per_artist = pairs.groupBy("artist").agg(
        F.sum("plays").alias("plays"),
        F.count(F.lit(1)).cast("bigint").alias("listeners"),
        F.sum("lines").cast("bigint").alias("lines"),
    )
    names = numeric_catalog(spark, sf_dir).groupBy("artist").agg(F.min("name").alias("name"))
    ranked = per_artist.join(names, "artist", "left")
    return number_in_order(ranked, [F.col("plays").desc(), F.col("artist").asc()], "rank").select(
        "artist", "plays", "listeners", "lines", "name", "rank"
    )


def artist_similar_artists(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The k artists whose listeners overlap most with each artist's own, with catalog names."""
    heard = valid_plays(spark, sf_dir).where(F.col("count") > 0)
    similar = most_overlapping(heard, "artist", "user", k).withColumnRenamed("other", "similar")
    names = numeric_catalog(spark, sf_dir).groupBy(F.col("artist").alias("similar")).agg(F.min("name").alias("similar_name"))
    return similar.join(names, "similar", "left").select("artist", "rank", "similar", "similar_name", "shared", "score")


def stored_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(userid, items)``: each stored list's singerids in order, nulls removed (null list = empty)."""
    recs = read_table(spark, sf_dir, "artist_recs")
    items = F.filter(F.transform(F.coalesce("recommendations", F.array()), lambda e: e["singerid"]), lambda x: x.isNotNull())
    return recs.select("userid", items.alias("items"))


def recs_with_truth_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each stored list beside the ascending set of artists the user played (count > 0)."""
    pairs = played_pairs(spark, sf_dir)
    lists = stored_lists(spark, sf_dir)
    players = pairs.select(F.col("user").alias("userid")).distinct()
    relevant = (
        pairs.where("positive")
        .groupBy(F.col("user").alias("userid"))
        .agg(F.array_sort(F.collect_list("artist")).alias("relevant"))
    )
    return (
        lists.join(players, "userid", "left_semi")
        .join(relevant, "userid", "left")
        .select(
            "userid",
            F.col("items").alias("ranked"),
            F.coalesce(F.col("relevant"), F.array().cast("array<bigint>")).alias("relevant"),
        )
    )


def played_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per played (user, artist): summed count and whether any count was positive.

    Every ranking job derives its users and relevant sets from this one
    aggregate, computed once (a table far smaller than the raw log), so the
    log is scanned and shuffled once however many branches read it.
    """
    return materialize(
        valid_plays(spark, sf_dir).groupBy("user", "artist").agg(
            F.sum(F.col("count").cast("double")).alias("plays"), F.max(F.col("count") > 0).alias("positive")
        )
    )


def _ranking_inputs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    pairs = played_pairs(spark, sf_dir)
    lists = stored_lists(spark, sf_dir).join(
        pairs.select(F.col("user").alias("userid")).distinct(), "userid", "left_semi"
    )
    users = lists.select(F.col("userid").alias("user"))
    ranked = lists.select(
        F.col("userid").alias("user"), F.posexplode(F.array_distinct("items")).alias("pos0", "item")
    ).select("user", (F.col("pos0") + 1).alias("pos"), "item")
    relevant = pairs.where("positive").select("user", F.col("artist").alias("item"))
    return ranked, relevant, users


def stored_recs_precision_ndcg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precision and NDCG at 1, 3 and 5 of the stored lists against played artists."""
    per_k, _ = ranking_metrics(*_ranking_inputs(spark, sf_dir), ks=(1, 3, 5))
    return per_k.select(F.col("k").cast("int"), "precision", "ndcg", "n_users")


def stored_recs_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean average precision of the stored lists against played artists."""
    _, map_row = ranking_metrics(*_ranking_inputs(spark, sf_dir), ks=(1,))
    return map_row


def stored_recs_mpr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean percentile rank of each played (user, artist) within the user's stored list.

    List positions are exploded and joined on (user, artist), so no played
    set is gathered per user and a hot user spreads over the pair key.
    """
    lists = stored_lists(spark, sf_dir)
    pairs = played_pairs(spark, sf_dir).join(lists.select(F.col("userid").alias("user")), "user", "left_semi")
    positions = (
        lists.select(
            F.col("userid").alias("user"), F.size("items").alias("_len"),
            F.posexplode("items").alias("_pos", "artist"),
        )
        .groupBy("user", "artist")
        .agg(F.min("_pos").alias("_pos"), F.first("_len").alias("_len"))
    )
    scored = pairs.join(positions, ["user", "artist"], "left").withColumn(
        "pct", F.when(F.col("_pos").isNull(), F.lit(1.0)).otherwise(F.col("_pos") / F.col("_len"))
    )
    positive = F.col("plays") > 0
    a = scored.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("pct").alias("mpr"),
        F.sum(F.when(positive, F.col("plays") * F.col("pct"))).alias("_wp"),
        F.sum(F.when(positive, F.col("plays"))).alias("_w"),
    )
    return a.select(
        "mpr",
        F.when(F.col("_w") > 0, F.col("_wp") / F.col("_w")).alias("mpr_weighted"),
        F.col("n_pairs").cast("bigint"),
    )


def play_rank_evaluator(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The tuning evaluator's MPR at k on formula-scored play pairs, plain and play-weighted."""
    pairs = played_pairs(spark, sf_dir)
    u0, u1 = fixed_user_factor("user")
    a0, a1 = fixed_item_factor("artist")
    scored = pairs.withColumn("prediction", u0 * a0 + u1 * a1)
    return percentile_rank_summary(scored, "user", "artist", "prediction", k, weight="plays")


def artist_named_recommendations(spark: SparkSession, sf_dir: str, n: int = 3, out_dir: str | None = None) -> DataFrame:
    """Name each user's first n stored artists from the catalog; JSON lines ordered by user.

    The any-of-the-first-n match is an equi-join on exploded ids, never a
    nested-loop join, and the ordered write keeps upstream work parallel.
    """
    recs = read_table(spark, sf_dir, "artist_recs").select(
        "userid", F.transform("recommendations", lambda e: e["singerid"]).alias("ids")
    )
    named = join_any_of(recs, "ids", catalog(spark, sf_dir), "id", n=n, out="artist")
    out = named.select("userid", F.col("id").alias("singerid"), F.col("name").alias("singername"))
    path = output_path(spark, "artist_named_recommendations", out_dir)
    out.orderBy("userid").write.mode("errorifexists").json(path)
    return spark.read.schema("userid bigint, singerid string, singername string").json(path).orderBy("userid")
