"""Nearest items by the traits they share: exact cosine neighbours of weighted sets.

Items that share a rare trait are paired through it. A common trait would pair nearly all
items with each other. But where two items share common traits only, their score depends on
which common traits each has and on both lengths. So the best partners are found once for
each set of common traits that occurs, and serve all items that have it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recsmith.operators.topk import top_k_per_group
from recsmith.session import materialize

DIGITS = 6  # decimals of a score; scores that are equal after rounding are ties


def most_alike(traits: DataFrame, item: str, trait: str, k: int, common_above: int = 1000) -> DataFrame:
    """For every item the k others with the highest cosine, as ``(item, rank, other, score)``; ties to the smaller ``other``.

    ``traits`` has a row for each trait of an item; repeats and rows with a null change nothing. Of N items, a trait of
    n of them weighs ln(1 + N / n). Items that share no trait are no neighbours. Traits of more than ``common_above``
    items count as common; the result doesn't depend on it.
    """
    pairs = materialize(traits.select(F.col(item).cast("long").alias("item"), F.col(trait).alias("trait")).dropna().distinct())
    n_items = pairs.select("item").distinct().count()
    square = F.pow(F.log1p(F.lit(float(n_items)) / F.count("*")), 2)
    known = pairs.groupBy("trait").agg(square.alias("square"), (F.count("*") > common_above).alias("common"))
    weighed = materialize(pairs.join(known, "trait"))
    entries = F.array_sort(F.collect_list(F.struct("trait", "square", "common"))).alias("traits")
    listed = weighed.groupBy("item").agg(entries).withColumn("length", F.sqrt(_total("traits")))
    items = materialize(listed.withColumn("shared_by_many", F.filter("traits", lambda t: t["common"])))
    rare = weighed.where("not common").select("trait", "item")
    linked = rare.join(rare.withColumnRenamed("item", "other"), "trait").select("item", "other")
    if not known.where("common").isEmpty():
        linked = linked.union(_through_common_traits(items, k))
    own = items.select("item", F.col("traits").alias("a"), F.col("length").alias("length_a"))
    others = items.select(F.col("item").alias("other"), F.col("traits").alias("b"), F.col("length").alias("length_b"))
    met = linked.where("item != other").distinct().join(own, "item").join(others, "other")
    cosine = _total(F.array_intersect("a", "b")) / (F.col("length_a") * F.col("length_b"))
    best = top_k_per_group(met.select("item", "other", F.round(cosine, DIGITS).alias("score")), "item", "score", k, "other")
    return best.select(F.col("item").alias(item), F.col("rank").cast("int").alias("rank"), "other", "score")


def _total(traits: Column | str) -> Column:
    return F.aggregate(traits, F.lit(0.0), lambda total, t: total + t["square"])


def _through_common_traits(items: DataFrame, k: int) -> DataFrame:
    """``(item, other)``: for each item all that can be among its k best by common traits alone.

    Scores less than one unit of the last decimal apart may be equal after rounding, so those so close to the
    k-th best stay too. One more than k is kept, as an item may meet itself.
    """
    unit = 1.01 * 10.0**-DIGITS
    some = items.where(F.size("shared_by_many") > 0).withColumn("near", 1 / F.col("length"))
    extremes = some.agg(F.max("length"), F.min(F.array_min(F.transform("shared_by_many", lambda t: t["square"])))).first()
    first = some.select("item", "shared_by_many", "near", F.lit(0).alias("same"))
    first = top_k_per_group(first, ["shared_by_many", "near"], "same", k + 1, "item").drop("rank", "same")
    partners = _best(first, "near", k + 1, F.lit(unit * extremes[0] / extremes[1]))
    sets = some.groupBy("shared_by_many").agg(F.max("length").alias("longest"))
    each = materialize(sets.select("shared_by_many", "longest", F.explode("shared_by_many.trait").alias("trait")))
    met = each.join(each.select("trait", F.col("shared_by_many").alias("theirs")), "trait").drop("trait").distinct()
    offered = met.join(partners.withColumnRenamed("shared_by_many", "theirs"), "theirs")
    pull = _total(F.array_intersect("shared_by_many", "theirs")) * F.col("near")
    best = _best(offered.select("shared_by_many", "longest", "item", pull.alias("pull")), "pull", k + 1, F.col("longest") * unit)
    return some.select("item", "shared_by_many").join(best.select("shared_by_many", F.col("item").alias("other")), "shared_by_many").select("item", "other")


def _best(rows: DataFrame, value: str, k: int, slack: Column) -> DataFrame:
    """The rows of each set of common traits whose value is at most ``slack`` below the k-th largest."""
    top = top_k_per_group(rows, "shared_by_many", value, k, "item")
    least = top.groupBy("shared_by_many").agg(F.when(F.count("*") >= k, F.min(value)).alias("least"))
    return rows.join(least, "shared_by_many").where(F.col("least").isNull() | (F.col(value) >= F.col("least") - slack)).drop("least")
