"""Which URLs to keep: rules for hosts and paths, and two character language models for all others.

The URLs that a rule decides teach a model of accepted and a model of rejected URLs. Both are
variable-order Markov models: the estimate for a character after its last four is smoothed by the
one after the last three, and so on. A URL is accepted if its mean log-likelihood ratio for each
character is nearer to that of the accepted ones.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.llm.rows import fields, row
from recsmith.session import output_path, write_parquet
from recsmith.sources.tables import read_table

# (verdict, host, path): a rule holds for the host and its subdomains, for paths that start so.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
ORDER = 4  # characters of context
SMOOTHING = 2.0  # how many observations the shorter context's estimate weighs
CHARACTERS = 256  # the estimate without any observation is one in so many


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; then the rest up to ``?`` or ``#``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; both null if none fits."""
    longest = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [((host == h) | host.endswith(f".{h}")) & path.startswith(p) for _, h, p in longest]
    first = lambda values: F.coalesce(*[F.when(fit, F.lit(v)) for fit, v in zip(fits, values)])
    return first([h + p for _, h, p in longest]), first([v for v, _, _ in longest])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` for each row's ``url``.

    ``score`` is the language models' mean log-likelihood ratio, positive for accepted URLs; it decides where
    no rule fits. A null url is judged like an empty one. Without rule-decided URLs of both kinds to learn
    from, all others are allowed. Columns named like the new ones are replaced.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.select(row(), host.alias("host"), path.alias("path"), F.coalesce("url", F.lit("")).alias("url"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    ruled = placed.withColumns({"rule": rule, "ruled": verdict, "key": F.md5("url")})
    urls = ruled.groupBy("key").agg(F.first("url").alias("text"), F.first("ruled").alias("kind"))
    scores = write_parquet(score_urls(urls), output_path(pages.sparkSession, "url-scores"))
    cut = middle(scores)
    joined = ruled.join(scores.select("key", "score"), "key")
    learnt = F.when(F.col("score") >= cut, "allow").otherwise("block") if cut is not None else F.lit("allow")
    return joined.select(*fields(pages, "host", "path", "rule", "score", "verdict"), "host", "path", "rule", "score", F.coalesce("ruled", learnt).alias("verdict"))


def score_urls(urls: DataFrame) -> DataFrame:
    """``(key, kind, score)``: the mean log-likelihood ratio of each row of ``(key, text, kind)``.

    Texts whose ``kind`` is allow or block are learnt from. Only the short key travels with each character.
    """
    padded = F.concat(F.lit(" " * ORDER), F.lower("text"), F.lit("\n"))
    grams = F.transform(F.sequence(F.lit(1), F.char_length(padded) - ORDER), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))
    spread = urls.select(F.unhex("key").alias("id"), "kind", F.explode(grams).alias("gram"))
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1)).alias(kind)
    ratios = likelihood_ratios(spread.groupBy("gram").agg(count("allow"), count("block")))
    scored = spread.join(ratios, "gram").groupBy("id").agg(F.first("kind").alias("kind"), F.avg("ratio").alias("score"))
    return scored.select(F.lower(F.hex("id")).alias("key"), "kind", "score")


def likelihood_ratios(counts: DataFrame) -> DataFrame:
    """``(gram, ratio)``: log of how much likelier the last character is, after the others, among accepted URLs."""
    sizes = F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1)))
    ends = counts.withColumn("size", sizes).withColumn("end", F.expr("right(gram, size)")).withColumn("context", F.expr("left(end, size - 1)"))
    totals = lambda key, a, b: ends.groupBy("size", key).agg(F.sum("allow").alias(a), F.sum("block").alias(b))
    # Every gram needs the total of the empty context, which is a single row and so is sent to all tasks.
    contexts, everything = totals("context", "all_a", "all_b"), F.col("size") == 1
    known = ends.select("gram", "size", "end", "context").join(totals("end", "a", "b"), ["size", "end"])
    longer = known.where(~everything).join(contexts.where(~everything), ["size", "context"])
    single = known.where(everything).join(F.broadcast(contexts.where(everything)), ["size", "context"])
    steps = longer.unionByName(single).groupBy("gram").agg(F.sort_array(F.collect_list(F.struct("size", "a", "b", "all_a", "all_b"))).alias("steps"))
    smooth = lambda p, n, total: (n + SMOOTHING * p) / (total + SMOOTHING)
    start = F.struct(F.lit(1 / CHARACTERS).alias("a"), F.lit(1 / CHARACTERS).alias("b"))
    longer = lambda p, s: F.struct(smooth(p["a"], s["a"], s["all_a"]).alias("a"), smooth(p["b"], s["b"], s["all_b"]).alias("b"))
    return steps.select("gram", F.aggregate("steps", start, longer, lambda p: F.log(p["a"] / p["b"])).alias("ratio"))


def middle(scores: DataFrame) -> float | None:
    """The score as many standard deviations above the rejected URLs' mean as below the accepted ones'."""
    found = {r["kind"]: r for r in scores.where("kind is not null").groupBy("kind").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if len(found) < 2:
        return None
    good, bad = found["allow"], found["block"]
    width = good["spread"] + bad["spread"]
    return (good["mean"] * bad["spread"] + bad["mean"] * good["spread"]) / width if width else (good["mean"] + bad["mean"]) / 2


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to allow or block every page, by its URL."""
    return judge_urls(read_table(spark, sf_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "score", "verdict")
