"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

Two lexicons feed the features: a fixed list of insults, and word beginnings that the
labelled rows show to be typical of toxic texts, in whatever language they are.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log1p

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.llm.rows import fields, row
from recsmith.session import output_path, write_parquet
from recsmith.sources.tables import read_table

TRAINING_ROWS = 200_000  # at most about so many labelled rows are used to fit
CUT = 0.7  # scores from here on count as toxic

# Insults for a person, and words of contempt.
INSULTS = "idiot moron loser clown scum imbecile dumbass jerk bastard bitch asshole freak pig coward liar fool creep parasite vermin".split()
CONTEMPT = "stupid pathetic worthless disgusting trash garbage dumb ugly useless filthy hate shut kill hell damn shit fuck fucking crap".split()
# Second person in English, German, French and Spanish.
SECOND_PERSON = {w.encode() for w in "you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos usted tú ti tus vosotros".split()}
INSULT_WORDS, CONTEMPT_WORDS = ({f"{w}{s}".encode() for w in words for s in ("", "s")} for words in (INSULTS, CONTEMPT))
LEXICON = INSULT_WORDS | CONTEMPT_WORDS
NEAR = 4  # words between an insult and the person it is meant for
STEM_BYTES = 5  # length of the learnt word beginnings
LEARNT_STEMS = 10_000  # at most so many, the most significant ones

PUNCTUATION = string.punctuation.encode()
TO_SPACE = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
DISGUISES = bytes.maketrans(b"013457@$!|", b"oieastasii")
MARKS = b"*_-.'"


def toxicity_features(text: Column, stems: frozenset[bytes]) -> Column:
    """Dense features of a whole text as an array of doubles; of a null or empty text all are zero.

    In order: density of insults, of words of contempt, of both within a few words of a second person; their
    number and how many different ones (log scale); density of the second person; shares of capitals,
    exclamation marks and punctuation among the characters; density of insults in disguise (``1d10t``,
    ``st*pid``); number of words (log scale); density and number (log scale) of words that begin with one of ``stems``.
    """

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([_features(t.as_buffer().to_pybytes() if t.is_valid else b"", stems) for t in texts], pa.list_(pa.float64()))

    return features(text.cast("binary"))


def _words(lower: bytes) -> list[bytes]:
    return lower.translate(TO_SPACE).split()


def _features(text: bytes, stems: frozenset[bytes]) -> list[float]:
    lower = text.lower()
    words = _words(lower)
    if not words:
        return [0.0] * 13
    hits = [i for i, word in enumerate(words) if word in LEXICON]
    found = [words[i] for i in hits]
    close = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    insults = sum(w in INSULT_WORDS for w in found)
    plain = _words(lower.translate(DISGUISES, MARKS))
    disguised = max(0, sum(w in LEXICON for w in plain) - len(hits))
    capitals = len(text) - len(text.translate(None, string.ascii_uppercase.encode()))
    marks = len(text) - len(text.translate(None, PUNCTUATION))
    second = sum(w in SECOND_PERSON for w in words)
    typical = sum(w[:STEM_BYTES] in stems for w in words)
    n = len(words)
    return [insults / n, (len(hits) - insults) / n, close / n, log1p(len(hits)), log1p(len(set(found))), second / n, capitals / len(text), text.count(b"!") / len(text), marks / len(text), disguised / n, log1p(n), typical / n, log1p(typical)]


def learn_stems(labelled: DataFrame) -> frozenset[bytes]:
    """Word beginnings that are far more frequent among toxic texts, from rows of ``(text, label)``.

    A beginning counts once a text. It is learnt if toxic texts hold it four times as often as others, and
    the difference is over five standard errors.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {0.0: Counter(), 1.0: Counter()}
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                seen[label].update({w[:STEM_BYTES] for w in _words((text.as_py() or b"").lower())} | {b""})
            stems = list(seen[0.0] | seen[1.0])
            yield pa.record_batch([pa.array(stems, pa.binary()), *(pa.array([seen[x][s] for s in stems], pa.int64()) for x in (0.0, 1.0))], names=["stem", "clean", "toxic"])

    counts = labelled.select(F.col("text").cast("binary").alias("text"), "label").mapInArrow(count, "stem binary, clean long, toxic long")
    counts = counts.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    texts = F.broadcast(counts.where(F.octet_length("stem") == 0).select(F.col("clean").alias("all_clean"), F.col("toxic").alias("all_toxic")))  # one row
    p, q = F.col("toxic") / F.col("all_toxic"), F.col("clean") / F.col("all_clean")
    both = (F.col("toxic") + F.col("clean")) / (F.col("all_toxic") + F.col("all_clean"))
    error = F.sqrt(both * (1 - both) * (1 / F.col("all_toxic") + 1 / F.col("all_clean")))
    typical = counts.where("toxic > 2").join(texts, F.col("toxic") <= F.col("all_toxic")).where((both < 1) & (p > 4 * q)).withColumn("z", (p - q) / error)
    best = typical.where("z > 5").orderBy(F.desc("z"), "stem").limit(LEARNT_STEMS)
    return frozenset(bytes(row["stem"]) for row in best.collect()) - {b""}


class ToxicityModel:
    """Scores texts from 0 to 1, where higher means likelier toxic."""

    def __init__(self, stems: frozenset[bytes], trees, calibration, base_rate: float):
        self.stems, self.trees, self.calibration, self.base_rate = stems, trees, calibration, base_rate

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """``docs`` with ``score_col``; a column of that name is replaced. Null texts are scored like empty ones."""
        if self.trees is None:
            return docs.withColumn(score_col, F.lit(self.base_rate))
        ready = docs.select(row(), array_to_vector(toxicity_features(F.col(text_col), self.stems)).alias("_features"))
        scored = self.calibration.transform(_leaning(self.trees, ready))
        return scored.select(*fields(docs, score_col), F.least(F.lit(1.0), F.greatest(F.lit(0.0), "_calibrated")).alias(score_col))


def _leaning(trees, featured: DataFrame) -> DataFrame:
    """The trees' own probability of the toxic class, which isn't calibrated yet."""
    voted = trees.transform(featured)
    return voted.withColumn("_leaning", vector_to_array("_probability")[1]).drop("_raw", "_probability", "_predicted")


def fit_toxicity(labelled: DataFrame, training_rows: int = TRAINING_ROWS, seed: int = 42) -> ToxicityModel:
    """Fit on ``labelled``, rows of ``(text, toxic)``; rows with a null label are left out.

    Above ``training_rows`` rows a random part of about that size is used. Of each class, four fifths
    fit the trees and the rest the calibration; a class with a single text uses it for both. If one class is
    missing, every score is the share of toxic rows (0 without any rows).
    """
    sample = at_most(labelled.where("toxic is not null"), training_rows, seed)
    rows = sample.select("text", F.col("toxic").cast("double").alias("label"), F.hash("text").alias("place"))
    rows = write_parquet(rows, output_path(labelled.sparkSession, "toxicity-sample"))
    classes = {r["label"]: r for r in rows.groupBy("label").agg(F.percentile_approx("place", 0.2).alias("fifth"), F.max("place").alias("last")).collect()}
    if len(classes) < 2:
        return ToxicityModel(frozenset(), None, None, max(classes, default=0.0))
    of_class = lambda field: F.when(F.col("label") == 1, classes[1.0][field]).otherwise(classes[0.0][field])
    calibrates = F.col("place") <= of_class("fifth")
    sides = rows.select("text", "label", calibrates.alias("calibrates"), (~calibrates | (of_class("fifth") == of_class("last"))).alias("fits"))
    stems = learn_stems(sides.where("fits"))
    ready = sides.select(toxicity_features(F.col("text"), stems).alias("f"), "label", "calibrates", "fits")
    ready = write_parquet(ready, output_path(labelled.sparkSession, "toxicity-training")).withColumn("_features", array_to_vector("f"))
    boosting = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_predicted", maxIter=20, maxDepth=3, stepSize=0.2, subsamplingRate=0.8, seed=seed)
    trees = boosting.setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(ready.where("fits"))
    leaning = _leaning(trees, ready.where("calibrates"))
    calibration = IsotonicRegression(featuresCol="_leaning", labelCol="label", predictionCol="_calibrated").fit(leaning)
    return ToxicityModel(stems, trees, calibration, 0.0)


def may_teach(doc_id: str = "doc_id") -> Column:
    """Whether a document's label may be learnt from: one third of all ids is held out."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) != 1


def at_most(rows: DataFrame, most: int, seed: int = 42) -> DataFrame:
    """All rows, or a random part of about ``most`` rows if there are more."""
    n = rows.count()
    return rows if n <= most else rows.sample(most / n, seed)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the documents that have a label and aren't held out.

    The labels are cut down to the training rows first, which bounds what is broadcast, so texts aren't shuffled.
    """
    known = at_most(labels.where(may_teach() & F.col("toxic").isNotNull()).select("doc_id", "toxic"), TRAINING_ROWS)
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"), 2 * TRAINING_ROWS)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A calibrated toxicity score for every document, and whether its label was held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    held_out = F.coalesce(~may_teach(), F.lit(False))
    scored = model.score(docs.select("doc_id", "text")).select("doc_id", held_out.alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))
