"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts counts what followed the last two bytes, the last one,
and none. A byte that its context has not seen costs an escape to the next shorter context. The
counts are frozen after training, so every code length is known beforehand and a text's language
is the one whose tree would store it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.sources.tables import read_table

AT_ONCE = 1 << 20  # bytes that are counted or scored at a time
UNKNOWN = "und"


def context_counts(docs: DataFrame) -> DataFrame:
    """``(lang, gram, n)``: how often each three bytes, as one number, occur in the texts of each language.

    A-Z are lower-cased, and each text starts after two spaces. Needs columns ``text`` and ``lang``, both not null.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting: dict[str, list[bytes]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                texts = waiting.setdefault(lang, [])
                texts.append(text.as_py().lower())
                if sum(map(len, texts[-8:])) > AT_ONCE or len(texts) >= 256:
                    yield from _gram_rows(lang, waiting.pop(lang))
            for lang, texts in waiting.items():
                yield from _gram_rows(lang, texts)

    grams = docs.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(count, "lang string, gram int, n long")
    return grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _gram_rows(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    data = np.frombuffer(b"  " + b"  ".join(texts), np.uint8)
    for start in range(0, max(len(data) - 2, 0), AT_ONCE):
        part = data[start : start + AT_ONCE + 2].astype(np.int32)
        grams, counts = np.unique((part[:-2] << 16) | (part[1:-1] << 8) | part[2:], return_counts=True)
        yield pa.record_batch([pa.array([lang] * len(grams)), pa.array(grams), pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"])


class LanguageModel:
    """Code lengths in bits of every byte after every two bytes, for each language."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` as from :func:`context_counts`: at most 2**24 rows a language, in practice some ten thousand."""
        grams = counts["gram"].to_numpy()
        seen = np.unique(np.concatenate([grams >> 16, grams >> 8 & 255, grams & 255])).astype(int)
        self.classes = np.zeros(256, np.int32)  # bytes never seen in training share class 0
        self.classes[seen] = np.arange(1, len(seen) + 1)
        self.size = len(seen) + 1
        self.langs = sorted(counts["lang"].unique())
        self.bits = np.empty((self.size**3, len(self.langs)), np.float32)
        for i, lang in enumerate(self.langs):
            own = counts[counts["lang"] == lang]
            gram = own["gram"].to_numpy()
            tree = np.zeros((self.size,) * 3)
            tree[self.classes[gram >> 16], self.classes[gram >> 8 & 255], self.classes[gram & 255]] = own["n"]
            self.bits[:, i] = -np.log2(chances(tree)).ravel()

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language's tree needs for a text."""
        codes = self.classes[np.frombuffer(b"  " + text.lower(), np.uint8)]
        total = np.zeros(len(self.langs))
        for start in range(0, len(codes) - 2, AT_ONCE):
            part = codes[start : start + AT_ONCE + 2]
            total += self.bits[(part[:-2] * self.size + part[1:-1]) * self.size + part[2:]].sum(axis=0, dtype=np.float64)
        return total


def chances(counts: np.ndarray) -> np.ndarray:
    """Probability of each last element after the ones before, with escapes to shorter contexts.

    A context's escape is as likely as if each different successor had been one more observation.
    """
    shorter = chances(counts.sum(axis=0)) if counts.ndim > 1 else np.full(counts.shape, 1 / 256)
    total, kinds = counts.sum(axis=-1, keepdims=True), (counts > 0).sum(axis=-1, keepdims=True)
    weight = np.maximum(total + kinds, 1)
    return np.where(counts > 0, counts / weight, np.where(total > 0, kinds / weight, 1.0) * shorter)


def identify(text: Column, model: LanguageModel | None) -> Column:
    """``struct<lang_pred string, score double>``: the likeliest language and its share of the probability.

    A text that is null or has no letter has the language ``und`` and score 0, as has every text without a model.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            if not text.is_valid:
                found.append({"lang_pred": UNKNOWN, "score": 0.0})
                continue
            bits = model.code_lengths(text.as_py())
            found.append({"lang_pred": model.langs[int(bits.argmin())], "score": float(1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum())})
        return pa.array(found, pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))

    return predict(F.when(text.rlike(r"\p{L}"), text).cast("binary"))


def fit_languages(docs: DataFrame) -> LanguageModel | None:
    """Learn from all rows with a text and a language; None if there are none."""
    counts = context_counts(docs.where("text is not null and lang is not null")).toPandas()
    return LanguageModel(counts) if len(counts) else None


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")
