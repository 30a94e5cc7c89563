"""Removal of word passages that already stand in an earlier document.

A window of 50 words is judged by its whole word sequence. To bring equal windows
together without sending every window, consecutive windows that share a minimiser
(the smallest hash among the eight-word sequences in the window) travel as one
packed string, a super-k-mer, to the minimiser's bucket. There, equal windows are
found exactly by sorting. Super-k-mers whose minimiser occurs in one document only
have no equal elsewhere and stay at home.

A minimiser in a common line draws windows from very many documents, most of them
different. Its bucket is dealt to several tasks, and the windows that none of them found
repeated then meet one by one, by all their words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recsmith.llm.rows import fields, row
from recsmith.sources.tables import read_table

WINDOW = 50
MINIMISER = 8
BUCKET_ROWS = 10_000  # super-k-mers of one minimiser that are sorted together; more are first dealt to several tasks
CHUNK_ROWS = 10_000  # super-k-mers sorted at a time, rounded up to whole buckets
NO_ID = (1 << 63) - 1  # stands for a missing id, so that such documents come last
MIX = np.uint64(0x9E3779B97F4A7C15)
LEFT_ROWS = 10_000  # single windows handed on at a time
PACKED = "minimiser long, salt long, salts long, id long, print long, start long, packed binary"
REPEATED = "id long, print long, start long, stop long"
LEFT = "id long, print long, start long, packed binary"


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``kept``: its words that no repeated window covers, ``n_words`` and ``n_removed``.

    Words are runs of bytes other than ASCII white space, taken as they are. A window of ``window`` consecutive
    words is repeated if the same words start somewhere in a document with a smaller ``doc_id``; all windows are
    judged on the input. ``kept`` holds the remaining words joined by one space. A null text has no words. A
    document without an id counts as the last one, and rows with the same id never repeat each other. Other
    columns stay; columns named like the new ones are replaced.
    """
    keyed = docs.select(row(), F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.xxhash64("text").alias("_print"))
    texts = keyed.select(F.col("_id").alias("id"), F.col("_print").alias("print"), F.col("row.text").cast("binary").alias("text"))
    runs = texts.mapInArrow(lambda batches: _minimiser_runs(batches, window), "minimiser long, id long, print long, start long, windows long")
    shared = runs.groupBy("minimiser").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.ceil(F.count("*") / BUCKET_ROWS).alias("salts"))
    wanted = runs.join(shared.where("low < high").select("minimiser", "salts"), "minimiser")
    wanted = wanted.groupBy("id", "print").agg(F.collect_list(F.struct("minimiser", "salts", "start", "windows")).alias("_runs"))
    # The same columns as in the last join, so that Spark shuffles the texts once for both.
    packed = keyed.join(wanted.withColumnsRenamed({"id": "_id", "print": "_print"}), ["_id", "_print"]).mapInArrow(lambda batches: _pack(batches, window), PACKED)
    near, left = _sort_buckets(packed, window), _sort_buckets(packed, window, left=True)
    # Of equal windows, at most one document's for each task is left.
    far = left.withColumn("low", F.min("id").over(Window.partitionBy("packed"))).where("id > low")
    cuts = near.union(far.select("id", "print", "start", F.col("start") + window)).groupBy("id", "print").agg(F.collect_list(F.struct("start", "stop")).alias("_cuts"))
    joined = keyed.join(cuts.withColumnsRenamed({"id": "_id", "print": "_print"}), ["_id", "_print"], "left")
    return joined.select("row", _cut(F.col("row.text").cast("binary"), F.col("_cuts")).alias("_rest")).select(*fields(docs, "kept", "n_words", "n_removed"), "_rest.*")


def _minimiser_runs(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The runs of consecutive windows with the same minimiser of each text."""
    for batch in batches:
        found = [np.empty((0, 5), np.int64)]
        for key, mark, text in zip(batch["id"].to_pylist(), batch["print"].to_pylist(), batch["text"]):
            words = (text.as_py() or b"").split()
            if len(words) >= window:
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
                lowest = window_minimisers(hashes, window)
                start = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
                rows = np.empty((len(start), 5), np.int64)
                rows[:, 0], rows[:, 1], rows[:, 2] = lowest[start].view(np.int64), key, mark
                rows[:, 3], rows[:, 4] = start, np.diff(start, append=len(lowest))
                found.append(rows)
        yield pa.record_batch(list(np.concatenate(found).T.copy()), names=["minimiser", "id", "print", "start", "windows"])


def window_minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of words, the smallest hash of the short word sequences in it."""
    size = min(MINIMISER, window)
    count = len(hashes) - size + 1
    grams = hashes[:count].copy()
    for i in range(1, size):
        grams = (grams ^ (grams >> np.uint64(29))) * MIX + hashes[i : count + i]
    low, span, width = grams, 1, window - size + 1
    while span < width:
        step = min(span, width - span)
        low, span = np.minimum(low[:-step], low[step:]), span + step
    return low


def _pack(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each run's words as one string, with the bucket that it travels to."""
    for batch in batches:
        out = []
        for key, mark, text, runs in zip(batch["_id"].to_pylist(), batch["_print"].to_pylist(), batch["row"].field("text").cast(pa.binary()), batch["_runs"]):
            words = text.as_py().split()
            salt = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True))
            for run in runs.as_py():
                start = run["start"]
                out.append((run["minimiser"], salt % run["salts"], run["salts"], key, mark, start, b" ".join(words[start : start + run["windows"] + window - 1])))
        yield _rows(out, PACKED)


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch([pa.array(c, pa.binary() if kind == "binary" else pa.int64()) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _sort_buckets(packed: DataFrame, window: int, left: bool = False) -> DataFrame:
    """Repeated windows of each bucket as rows with ``start`` and ``stop``, the words they cover.

    With ``left``, instead every other window of the buckets that were dealt to several tasks, with its words.
    """
    keys = ["minimiser", "salt"]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            held += (batch.filter(pc.greater(batch["salts"], 1)) if left else batch).to_pylist()
            if len(held) >= CHUNK_ROWS:
                last = tuple(held[-1][k] for k in keys)
                whole = next((i for i in range(len(held) - 1, -1, -1) if tuple(held[i][k] for k in keys) != last), -1) + 1
                if whole:
                    yield from _repeated(held[:whole], window, left)
                    held = held[whole:]
        if held:
            yield from _repeated(held, window, left)

    return packed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, LEFT if left else REPEATED)


def _repeated(rows: list[dict], window: int, left: bool) -> Iterator[pa.RecordBatch]:
    """The output rows of :func:`_sort_buckets` for some whole buckets."""
    strings = [row["packed"].split(b" ") for row in rows]
    sizes = np.array([len(words) for words in strings])
    kinds = window_kinds([word for words in strings for word in words], window)
    row = np.repeat(np.arange(len(rows)), sizes)
    begins = np.cumsum(sizes) - sizes
    place = np.arange(len(row)) - begins[row]
    real = np.flatnonzero(place <= sizes[row] - window)
    kinds, row, place = kinds[real], row[real], place[real]
    ids = np.array([r["id"] for r in rows])[row]
    order = np.lexsort((ids, kinds))
    first = np.r_[True, np.diff(kinds[order]) != 0]
    earliest = ids[order][first][np.cumsum(first) - 1]
    repeated = np.zeros(len(order), bool)
    repeated[order] = ids[order] > earliest
    if left:
        single = np.flatnonzero(~repeated)
        for some in np.split(single, range(LEFT_ROWS, len(single), LEFT_ROWS)):
            places = [(rows[r], strings[r], at) for r, at in zip(row[some].tolist(), place[some].tolist())]
            yield _rows([(r["id"], r["print"], r["start"] + at, b" ".join(words[at : at + window])) for r, words, at in places], LEFT)
        return
    edge = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (repeated[1:] != repeated[:-1])])
    out = []
    for a, n in zip(edge, np.diff(edge, append=len(row))):
        if repeated[a]:
            r, start = rows[row[a]], rows[row[a]]["start"] + int(place[a])
            out.append((r["id"], r["print"], start, start + int(n) + window - 1))
    yield _rows(out, REPEATED)


def window_kinds(words: list[bytes], window: int) -> np.ndarray:
    """A number for the window that starts at each word, the same for the same word sequence only.

    Numbers of sequences of 1, 2, 4, ... words are paired until they span a window. Windows that would
    run over the end have the number -1.
    """
    kinds = pd.factorize(np.array(words, object))[0].astype(np.int64)
    span = 1
    while span < window:
        step = min(span, window - span)
        pairs = kinds[:-step] * (kinds.max(initial=0) + 1) + kinds[step:] if len(kinds) > step else kinds[:0]
        kinds, span = pd.factorize(pairs)[0].astype(np.int64), span + step
    return np.concatenate([kinds, np.full(len(words) - len(kinds), -1)])


def _cut(text: Column, cuts: Column) -> Column:
    @F.arrow_udf("kept string, n_words long, n_removed long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, counts, removed = [], [], []
        for text, cuts in zip(texts, spans):
            words = (text.as_py() or b"").split()
            stays = np.ones(len(words), bool)
            for span in cuts.as_py() or ():
                stays[span["start"] : span["stop"]] = False
            counts.append(len(words))
            removed.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(w for w, s in zip(words, stays) if s) if removed[-1] else b" ".join(words))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=["kept", "n_words", "n_removed"])

    return cut(text, cuts)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many words stand in passages of earlier documents, and a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
