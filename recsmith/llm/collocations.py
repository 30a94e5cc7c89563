"""Phrases whose words occur together far more often than their parts do elsewhere.

Texts are cut by prefix-free parsing: wherever three words have a hash that is divisible by a constant, a chunk ends
and the next one begins, and both hold these words. Copied passages give the same chunks, so a dictionary of distinct
chunks with their frequencies stands for all texts. Phrases are counted inside the distinct chunks, times the
frequency. One that lies in the overlap of two chunks belongs to the second.

Nearly all phrases are too rare to matter, and most of the cost would be to bring them together. So blocks of the
dictionary first ask about short hashes of their phrases, and only those with enough occurrences in all blocks are
then written out and counted exactly. Nothing is sent to all tasks or to the driver, however large the dictionary is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recsmith.session import output_path, write_parquet
from recsmith.sources.tables import read_table

LONGEST = 4  # words of a phrase
OVERLAP = LONGEST - 1  # words that neighbouring chunks share
CHUNK_WORDS = 32  # mean distance of the places where texts are cut
LEAST = 30  # occurrences of a phrase
UNKNOWN = "und"

BREAK = b"."  # stands between pieces; no word can hold it
TO_BREAK = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
TEXT_BYTES = 1 << 21  # texts are cut together up to about this size
BLOCK_WORDS = 1 << 19  # words of the dictionary that are counted together
GROUP_PHRASES = 1 << 22  # phrases of all blocks whose hashes meet in one task, on average
MIX = np.uint64(0x9E3779B97F4A7C15)

BLOCK = "lang string, words binary, codes binary, sizes binary, weights binary, n_codes long"


def phrase_counts(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """How often phrases of one to four words occur: ``(lang, phrase, n)``, and all words: ``(lang, n)``.

    ``docs`` has ``text`` and ``lang`` (null: ``und``). A-Z count as lower-case, phrases don't reach over a line end
    or any of ``.,;:!?``, and overlapping occurrences all count. Phrases below ``least`` are left out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    dictionary = texts.mapInArrow(_parse, "lang string, chunk string").groupBy("lang", "chunk").agg(F.count("*").alias("weight"))
    blocks = dictionary.mapInArrow(_pack, BLOCK).withColumn("block", F.monotonically_increasing_id())
    blocks = write_parquet(blocks, output_path(spark, "phrase-dictionary"))
    words = blocks.agg(F.sum("n_codes")).first()[0] or 0
    bits = max(0, -(-words * LONGEST // GROUP_PHRASES) - 1).bit_length()  # groups of hashes, as a power of two

    asked = blocks.mapInArrow(lambda batches: _ask(batches, bits, least), "group long, block long, hashes binary, counts binary")
    answers = asked.groupBy("group").applyInArrow(lambda table: _answer(table, least), "block long, group long, often binary")
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("group", "often")).alias("answers"))
    found = blocks.join(gathered, "block").mapInArrow(lambda batches: _count(batches, bits), "lang string, phrase string, n long")
    counts = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))
    counts = write_parquet(counts, output_path(spark, "phrase-counts"))
    return counts.where("phrase <> ''"), counts.where("phrase = ''").select("lang", "n")


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The overlapping chunks of each text."""

    def chunks(langs: list[str], sizes: list[int], words: list[bytes]) -> pa.RecordBatch:
        kinds, known = pd.factorize(np.array(words, object))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))[kinds]
        mark = hashes.copy()
        for i in range(1, OVERLAP):
            mark[:-i] = (mark[:-i] ^ (mark[:-i] >> np.uint64(29))) * MIX + hashes[i:]
        ends = np.cumsum(sizes)
        cuts = np.flatnonzero((mark >> np.uint64(32)) % np.uint64(CHUNK_WORDS) == 0)
        cuts = cuts[cuts < ends[np.searchsorted(ends, cuts, side="right")] - OVERLAP]
        starts = np.union1d(cuts, ends - sizes)
        text = np.searchsorted(ends, starts, side="right")
        stops = np.minimum(np.r_[starts[1:], ends[-1]] + OVERLAP, ends[text])
        packed = [b" ".join(words[a:b]) for a, b in zip(starts.tolist(), stops.tolist())]
        return pa.record_batch([pa.array(langs, pa.string()).take(pa.array(text)), pa.array(packed, pa.binary()).cast(pa.string())], names=["lang", "chunk"])

    for batch in batches:
        langs, sizes, words, held = [], [], [], 0
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            data = text.as_py() or b""
            own = data.lower().translate(TO_BREAK).replace(BREAK, b" . ").split()
            words += own + [BREAK] * OVERLAP
            langs.append(lang)
            sizes.append(len(own) + OVERLAP)
            held += len(data)
            if held > TEXT_BYTES:
                yield chunks(langs, sizes, words)
                langs, sizes, words, held = [], [], [], 0
        if words:
            yield chunks(langs, sizes, words)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of chunks of one language each, with words as numbers."""

    def packed(lang: str, chunks: list[list[bytes]], weights: list[int]) -> pa.RecordBatch:
        codes, known = pd.factorize(np.array([word for chunk in chunks for word in chunk], object))
        parts = [b" ".join(known), codes.astype(np.int32).tobytes(), np.array([len(c) for c in chunks], np.int64).tobytes(), np.array(weights, np.int64).tobytes()]
        return pa.record_batch([pa.array([lang]), *(pa.array([p], pa.binary()) for p in parts), pa.array([len(codes)])], names=["lang", "words", "codes", "sizes", "weights", "n_codes"])

    waiting: dict[str, tuple[list, list]] = {}
    held: dict[str, int] = {}
    for batch in batches:
        for lang, chunk, weight in zip(batch["lang"].to_pylist(), batch["chunk"].cast(pa.binary()).to_pylist(), batch["weight"].to_pylist()):
            chunks, weights = waiting.setdefault(lang, ([], []))
            chunks.append(chunk.split())
            weights.append(weight)
            held[lang] = held.get(lang, 0) + len(chunks[-1])
            if held[lang] >= BLOCK_WORDS or sum(held.values()) >= 4 * BLOCK_WORDS:
                largest = max(held, key=held.get)
                held.pop(largest)
                yield packed(largest, *waiting.pop(largest))
    for lang, (chunks, weights) in waiting.items():
        yield packed(lang, chunks, weights)


class Block(NamedTuple):
    """A block of the dictionary, and its phrases in order of their hashes."""

    words: list[bytes]
    codes: np.ndarray
    weights: np.ndarray  # for each place in codes
    n_words: int
    at: np.ndarray  # where each occurrence of a phrase starts
    size: np.ndarray  # how many words it has
    hashes: np.ndarray
    first: np.ndarray  # positions at which another hash begins


def _open(row: dict) -> Block:
    words, codes = row["words"].split(b" "), np.frombuffer(row["codes"], np.int32)
    sizes = np.frombuffer(row["sizes"], np.int64)
    weights = np.repeat(np.frombuffer(row["weights"], np.int64), sizes)
    is_word = codes != words.index(BREAK) if BREAK in words else np.ones(len(codes), bool)
    own = is_word.copy()  # phrases that start in the last words of a chunk belong to the next one
    for i in range(1, OVERLAP + 1):
        own[np.cumsum(sizes) - i] = False
    kinds = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))[codes]
    at = np.flatnonzero(own)
    value = kinds[at] + np.uint64(xxhash.xxh64_intdigest(row["lang"].encode()))
    starts, hashes, n_words = [at], [value], int(weights[at].sum())
    for i in range(1, LONGEST):
        goes_on = is_word[at + i]
        at, value = at[goes_on], value[goes_on]
        value = (value ^ (value >> np.uint64(29))) * MIX + kinds[at + i]
        starts.append(at)
        hashes.append(value)
    size = np.repeat(np.arange(1, LONGEST + 1), [len(s) for s in starts])
    at, values = np.concatenate(starts), np.concatenate(hashes) * MIX
    order = np.argsort(values)
    values = values[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
    return Block(words, codes, weights, n_words, at[order], size[order], values[first], first)


def _groups(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The groups that sorted hashes fall into, by their highest bits, and where each begins."""
    group = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
    begin = np.flatnonzero(np.diff(group, prepend=-1))
    return group[begin], begin


def _ask(batches: Iterable[pa.RecordBatch], bits: int, least: int) -> Iterator[pa.RecordBatch]:
    """The next 32 bits of each block's hashes with their counts, for each group."""
    for batch in batches:
        for row in batch.to_pylist():
            block = _open(row)
            if len(block.first):
                # Up to the threshold the exact number matters, beyond it no more.
                counts = np.minimum(np.add.reduceat(block.weights[block.at], block.first), min(least, 255)).astype(np.uint8)
                short = (block.hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
                groups, begin = _groups(block.hashes, bits)
                cut = lambda values: pa.array([part.tobytes() for part in np.split(values, begin[1:])], pa.binary())
                yield pa.record_batch([pa.array(groups), pa.array([row["block"]] * len(groups), pa.int64()), cut(short), cut(counts)], names=["group", "block", "hashes", "counts"])


def _answer(table: pa.Table, least: int) -> pa.Table:
    """For each block that asked, one bit for every hash: whether all blocks together reach the threshold."""
    hashes = [np.frombuffer(h, np.uint32) for h in table["hashes"].to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.uint8) for c in table["counts"].to_pylist()])
    every = np.concatenate(hashes)
    order = np.argsort(every)
    begin = np.flatnonzero(np.r_[True, np.diff(every[order]) != 0])
    total = np.add.reduceat(counts[order], begin, dtype=np.int64)
    often = np.empty(len(every), bool)
    often[order] = np.repeat(total >= min(least, 255), np.diff(begin, append=len(every)))
    bits = [np.packbits(part).tobytes() for part in np.split(often, np.cumsum([len(h) for h in hashes])[:-1])]
    return pa.table({"block": table["block"], "group": table["group"], "often": pa.array(bits, pa.binary())})


def _count(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The phrases of each block that may be frequent, with their exact counts there, and the number of words as an empty phrase."""
    for batch in batches:
        for row in batch.to_pylist():
            block = _open(row)
            groups, begin = _groups(block.hashes, bits)
            answers = {a["group"]: np.frombuffer(a["often"], np.uint8) for a in row["answers"]}
            often = np.concatenate([np.unpackbits(answers[g], count=n).astype(bool) for g, n in zip(groups.tolist(), np.diff(begin, append=len(block.hashes)).tolist())])
            wanted = np.repeat(often, np.diff(block.first, append=len(block.at)))
            phrases, counts = [b""], [block.n_words]
            for size in range(1, LONGEST + 1):
                at = block.at[wanted & (block.size == size)]
                kind = np.zeros(len(at), np.int64)
                for i in range(size):  # exact: equal numbers for equal words only
                    kind = np.unique(kind * len(block.words) + block.codes[at + i], return_inverse=True)[1]
                order = np.argsort(kind, kind="stable")
                first = np.flatnonzero(np.diff(kind[order], prepend=-1))
                if len(first):
                    counts += np.add.reduceat(block.weights[at[order]], first).tolist()
                    phrases += [b" ".join([block.words[c] for c in block.codes[a : a + size].tolist()]) for a in at[order][first].tolist()]
            yield pa.record_batch([pa.array([row["lang"]] * len(counts)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], names=["lang", "phrase", "n"])


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of two to four words of each language.

    A phrase with ``a`` occurrences is cut in two where its parts, with ``l`` and ``r`` occurrences, hold together
    least; ``score`` is two million times a / (l + r), rounded down. ``n`` is the language's number of words. Phrases
    with four fifths of their occurrences or more inside one longer phrase are left out. Counting is as in
    :func:`phrase_counts`; repeated rows count each time. Equal scores rank by ``a``, then by phrase.
    """
    counts, totals = phrase_counts(docs, least)
    sized = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cut = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.size("words") - k).alias("right")))
    cuts = sized.select("lang", "phrase", F.col("n").alias("a"), F.explode(cut).alias("cut")).select("lang", "phrase", "a", "cut.*")
    of = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    scored = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    scored = scored.withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("at"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: part(i, n))))
    longer = sized.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = weakest.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * a")
    best = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, from all documents."""
    return collocations(read_table(spark, sf_dir, "documents").select("text", "lang"))
