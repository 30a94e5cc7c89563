"""Runs of words in which the same few words come again and again, as in broken crawls and looping generators.

Internal pattern matching finds them: a run of period q holds a block of words whose length is a power of two of at
least q and which starts at a multiple of its length. The block occurs again q words further on or back, and nowhere
nearer. All places of a block stand together in the suffix array, where a wavelet tree finds the neighbours in the
text of any of them in a few steps. The distance is a candidate for the period, and the words on both sides then tell
how far the run reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_REPEATS = 4  # the search relies on at least four
BLOCK_BYTES = 1 << 21  # texts are searched together up to about this size
FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, kept: string>"
RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def periodic_runs(text: Column) -> Column:
    """``struct<runs array<struct<start, length, period>>, kept string>`` of a text.

    Words are runs of bytes other than ASCII white space, numbered from 0. A run is a stretch of at least six words,
    and four times its smallest period, that can't be extended; ``runs`` are in order of start, then period.
    ``kept`` holds the words joined by one space, without those that only repeat: all but a run's first period.
    A text that is null or has no words has no runs and an empty ``kept``.
    """

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        runs, counts, kept = [np.empty((0, 3), np.int64)], [], []
        for block in _blocks(texts):
            found = runs_of_texts(block)
            runs += found
            counts += map(len, found)
            kept += [b" ".join(_kept(words, own)) for words, own in zip(block, found)]
        rows, ends = np.concatenate(runs), np.cumsum([0, *counts]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(list(rows.T.copy()), fields=list(RUN)))
        return pa.StructArray.from_arrays([lists, pa.array(kept, pa.binary()).cast(pa.string())], names=["runs", "kept"])

    return search(text.cast("binary"))


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, some texts at a time; a very long one may be alone."""
    block, size = [], 0
    for text in texts:
        data = text.as_py() or b""
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data.split())
        size += len(data)
    if block:
        yield block


def _kept(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    if not len(runs):
        return words
    stays = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        stays[start + period : start + length] = False
    return [word for word, stay in zip(words, stays.tolist()) if stay]


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each list of words its runs, as rows of start, length and period."""
    sizes = np.array([len(words) for words in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    kinds, known = pd.factorize(np.array([word for words in texts for word in words], object))
    # No word is the same in two texts, so no stretch that is found twice reaches over a text's end.
    codes = kinds + np.repeat(np.arange(len(texts)), sizes) * len(known)
    runs = find_runs(codes)
    text = np.searchsorted(begins + sizes, runs[:, 0], side="right")
    runs[:, 0] -= begins[text] if len(text) else 0
    return np.split(runs, np.searchsorted(text, np.arange(1, len(texts))))


def find_runs(codes: np.ndarray) -> np.ndarray:
    """All runs of a sequence as rows of start, length and period, in this order."""
    runs: dict[tuple[int, int], int] = {}
    last, reach = 0, -1
    for period, at in candidate_periods(codes).tolist():
        if period == last and at < reach:
            continue  # in the run that was found last
        start = at - _common(codes[:at][::-1], codes[period : at + period][::-1])
        last, reach = period, at + _common(codes[at : len(codes) - period], codes[at + period :])
        length = reach + period - start
        if length >= max(LEAST_WORDS, LEAST_REPEATS * period):
            runs.setdefault((start, length), period)  # periods come in ascending order
    return np.array(sorted((*run, period) for run, period in runs.items()), np.int64).reshape(-1, 3)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two arrays of the same length have in common before the first that differs."""
    at, step = 0, 32
    while at < len(a):
        differs = a[at : at + step] != b[at : at + step]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, 2 * step
    return len(a)


def candidate_periods(codes: np.ndarray) -> np.ndarray:
    """Rows of a distance and a place from which a block of at least as many words is repeated at that distance."""
    suffixes, levels = repeated_blocks(codes)
    tree, found = WaveletTree(suffixes, len(codes)), [np.empty((0, 2), np.int64)]
    for length, at, low, high in levels:
        before = tree.count_below(low, high, at)
        for later in (True, False):
            has = before + 1 < high - low if later else before > 0
            here = at[has]
            other = tree.smallest(low[has], high[has], before[has] + (1 if later else -1))
            near = np.abs(other - here) <= length
            found.append(np.column_stack([np.abs(other - here), np.minimum(other, here)])[near])
    return np.unique(np.concatenate(found), axis=0)


def repeated_blocks(codes: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """The suffix array, less suffixes whose first two elements occur once, and the places of repeated blocks in it.

    For each block length 2, 4, 8, ... there are the length, the blocks' own places in the sequence (multiples of
    the length), and the ranges of the suffix array that hold all places where the same elements stand.
    """
    order = np.argsort(codes, kind="stable")
    first = np.r_[True, codes[order][1:] != codes[order][:-1]][: len(order)]  # begins a group of equal blocks
    rank = np.empty(len(codes), np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    length, levels, kept = 1, [], None
    while True:
        slots = np.flatnonzero(~(first & np.r_[first[1:], True][: len(first)]))
        if length > 1:
            kept = slots if kept is None else kept
            at = order[slots]
            own = at % length == 0
            begin = np.flatnonzero(first[slots])
            group = np.cumsum(first[slots]) - 1
            low = np.searchsorted(kept, slots[begin])
            size = np.diff(begin, append=len(slots))
            levels.append((length, at[own], low[group[own]], (low + size)[group[own]]))
        if not len(slots):
            return order[kept if kept is not None else slots], levels
        places = order[slots]
        after = np.where(places + length < len(codes), rank[np.minimum(places + length, len(codes) - 1)] + 1, 0)
        key = rank[places] * (len(codes) + 1) + after
        by = np.argsort(key, kind="stable")
        order[slots], key = places[by], key[by]
        first[slots] = np.r_[True, key[1:] != key[:-1]]
        rank[order[slots]] = np.maximum.accumulate(np.where(first[slots], slots, 0))
        length *= 2


class WaveletTree:
    """Answers for many ranges of an array at once how its values there are ordered."""

    def __init__(self, values: np.ndarray, limit: int):
        """``values`` are whole numbers from 0 up to below ``limit``."""
        self.bits = max(limit - 1, 1).bit_length()
        self.zeros = []  # for each bit, the highest first: how many values before each place have a 0 there
        for bit in reversed(range(self.bits)):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.r_[0, np.cumsum(~one)])
            values = np.concatenate([values[~one], values[one]])

    def count_below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many elements of each range are smaller than its ``value``."""
        below = np.zeros(len(low), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            one = (value >> bit & 1).astype(bool)
            a, b = zeros[low], zeros[high]
            below += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return below

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The element of each range that ``rank`` others precede in order of size."""
        value = np.zeros(len(low), np.int64)
        for zeros in self.zeros:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            rank, value = np.where(one, rank - (b - a), rank), 2 * value + one
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def report_runs(docs: DataFrame) -> DataFrame:
    """How repetitive each row of ``(doc_id, text)`` is: its number of runs, the longest one, and digests.

    The longest run (of equals the first, then the one with the smallest period) gives ``start``, ``length``,
    ``period`` and ``exponent_milli``, a thousandth of a repetition each; without runs they are null.
    ``runs_sha256`` covers all runs, ``collapsed_sha256`` the text without the words that only repeat.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumns({"best": F.array_max(ranked), "lines": F.array_join(lines, "")})
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"), F.sha2("lines", 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"),
    )
