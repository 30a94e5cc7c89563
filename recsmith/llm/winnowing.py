"""Document fingerprints by winnowing.

Of the hashes of all runs of ``k`` consecutive characters, each window of ``w`` neighbouring
hashes keeps its smallest, the rightmost one if several are equal. Two texts that share
a passage of at least ``w`` + ``k`` - 1 characters therefore keep at least one common
hash, and the kept positions tell where. Characters serve short texts and scripts without
spaces as well as long ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_CHARS = 8
WINDOW = 4
LAST = (1 << 31) - 1  # no text has more bytes
HASH_BITS = (1 << 63) - 1 - LAST


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def winnow(text: Column, gram_chars: int = GRAM_CHARS, window: int = WINDOW) -> Column:
    """The kept hashes of a text as ``array<struct<hash long, position long>>``, by position.

    ASCII white space is left out; positions count the other characters from 0, hashes have 32 bits. A text with
    fewer characters than a gram has one hash, of all its characters; one without any, or null, has none.
    """
    place = lambda k: F.shiftright(LAST - k.bitwiseAND(F.lit(LAST)), 2)
    return F.transform(marks(text, gram_chars, window), lambda k: F.struct(_hash(k).alias("hash"), place(k).alias("position")))


def marks(text: Column, gram_chars: int = GRAM_CHARS, window: int = WINDOW) -> Column:
    """The same as ``array<long>``: one number for each kept hash and its position, quicker to compare and write in bulk."""
    points = F.encode(F.regexp_replace(text, "[ \\t\\n\\x0b\\f\\r]+", ""), "UTF-32")
    kept = let(points, lambda some: F.when(F.octet_length(some) > 0, let(_grams(some, gram_chars), lambda grams: _smallest(grams, window))))
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<bigint>"))


def _hash(mark: Column) -> Column:
    return F.shiftright(mark, 31)


def hashes(marked: Column) -> Column:
    """The hashes of marks, repeats included."""
    return F.transform(marked, _hash)


def _grams(points: Column, size: int) -> Column:
    """A hash for each run of characters of four bytes (of all, if they are fewer), with its place in the lower bits.

    Later places have smaller numbers there, so that the smallest of equal hashes is the rightmost.
    """
    last = F.greatest(F.octet_length(points) - (4 * size - 1), F.lit(1))
    hashed = lambda at: F.xxhash64(F.substring(points, at, F.lit(4 * size)))
    return F.transform(F.sequence(F.lit(1), last, F.lit(4)), lambda at: hashed(at).bitwiseAND(F.lit(HASH_BITS)).bitwiseOR(LAST - at))


def _first(runs: Column, span: int) -> Column:
    """Only the runs that don't reach over the end, but at least one of them."""
    return F.slice(runs, F.lit(1), F.greatest(F.size(runs) - (span - 1), F.lit(1)))


def _smallest(grams: Column, window: int, span: int = 1) -> Column:
    """The smallest of each window, from those of two shorter windows that touch or overlap."""
    if span == window:
        return _first(grams, window)
    step = min(span, window - span)
    longer = F.transform(grams, lambda left, i: F.least(left, F.get(grams, i + step)))
    return let(longer, lambda wider: _smallest(wider, window, span + step))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all different hashes of two fingerprints, from 0 to 1; 1 if both are empty."""
    return common_share(a["hash"], b["hash"])


def common_share(x: Column, y: Column) -> Column:
    """The same for two arrays of hashes."""
    return F.when((F.size(x) == 0) & (F.size(y) == 0), 1.0).otherwise(F.size(F.array_intersect(x, y)) / F.size(F.array_union(x, y)))


def written(marked: Column) -> Column:
    """Marks as short text: base64 of 36 bits for each, in order.

    The first bit is 1, three are the position modulo 8 and 32 the hash. In windows of up to 8 hashes, neighbouring
    positions differ by 8 at most, so that all positions can be counted up from the first.
    """
    place = lambda k: F.shiftright(LAST - k.bitwiseAND(F.lit(LAST)), 2)
    nine_digits = lambda k: F.hex(F.shiftleft(place(k).bitwiseAND(F.lit(7)) + 8, 32).bitwiseOR(_hash(k)))
    lines = F.base64(F.unhex(F.array_join(F.transform(marked, nine_digits), "")))
    return F.replace(lines, F.lit("\r\n"), F.lit(""))
