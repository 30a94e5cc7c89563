"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.llm.components import connected_components
from recsmith.llm.gray_index import near_links
from recsmith.llm.rows import fields, row
from recsmith.session import output_path, write_parquet
from recsmith.sources.tables import read_table

HASH_SEED = 42
AT_ONCE = 1 << 16  # shingle hashes whose bits are counted at a time


def simhash(text: Column, shingle_words: int) -> Column:
    """64-bit SimHash of a text as a long.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased. Each
    shingle of ``shingle_words`` consecutive words (all words, if there are fewer)
    votes with its XXH64; a bit is set if over half the shingles set it. A text
    without words, or null, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), AT_ONCE):
        some = hashes[start : start + AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, group, component_id)`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and
    linked rows form one group. ``group`` is the group's smallest fingerprint as a
    long; ``component_id`` its smallest id. Null texts and texts without words
    have fingerprint zero and are linked like any other. Repeated rows stay;
    a row without an id takes its group's id, which is null if no member has one.
    """
    prints = docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle_words).alias("print"))
    return _grouped(prints, max_bits).select("doc_id", _digits(F.col("print")).alias("fingerprint"), "group", "component_id")


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """Rows of ``(doc_id, print)`` and any other columns, with ``group`` and ``component_id``; fingerprints are worked out once."""
    prints = write_parquet(prints, output_path(prints.sparkSession, "simhash"))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct.select(F.col("print").alias("fingerprint")), max_bits))
    grouped = distinct.join(roots, distinct["print"] == roots["node"], "left").select("print", "first_id", F.coalesce("root", "print").alias("group"))
    firsts = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    members = grouped.select("print", "group").join(firsts, "group")
    return prints.join(members, "print")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Groups and odd rows are as in :func:`near_duplicates`. Where several rows share that id, or no
    row of a group has an id, one of them stays. Columns stay as they are.
    """
    # A row is found again by its id and a hash of its text, so that texts are fingerprinted only once.
    text_hash = F.xxhash64("text").alias("_text")
    groups = _grouped(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("print"), text_hash), max_bits)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    lowest = F.min(F.struct(_key(F.col("doc_id")).alias("_id"), _digits(F.col("print")), "_text")).alias("kept")
    keep = first.groupBy("group").agg(lowest).select("kept._id", "kept._text")
    tagged = docs.select(row(), _key(F.col("doc_id")).alias("_id"), text_hash)
    # Both steps need the same partitioning, so texts are shuffled once.
    return tagged.join(keep, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]).select(*fields(docs))


def _key(doc_id: Column) -> Column:
    """An id as text, so that a missing one can be joined on too."""
    return F.coalesce(doc_id.cast("string"), F.lit("none"))


def _digits(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, four bits."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)
