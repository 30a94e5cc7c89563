"""Token sequences of a fixed length with little padding, packed from documents.

Documents are encoded and cut into pieces no longer than a sequence. Pieces are
then placed by first-fit decreasing: longest first, each into the first sequence
with room for it, which a tournament tree of the free room finds in a few steps.
Packing runs in random groups of bounded size, so no task ever sees all pieces;
a group leaves at most about one sequence half empty.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.session import output_path, write_parquet
from recsmith.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_PIECES = 50_000  # mean number of pieces that one task packs
PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
# How byte-level tokenizers split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """A byte-level BPE file as an encoder that gives the same ids many times faster, one for all tasks of a Python worker.

    It needs a file whose ids are in the order of its merges, as GPT-2's are.
    """
    source = json.loads(tokenizer_json)
    split, model = source["pre_tokenizer"], source["model"]
    # Each byte is written as a character: printable ones as themselves, the others as U+0100 and the following.
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printed]
    byte = {chr(b): b for b in printed} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    added = {token["content"]: token["id"] for token in source["added_tokens"]}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in added}
    merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if source["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"] or merged != sorted(merged):
        raise ValueError("not a plain byte-level BPE file")
    return tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_ids(text: Column, tokenizer_json: str, end_id: int) -> Column:
    """The ids of a text, closed by ``end_id``, as little-endian unsigned 32-bit integers in a binary column.

    ``tokenizer_json`` is the content of a byte-level BPE file of the tokenizers library, which encodes
    without adding special tokens. Null is encoded like an empty text.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, end = byte_encoder(tokenizer_json), np.uint32(end_id).tobytes()
        return pa.array([encoder.encode_to_numpy(text.as_py() or "", allowed_special="all").tobytes() + end for text in texts], pa.binary())

    return encode(text)


def token_pieces(docs: DataFrame, tokenizer_json: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, start, length, ids, doc_tokens)``: every document's ids, cut at multiples of a sequence's length.

    ``start`` counts the document's ids before the piece, ``ids`` is as in :func:`token_ids`.
    Repeated rows give repeated pieces; a null or empty text gives one piece with the closing id.
    """
    ids = docs.select("doc_id", token_ids(F.col("text"), tokenizer_json, end_id).alias("all_ids"))
    counted = ids.withColumn("doc_tokens", (F.octet_length("all_ids") / 4).cast("long"))
    starts = counted.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(sequence_tokens).cast("long"))))
    length = F.least(F.lit(sequence_tokens).cast("long"), F.col("doc_tokens") - F.col("start"))
    piece = F.substring(F.col("all_ids"), (4 * F.col("start") + 1).cast("int"), (4 * length).cast("int"))
    return starts.select("doc_id", "start", length.alias("length"), piece.alias("ids"), "doc_tokens")


def pack(pieces: DataFrame, schema: str, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, where each sequence is filled without gaps from offset 0.

    ``pieces`` has a column ``length`` of 1 to ``sequence_tokens``; ``schema`` is its schema with the two new
    long columns. Pieces are dealt to groups at random but repeatably, whatever their keys are.
    """
    pieces = write_parquet(pieces, output_path(pieces.sparkSession, "pieces"))
    groups = -(-pieces.count() // group_pieces) or 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), sequence_tokens)
        return group.drop(columns="_group").assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    return dealt.groupBy("_group").applyInPandas(place, schema)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every item, and its offset there.

    The tree's leaves hold the free room of the bins, and each inner node the larger of its two children's.
    """
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def packed_sequences(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_json)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), PLACED)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packed_sequences(read_table(spark, sf_dir, "documents"), read_tokenizer())
