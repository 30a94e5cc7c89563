"""Encoding texts with a SentencePiece vocabulary, and decoding them again.

No piece spans two words, so each different word is encoded once. The words of a batch are sorted,
which lines them up as a depth-first walk through their trie: a word takes over the forward states
of all the characters that it shares with the one before, and only its own ending is worked out.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from recsmith.sources.tables import read_table

MARK = "▁"  # stands for a space, and precedes every text
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
CACHED_WORDS = 1 << 18  # and as many pairs of pieces: about 120 MB in each task
BLOCK_CHARS = 1 << 22  # texts are encoded together up to about this length
NORMAL, UNKNOWN, BYTE = 1, 2, 6  # kinds of pieces in a model file
UNIGRAM = 1  # kind of model
UNKNOWN_PENALTY = 10.0


class Pieces:
    """The vocabulary of a model file, with a Viterbi search for the best pieces of words.

    The forward state of a prefix is its best last piece. In a unigram model that is the end of the path with the
    highest total score. In a pair-merging model a path is right only if merging would leave each two neighbours
    apart; then exactly one last piece is possible, whatever follows.
    """

    def __init__(self, model: bytes):
        proto = model_format.ModelProto.FromString(model)
        form = proto.normalizer_spec
        if form.precompiled_charsmap or form.remove_extra_whitespaces or not form.add_dummy_prefix:
            raise ValueError("only vocabularies that keep texts as they are can be decoded exactly")
        self.unigram = proto.trainer_spec.model_type == UNIGRAM
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.longest = max(map(len, self.ids))
        self.reach: dict[str, int] = {}  # the length of the longest piece that ends in the same three characters
        for piece in self.ids:
            self.reach[piece[-3:]] = max(len(piece), self.reach.get(piece[-3:], 0))
        self.missing = min(self.scores.values()) - UNKNOWN_PENALTY
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("a piece spans two words")
        texts = [b"" if p.type not in (NORMAL, UNKNOWN, BYTE) else p.piece.replace(MARK, " ").encode() for p in proto.pieces]
        texts[self.unknown] = " ⁇ ".encode()
        for value, i in self.bytes.items():
            texts[i] = bytes([value])
        self.texts = pa.array(texts, pa.binary())
        self.codes = {piece: array("I", [i]).tobytes() for piece, i in self.ids.items()}
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers. Words met before are looked up."""
        split = [WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        words = set().union(*split)
        new = words.difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, words
        self.known.update(self.encode_words(list(new)))
        return [b"".join(map(self.known.__getitem__, text)) for text in split]

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        found, before = {}, ""
        extend = self._extend_best if self.unigram else self._extend_merged
        # The forward state of each prefix: its best last piece, the path's score, and the ids on the path.
        lasts, totals, paths = [""], [0.0], [b""]
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del lasts[shared + 1 :], totals[shared + 1 :], paths[shared + 1 :]
            extend(word, lasts, totals, paths)
            found[word] = paths[-1]
            before = word
        return found

    def _extend_best(self, word: str, lasts: list[str], totals: list[float], paths: list[bytes]) -> None:
        """Add the states of the prefixes of ``word`` that have none yet, for a unigram model."""
        for end in range(len(lasts), len(word) + 1):
            score, piece = totals[end - 1] + self.scores.get(word[end - 1], self.missing), word[end - 1]
            for start in range(max(0, end - self.longest), end - 1):
                longer = word[start:end]
                if longer in self.scores and totals[start] + self.scores[longer] >= score:
                    score, piece = totals[start] + self.scores[longer], longer
            lasts.append(piece)
            totals.append(score)
            paths.append(paths[end - len(piece)] + (self.codes.get(piece) or self._spelled(piece)))

    def _extend_merged(self, word: str, lasts: list[str], totals: list[float], paths: list[bytes]) -> None:
        """The same for a pair-merging model, whose paths need no scores."""
        codes, apart, reach = self.codes, self.apart, self.reach
        for end in range(len(lasts), len(word) + 1):
            longest = reach.get(word[end - 3 : end], 2) if end > 3 else end
            for start in range(end - longest if end > longest else 0, end):
                piece = word[start:end]
                code = codes.get(piece)
                if code or start == end - 1:
                    pair = (lasts[start], piece)
                    stays = apart.get(pair)
                    if stays or stays is None and self._stay_apart(pair):
                        lasts.append(piece)
                        paths.append(paths[start] + (code or self._spelled(piece)))
                        break

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        if len(self.apart) >= CACHED_WORDS:
            self.apart.clear()
        self.apart[pair] = self._merge("".join(pair)) == [p for p in pair if p]
        return self.apart[pair]

    def _merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best-scored neighbours first, from the left."""
        parts = list(text)
        while True:
            options = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not options:
                return parts
            at = min(options)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _spelled(self, character: str) -> bytes:
        """The ids of a character without a piece of its own."""
        ids = [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]
        return array("I", ids).tobytes()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids. Bytes that are no character are replaced; null gives null."""
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.texts.take(ids.values), mask=ids.is_null()), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([t if t is None else t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())
        return pc.replace_substring_regex(texts, r"\A ", "")


@lru_cache(maxsize=1)
def shared_pieces(model: bytes) -> Pieces:
    """One vocabulary for all tasks of a Python worker, as reading it takes a while."""
    return Pieces(model)


def text_blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, some at a time, so that a block is either short or ends with a very long text."""
    block, chars = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        chars += len(block[-1])
        if chars > BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def encode(text: Column, model: bytes) -> Column:
    """The ids of a text as ``array<int>``, without start and end marks; none for an empty text or null."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = shared_pieces(model)
        for texts in batches:
            out = [code for block in text_blocks(texts) for code in pieces.encode(block)]
            ends = np.cumsum([0, *(len(o) // 4 for o in out)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(out), "<i4")))
        pieces.known, pieces.apart = {}, {}  # the worker lives on

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of ``array<int>`` ids: the encoded text, exactly, unless that held the mark itself. Null gives null."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = shared_pieces(model)
        for batch in batches:
            yield pieces.decode(batch)

    return texts(ids)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The content of a model file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The piece ids of every document, and the text that they decode to."""
    model = read_model()
    ids = read_table(spark, sf_dir, "documents").select("doc_id", encode(F.col("text"), model).alias("ids"))
    return ids.select("doc_id", "ids", decode(F.col("ids"), model).alias("decoded"))
