"""Packing of documents into token sequences along a space-filling curve.

Each document's tokens are hashed into a vector of a few dimensions. The
Hilbert curve through that space visits similar documents one after another,
so range-sorting by the position on the curve and filling sequences in that
order puts neighbouring documents into the same sequence. Every range is
packed by itself: no task waits for another, and a lost one can be redone.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.llm.common import keep, read_table, python_workers, tokenizer_path
from walletscore.llm.token_counts import byte_letters

DIMENSIONS, BITS = 4, 8
CACHED_CHARS, CACHED_WORDS = 40, 500_000
#: Words encoded and pieces returned at a time; the library's results take far more memory than the ids.
WORDS_AT_A_TIME, PIECES_AT_A_TIME = 4096, 500
#: A word of Latin letters, and the punctuation after it: composed already, and cut in no other place.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)").fullmatch


class WordIds(dict):
    """The token ids of words, as packed bytes, from a ``tokenizers`` vocabulary of the kind ``TokenCounter`` supports.

    Such a vocabulary encodes the words of a text independently, so each
    distinct word needs to be encoded only once. Plain words go straight to
    its merging step; only the others need its Unicode rules.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.letters = dict(enumerate(byte_letters()))
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.typecode = "H" if size <= 1 << 16 else "I"
        self.dtype = np.dtype(self.typecode)
        # Fixed pseudo-random directions: the hashed projection of each token id.
        self.directions = np.random.default_rng(7).standard_normal((size, DIMENSIONS)).astype("float32")

    def piece(self, piece: str) -> bytes:
        """The ids of lower-case Latin letters or of a run of punctuation."""
        if (ids := self.get(piece)) is None:
            signs = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
            ids = self[piece] = array(self.typecode, [t.id for t in self.merge(signs)]).tobytes()
        return ids

    def encode(self, texts: list[str], end: int) -> list[bytes]:
        """The ids of each text followed by ``end``."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self) > CACHED_WORDS:  # common words come early in a text collection, so the younger half goes
            for word in list(islice(reversed(self), len(self) // 2)):
                del self[word]
        new = [w for w in set().union(*split) if w not in self]
        rest = []
        for word in new:
            if len(word) <= CACHED_CHARS and (plain := PLAIN(word)):
                self[word] = self.piece(plain[1].lower()) + (self.piece(plain[2]) if plain[2] else b"")
            else:
                rest.append(word)
        for some in (rest[k : k + WORDS_AT_A_TIME] for k in range(0, len(rest), WORDS_AT_A_TIME)):
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self[word] = array(self.typecode, found.ids).tobytes()
        tail = np.array([end], self.dtype).tobytes()
        packed = [b"".join(map(self.__getitem__, words)) + tail for words in split]
        for word in new:
            if len(word) > CACHED_CHARS:
                del self[word]
        return packed


@cache
def word_ids(path: str) -> WordIds:
    """The word ids of a vocabulary file, one for each worker process."""
    return WordIds(path)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (rows) with coordinates below 2**bits."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations and reflections of each level
        p = q - 1
        for i in range(n):
            up = (x[i] & q) > 0
            t = np.where(up, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(up, p, t)
            x[i] ^= t
        q >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    t = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        t ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= t
    key = np.zeros_like(t)
    for b in reversed(range(bits)):
        for i in range(n):
            key = key << 1 | (x[i] >> b) & 1
    return key


def curve_position(vectors: np.ndarray) -> np.ndarray:
    """Hilbert keys of real vectors; each coordinate is squeezed into 2**BITS steps."""
    return hilbert_keys(((np.tanh(vectors) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))


def tokenize(docs: DataFrame, vocabulary: str, end: int) -> DataFrame:
    """doc_id, curve (position on the curve) and ids (packed token ids, ``end`` last) of every document."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(vocabulary)
        for pdf in batches:
            if len(pdf):
                ids = words.encode(pdf["text"].fillna("").tolist(), end)
                arrays = [np.frombuffer(b, words.dtype) for b in ids]
                vectors = np.array([words.directions[a].sum(axis=0) / len(a) ** 0.5 / 4 for a in arrays])
                yield pd.DataFrame({"doc_id": pdf["doc_id"], "curve": curve_position(vectors), "ids": ids})

    python_workers(docs.sparkSession)
    # Ids travel as text: pandas would round large integers in a column with nulls.
    id_type = docs.schema["doc_id"].dataType
    rows = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(encode, "doc_id string, curve long, ids binary")
    return rows.withColumn("doc_id", F.col("doc_id").cast(id_type))


def sequence_lengths(left: int, size: int) -> Iterator[int]:
    """How the last ``left`` tokens of a range are cut: powers of two, so that none of them needs padding."""
    while left:
        step = min(size, 1 << (left.bit_length() - 1))
        yield step
        left -= step


def pack(tokenized: DataFrame, size: int, bytes_per_id: int) -> DataFrame:
    """Fill sequences of ``size`` tokens with documents in curve order.

    Returns a row per piece: doc_id, start (the document's tokens before it),
    length, doc_tokens, sequence_id, offset (its place in the sequence) and
    token_ids (little-endian unsigned 32-bit). Each range of the curve ends in
    a few shorter sequences whose lengths are powers of two; nothing is padded.
    """

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []  # pieces of the sequence being filled: document, start, ids, tokens in the document
        held = 0
        rows: list[tuple] = []

        def close(length: int) -> None:
            """Make the next ``length`` waiting tokens a sequence."""
            nonlocal sequence, held, waiting
            offset, rest = 0, []
            for doc, start, ids, total in waiting:
                take = min(len(ids), length - offset)
                if take:
                    rows.append((doc, start, take, total, sequence, offset, ids[:take].astype("<u4").tobytes()))
                    offset += take
                if take < len(ids):
                    rest.append((doc, start + take, ids[take:], total))
            waiting, held, sequence = rest, held - length, sequence + 1

        def out() -> pd.DataFrame:
            frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])
            rows.clear()
            return frame

        for pdf in batches:
            for doc, packed in zip(pdf["doc_id"], pdf["ids"], strict=True):
                ids = np.frombuffer(packed, f"<u{bytes_per_id}")
                at = 0
                while at < len(ids):
                    part = ids[at : at + size - held]
                    waiting.append((doc, at, part, len(ids)))
                    at, held = at + len(part), held + len(part)
                    if held == size:
                        close(size)
                if len(rows) >= PIECES_AT_A_TIME:
                    yield out()
        for length in list(sequence_lengths(held, size)):
            close(length)
        if rows:
            yield out()

    id_type = tokenized.schema["doc_id"].dataType
    ordered = tokenized.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id", "ids")
    pieces = ordered.select(F.col("doc_id").cast("string"), "ids").mapInPandas(
        fill, "doc_id string, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
    )
    return pieces.withColumn("doc_id", F.col("doc_id").cast(id_type))


def pack_documents(docs: DataFrame, vocabulary: str, *, size: int = 4096, end: int = 2) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``size`` tokens; see ``pack``.

    ``end`` is the id put after each document. A null or empty text is a
    document of that one token. Repeated rows and ids are packed once each.
    """
    # Written once: choosing the ranges reads the rows twice, and tokenizing is the expensive part.
    tokenized = keep(tokenize(docs, vocabulary, end))
    return pack(tokenized, size, word_ids(vocabulary).dtype.itemsize)


def packed_sequences(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack every document and describe the pieces, with a checksum of each piece's token ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary or tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
