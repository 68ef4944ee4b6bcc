"""Token counts by byte-pair merging, without producing token ids.

A word starts as one symbol per byte. The lowest-ranked adjacent pair is
merged again and again; every merge takes one symbol away, so the count is the
number of initial symbols minus the number of merges. Pairs wait in a heap and
symbols sit in a linked list, so a word of n bytes costs O(n log n), however
long it is.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.llm.common import read_table, python_workers, tokenizer_path

#: Longer words are counted anew each time, and a full cache starts over: memory stays bounded.
CACHED_CHARS, CACHED_WORDS = 40, 1_500_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class TokenCounter(dict):
    """Counts tokens as the vocabulary file's own library does; as a dict, it maps words to their counts.

    Supports byte-level BPE files whose normalizer composes, lower-cases and
    collapses white space, and whose words end in a suffix. White space
    separates words and gives no token; a special token's string counts as one.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + suffix] for c in letters]
        self.rank, self.merged = {}, []
        for i, (a, b) in enumerate(spec["model"]["merges"]):
            self.rank.setdefault(vocab[a] << 32 | vocab[b], i)
            self.merged.append(vocab[a + b])
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None

    def merges(self, symbols: list[int]) -> int:
        """How many merges the symbols of one word allow; ``symbols`` is used up."""
        rank, merged, n = self.rank, self.merged, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [r << 32 | i for i in range(n - 1) if (r := rank.get(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapq.heapify(heap)
        done = 0
        while heap:
            r, i = divmod(heapq.heappop(heap), 1 << 32)
            j = after[i]
            # An entry is stale once either symbol of its pair has changed.
            if symbols[i] < 0 or j >= n or rank.get(symbols[i] << 32 | symbols[j]) != r:
                continue
            symbols[i], symbols[j], k = merged[r], -1, after[j]
            after[i] = k
            done += 1
            if k < n:
                before[k] = i
                if (r := rank.get(symbols[i] << 32 | symbols[k])) is not None:
                    heapq.heappush(heap, r << 32 | i)
            if (h := before[i]) >= 0 and (r := rank.get(symbols[h] << 32 | symbols[i])) is not None:
                heapq.heappush(heap, r << 32 | h)
        return done

    def count_word(self, word: str) -> int:
        """Tokens of a text without the blanks and line ends that ``count`` splits at."""
        total = 0
        if self.special and "<" in word:
            parts = self.special.split(word)
            total, word = len(parts) - 1, None
        for part in [word] if word is not None else parts:
            # A capital sigma has one lower-case form here, wherever it stands.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in self.pieces(part):
                data = piece.encode()
                total += len(data) - self.merges([self.inner[b] for b in data[:-1]] + [self.last[data[-1]]])
        return total

    def __missing__(self, word: str) -> int:
        n = self.count_word(word)
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        return sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, one for each worker process."""
    return TokenCounter(path)


def count_tokens(text: Column, vocabulary: str) -> Column:
    """The number of tokens of each text under the vocabulary file; 0 for null and empty texts."""

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(vocabulary)
        for batch in texts:
            yield batch.fillna("").map(tokens.count).astype("int64")

    return count(text)


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    python_workers(spark)
    vocabulary = vocabulary or tokenizer_path("word_bpe_49k.json")
    return (
        read_table(spark, tables_dir, "documents")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count_tokens(F.col("text"), vocabulary).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
