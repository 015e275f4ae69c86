"""Byte-level BPE encoding and decoding from a file of merge ranks.

A text is split into pre-tokens.  A minimal perfect hash over the
vocabulary resolves a pre-token that is a token itself; any other is
merged from single bytes, always the neighbouring pair of lowest rank
first, with a heap over linked pieces.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256
from heapq import heapify, heappop, heappush
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chunks import ChunkEncoder
from tessera.llm.common import ID, TEXT, read_corpus

# Contractions, letters, numbers and other characters with one leading
# space at most, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n - 1 without collision.

    Keys fall into small buckets; each bucket, largest first, gets the
    first displacement that sends all its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        buckets = defaultdict(list)
        for key in keys:
            first, second = self._hashes(key)
            buckets[first % max(1, self.size // 3)].append((first, second, key))
        self.shifts = [0] * max(1, self.size // 3)
        self.keys: list[bytes] = [b""] * self.size
        free = set(range(self.size))
        for bucket, members in sorted(buckets.items(), key=lambda x: (-len(x[1]), x[0])):
            if len(members) == 1:  # any free slot will do; kept as a negative shift
                slots, shift = [free.pop()], None
                self.shifts[bucket] = -slots[0] - 1
            else:
                shift = 0
                while len(set(slots := [self._slot(a, b, shift) for a, b, _ in members]) & free) < len(members):
                    shift += 1
                self.shifts[bucket] = shift
                free.difference_update(slots)
            for slot, (_, _, key) in zip(slots, members):
                self.keys[slot] = key

    @staticmethod
    def _hashes(key: bytes) -> tuple[int, int]:
        return crc32(key), crc32(key[::-1])

    def _slot(self, first: int, second: int, shift: int) -> int:
        return ((first + shift * 0x9E3779B1) * (second | 1) >> 16) % self.size

    def find(self, key: bytes) -> int | None:
        """The slot of ``key``, or None if it is no key."""
        if not self.size:
            return None
        first, second = self._hashes(key)
        shift = self.shifts[first % len(self.shifts)]
        slot = -shift - 1 if shift < 0 else self._slot(first, second, shift)
        return slot if self.keys[slot] == key else None


class BytePairEncoder:
    """Encodes strings and decodes ids by a table of ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash(list(ranks))
        self.ids = [ranks[key] for key in self.whole.keys]

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoder:
        """Read lines of base64 token bytes and rank."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("encoder", "tokens", "_pattern")}

    @cached_property
    def _pattern(self):
        return regex.compile(PATTERN)

    @cached_property
    def encoder(self) -> ChunkEncoder:
        return ChunkEncoder(self.encode_many)

    @cached_property
    def tokens(self) -> list[bytes | None]:
        table: list[bytes | None] = [None] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            table[rank] = token
        return table

    def merged(self, word: bytes) -> list[int]:
        """Token ids of a pre-token that is not in the vocabulary."""
        # A heap entry packs rank, start and end of a joined pair in one number.
        rank_of, n = self.ranks.get, len(word)
        after, before, ends = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [rank << 64 | i << 32 | i + 2 for i in range(n - 1)
                if (rank := rank_of(word[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i, end = entry >> 32 & 0xFFFFFFFF, entry & 0xFFFFFFFF
            j = after[i]
            if j == n or ends[j] != end or not ends[i]:
                continue  # one of the two pieces has changed since
            ends[i], ends[j] = end, 0
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(word[i:ends[k]])) is not None:
                    heappush(heap, rank << 64 | i << 32 | ends[k])
            k = before[i]
            if k >= 0 and (rank := rank_of(word[k:end])) is not None:
                heappush(heap, rank << 64 | k << 32 | end)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[word[i:ends[i]]])
            i = after[i]
        return ids

    def encode_many(self, texts: list[str]) -> list[bytes]:
        found = []
        for text in texts:
            ids = array("I")
            one = text[:1] == " " and text[1:].isalpha()
            for part in (text,) if one else self._pattern.findall(text):
                word = part.encode()
                slot = self.whole.find(word)
                if slot is None:
                    ids.extend(self.merged(word))
                else:
                    ids.append(self.ids[slot])
            found.append(ids.tobytes())
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _shared(spark: SparkSession, encoder: BytePairEncoder):
    """The encoder on executors; one copy per Python worker keeps its memory."""
    return spark.sparkContext.broadcast(encoder)


def encoding_columns(spark: SparkSession, encoder: BytePairEncoder):
    """Column functions (encode, decode): text to ids, and ids to bytes."""
    shared = _shared(spark, encoder)

    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.encoder(texts.tolist())), dtype=object)

    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([shared.value.decode(row) for row in ids], dtype=object)

    for function, name in ((encode, "texts"), (decode, "ids")):
        function.__annotations__ = {name: pd.Series, "return": pd.Series}
    return F.pandas_udf(encode, "array<int>"), F.pandas_udf(decode, "binary")


def _ranks_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to ``docs``; NULL is the empty text.

    ``ranks`` is the path of the rank file, by default the multilingual one
    in the folder that TOKENIZER_DIR names.  Input columns of these names
    are replaced.
    """
    encode, _ = encoding_columns(docs.sparkSession, BytePairEncoder.from_file(_ranks_path(ranks)))
    return (docs.withColumn("token_ids", encode(F.coalesce(F.col(TEXT), F.lit(""))))
            .withColumn("n_tokens", F.size("token_ids").cast("long")))


def coding_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode every text, decode its ids again, and return a hash of each.

    NULL is the empty text; repeated rows give one row each.  A task holds
    the ids of about a million characters, or of one longer text, at a time.
    """
    shared = _shared(docs.sparkSession, BytePairEncoder.from_file(_ranks_path(ranks)))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        numbers = [str(i).encode() for i in range(len(coder.tokens))]
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for ids in coder.encoder(text.as_py() for text in batch[TEXT]):
                counts.append(len(ids))
                encoded.append(sha256(b",".join(map(numbers.__getitem__, ids.tolist()))).hexdigest())
                decoded.append(sha256(coder.decode(ids)).hexdigest())
            yield pa.record_batch({ID: batch[ID], "n_tokens": pa.array(counts, pa.int64()),
                                   "ids_sha256": pa.array(encoded, pa.string()),
                                   "decoded_sha256": pa.array(decoded, pa.string())})

    kind = docs.schema[ID].dataType.simpleString()
    return docs.select(ID, F.coalesce(F.col(TEXT), F.lit("")).alias(TEXT)).mapInArrow(
        digest, f"{ID} {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and hashes of ids and decoded bytes of every document."""
    return coding_digests(read_corpus(spark, folder))


def encode_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with their token ids."""
    return encode_documents(docs)
