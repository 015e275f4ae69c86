"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import scratch_path
from tessera.sources.tables import table_path

ID, TEXT = "doc_id", "text"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """One corpus table of ``folder`` with all of its columns."""
    return spark.read.parquet(table_path(folder, name))


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run,
    and every later use sees the same rows.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(ids: DataFrame, rows: int = 4_000_000, size: Column | None = None) -> DataFrame:
    """``ids``, a narrow table, to be joined with texts.

    It is written and counted first.  Up to ``rows`` rows (64 MB of ids)
    are sent to the scan of the texts, which then need no shuffle; a larger
    table meets them in a shuffle.  Where rows hold texts or arrays,
    ``size`` is the bytes of each, and every 16 bytes count as a row.
    """
    ids = materialise(ids, "ids")
    if size is None:
        return F.broadcast(ids) if ids.count() <= rows else ids
    held = ids.agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()["bytes"]
    return F.broadcast(ids) if held <= 16 * rows else ids


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until ``docs`` has no such column."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(column: str = TEXT) -> Column:
    """The UTF-8 bytes of a text column, with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def bytes_udf(function: Callable[[bytes], object], kind: T.DataType | str):
    """An Arrow-batched column function applied to each text's bytes."""

    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([function(text) for text in texts], dtype=object)

    apply.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(apply, kind)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    bound: int) -> DataFrame:
    """Texts of at most ``bound`` labelled documents, with their 0/1 label.

    The labels are chosen by a hash of ``doc_id``, so the sample does not
    depend on storage order.  At most ``bound`` pairs of (id, label) are
    broadcast to the scan of ``docs``; only the texts found move.  Of rows
    that share an id one text is taken.
    """
    chosen = (labels.where(F.col(ID).isNotNull() & F.col(label).isNotNull() & usable)
              .groupBy(ID).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64(ID), ID).limit(bound))
    return (docs.select(ID, TEXT).join(F.broadcast(chosen), ID)
            .groupBy(ID, "label").agg(F.max(text_bytes()).alias("data")))


_RNG = np.random.default_rng(20)
# A random 64-bit value per byte; an odd base whose powers tell positions apart.
_BYTE_VALUES = _RNG.integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SOLID = bytes(value not in b" \t\n\v\f\r" for value in range(256))
_MIX = np.uint64(0xFF51AFD7ED558CCD)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(length, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word: a run of bytes that are not white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = np.frombuffer(data.translate(_SOLID), np.int8)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a polynomial in its bytes, read off running sums.
    power, inverse = _powers(1 << max(18, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[np.frombuffer(data, np.uint8)] * power[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    return starts, (hashes ^ (hashes >> np.uint64(32))) * _MIX


def word_hashes(texts: list[bytes], piece: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and where each text's begin.

    Hashes are the same in every process.  Entry ``i + 1`` of the bounds
    ends text ``i``.  Short texts are hashed together, about ``piece``
    bytes at a time, which saves most of the cost per text.
    """
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    held: list[bytes] = []
    size = 0
    for text in [*texts, None]:
        if text is not None:
            held.append(text)
            size += len(text)
        if held and (text is None or size > piece):
            starts, found = _words(b"\n".join(held))
            ends = np.cumsum([len(t) + 1 for t in held])
            hashes.append(found)
            counts.append(np.diff(np.searchsorted(starts, ends), prepend=0))
            held, size = [], 0
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0x27D4EB2F165667C5, 0xFF51AFD7ED558CCD], np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` word hashes."""
    mixed = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _ODD[k % 5] + words[k:len(mixed) + k]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD[0]
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)
