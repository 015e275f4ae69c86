"""Removal of lines that many documents share, with levelled sorted runs.

Line keys live in runs: Parquet tables sorted by key, each written once.
A batch is merge-joined with the runs: keys that no run holds for so new a
document enter the batch's own run with the document that keeps the line,
all others only add to their count.  When a level has collected ``fan`` runs
they are compacted into one run of the next level, so the number of runs
stays logarithmic.  Batches may come in any order; with the newest documents
first, a line has one keeper from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ID, TEXT, materialise, read_corpus, text_bytes, unused_name

_KEYS = "doc_id long, version long, key binary, positions array<int>"


def _version() -> Column:
    """Tells texts apart that share an id."""
    return F.xxhash64(F.coalesce(F.col(TEXT), F.lit("")))


def line_keys(docs: DataFrame, shortest: int = 20) -> DataFrame:
    """One row per document and distinct line key of ``shortest`` or more code points.

    A key is the line without ASCII white space at its ends and with A-Z in
    lower case, stored as a 128-bit hash; ``positions`` are its lines.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("key", pa.binary()),
                        ("positions", pa.list_(pa.int32()))])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: tuple[list, ...] = ([], [], [], [])
            for doc, version, data in zip(*(column.to_pylist() for column in batch.columns)):
                lines: dict[bytes, list[int]] = {}
                for position, line in enumerate(data.split(b"\n")):
                    if len(line) >= shortest:
                        lines.setdefault(line.strip().lower(), []).append(position)
                for line, positions in lines.items():
                    if len(line) >= shortest and len(line.decode("utf-8", "replace")) >= shortest:
                        for out, value in zip(rows, (doc, version,
                                                     blake2b(line, digest_size=16).digest(), positions)):
                            out.append(value)
            yield pa.record_batch([pa.array(r, f.type) for r, f in zip(rows, schema)], schema=schema)

    return (docs.where(F.col(ID).isNotNull())
            .select(F.col(ID).cast("long"), _version().alias("version"), text_bytes().alias("data"))
            .mapInArrow(split, _KEYS))


class LineRuns:
    """The sorted runs of line keys: (key, documents, keeper)."""

    def __init__(self, fan: int = 4):
        self.fan = fan
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(materialise(run.repartition("key").sortWithinPartitions("key"), "line-run"))
        if len(self.levels[level]) >= self.fan:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._write(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy("key")
                .agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")))

    def add(self, batch: DataFrame) -> None:
        """Take in the keys of documents that were not added before."""
        counted = (batch.groupBy("key", ID).agg(F.lit(1).alias("one")).groupBy("key")
                   .agg(F.count("one").alias("documents"), F.max(ID).alias("keeper")))
        runs = [run for level in self.levels for run in level]
        if runs:
            held = (reduce(DataFrame.unionByName, runs).where("keeper is not null")
                    .groupBy("key").agg(F.max("keeper").alias("held")))
            newer = F.col("held").isNull() | (F.col("keeper") > F.col("held"))
            counted = counted.join(held, "key", "left").select(
                "key", "documents", F.when(newer, F.col("keeper")).alias("keeper"))
        self._write(counted, 0)

    def shared(self, documents: int) -> DataFrame:
        """Keys found in at least ``documents`` documents, with their keeper."""
        runs = [run for level in self.levels for run in level]
        return materialise(self._merged(runs).where(F.col("documents") >= documents), "shared-lines")


def drop_shared_lines(docs: DataFrame, *, documents: int = 3, shortest: int = 20,
                      batches: int = 4) -> DataFrame:
    """Remove lines found in ``documents`` or more documents from all but the newest.

    The newest is the one with the largest ``doc_id``.  All columns of
    ``docs`` stay; ``text`` loses those lines, ``n_lines`` counts the lines
    before and ``n_dropped`` those removed (an input column of either name
    is replaced).  A text without such lines, NULL included, is unchanged;
    repeated rows are treated alike and count once; a row without id is
    neither counted nor changed.
    """
    keys = materialise(line_keys(docs, shortest), "line-keys")
    cuts = keys.agg(F.percentile_approx(ID, [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts), reverse=True), None]
    runs = LineRuns()
    for newest, oldest in zip(edges, edges[1:]):
        batch = keys
        if newest is not None:
            batch = batch.where(F.col(ID) <= newest)
        if oldest is not None:
            batch = batch.where(F.col(ID) > oldest)
        runs.add(batch)
    doc, version, drop = (unused_name(docs, name) for name in ("drop_id", "drop_version", "drop_lines"))
    drops = (keys.join(runs.shared(documents), "key").where(F.col(ID) != F.col("keeper"))
             .groupBy(F.col(ID).alias(doc), F.col("version").alias(version))
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("positions")))).alias(drop)))
    plain = docs.drop("n_lines", "n_dropped")
    joined = plain.join(drops, (F.col(ID).cast("long") == F.col(doc)) & (_version() == F.col(version)), "left")
    lines = F.split(F.coalesce(F.col(TEXT), F.lit("")), "\n")
    # A flag per line, from one dropped line to the next: one step per line.
    flags = F.flatten(F.transform(drop, lambda at, k: F.concat(
        F.array_repeat(F.lit(False), (at - F.coalesce(F.get(F.col(drop), k - 1), F.lit(-1)) - 1).cast("int")),
        F.array(F.lit(True)))))
    pairs = F.arrays_zip(lines.alias("line"), flags.alias("gone"))
    kept = F.array_join(F.transform(F.filter(pairs, lambda p: ~F.coalesce(p["gone"], F.lit(False))), lambda p: p["line"]), "\n")
    return joined.select(
        *[F.when(F.col(drop).isNull(), F.col(TEXT)).otherwise(kept).alias(TEXT) if c == TEXT
          else F.col(f"`{c}`") for c in plain.columns],
        F.size(lines).cast("long").alias("n_lines"),
        F.greatest(F.size(drop), F.lit(0)).cast("long").alias("n_dropped"))


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines kept and dropped per document, with a hash of the remaining text."""
    kept = drop_shared_lines(read_corpus(spark, folder))
    return kept.select(ID, "n_lines", "n_dropped",
                       F.sha2(F.coalesce(F.col(TEXT), F.lit("")), 256).alias("kept_sha256"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with lines that three or more documents share kept only once.

    Documents that lose all of their text go: newer ones hold every line.
    """
    kept = drop_shared_lines(docs)
    emptied = (F.col("n_dropped") > 0) & ~F.coalesce(F.col(TEXT), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return kept.where(~emptied).select([F.col(f"`{column}`") for column in docs.columns])
