"""Token ids of a corpus in grammar-compressed files.

Documents are encoded in the order of their ids and cut into shards of
about a million token ids.  Re-Pair compresses each shard on its own:
frequent neighbouring ids are replaced by new symbols, again and again.  A
shard is one row of a Parquet table with its rules, the length every rule
expands to, the remaining symbols, and where each document starts.  Any
document can be decoded without the rest of the shard.  The row's
``vocabulary``, the number of ids that are no rules, also says whether
symbols have 16 or 32 bits (``symbol_type``).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ID, TEXT, bounded_broadcast, materialise, read_corpus
from tessera.llm.pieces import PieceEncoder, ranges

_LARGE = np.uint64(32)


def symbol_type(vocabulary: int) -> np.dtype:
    """Little-endian 16-bit symbols if ids leave a fifth of them to rules, else 32-bit."""
    return np.dtype("<u2" if 5 * vocabulary <= 4 << 16 else "<u4")


def compress(ids: np.ndarray, first_rule: int, least: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: (rules, symbols) for an array of ids below ``first_rule``.

    Rule ``k`` stands for the two symbols in its row and has the number
    ``first_rule + k``.  A round replaces the most frequent pairs by new
    symbols and leaves overlaps to the next.  Pairs never become more
    frequent, so later rounds count only those that were frequent before
    and the pairs of the new symbols.  Rounds go on until no pair is
    replaced ``least`` times, which is when a rule pays, or all symbols are
    used.
    """
    kind = symbol_type(first_rule)
    last = min(1 << 8 * kind.itemsize, first_rule + len(ids))
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    live = np.ones(len(symbols), bool)  # whether a pair that begins here may be frequent
    live[-1:] = False
    number = first_rule
    width, bits = last.bit_length(), len(ids).bit_length()
    while number < last:
        # Sorting numbers made of a pair and its place brings equal pairs together.
        at = np.flatnonzero(live)
        pairs = symbols[at].astype(np.int64)
        if 2 * width + bits < 64:
            pairs <<= width
            pairs |= symbols[1:][at]
        else:  # too long for one number: sort by the pairs' ranks
            pairs = np.unique(pairs.astype(np.uint64) << _LARGE | symbols[1:][at].astype(np.uint64),
                              return_inverse=True)[1]
        pairs <<= bits
        at |= pairs
        at.sort()
        np.right_shift(at, bits, out=pairs)
        at &= (1 << bits) - 1
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        counts = np.diff(starts, append=len(pairs))
        often = counts >= least
        if not often.any():
            break
        live[at[np.repeat(~often, counts)]] = False
        starts, counts = starts[often], counts[often]
        # Later rounds find pairs of the new symbols: keep some for them.
        share = min(last - number, max(2048, (last - number) // 4))
        chosen = np.sort(np.argsort(-counts, kind="stable")[:share])
        starts, counts = starts[chosen], counts[chosen]
        firsts = at[starts]
        values = np.stack([symbols[firsts], symbols[firsts + 1]], axis=1)
        # Back to the order of the text, with each place's pair in the low bits.
        found = at[ranges(starts, counts)] << 32 | np.repeat(np.arange(len(values)), counts)
        found.sort()
        at, place = found >> 32, found & 0xFFFFFFFF
        # In a run of overlapping pairs, replace every other one.
        heads = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        other = (at - np.repeat(at[heads], np.diff(heads, append=len(at)))) & 1 == 0
        at, place = at[other], place[other]
        # Overlaps leave some pairs with too few places.
        used = np.bincount(place, minlength=len(values)) >= least
        if not used.any():
            break
        at, place = at[used[place]], place[used[place]]
        rules.append(values[used])
        symbols[at] = (number - 1 + np.cumsum(used))[place]
        number += int(used.sum())
        live[at] = live[at - (at > 0)] = True
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        kept = np.flatnonzero(keep)
        symbols, live = symbols[kept], live[kept]
        live[-1:] = False
    return np.concatenate(rules).astype(kind), symbols.astype(kind)


@lru_cache(maxsize=2)
def _single(count: int) -> list[bytes]:
    data = np.arange(count, dtype="<u4").tobytes()
    return [data[i:i + 4] for i in range(0, 4 * count, 4)]


def expansions(rules: np.ndarray, first_rule: int) -> list[bytes]:
    """The ids, as little-endian 32-bit numbers, that each symbol stands for."""
    table = list(_single(first_rule))
    for left, right in rules.tolist():
        table.append(table[left] + table[right])
    return table


class CorpusTokenizer:
    """A tokenizer definition, loaded once per process."""

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def _tokenizer(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        return Tokenizer.from_str(self.definition)

    @cached_property
    def size(self) -> int:
        return self._tokenizer.get_vocab_size()

    @cached_property
    def _widths(self) -> np.ndarray:
        """The bytes each id stands for; byte-level tokens have a character for each."""
        return np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(self.size)])

    @cached_property
    def _added(self) -> str:
        """A pattern of the strings that are tokens wherever they stand."""
        return "|".join(re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values())

    def _encode_many(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(encoding.ids, np.uint32)
                for encoding in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        texts, sizes = pieces.to_numpy(zero_copy_only=False).tolist(), pc.binary_length(pieces).to_numpy()
        # Pieces that begin with a space and end in no white space can stand in a row.
        joined = np.array([text[0] == " " and not text[-1].isspace() for text in texts], bool)
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        rows = [texts[i] for i in order.tolist()]
        many = int(joined.sum())
        found = self._encode_many(["".join(rows[i:min(i + 500, many)]) for i in range(0, many, 500)] + rows[many:])
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        ends = np.cumsum(self._widths[ids])
        stops = np.searchsorted(ends, np.cumsum(sizes[order]), "right")
        if len(ids) and ends[-1] != sizes.sum():  # the tokenizer changes characters
            found = self._encode_many(rows)
            ids, stops = np.concatenate(found), np.cumsum([len(row) for row in found])
        counts = np.diff(stops, prepend=0)
        back = np.argsort(order)
        return ids[ranges((stops - counts)[back], counts[back])], counts[back]

    @cached_property
    def _pieces(self) -> PieceEncoder:
        return PieceEncoder(self._encode_pieces)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text of a column without NULLs."""
        whole = np.zeros(len(texts), bool)
        if self._added:
            whole = pc.match_substring_regex(texts, self._added).to_numpy(zero_copy_only=False)
        # Texts with added tokens are left to the tokenizer as they are.
        found = self._pieces(pc.if_else(pa.array(whole), "", texts) if whole.any() else texts)
        for i, ids in enumerate(found):
            yield self._encode_many([texts[i].as_py()])[0] if whole[i] else ids


_SHARD = ("vocabulary int, doc_ids array<long>, starts array<long>, n_ids long, rules binary, lengths binary, "
          "symbols binary")


def write_shards(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2,
                 shard_ids: int = 1 << 20) -> DataFrame:
    """Encode ``docs`` and write the shards; returns the written table.

    ``tokenizer`` is the path of a byte-level BPE definition, by default the
    English one in the folder that TOKENIZER_DIR names.  ``end_id`` follows
    every document.  NULL counts as the empty text; rows without id come
    first; repeated rows are written each time.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as lines:
        shared = spark.sparkContext.broadcast(CorpusTokenizer(lines.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = shared.value, np.array([end_id], "<u4")
        ids: list[int | None] = []
        parts: list[np.ndarray] = []
        counts: list[int] = []

        def shard() -> pa.RecordBatch:
            rules, symbols = compress(np.concatenate(parts), tokens.size)
            lengths = [1] * tokens.size
            for left, right in rules.tolist():
                lengths.append(lengths[left] + lengths[right])
            return pa.record_batch({
                "vocabulary": pa.array([tokens.size], pa.int32()),
                "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "starts": pa.array([np.cumsum([0, *counts[:-1]])], pa.list_(pa.int64())),
                "n_ids": pa.array([sum(counts)], pa.int64()), "rules": pa.array([rules.tobytes()]),
                "lengths": pa.array([np.array(lengths[tokens.size:], np.uint32).tobytes()]),
                "symbols": pa.array([symbols.tobytes()])})

        size = 0
        for batch in batches:
            for doc, found in zip(batch[ID].to_pylist(), tokens.encode(batch[TEXT])):
                ids.append(doc)
                parts += [found, end]
                counts.append(len(found) + 1)
                size += counts[-1]
                if size >= shard_ids:
                    yield shard()
                    ids, parts, counts, size = [], [], [], 0
        if ids:
            yield shard()

    ordered = (docs.select(F.col(ID).cast("long"), F.coalesce(F.col(TEXT), F.lit("")).alias(TEXT))
               .repartitionByRange(ID).sortWithinPartitions(ID))
    return materialise(ordered.mapInArrow(encode, _SHARD), "token-shards")


def read_documents(shards: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document, ids as little-endian bytes.

    ``start`` counts the ids of all documents before it.
    """
    # A shard's number follows from its first document and its size: shards
    # do not overlap, and the sums below run over one row per million ids.
    sizes = shards.select(F.col("doc_ids")[0].alias("first"), F.col("doc_ids")[F.size("doc_ids") - 1].alias("last"),
                          F.xxhash64("symbols", "rules", "doc_ids").alias("shard"), "n_ids")
    offsets = sizes.selectExpr("shard", "sum(n_ids) over (order by first nulls first, last nulls first, shard "
                               "rows between unbounded preceding and current row) - n_ids as offset")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vocabulary = row["vocabulary"]
                kind = symbol_type(vocabulary)
                symbols = np.frombuffer(row["symbols"], kind)
                lengths = np.concatenate([np.ones(vocabulary, np.int64), np.frombuffer(row["lengths"], np.uint32)])
                table = expansions(np.frombuffer(row["rules"], kind).reshape(-1, 2), vocabulary)
                expanded = np.frombuffer(b"".join(table), "<u4")
                ids = expanded[ranges((np.cumsum(lengths) - lengths)[symbols], lengths[symbols])]
                bounds = 4 * np.array([*row["starts"], row["n_ids"]])
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array([row["offset"] + s for s in row["starts"]], pa.int64()),
                    "ids": pa.Array.from_buffers(pa.binary(), len(row["starts"]), [
                        None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)])})

    placed = (shards.withColumn("shard", F.xxhash64("symbols", "rules", "doc_ids"))
              .join(bounded_broadcast(offsets.distinct()), "shard"))
    return placed.select("vocabulary", "doc_ids", "starts", "n_ids", "rules", "lengths", "symbols", "offset").mapInArrow(
        decode, "doc_id long, start long, ids binary")


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document, read back from the shards."""
    shards = write_shards(read_corpus(spark, folder))
    return read_documents(shards).select(
        ID, "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
