"""Encoding texts by their distinct pieces.

Byte-level tokenizers split a text into words, numbers and marks and encode
each on its own.  Texts are cut at places where every such tokenizer splits
them, and each distinct piece is encoded once.  All steps but the tokenizer's
run on whole columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


_LETTER, _MARK, _SOLID, _LEAD = 1, 2, 4, 8
_LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
# An apostrophe may belong to the word before it.
_MARKS = b"\n!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# First bytes of two-byte characters that are letters, but for two signs.
_LEADS = b"\xc3\xc4\xc5\xc6\xc7\xc8\xd0\xd1"
_KINDS = bytes(_LETTER * (b in _LETTERS) | _MARK * (b in _MARKS) | _SOLID * (0x20 < b < 0x7F) | _LEAD * (b in _LEADS)
               for b in range(256))
_SIGNS = [0xC397, 0xC3B7]
_WHITE = [int.from_bytes(chr(c).encode(), "big") for c in
          (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Whether a piece may begin at each byte of UTF-8 ``data``.

    Pieces begin before a space that follows no white space, between a
    letter and a mark, and after a single line break.
    """
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    letter = (kinds & _LETTER).view(bool)
    pairs = np.flatnonzero(kinds[:-1] & _LEAD)
    letter[pairs[~np.isin(data[pairs].astype(np.int64) << 8 | data[pairs + 1], _SIGNS)] + 1] = True
    starts = np.zeros(len(data), bool)
    starts[1:] = letter[:-1] & (kinds[1:] & _MARK != 0)

    spaces = np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20)) + 1
    starts[spaces] = True
    wide = spaces[data[spaces - 1] >= 0x80]
    last = data[wide - 1].astype(np.int64) | data[wide - 2].astype(np.int64) << 8
    white = np.isin(last, _WHITE) | np.isin(last | data[wide - 3].astype(np.int64) << 16, _WHITE)
    starts[wide[white]] = False

    lines = np.flatnonzero(data[1:-1] == 0x0A) + 1
    alone = (letter[lines - 1] | (kinds[lines - 1] & _SOLID != 0)) & (kinds[lines + 1] & (_SOLID | _LEAD) != 0)
    starts[lines[alone] + 1] = True
    return starts


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]`` to ``starts[i] + counts[i] - 1`` of all ``i`` in a row."""
    ends = np.cumsum(counts)
    places = np.repeat(starts - ends + counts, counts)
    places += np.arange(len(places))
    return places


class PieceEncoder:
    """Turns a column of texts into arrays of token ids.

    ``encode_pieces`` gives the ids of many strings in a row and the number
    of ids of each.  Pieces and their ids are remembered until they hold
    ``limit`` bytes; then only those of the latest texts are kept.
    """

    def __init__(self, encode_pieces: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], limit: int = 64 << 20):
        self.encode_pieces, self.limit = encode_pieces, limit
        self.known = pa.array([], pa.large_string())
        self.ids, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array, size: int = 1 << 23) -> Iterator[np.ndarray]:
        texts = texts.cast(pa.large_string())
        groups = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // size
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
        for first, stop in zip(edges, edges[1:]):
            yield from self._encode(texts[first:stop])

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if bounds[0] == bounds[-1]:
            return [np.zeros(0, np.uint32)] * len(texts)
        begins = piece_starts(np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]])
        bounds = bounds - bounds[0]
        begins[bounds[bounds < len(begins)]] = True
        cuts = np.append(np.flatnonzero(begins), len(begins))
        pieces = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), data.slice(int(np.frombuffer(offsets, np.int64)[texts.offset])))
        pieces = pieces.dictionary_encode()
        places, order = self._places(pieces.dictionary), pieces.indices.to_numpy()
        counts = self.counts[places][order]
        ids = self.ids[ranges((np.cumsum(self.counts) - self.counts)[places][order], counts)]
        ends = np.append(0, np.cumsum(counts))[np.searchsorted(cuts, bounds)]
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where each of the distinct ``pieces`` is in memory, after encoding the new ones."""
        places = pc.fill_null(pc.index_in(pieces, value_set=self.known), -1).to_numpy().astype(np.int64)
        if self.known.nbytes + self.ids.nbytes + self.counts.nbytes > self.limit:
            kept = places[places >= 0]
            self.ids = self.ids[ranges((np.cumsum(self.counts) - self.counts)[kept], self.counts[kept])]
            self.known, self.counts = self.known.take(pa.array(kept)), self.counts[kept]
            places[places >= 0] = np.arange(len(kept))
        new = places < 0
        places[new] = len(self.known) + np.arange(new.sum())
        fresh = pieces.filter(pa.array(new))
        ids, counts = self.encode_pieces(fresh)
        self.known = pa.concat_arrays([self.known, fresh])
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        return places
