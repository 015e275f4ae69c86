"""Encoding whole texts through a memory of their space-separated chunks.

Byte-level tokenizers split a text before most spaces and encode the parts
on their own.  Words recur, so a task remembers the ids of the chunks it
has seen.  Texts are encoded in groups, which cost one lookup per distinct
chunk.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word and what follows it.  Tokenizers split after the last letter.
_WORD_AND_REST = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([\n!-@[-`{-~].*)", re.DOTALL)


class ChunkEncoder:
    """Turns texts into arrays of token ids.

    ``encode_many`` encodes strings on their own into little-endian 32-bit
    ids.  Cutting before a space is exact when the character before it is
    no white space; other texts are encoded whole.  The memory holds up to
    twice ``limit`` bytes besides one group of texts: the chunks met since it
    last filled up, and the generation before, from which chunks met again
    are taken over.
    """

    _ENTRY = 180  # bytes of a chunk and its ids besides their characters

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], limit: int = 64 << 20):
        self.encode_many = encode_many
        self.limit, self.size = limit, 0
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, texts: Iterable[str], size: int = 1 << 22) -> Iterator[np.ndarray]:
        held: list[str] = []
        total = 0
        for text in texts:
            held.append(text)
            total += len(text)
            if total > size:
                yield from self._encode(held)
                held, total = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        # Encoding makes many short-lived lists and no reference cycles; the
        # cycle collector would only walk the memory over and over.
        collecting = gc.isenabled()
        gc.disable()
        try:
            return self._encoded(texts)
        finally:
            if collecting:
                gc.enable()

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        if not texts:
            return []
        if self.size > self.limit:
            self.known, self.older, self.size = {}, self.known, 0
        parts = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        bounds, flat = parts.offsets.to_numpy(), parts.flatten().dictionary_encode()
        chunks = flat.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(chunks)
        # The first chunk of a text has no space before it.
        firsts = self.encode_many([text.partition(" ")[0] for text in texts])
        places = flat.indices.to_numpy().astype(np.int64)
        places[bounds[:-1]] = len(chunks) + np.arange(len(texts))
        data = [*map(self.known.__getitem__, chunks), *firsts]
        # White space before a space: such texts are not cut there.
        loose = np.array([not chunk or chunk[-1].isspace() for chunk in chunks]
                         + [text.partition(" ")[0][-1:].isspace() or text[:1] == " " for text in texts])[places]
        loose[bounds[1:] - 1] = False
        whole = np.add.reduceat(loose, bounds[:-1], dtype=np.int64) > 0

        lengths = np.fromiter(map(len, data), np.int64, len(data)) // 4
        starts, counts = np.cumsum(lengths) - lengths, lengths[places]
        ends = np.cumsum(counts)
        ids = np.frombuffer(b"".join(data), "<u4")[
            np.repeat(starts[places] - ends + counts, counts) + np.arange(ends[-1])]
        encoded = np.split(ids, ends[bounds[1:-1] - 1])
        for i in np.flatnonzero(whole).tolist():
            encoded[i] = np.frombuffer(self.encode_many([texts[i]])[0], "<u4")
        return encoded

    def _learn(self, chunks: list[str]) -> None:
        """Have the ids of all ``chunks``, each with a space before it, in memory."""
        known, older = self.known, self.older
        new = [chunk for chunk in chunks if chunk not in known]
        # A word met before with another mark after it need not be encoded again.
        cut = {chunk: found.groups() for chunk in new
               if chunk not in older and (found := _WORD_AND_REST.fullmatch(chunk))}
        needed = dict.fromkeys(chunk for chunk in new if chunk not in cut)
        needed.update(dict.fromkeys(word for word, _ in cut.values() if word not in known))
        known.update({chunk: older[chunk] for chunk in needed if chunk in older})
        fresh = [chunk for chunk in needed if chunk not in known]
        known.update(zip(fresh, self.encode_many([" " + chunk for chunk in fresh])))
        rests = list({rest for _, rest in cut.values()})
        ids = dict(zip(rests, self.encode_many(rests)))
        known.update({chunk: known[word] + ids[rest] for chunk, (word, rest) in cut.items()})
        added = needed.keys() | cut.keys()
        self.size += self._ENTRY * len(added) + 2 * sum(map(len, added))
