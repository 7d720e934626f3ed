"""Tokenise texts through a table of their distinct chunks.

When no token can reach across a chunk's border, the ids of a text are the ids of its chunks
in a row. Natural text repeats its words, so each distinct chunk is segmented once and the
ids are joined back by position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, compress, repeat

import numpy as np

from bargrade.llm.arrow import ranges


class ChunkTable:
    """Ids of the chunks met so far. ``segment`` turns a list of distinct chunks into lists of ids.

    The table is emptied before a call once it holds more than ``most_ids`` ids. That bounds
    memory and changes no result.
    """

    def __init__(self, segment: Callable[[list[str]], Sequence[Sequence[int]]], most_ids: int = 3_000_000):
        self.segment = segment
        self.most_ids = most_ids
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _segmented(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.segment(new)
        lengths = np.fromiter(map(len, found), np.int64, len(new))
        return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths

    def _learn(self, new: list[str]) -> None:
        ids, lengths = self._segmented(new)
        self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def _find(self, chunks: list[str]) -> np.ndarray:
        return np.fromiter(map(self.slots.get, chunks, repeat(-1)), np.int64, len(chunks))

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """For texts given as lists of chunks: all ids in a row, and the number of ids of each text."""
        if len(self.ids) > self.most_ids:
            self._clear()
        chunks = [c for text in texts for c in text]
        slots = self._find(chunks)
        unknown = np.flatnonzero(slots < 0)
        if len(unknown):
            new = [chunks[i] for i in unknown]
            self._learn(list(dict.fromkeys(new)))
            slots[unknown] = self._find(new)
        lengths = self.lengths[slots]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        borders = np.concatenate([[0], np.cumsum([len(text) for text in texts], dtype=np.int64)])
        return self.ids[ranges(self.starts[slots], lengths)], np.diff(ends[borders])


class LastingChunkTable(ChunkTable):
    """A table that one process keeps for many tasks.

    Once it holds more than ``most_ids`` ids, chunks met only once since the last time are forgotten before
    a call, or all if the others are too many. ``cut`` tells the parts of a chunk whose ids in a row are those of
    the chunk. Parts repeat more often than chunks, and are remembered in a table of their own.
    """

    def __init__(self, segment: Callable[[list[str]], Sequence[Sequence[int]]], most_ids: int = 3_000_000,
                 cut: Callable[[str], list[str]] | None = None):
        super().__init__(segment, most_ids)
        self.cut, self.parts = cut, ChunkTable(segment, most_ids)

    def _segmented(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.parts.encode(list(map(self.cut, new))) if self.cut else super()._segmented(new)

    def _clear(self) -> None:
        super()._clear()
        self.uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        often = self.uses > 1
        starts, lengths = self.starts[often], self.lengths[often]
        if 2 * lengths.sum() > self.most_ids:
            return self._clear()
        self.slots = {chunk: i for i, chunk in enumerate(compress(self.slots, often.tolist()))}
        self.ids = self.ids[ranges(starts, lengths)]
        self.starts, self.lengths = np.cumsum(lengths) - lengths, lengths
        self.uses = np.zeros(len(lengths), np.int64)

    def encode_indexed(self, chunks: list[str], at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, for texts whose chunks in a row are ``chunks`` at the places ``at``, ``sizes`` of them in each text."""
        if len(self.ids) > self.most_ids:
            self._forget()
        slots = self._find(chunks)
        unknown = np.flatnonzero(slots < 0)
        if len(unknown):
            new = [chunks[i] for i in unknown.tolist()]
            self._learn(list(dict.fromkeys(new)))
            slots[unknown] = self._find(new)
        slots = slots[at]
        uses = np.bincount(slots, minlength=len(self.slots))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        lengths = self.lengths[slots]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        borders = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[ranges(self.starts[slots], lengths)], np.diff(ends[borders])
