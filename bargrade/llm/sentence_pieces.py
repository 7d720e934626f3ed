"""Encode texts with a SentencePiece BPE model, and decode ids, column by column.

No piece of such a model holds a whitespace marker after another character, so pieces never
cross from one marked word into the next. ``encode`` therefore segments each distinct marked
word once and joins the ids back by position (see ``chunk_table``). Its ids equal those of the
library for the whole text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from bargrade.llm.arrow import by_slices, ranges, text_udf
from bargrade.llm.chunk_table import ChunkTable

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")


def read_model(path: str) -> bytes:
    """The model file's content; it travels to the executors with the function that uses it."""
    with open(path, "rb") as f:
        return f.read()


class PieceEncoder:
    """Whole texts to ids; the end id follows each text."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("pieces of this model cross whitespace markers")
        self.lone_mark = self.library.piece_to_id(MARK)
        self.table = ChunkTable(self._segment)

    def _segment(self, words: list[str]) -> list[list[int]]:
        # The library puts a marker before each text, so the word's first one is left out.
        found = self.library.encode([w[1:] for w in words], num_threads=1)
        return [ids if word != MARK else [self.lone_mark] for word, ids in zip(words, found)]

    def encode(self, texts: pa.Array) -> pa.Array:
        marked = [MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts.to_pylist()]
        ids, counts = self.table.encode(marked)
        ends = np.cumsum(counts + 1)
        out = np.full(int(ends[-1]) if len(ends) else 0, self.library.eos_id(), np.int32)
        out[ranges(ends - counts - 1, counts)] = ids
        return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(out))


class PieceDecoder:
    """Ids to text by copying the bytes of their pieces. Lists with unknown or null ids, and
    bytes that are no valid text together, go through the library, which replaces them."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.library.get_piece_size()
        pieces = [self._bytes(i) for i in range(n)]
        self.plain = np.array([not self.library.is_unknown(i) and self.library.id_to_piece(i) != "<0x20>"
                               for i in range(n)])
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def _bytes(self, i: int) -> bytes:
        piece = self.library.id_to_piece(i)
        if self.library.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return b"" if self.library.is_control(i) else piece.replace(MARK, " ").encode()

    def _slow(self, ids: list[int | None]) -> str:
        return self.library.decode([i for i in ids if i is not None and 0 <= i < len(self.plain)])

    def decode(self, lists: pa.Array) -> pa.Array:
        out = []
        for row in lists:
            ids = row.values
            if ids is None or not len(ids):
                out.append("")
                continue
            if ids.null_count or not self._known(a := ids.to_numpy()):
                out.append(self._slow(ids.to_pylist()))
                continue
            text = self.bytes[ranges(self.starts[a], self.lengths[a])].tobytes()
            try:
                out.append(text.removeprefix(b" ").decode())
            except UnicodeDecodeError:
                out.append(self._slow(a.tolist()))
        return pa.array(out, pa.string())

    def _known(self, ids: np.ndarray) -> bool:
        return ids.min() >= 0 and ids.max() < len(self.plain) and bool(self.plain[ids].all())


def encode_pieces(text: Column, model: bytes) -> Column:
    """``array<int>``: the ids of each whole text, then the end id. Null and empty texts give the end id alone."""
    made: list[PieceEncoder] = []

    def ids(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(PieceEncoder(model))
        return by_slices(texts, made[0].encode, pa.list_(pa.int32()))

    return text_udf(ids, "array<int>")(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """``string``: the text of each list of ids. Control ids give nothing; null and empty lists give an empty text."""
    made: list[PieceDecoder] = []

    def texts(lists: pa.Array) -> pa.Array:
        if not made:
            made.append(PieceDecoder(model))
        return made[0].decode(lists)

    return text_udf(texts, "string")(ids)
