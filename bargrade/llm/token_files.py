"""Store the token ids of a corpus in compact binary files, and read them back, whole or in part.

Ids are cut into chunks of one fixed size. A chunk is transposed into planes, one for each byte of an id, and
each plane is compressed with zstandard: the high bytes of ids are nearly constant, so apart from the low ones
they take next to no room. An index at the end of the file leads to every chunk, so that any stretch of ids
can be read without the rest.

Layout: the planes of each chunk; the documents as an Arrow stream (``key``, ``n``: their ids); the size of each
plane as unsigned 32-bit numbers, four to a chunk (0: a plane of zeros); then 32 bytes with the number of ids, the
bytes of the documents, the bytes of the index, and ``MAGIC``. All numbers are little-endian.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bargrade.llm.arrow import bound_batches, kept_by_workers
from bargrade.llm.chunk_table import LastingChunkTable
from bargrade.llm.space_chunks import as_written, indexed_chunks

CHUNK = 1 << 16
PLANES = 4
MAGIC = b"IDPLANE1"
TAIL = "<QQQ8s"
MOST_IDS = 2_500_000  # of distinct chunks that a worker remembers, about 100 MB with the chunks
CHUNKS_AT_ONCE = 256  # tokenised as one text
# Byte-level tokenizers split between a letter and a mark, and between a single line break and a letter. Letters of
# other scripts are left out, as Python and the tokenizer may know different ones.
LETTER = "[A-Za-zÀ-ÖØ-öø-ʯЀ-ҁҊ-ԯ]"
PART_END = re.compile(rf"(?<={LETTER})(?=[!-/:-@\[-`{{-~\n])|(?<=\S\n)(?={LETTER})")
ROWS_AT_ONCE = 1 << 20  # ids handed to Spark together when a file is read


class ByteLevelWords:
    """Tokenises chunks of texts, many in one call. No token reaches from one chunk into the next, so the bytes that
    tokens cover tell where each chunk ends."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.library = Tokenizer.from_str(definition)
        vocabulary = self.library.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # each byte is a character of its token's name
        self.n_bytes[list(vocabulary.values())] = [len(name) for name in vocabulary]
        added = [re.escape(token.content) for token in self.library.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        self.table = LastingChunkTable(self.segment, MOST_IDS, self.parts)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def parts(self, key: str) -> list[str]:
        """Keys of parts of a chunk that are tokenised each for itself. Added tokens are never cut."""
        if key.isalpha() or self.added.search(key):
            return [key]
        first, *others = PART_END.split(key)
        return [first, *[" " + part for part in others]]

    def segment(self, keys: list[str]) -> list[list[int]]:
        # A first chunk has no space before it, and space at the end of a text would join the next chunk's.
        alone = [key for key in keys if key[0] == " " or key[-1].isspace()]
        found = dict(zip(alone, self._encode(list(map(as_written, alone)))))
        others = [key for key in keys if key not in found] if found else keys
        written = list(map(as_written, others))
        ids = list(chain.from_iterable(self._encode(
            ["".join(written[i:i + CHUNKS_AT_ONCE]) for i in range(0, len(written), CHUNKS_AT_ONCE)])))
        sizes = np.fromiter((len(w.encode()) for w in written), np.int64, len(written))
        ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum(sizes)) + 1 if ids else []
        cut = [ids[start:end] for start, end in pairwise([0, *map(int, ends)])]
        if not found:
            return cut
        found.update(zip(others, cut))
        return [found[key] for key in keys]


def token_ids(definition: str, end_id: int) -> Callable[[pa.Array], pa.Array]:
    """A function that turns texts into ``binary``: the ids of each whole text and ``end_id``, as little-endian unsigned
    32-bit numbers.

    ``definition`` is the content of a ``tokenizers`` file with a byte-level model. Null counts as empty.
    """
    words = kept_by_workers(ByteLevelWords, definition)

    def ids(texts: pa.Array) -> pa.Array:
        found, counts = words().table.encode_indexed(*indexed_chunks(texts))
        ends = np.cumsum(counts + 1)
        out = np.full(int(ends[-1]) if len(ends) else 0, end_id, "<u4")
        last = np.zeros(len(out), bool)
        last[ends - 1] = True
        out[~last] = found
        borders = np.concatenate([[0], 4 * ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(borders), pa.py_buffer(out)])

    return ids


class TokenFileWriter:
    """Takes documents in order and writes each chunk once it is full, so that memory holds one chunk."""

    def __init__(self, sink):
        self.sink = sink
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.sizes: list[int] = []
        self.documents: list[pa.RecordBatch] = []

    def add(self, keys: pa.Array, ids: pa.Array) -> None:
        lengths = pc.fill_null(pc.binary_length(ids), 0).to_numpy(zero_copy_only=False).astype(np.int64) // 4
        self.documents.append(pa.record_batch([keys, pa.array(lengths)], ["key", "n"]))
        new = np.frombuffer(b"".join(x.as_buffer() for x in ids if x.is_valid), "<u4")
        self.n_ids += len(new)
        self.waiting.append(new)
        self.n_waiting += len(new)
        if self.n_waiting >= CHUNK:
            self._write_chunks(self.n_waiting // CHUNK * CHUNK)

    def _write_chunks(self, most: int) -> None:
        ids = np.concatenate(self.waiting)
        for at in range(0, most, CHUNK):
            planes = ids[at:min(at + CHUNK, most)].view(np.uint8).reshape(-1, PLANES).T
            for plane in planes:
                packed = self.compress(plane.tobytes()) if plane.any() else b""
                self.sink.write(packed)
                self.sizes.append(len(packed))
        self.waiting = [ids[most:]]
        self.n_waiting = len(ids) - most

    def close(self) -> None:
        if self.n_waiting:
            self._write_chunks(self.n_waiting)
        listed = pa.BufferOutputStream()
        with pa.ipc.new_stream(listed, self.documents[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for batch in self.documents:
                out.write_batch(batch)
        documents, index = listed.getvalue().to_pybytes(), np.array(self.sizes, "<u4").tobytes()
        self.sink.write(documents + index + struct.pack(TAIL, self.n_ids, len(documents), len(index), MAGIC))
        self.sink.close()


class TokenFile:
    """Reads any stretch of a file's ids."""

    def __init__(self, source):
        self.source = source
        end, tail = source.size(), struct.calcsize(TAIL)
        self.n_ids, n_documents, n_index, magic = struct.unpack(TAIL, self._at(end - tail, tail))
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        index = self._at(end - tail - n_index, n_index)
        self.sizes = np.frombuffer(index, "<u4").reshape(-1, PLANES).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])[:-1].reshape(-1, PLANES)
        self.documents = pa.ipc.open_stream(self._at(end - tail - n_index - n_documents, n_documents)).read_all()
        self.expand = zstandard.ZstdDecompressor().decompress

    def _at(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def _chunk(self, i: int) -> np.ndarray:
        planes = np.zeros((min(CHUNK, self.n_ids - i * CHUNK), PLANES), np.uint8)
        for p, (start, size) in enumerate(zip(self.starts[i].tolist(), self.sizes[i].tolist())):
            if size:
                planes[:, p] = np.frombuffer(self.expand(self._at(start, size)), np.uint8)
        return planes.view("<u4").ravel()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to, not including, ``stop``; only their chunks are read."""
        first = start // CHUNK
        parts = [self._chunk(i) for i in range(first, -(-stop // CHUNK))] if stop > start else []
        return np.concatenate(parts)[start - first * CHUNK:stop - first * CHUNK] if parts else np.zeros(0, "<u4")


def write_token_files(rows: DataFrame, folder: str, encode: Callable[[pa.Array], pa.Array] = lambda ids: ids) -> None:
    """Write sorted rows of a key and its ids (``binary``), in this order, as one file for each partition.

    ``encode`` makes the ids from what the second column holds instead. It runs in the workers that write, since
    those that only encode would take turns with them and lose what they keep between tasks.

    ``folder``, which every executor can reach, also gets a list of the files. Those of failed attempts stay
    unlisted. Null ids count as none; an empty table gives an empty list.
    """
    bound_batches()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, part = None, TaskContext.get().partitionId()
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                disk, base = fs.FileSystem.from_uri(folder)
                disk.create_dir(base)
                name = f"{part:06d}-{uuid.uuid4().hex}.ids"
                writer = TokenFileWriter(disk.open_output_stream(f"{base}/{name}"))
            writer.add(batch.column(0), encode(batch.column(1)))
        if writer is not None:
            writer.close()
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([name]), pa.array([writer.n_ids])],
                                  ["part", "name", "n_ids"])

    rows.mapInArrow(write, "part int, name string, n_ids bigint").write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id", key_type: str = "bigint") -> DataFrame:
    """``key``, ``start`` and ``ids`` of every document, file by file. ``start`` counts the ids of all documents before it."""
    files = spark.read.parquet(f"{folder}/files")  # a row for each file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("name", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disk, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with disk.open_input_file(f"{base}/{row['name']}") as source:
                    yield from _documents(TokenFile(source), row["start"])

    a_file_each = files.repartition(max(1, files.count()))
    return a_file_each.mapInArrow(read, f"`{key}` {key_type}, start bigint, ids binary")


def _documents(file: TokenFile, before: int) -> Iterator[pa.RecordBatch]:
    """A file's documents in groups of about ``ROWS_AT_ONCE`` ids."""
    keys = file.documents["key"].combine_chunks()
    borders = np.concatenate([[0], np.cumsum(file.documents["n"].to_numpy())])
    at = 0
    while at < len(keys):
        to = max(at + 1, int(np.searchsorted(borders, borders[at] + ROWS_AT_ONCE, side="right")) - 1)
        ids = file.ids(int(borders[at]), int(borders[to]))
        ends = (4 * (borders[at:to + 1] - borders[at])).astype(np.int32)
        column = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(ids))])
        yield pa.record_batch([keys.slice(at, to - at), pa.array(borders[at:to] + before), column], ["key", "start", "ids"])
        at = to
