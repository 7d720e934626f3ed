"""Format conversations as training text, with a mask of the parts to learn from.

A turn becomes ``### role: text</turn>`` and a line feed. Inside roles and texts, the characters
that could form such marks are escaped, so no text can pass for a mark and every turn reads back
unchanged. The text is assembled column by column: the lengths of all segments give their
offsets, and their bytes are copied into one buffer with a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargrade.llm.arrow import ranges, text_slices

OPEN, AFTER_ROLE, CLOSE = b"### ", b": ", b"</turn>\n"
ESCAPES = {"\\": "\\b", "<": "\\l", "#": "\\h", ":": "\\c"}  # the colon only in roles
CODES = np.zeros(256, np.uint8)
for _plain, _escaped in list(ESCAPES.items())[:3]:
    CODES[ord(_plain)] = ord(_escaped[1])
LEARNT_ROLE = "assistant"
RESULT = "conv_id bigint, text string, learnt array<struct<start:bigint,length:bigint>>"


def _escape(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The escaped bytes of all texts in a row, and the length of each."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    codes = CODES[data]
    places = np.arange(len(data)) + np.concatenate([[0], np.cumsum(codes > 0)])[:-1]
    out = np.zeros(len(data) + np.count_nonzero(codes), np.uint8)
    out[places] = np.where(codes > 0, ord("\\"), data)
    out[places[codes > 0] + 1] = codes[codes > 0]
    longer = np.concatenate([[0], np.cumsum(1 + (codes > 0))])
    return out, np.diff(longer[offsets - offsets[0]])


def _header(role: str | None) -> bytes:
    escaped = "".join(ESCAPES.get(c, c) for c in role or "")
    return OPEN + escaped.encode() + AFTER_ROLE


def assemble(turns: pa.Table) -> pa.Table:
    """One row for each conversation in ``turns``, whose rows are in order."""
    ids = turns["conv_id"].combine_chunks()
    texts, text_lengths = _escape(pc.fill_null(turns["text"], "").combine_chunks())
    roles = turns["role"].combine_chunks().dictionary_encode(null_encoding="encode")
    headers = [_header(r) for r in roles.dictionary.to_pylist()]
    role = roles.indices.to_numpy()

    source = np.concatenate([texts, np.frombuffer(b"".join([*headers, CLOSE]), np.uint8)])
    header_lengths = np.array([len(h) for h in headers], np.int64)
    header_starts = len(texts) + np.cumsum(header_lengths) - header_lengths
    lengths = np.stack([header_lengths[role], text_lengths, np.full(len(role), len(CLOSE))], axis=1)
    starts = np.stack([header_starts[role], np.cumsum(text_lengths) - text_lengths,
                       np.full(len(role), len(source) - len(CLOSE))], axis=1)
    buffer = source[ranges(starts.ravel(), lengths.ravel())]

    ends = np.cumsum(lengths.sum(axis=1))
    first = np.flatnonzero(np.concatenate([[True], _changes(ids)]))
    borders = np.concatenate([ends[first] - lengths[first].sum(axis=1), ends[-1:]])
    learnt = np.flatnonzero(np.array([r == LEARNT_ROLE for r in roles.dictionary.to_pylist()])[role])
    conversation = np.searchsorted(first, learnt, side="right") - 1
    begin = ends[learnt] - len(CLOSE) - text_lengths[learnt] - borders[conversation]
    spans = pa.StructArray.from_arrays([pa.array(begin), pa.array(text_lengths[learnt])], ["start", "length"])
    span_borders = np.searchsorted(learnt, np.append(first, len(role))).astype(np.int32)
    return pa.table({
        "conv_id": ids.take(pa.array(first)),
        "text": pa.StringArray.from_buffers(len(first), pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(buffer)),
        "learnt": pa.ListArray.from_arrays(pa.array(span_borders), spans)})


def _changes(ids: pa.Array) -> np.ndarray:
    """Whether each id differs from the one before it; nulls are alike."""
    missing, values = ids.is_null().to_numpy(zero_copy_only=False), pc.fill_null(ids, 0).to_numpy()
    return (values[1:] != values[:-1]) | (missing[1:] != missing[:-1])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_turns = None  # of the last conversation, which may go on in the next batch
    for batch in batches:
        at = 0
        for part in text_slices(batch.column("text")):
            rows = pa.Table.from_batches([batch.slice(at, len(part))])
            at += len(part)
            rows = pa.concat_tables([open_turns, rows]) if open_turns else rows
            changes = np.flatnonzero(_changes(rows["conv_id"].combine_chunks()))
            whole = int(changes[-1]) + 1 if len(changes) else 0
            if whole:
                yield from assemble(rows.slice(0, whole)).to_batches()
            open_turns = rows.slice(whole)
    if open_turns:
        yield from assemble(open_turns).to_batches()


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, text, learnt``: each conversation's text, and the byte ranges of what the assistant says.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Equal turn numbers are ordered by role and
    text. Null roles and texts are empty. Turns without a ``conv_id`` form one conversation without an id.
    """
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(_format, RESULT)


def _unescape(text: Column) -> Column:
    """Every backslash begins an escape, and none of the codes is one, so plain replacements suffice."""
    for plain, escaped in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def read_turns(text: Column) -> Column:
    """``array<struct<role, text>>`` read back from formatted text."""
    turns = F.split(text, CLOSE.decode())

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, AFTER_ROLE.decode(), 1)
        return F.struct(_unescape(F.substring(role, len(OPEN) + 1, F.length(role))).alias("role"),
                        _unescape(F.substring(turn, F.length(role) + len(AFTER_ROLE) + 1, F.length(turn))).alias("text"))

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), read)


def read_learnt(text: Column, learnt: Column) -> Column:
    """``array<string>``: what stands in the byte ranges of ``learnt``, without escapes."""
    data = text.cast("binary")
    return F.transform(learnt, lambda s: _unescape(
        F.substring(data, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up what reads back: turns, learnt text, and sizes."""
    read = format_conversations(turns).select(
        "conv_id", F.length("text").cast("long").alias("formatted_chars"), read_turns(F.col("text")).alias("turns"),
        F.array_join(read_learnt(F.col("text"), F.col("learnt")), "").alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
