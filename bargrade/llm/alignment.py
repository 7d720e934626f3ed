"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers see a text with one space before it. Each token covers a range of its bytes, and tokens of the
two are linked where their ranges overlap. The bytes that the tokens stand for give the ranges, also where tokens
split a character. They are first compared with the text, so that ranges are measured only where they are true.

How often two ids are linked across the corpus tells which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import os
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bargrade.llm.arrow import by_slices, kept_by_workers, ranges, text_udf
from bargrade.llm.sentence_pieces import MARK
from bargrade.llm.space_chunks import as_written, byte_level_alphabet, indexed_chunks

LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
ALIGNED = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                     ("groups", pa.string()), ("links", pa.list_(LINK))])
ALIGNED_SQL = ("struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string,"
               "links:array<struct<a:int,b:int,n:bigint>>>")
CHUNKS_AT_ONCE = 2_000
MOST_BROADCAST_PAIRS = 1_000_000  # of about 40 bytes


class Tokens:
    """The tokens of many chunks in a row: ids, the chunk that each belongs to, and where each ends in the bytes of
    all chunks. ``lengths`` has the number of bytes that each id stands for."""

    def __init__(self, found: list[list[int]], lengths: np.ndarray):
        self.counts = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.fromiter(chain.from_iterable(found), np.int64, int(self.counts.sum()))
        self.chunk = np.repeat(np.arange(len(found)), self.counts)
        self.ends = np.cumsum(lengths[self.ids])


def cuts(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens of either kind end, and where tokens of both do."""
    ends = np.sort(np.concatenate([a.ends, b.ends]), kind="stable")  # merges the two
    again = ends[1:] == ends[:-1]
    return ends[np.append(True, ~again)], ends[1:][again]


def linked(a: Tokens, b: Tokens, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens in order, as one number with the first id in the upper 32 bits, and their chunks.

    Between two neighbouring cuts of either kind lies exactly one token of each."""
    at_a, at_b = np.searchsorted(a.ends, cuts), np.searchsorted(b.ends, cuts)
    return a.ids[at_a].astype(np.int64) << 32 | b.ids[at_b], a.chunk[at_a]


def grouped(a: Tokens, b: Tokens, common: np.ndarray, decimals: np.ndarray) -> tuple[list[str], np.ndarray]:
    """For each chunk, the tokens between ``common`` cuts as ``a1,a2|b1;a3|b2``, and the number of such groups.

    ``decimals`` has a row for each of the marks ``,|;`` and there each id followed by the mark."""
    written, keys = [], []
    for side, tokens in enumerate((a, b)):
        group = np.searchsorted(common, tokens.ends)
        written.append(decimals[np.where(common[group] == tokens.ends, side + 1, 0), tokens.ids])
        keys.append(2 * group + side)
    parts = np.concatenate(written)[np.argsort(np.concatenate(keys), kind="stable")].tolist()
    ends = np.cumsum(a.counts + b.counts).tolist()
    n_groups = np.bincount(a.chunk[np.searchsorted(a.ends, common)], minlength=len(a.counts))
    return ["".join(parts[since:until])[:-1] for since, until in zip([0, *ends], ends)], n_groups


class Aligner:
    """Aligns whole texts. Neither tokenizer's tokens cross a single space between words, so each distinct chunk
    between such spaces is aligned once; the table of chunks is emptied when it holds ``most_links``."""

    def __init__(self, definition: str, model: bytes, most_links: int = 3_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        alphabet = byte_level_alphabet()
        self.bytes_a = {i: bytes(alphabet.get(c, 0) for c in token) for token, i in self.a.get_vocab(False).items()}
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace(MARK, " ").encode() for i in range(self.b.get_piece_size())]
        self.lengths_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.lengths_a[list(self.bytes_a)] = list(map(len, self.bytes_a.values()))
        self.lengths_b = np.array(list(map(len, self.bytes_b)))
        ids = range(max(len(self.lengths_a), len(self.lengths_b)))
        self.decimals = np.array([[f"{i}{mark}" for i in ids] for mark in ",|;"], object)
        self.most_links = most_links
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.groups: list[str | None] = []  # None: the tokens of the chunk do not spell it
        self.counts: list[np.ndarray] = []  # of tokens of either kind, groups and links
        self.links: list[np.ndarray] = []  # of all chunks in a row, as numbers of pairs
        self.pairs: dict[int, int] = {}

    def _learn(self, keys: list[str]) -> None:
        for at in range(0, len(keys), CHUNKS_AT_ONCE):
            self._learn_some(keys[at:at + CHUNKS_AT_ONCE])

    def _learn_some(self, keys: list[str]) -> None:
        chunks = [as_written(k) for k in keys]
        found_a = [x.ids for x in self.a.encode_batch_fast(chunks, add_special_tokens=False)]
        found_b = self.b.encode([c[1:] for c in chunks], num_threads=1)  # the library puts the space back
        spelt = [i for i, (c, a, b) in enumerate(zip(chunks, found_a, found_b))
                 if b"".join([self.bytes_a[t] for t in a]) == c.encode() == b"".join([self.bytes_b[t] for t in b])]
        counts = np.zeros((len(keys), 4), np.int64)
        groups: list[str | None] = [None] * len(keys)
        if spelt:
            a, b = Tokens([found_a[i] for i in spelt], self.lengths_a), Tokens([found_b[i] for i in spelt], self.lengths_b)
            either, common = cuts(a, b)
            links, chunk = linked(a, b, either)
            texts, n_groups = grouped(a, b, common, self.decimals)
            counts[spelt] = np.column_stack([a.counts, b.counts, n_groups, np.bincount(chunk, minlength=len(spelt))])
            for i, text in zip(spelt, texts):
                groups[i] = text
            pairs, which = np.unique(links, return_inverse=True)
            numbers = np.array([self.pairs.setdefault(pair, len(self.pairs)) for pair in pairs.tolist()], np.int32)
            self.links.append(numbers[which])
        self.slots.update(zip(keys, range(len(self.slots), len(self.slots) + len(keys))))
        self.groups += groups
        self.counts.append(counts)

    def _find(self, keys: list[str]) -> np.ndarray:
        return np.fromiter(map(self.slots.get, keys, repeat(-1)), np.int64, len(keys))

    def align(self, texts: pa.Array) -> pa.Array:
        """Null and empty texts, and texts that the tokens do not spell, have no tokens."""
        if sum(map(len, self.links)) > self.most_links:
            self._clear()
        keys, at, sizes = indexed_chunks(texts, behind_space=True)
        slots = self._find(keys)
        unknown = np.flatnonzero(slots < 0)
        if len(unknown):
            new = [keys[i] for i in unknown]
            self._learn(list(dict.fromkeys(new)))
            slots[unknown] = self._find(new)
            self.counts, self.links = [np.concatenate(self.counts)], [np.concatenate([np.zeros(0, np.int32), *self.links])]
        slots, borders = slots[at], np.concatenate([[0], np.cumsum(sizes)])

        groups, spelt = [], np.ones(len(texts), bool)
        for i, (since, until) in enumerate(zip(borders.tolist(), borders[1:].tolist())):
            parts = [self.groups[s] for s in slots[since:until].tolist()]
            spelt[i] = None not in parts
            groups.append(";".join(parts) if spelt[i] else "")
        if not keys:
            counts, pairs, links = np.zeros((0, 4), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        else:
            (counts,), (links,), pairs = self.counts, self.links, np.fromiter(self.pairs, np.int64, len(self.pairs))
        so_far = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(counts[slots], axis=0)])
        totals = np.diff(so_far[borders], axis=0) * spelt[:, None]

        of_text = np.repeat(np.arange(len(texts)), sizes)
        kept = spelt[of_text]
        ends, slots = np.cumsum(counts[:, 3]), slots[kept]
        sizes = counts[slots, 3]
        held, n = np.unique(np.repeat(of_text[kept], sizes) * max(1, len(pairs)) + links[ranges(ends[slots] - sizes, sizes)],
                            return_counts=True)
        held_by, pair = np.divmod(held, max(1, len(pairs)))
        links = pa.StructArray.from_arrays(
            [pa.array((pairs[pair] >> 32).astype(np.int32)), pa.array((pairs[pair] & 0xFFFFFFFF).astype(np.int32)),
             pa.array(n.astype(np.int64))], fields=list(LINK))
        rows = np.searchsorted(held_by, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [*map(pa.array, totals.T.copy()), pa.array(groups, pa.string()), pa.ListArray.from_arrays(rows, links)],
            fields=list(ALIGNED))


def align_tokens(text: Column, definition: str, model: bytes) -> Column:
    """Per text: numbers of tokens, groups and links, the groups as ``a1,a2|b1;a3|b2,b3``, and each linked pair with
    how often it occurs. ``definition`` is a byte-level ``tokenizers`` file, ``model`` a SentencePiece model."""
    aligner = kept_by_workers(Aligner, definition, model)

    def aligned(texts: pa.Array) -> pa.Array:
        return by_slices(texts, aligner().align, ALIGNED)

    return text_udf(aligned, ALIGNED_SQL)(text)


def link_counts(links: DataFrame) -> DataFrame:
    """For each linked pair of ids: the texts that hold it (``count``), and whether no other pair of ``a`` has more
    (``best``). ``links`` has a row for each text and pair."""
    counted = links.groupBy("a", "b").agg(F.count("*").alias("count"))
    return counted.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def score_links(aligned: DataFrame, row: str, links: str = "links") -> DataFrame:
    """Per value of ``row`` with links: ``n_best``, its links whose pair is the best of its first id, and ``count_sum``.

    ``aligned`` is read twice, so it should be a stored table. The pairs are broadcast while they are few.
    """
    pairs = aligned.select(F.col(row), F.inline(links))
    counts = link_counts(pairs).checkpoint()
    if counts.count() <= MOST_BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    return pairs.join(counts, ["a", "b"]).groupBy(row).agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
