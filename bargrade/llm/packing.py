"""Pack tokenised documents into training sequences of one fixed length.

Documents are cut into pieces of at most one sequence. Minimum bin slack then fills one window
at a time: the longest piece left goes in first, and a subset-sum over a bitset of reachable
sums finds which of the other lengths come closest to filling the rest.

The plan depends only on how many pieces there are of each length. So the driver sees that
histogram alone (one row per length, however many documents there are), plans each pattern of
lengths once, and repeats it for as long as the counts last. Every piece then finds its place
from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bargrade.llm.arrow import by_slices, kept_by_workers, text_udf
from bargrade.llm.chunk_table import ChunkTable

CAPACITY = 4096
RANK_SHARDS = 256
WORDS_A_CALL = 500
PIECE = "array<struct<start:bigint,length:bigint,doc_tokens:bigint,ids:binary>>"
PIECE_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()),
                                  ("doc_tokens", pa.int64()), ("ids", pa.binary())]))
# White space as the tokenizer sees it. Python also counts these four control characters.
CONTROLS = "\x1c\x1d\x1e\x1f"
SPACE = rf"[^\S{CONTROLS}]"
# A full stop or comma between a letter or digit and white space. The tokenizer splits there too, so a space
# changes nothing. (The capital I with a dot becomes a letter and a mark, which would go with the comma.)
WORD_END = re.compile(rf"[.,](?={SPACE})(?<=[^\W_\u0130].)")


class WordTokenizer:
    """A tokenizer whose tokens never reach across white space, run on each distinct word once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.library = Tokenizer.from_str(definition)
        suffix = getattr(self.library.model, "end_of_word_suffix", None)
        self.last = {i for token, i in self.library.get_vocab().items() if suffix and token.endswith(suffix)}
        self.table = ChunkTable(self._segment)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _segment(self, words: list[str]) -> list[list[int]]:
        """Ids of each word. Words of letters alone share a call, as the last token of each is marked."""
        plain = [w for w in words if w.isalpha()] if self.last else []
        groups = [plain[i:i + WORDS_A_CALL] for i in range(0, len(plain), WORDS_A_CALL)]
        found = {}
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups])):
            ends = [i for i, token in enumerate(ids, 1) if token in self.last]
            if len(ends) == len(group):
                found.update(zip(group, (ids[a:b] for a, b in zip([0, *ends], ends))))
        others = [w for w in words if w not in found]
        found.update(zip(others, self._encode(others)))
        return [found[w] for w in words]

    @staticmethod
    def words(text: str) -> list[str]:
        if "<|" not in text:  # the tokenizer lower-cases all but special tokens; doing it here makes more words alike
            text = text.encode().lower().decode()
        text = WORD_END.sub(r" \g<0>", text)
        return re.split(f"{SPACE}+", text) if any(c in text for c in CONTROLS) else text.split()

    def pieces(self, texts: pa.Array, end_id: int, capacity: int) -> pa.Array:
        ids, counts = self.table.encode([self.words(t or "") for t in texts.to_pylist()])
        out, at = [], 0
        for n in counts:
            doc = np.append(ids[at:at + n], end_id).astype("<u4")
            at += n
            out.append([(s, min(capacity, len(doc) - s), len(doc), doc[s:s + capacity].tobytes())
                        for s in range(0, len(doc), capacity)])
        return pa.array([[dict(zip(("start", "length", "doc_tokens", "ids"), p)) for p in doc] for doc in out],
                        PIECE_ARROW)


def token_pieces(text: Column, definition: str, end_id: int, capacity: int = CAPACITY) -> Column:
    """The document's token ids and ``end_id``, cut into pieces of at most ``capacity``.

    ``definition`` is the content of a ``tokenizers`` JSON file. ``ids`` holds little-endian
    unsigned 32-bit numbers. A null or empty text is one piece with the end id.
    """
    tokenizer = kept_by_workers(WordTokenizer, definition)

    def pieces(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lambda part: tokenizer().pieces(part, end_id, capacity), PIECE_ARROW)

    return text_udf(pieces, PIECE)(text)


def fill_window(room: int, counts: dict[int, int]) -> dict[int, int]:
    """Which lengths, and how many of each, come closest to ``room`` without passing it.

    ``counts`` has the lengths in descending order. Bit ``s`` of ``sums`` says that the lengths
    looked at so far can add up to ``s``; the bitset before each step lets the choice be traced back.
    """
    sums, steps, within = 1, [], (1 << room + 1) - 1
    for length, count in counts.items():
        count, copies = min(count, room // length), 1
        while count > 0:
            copies = min(copies, count)
            steps.append((sums, length, copies))
            sums |= sums << length * copies & within
            count, copies = count - copies, copies * 2
        if sums >> room:
            break
    left, used = sums.bit_length() - 1, {}
    for before, length, copies in reversed(steps):
        if not before >> left & 1:
            used[length] = used.get(length, 0) + copies
            left -= length * copies
    return used


@dataclass
class Plan:
    """Runs of places. Run ``i`` takes the pieces of one length from rank ``first_rank[i]`` on,
    ``per_window[i]`` to a sequence, and puts them at ``offset[i]`` of ``sequence[i]`` and the following ones."""

    length: np.ndarray
    first_rank: np.ndarray
    per_window: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.searchsorted(_key(self.length, self.first_rank), _key(length, rank), side="right") - 1
        window, slot = np.divmod(rank - self.first_rank[run], self.per_window[run])
        return self.sequence[run] + window, self.offset[run] + slot * length


def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
    return (length << 48) + rank


def plan_windows(histogram: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Fill windows until no piece is left. ``histogram`` has the number of pieces of each length."""
    left = dict(sorted(((k, n) for k, n in histogram.items() if n), reverse=True))
    taken = dict.fromkeys(left, 0)
    runs, sequence = [], 0
    while left:
        longest = next(iter(left))
        others = {k: n - (k == longest) for k, n in left.items() if k <= capacity - longest}
        used = fill_window(capacity - longest, others)
        used[longest] = used.get(longest, 0) + 1
        times = min(left[k] // n for k, n in used.items())
        offset = 0
        for k, n in used.items():
            runs.append((k, taken[k], n, sequence, offset))
            offset += k * n
            taken[k] += n * times
            left[k] -= n * times
            if not left[k]:
                del left[k]
        sequence += times
    return Plan(*np.array(sorted(runs), np.int64).reshape(-1, 5).T)


def pack(pieces: DataFrame, order_by: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    The pieces are checkpointed first, since they are read twice. Pieces that tie in
    ``order_by`` may swap places, which changes no sequence's fill. An empty table stays empty.
    """
    shard = F.pmod(F.xxhash64(*order_by), F.lit(RANK_SHARDS)).cast("int")
    pieces = pieces.withColumn("_shard", shard).checkpoint()
    # Ranks are counted within shards of a length, since one length may hold a third of all pieces.
    sizes = pieces.groupBy("length", "_shard").agg(F.count("*").alias("_size"))
    histogram = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_size")).collect()}
    plan = plan_windows(histogram, capacity)
    earlier = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_shard", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    in_shard = Window.partitionBy("length", "_shard").orderBy(*order_by)
    ranked = pieces.withColumn("_rank", F.row_number().over(in_shard) - 1).join(before, ["length", "_shard"])

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        sequence, offset = plan.place(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    placed = text_udf(place, "struct<sequence_id:bigint,offset:bigint>")("length", F.col("_rank") + F.col("_before"))
    return (ranked.withColumn("_at", placed)
            .select(*[c for c in pieces.columns if c != "_shard"], "_at.sequence_id", "_at.offset"))
