"""Rearrange texts for training on filling in their middle.

A text is cut into units (lines), and two random cuts between units give a prefix, a middle and a suffix.
The middle moves to the end, behind marks that tell the parts apart, and ``restore`` puts it back.

The cuts of a whole column are found without looking at single characters. Its UTF-8 bytes are viewed as
64-bit words; arithmetic on a word marks the bytes that end a unit, and a bit count tells how many there are.
The running sum of these counts leads to the word that holds a given unit's end, and the bit inside it is
then picked out.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargrade.llm.arrow import by_slices, text_udf

MARKS = ("<P>", "<S>", "<M>")
CUT = pa.struct([("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])

EACH = np.uint64(0x0101010101010101)
TOP = np.uint64(0x8080808080808080)
REST = ~TOP
ONE = np.uint64(1)


def equal_bytes(words: np.ndarray, byte: int) -> np.ndarray:
    """The top bit of every byte that equals ``byte``, and no other bit."""
    other = words ^ (EACH * np.uint64(byte))
    return ~(((other & REST) + REST) | other | REST)


def continuation_bytes(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that continues a character, and no other bit."""
    return words & ~(words << ONE) & TOP


class MarkedBytes:
    """Counts marked bytes before a position, and finds the place of the n-th one."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        below = (ONE << (8 * (at & 7)).astype(np.uint64)) - ONE
        return self.before[at >> 3] + np.bitwise_count(self.marks[at >> 3] & below)

    def select(self, n: np.ndarray) -> np.ndarray:
        """The position of the n-th marked byte, from 1."""
        word = np.searchsorted(self.before, n, side="left") - 1
        bits, left = self.marks[word], n - self.before[word]
        for passed in range(1, 8):
            bits = np.where(left > passed, bits & (bits - ONE), bits)
        return 8 * word + (np.bitwise_count((bits & (~bits + ONE)) - ONE) >> 3)


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray, ending: int = ord("\n")) -> pa.Array:
    """For each text: its number of units, and the characters of its prefix and of its middle.

    ``first`` and ``second`` are large random numbers; their remainders are the units before the two cuts.
    """
    texts = texts.cast(pa.large_string())  # has an offset of its own
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low = int(borders[0])
    size = int(borders[-1]) - low
    padded = np.zeros(size // 8 * 8 + 8, np.uint8)
    if size:
        padded[:size] = np.frombuffer(data, np.uint8)[low:low + size]
    words = padded.view("<u8")
    starts, ends = borders[:-1] - low, borders[1:] - low
    units, continued = MarkedBytes(equal_bytes(words, ending)), MarkedBytes(continuation_bytes(words))

    earlier = units.rank(starts)
    unfinished = (ends > starts) & (padded[ends - 1] != ending)
    n = units.rank(ends) - earlier + unfinished
    a, b = first % (n + 1), second % (n + 1)

    def position(cut: np.ndarray) -> np.ndarray:
        at = np.where(cut == n, ends, starts)
        inside = np.flatnonzero((cut > 0) & (cut < n))
        at[inside] = units.select(earlier[inside] + cut[inside]) + 1
        return at

    def characters(since: np.ndarray, until: np.ndarray) -> np.ndarray:
        return until - since - (continued.rank(until) - continued.rank(since))

    middle, suffix = position(np.minimum(a, b)), position(np.maximum(a, b))
    columns = [n, characters(starts, middle), characters(middle, suffix)]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], fields=list(CUT))


def draws(key: Column, seed: int) -> list[Column]:
    """Four random numbers below 2^32 that depend only on the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def middle_last(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100,
                percent_suffix_first: int = 50, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """One row for each document: ``key``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: the text as it is.
    Plain are empty and null texts, texts that hold a mark, and all but ``percent`` of the others. Rows with the
    same key are cut by the same random numbers; other columns of the table are left out.
    """
    before_prefix, before_suffix, before_middle = map(F.lit, marks)

    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        numbers = np.stack([first.to_numpy(), second.to_numpy()])
        at = 0

        def work(part: pa.Array) -> pa.Array:
            nonlocal at
            a, b = numbers[:, at:at + len(part)]
            at += len(part)
            return cut_texts(part, a, b)
        return by_slices(texts, work, CUT)

    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    first, second, third, fourth = draws(F.col("key"), seed)
    cuts = text_udf(cut, "struct<n:bigint,prefix_chars:bigint,middle_chars:bigint>")("text", first, second)
    marked = F.contains("text", before_prefix) | F.contains("text", before_suffix) | F.contains("text", before_middle)
    plain = (F.col("text") == "") | marked | (third % 100 >= percent)
    form = F.when(plain, "plain").when(fourth % 100 < percent_suffix_first, "spm").otherwise("psm")
    rows = rows.select("key", "text", cuts.alias("cut"), form.alias("form"))

    size = [F.col(f"cut.{c}").cast("int") for c in ("prefix_chars", "middle_chars")]
    prefix = F.concat(before_prefix, F.substring("text", F.lit(1), size[0]))
    middle = F.concat(before_middle, F.substring("text", size[0] + 1, size[1]))
    suffix = F.concat(before_suffix, F.substring("text", size[0] + size[1] + 1, F.length("text")))
    output = (F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    cut_size = [F.when(F.col("form") != "plain", F.col(f"cut.{c}")).alias(c) for c in ("prefix_chars", "middle_chars")]
    return rows.select(F.col("key").alias(key), "cut.n", "form", *cut_size, output.alias("output"))


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``middle_last`` rearranged, from its output and form alone."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    first, second, middle = (F.get(parts, i) for i in (1, 2, 3))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second))
            .otherwise(F.concat(second, middle, first)))
