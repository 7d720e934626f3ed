"""Cut texts at single spaces between words, where tokens of byte-level tokenizers always end.

Such a tokenizer keeps a single space with the word after it, so a text's tokens are those of its
chunks in a row, and each distinct chunk needs to be tokenised only once.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bargrade.llm.arrow import ranges

# Space as Python knows it, for expressions in Arrow, whose own class has only that of ASCII.
SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
UNEVEN = f"^$|^{SPACE}| $|{SPACE} | {SPACE}"
BESIDE_OTHER_SPACE = re.compile(r"\s | \s")
CUT = re.compile(r"(?<=\S) (?=\S)")


def space_chunks(text: str) -> list[str]:
    """The text's chunks as keys: the first one behind an added space, the others without their own space."""
    words = CUT.split(text) if text[-1:] == " " or BESIDE_OTHER_SPACE.search(text) else text.split(" ")
    if not words[0]:
        return words[1:]
    words[0] = " " + words[0]
    return words


def indexed_chunks(texts: pa.Array, behind_space: bool = False) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The chunks of many texts: a list of them, the places in that list of all texts' chunks in a row, and how many
    each text has. Texts with nothing but single spaces between words are cut and compared in Arrow. Null counts as empty.
    With ``behind_space``, the chunks are those of each text with a space before it, and none of an empty one."""
    uneven = pc.fill_null(pc.match_substring_regex(texts, UNEVEN), True).to_numpy(zero_copy_only=False)
    words = pc.split_pattern(texts.filter(pa.array(~uneven)), " ")
    coded = words.flatten().dictionary_encode()
    chunks, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64)
    sizes, starts = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    sizes[~uneven] = words.value_lengths().to_numpy()
    first = starts[~uneven] = np.cumsum(sizes[~uneven]) - sizes[~uneven]
    if not behind_space:
        first_chunks = [" " + chunks[i] for i in at[first].tolist()]
        at[first] = len(chunks) + np.arange(len(first))
        chunks += first_chunks
    before = " " if behind_space else ""
    others = [space_chunks(before + t) if t else [] for t in texts.filter(pa.array(uneven)).to_pylist()]
    sizes[uneven] = [len(text) for text in others]
    starts[uneven] = len(at) + np.cumsum(sizes[uneven]) - sizes[uneven]
    at = np.concatenate([at, len(chunks) + np.arange(sizes[uneven].sum())])
    chunks += chain.from_iterable(others)
    return chunks, at[ranges(starts, sizes)], sizes


def as_written(key: str) -> str:
    """The part of the text that a key stands for. Only a first chunk's key starts with a space."""
    return key[1:] if key.startswith(" ") else " " + key


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable ones of Latin-1 for
    themselves, and the rest, in order, shifted beyond it."""
    printable = {b for b in range(33, 256) if not 127 <= b <= 160 and b != 173}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
