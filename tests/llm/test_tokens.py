"""Tokenising, packing and SentencePiece round trips against the libraries and brute force."""

import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bargrade.llm import packing, sentence_pieces

# Made-up texts with the cases that could split differently when cut into words.
ODD = ["", None, " ", "  a  b ", "ends.", "Ends. Here, then", "<|startoftext|>Hi, THERE.", "İstanbul, İ. x", "it's, can't. 'S",
       "a\x1cb,\x1c c", "日本語 テスト", "é" * 3000, "▁", "a▁b", "line\nbreak\t\n", "<s> </s> <0x0A>", "word " * 20_000,
       "same text", "same text", "\U0001F600 ok"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def definition():
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_packed_pieces_rebuild_every_document(documents, definition):
    cut = packing.token_pieces(F.col("text"), definition, 2)
    pieces = documents(ODD).select("doc_id", F.inline(cut))
    rows = packing.pack(pieces, ["doc_id", "start"]).collect()
    library = Tokenizer.from_str(definition)
    for i, text in enumerate(ODD):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in mine), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in mine] == list(range(0, len(ids), packing.CAPACITY))
    windows = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    assert max(windows.values()) <= packing.CAPACITY


def test_window_is_filled_as_far_as_any_choice_allows():
    rng = np.random.default_rng(1)
    for _ in range(200):
        counts = dict(sorted(((int(k), int(rng.integers(1, 4))) for k in rng.integers(1, 30, 5)), reverse=True))
        room = int(rng.integers(1, 60))
        reachable = {0}
        for k, n in counts.items():
            reachable = {s + k * i for s in reachable for i in range(n + 1)}
        used = packing.fill_window(room, counts)
        assert all(n <= counts[k] for k, n in used.items())
        assert sum(k * n for k, n in used.items()) == max(s for s in reachable if s <= room)


def test_plan_gives_every_piece_a_place_of_its_own():
    histogram = {4096: 3, 3000: 5, 1096: 4, 700: 11, 1: 2}
    plan = packing.plan_windows(histogram)
    places = set()
    for length, n in histogram.items():
        sequence, offset = plan.place(np.full(n, length), np.arange(n))
        for s, o in zip(sequence.tolist(), offset.tolist()):
            cells = {(s, o + i) for i in range(length)}
            assert not cells & places and o + length <= packing.CAPACITY
            places |= cells


def test_empty_table_packs_to_nothing(documents, definition):
    pieces = documents(["x"]).limit(0).select("doc_id", F.inline(packing.token_pieces(F.col("text"), definition, 2)))
    assert packing.pack(pieces, ["doc_id", "start"]).count() == 0


def test_pieces_equal_the_library(documents):
    path = vocabulary("piece_bpe_32k.model")
    model, library = sentence_pieces.read_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = documents(ODD).select("doc_id", sentence_pieces.encode_pieces(F.col("text"), model).alias("ids"))
    rows = encoded.withColumn("back", sentence_pieces.decode_pieces(F.col("ids"), model)).collect()
    for r in rows:
        ids = library.encode(ODD[r.doc_id] or "") + [2]
        assert (r.ids, r.back) == (ids, library.decode(ids))


def test_decoding_foreign_ids_equals_the_library(spark):
    path = vocabulary("piece_bpe_32k.model")
    model, library = sentence_pieces.read_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    lists = [[200, 201], [35, 300], [0, 5, 2], [], [260, 198]]  # lone bytes, an unknown id, nothing
    frame = spark.createDataFrame([(x,) for x in lists], "ids array<int>")
    back = frame.select(sentence_pieces.decode_pieces(F.col("ids"), model)).collect()
    assert [r[0] for r in back] == [library.decode(x) if x else "" for x in lists]
