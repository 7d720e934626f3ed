"""Fill-in-middle, token files and token alignment against the libraries and plain loops."""

import hashlib
import os
import re
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bargrade.llm import alignment, infill, queries, sentence_pieces, token_files
from bargrade.llm.arrow import kept_by_workers, text_udf
from bargrade.llm.chunk_table import LastingChunkTable
from bargrade.llm.space_chunks import as_written, indexed_chunks, space_chunks

# Made-up texts that could be cut wrongly.
ODD = ["", None, " ", "  ", "\n", "a", "a\n", "\n\nb", "one\ntwo\nthree", "é漢🙂\U0001F9FF x\n ok \n", "  a  b ", "tab\t x \ty",
       "it's <|endoftext|> here<|endoftext|>there", "a\x1c b\x1c\x1c c", "日本語 テスト\nです", "é" * 3000, "▁ a▁b", "<P>x\ny",
       "line\r\nbreak  x  y", "word " * 20_000, "long line\n" * 300, "same text\ntwice", "same text\ntwice", "end \n", "<P", "x\n<\nS>",
       "<s> </s> <0x0A>", "á é ‍\U0001F469‍\U0001F52C\n"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def table(documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(ODD).withColumn("n", F.lit("clash")).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("nothing"))
    documents([]).write.parquet(f"{folder}/documents.parquet")
    return folder


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chunks_rebuild_the_text():
    for text in filter(None, ODD):
        assert "".join(map(as_written, space_chunks(text))) == text


def test_middle_moves_to_the_end_and_back(spark, table):
    rows = queries.rearranged_documents(spark, table).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD)))
    forms = set()
    for r in rows:
        text = ODD[r.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(sha(f"7:{r.doc_id}")[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        form = "plain" if not text or re.search("<[PSM]>", text) else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (len(lines), form, *sizes), repr(text[:50])
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(text)), repr(text[:50])
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_parts_of_a_column_are_cut_like_the_whole():
    texts = pa.array([t or "" for t in ODD])
    numbers = np.arange(7, 7 + len(ODD)), np.arange(100, 100 + len(ODD))
    whole = infill.cut_texts(texts, *numbers).to_pylist()
    for at in range(0, len(ODD), 5):
        part = infill.cut_texts(texts.slice(at, 5), *(n[at:at + 5] for n in numbers))
        assert part.to_pylist() == whole[at:at + 5]


def test_words_equal_the_librarys():
    words = token_files.ByteLevelWords(open(vocabulary("byte_bpe_50k.json"), encoding="utf-8").read())
    keys = ["house", "house.", "a,", "éclair", "ſtraße.", "ﬁ", "x..", ".", "don't", "日本", " first", "ŉǆ,", "Ünïcödé", "ª"]
    expected = [words.library.encode(as_written(k), add_special_tokens=False).ids for k in keys]
    assert words.segment(keys) == expected


def test_parts_of_words_have_the_words_ids():
    words = token_files.ByteLevelWords(open(vocabulary("byte_bpe_50k.json"), encoding="utf-8").read())
    assert words.parts("dog.\nThe") == ["dog", " .\n", " The"]
    # Made-up texts that could be cut wrongly.
    texts = [*ODD[:19], "dog.\nThe dog, the\nDog's", "a.\r\nb x\n\ny z\n\n", "\nA.\nb", "it'll_do (so)", "x²y.z é́.a", "a\n<|endoftext|>b."]
    ids, counts = words.table.encode_indexed(*indexed_chunks(pa.array(texts)))
    expected = [words.library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == [i for x in expected for i in x] and counts.tolist() == list(map(len, expected))


@pytest.mark.parametrize("before", ["", " "])
def test_chunks_of_many_texts_equal_those_of_each(before):
    texts = [*ODD, "a b a", " a", "a ", "a  b", "a\u3000 b c", "a\x1c b", "a\u00a0b c", "\na b", "\u3000a b", None, "", "x"]
    chunks, at, sizes = indexed_chunks(pa.array(texts), *[True] * len(before))
    found = iter([chunks[i] for i in at])
    assert [[next(found) for _ in range(n)] for n in sizes] == [space_chunks(before + t) if t else [] for t in texts]


def test_workers_keep_what_they_made_from_task_to_task(spark):
    made = kept_by_workers(lambda: uuid.uuid4().hex)
    names = text_udf(lambda ids: pa.array([made()] * len(ids)), "string")
    assert spark.range(0, 64, 1, 64).select(names("id").alias("name")).distinct().count() < 32


def test_a_full_table_remembers_repeated_chunks():
    asked = []
    table = LastingChunkTable(lambda keys: asked.extend(keys) or [[len(k)] * 2 for k in keys], most_ids=7)
    for texts in ([["a", "bb", "a", "ccc"], ["dddd"]], [["a", "bb"]], [["a", "ccc"]]):
        chunks = [k for text in texts for k in text]
        ids, counts = table.encode_indexed(chunks, np.arange(len(chunks)), np.array([len(text) for text in texts]))
        assert ids.tolist() == [len(k) for text in texts for k in text for _ in range(2)]
        assert counts.tolist() == [2 * len(text) for text in texts]
    assert asked == ["a", "bb", "ccc", "dddd", "bb", "ccc"]


def test_marked_bytes_against_a_loop():
    rng = np.random.default_rng(3)
    data = rng.choice(np.array([0, 9, 10, 11, 138, 255, 128], np.uint8), 4096)
    marked = infill.MarkedBytes(infill.equal_bytes(data.view("<u8"), 10))
    places = np.flatnonzero(data == 10)
    assert (marked.select(np.arange(1, len(places) + 1)) == places).all()
    at = np.arange(4095)
    assert (marked.rank(at) == np.searchsorted(places, at)).all()


def test_token_files_give_back_the_librarys_ids(spark, table):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    expected, start = {}, 0
    for i, text in enumerate(ODD):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in queries.stored_token_ids(spark, table).collect()} == expected


def test_any_stretch_of_a_token_file_can_be_read(spark, tmp_path):
    rng = np.random.default_rng(5)
    ids = rng.integers(0, 1 << 32, 2 * token_files.CHUNK + 999, dtype=np.uint32)
    ids[:token_files.CHUNK] %= 200
    borders = [0, 5, 5, 70_000, len(ids)]
    rows = [(None if i == 0 else i, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(borders, borders[1:]))]
    folder = str(tmp_path / "files")
    token_files.write_token_files(spark.createDataFrame([*rows, (9, None)], "key int, ids binary").coalesce(1), folder)
    back = token_files.read_token_files(spark, folder, "key", "int").collect()
    assert [(r.key, bytes(r.ids)) for r in back] == [*rows, (9, b"")] and [r.start for r in back] == borders
    name = spark.read.parquet(f"{folder}/files").first()["name"]
    with token_files.fs.LocalFileSystem().open_input_file(f"{folder}/{name}") as source:
        file = token_files.TokenFile(source)
        for a, b in [(0, 0), (3, 9), (65_530, 65_540), (100, 131_080), (len(ids) - 1, len(ids))]:
            assert (file.ids(a, b) == ids[a:b]).all()


def brute_force(text, library, pieces, bytes_a, bytes_b):
    """Token ids with their byte ranges by the tokens' bytes alone, from the whole text at once."""
    if not text:
        return [], []
    a, b = library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    if any(b"".join(table[i] for i in ids) != (" " + text).encode() for ids, table in ((a, bytes_a), (b, bytes_b))):
        return [], []
    out = []
    for ids, table in ((a, bytes_a), (b, bytes_b)):
        ends = np.cumsum([len(table[i]) for i in ids]).tolist()
        out.append(list(zip(ids, [0, *ends], ends)))
    return out


def test_alignment_equals_all_overlaps(spark, table):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        aligner = alignment.Aligner(f.read(), sentence_pieces.read_model(vocabulary("piece_bpe_32k.model")))
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    links, groups = {}, {}
    for d, text in enumerate(ODD):
        if text and len(text) > 60_000:
            text = text[:600]  # the loop below is quadratic; repeated words link alike
        a, b = brute_force(text, aligner.a, pieces, aligner.bytes_a, aligner.bytes_b)
        links[d] = [(x, y) for x, a0, a1 in a for y, b0, b1 in b if a0 < b1 and b0 < a1] if len(a) < 3500 else None
        common = sorted({e for *_, e in a} & {e for *_, e in b})
        groups[d] = ";".join("|".join(",".join(str(i) for i, s, e in side if since <= s and e <= until) for side in (a, b))
                             for since, until in zip([0, *common], common)) if len(common) < 3500 else None
    rows = {r.doc_id: r for r in queries.aligned_tokens(spark, table).collect()}
    assert sorted(rows) == list(range(len(ODD)))
    for d, text in enumerate(ODD):
        if text and len(text) > 60_000 or links[d] is None:
            continue
        assert rows[d].n_links == len(links[d]), repr(text[:50] if text else text)
        if groups[d] is not None:
            assert rows[d].n_groups == (groups[d].count(";") + 1 if groups[d] else 0)
            assert rows[d].groups_sha256 == (sha(groups[d]) if groups[d] else ""), repr(text[:50] if text else text)
    held = {}
    for d in links:
        for pair in set(links[d] or ()):
            held.setdefault(pair, set()).add(d)
    best = {}
    for (a, _), ds in held.items():
        best[a] = max(best.get(a, 0), len(ds))
    for d, text in enumerate(ODD):
        if links[d] is not None and not (text and len(text) > 60_000):
            assert rows[d].count_sum == sum(len(held[p]) for p in links[d])
            assert rows[d].n_best == sum(len(held[p]) == best[p[0]] for p in links[d])


@pytest.mark.parametrize("query", ["rearranged_documents", "stored_token_ids", "aligned_tokens"])
def test_empty_tables_give_empty_results(spark, empty, query):
    assert getattr(queries, query)(spark, empty).count() == 0
