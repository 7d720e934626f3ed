"""Language and quality models: held-out accuracy and odd texts."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from bargrade.llm import language, quality

WORDS = {"en": "the and house of water they garden", "de": "und das haus der wasser garten nicht"}


def sentences(name, n, seed):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(WORDS[name].split(), 12)) for _ in range(n)]


def test_languages_of_unseen_texts(spark, documents):
    rows = documents(sentences("en", 40, 1)).union(documents(sentences("de", 40, 2), "de"))
    model = language.fit(rows, "doc_id")
    asked = {"They water the garden": "en", "Das HAUS und der Garten": "de", "housing waters": "en", "häuser wassern": "de",
             "": "und", "12 34 !?": "und", None: "und", "the " * 50_000: "en"}
    got = documents(list(asked)).select("text", language.identify(F.col("text"), model).alias("x")).select("text", "x.*")
    for r in got.collect():
        assert r.lang_pred == asked[r.text]
        assert 0 <= r.score <= 1


def test_long_texts_in_no_learnt_language_have_a_low_score(documents):
    rows = documents(sentences("en", 40, 1)).union(documents(sentences("de", 40, 2), "de"))
    asked = ["Wieczorem nad rzeką zrobiło się chłodno, więc wszyscy wrócili do domu. " * 200, "xq vzk jjw qpx kkz " * 500,
             "they water the garden of the house " * 200, "the"]
    scores = documents(asked).select("doc_id", language.identify(F.col("text"), language.fit(rows, "doc_id"))["score"]).collect()
    assert [s > 0.6 for _, s in sorted(map(tuple, scores))] == [False, False, True, True]


def test_predictions_equal_a_plain_count(documents):
    """Each word's log frequency, else the mean of its longest known n-grams, summed up with dictionaries."""
    texts = {"en": sentences("en", 15, 1), "de": sentences("de", 25, 2)}
    counts = {n: {name: Counter() for name in texts} for n in range(5)}  # 0: whole words
    for name, some in texts.items():
        for word in " ".join(some).split():
            counts[0][name][word] += 1
            for n in range(1, 5):
                marked = f" {word} " if n > 1 else word
                counts[n][name].update(marked[i:i + n] for i in range(len(marked) - n + 1))

    def score(n, name, key):
        keys = set().union(*counts[n].values())
        total = sum(counts[n][name].values()) + 0.5 * len(keys)
        return math.log((counts[n][name][key] + 0.5) / total) if key in keys else None

    def of_word(word, name):
        for n in (0, 4, 3, 2, 1):
            marked = f" {word} " if n > 1 else word
            parts = [word] if n == 0 else [marked[i:i + n] for i in range(len(marked) - n + 1)]
            known = [s for s in (score(n, name, p) for p in parts) if s is not None]
            if known:
                return sum(known) / len(known)
        return 0.0

    rng = np.random.default_rng(9)
    words = "the der houses wassern gardenes nichts they undone of q xx hat hand tee".split()
    asked = [" ".join(rng.choice(words, k)) for k in (1, 1, 2, 2, 3, 3, 5, 8) * 5]
    expected = [max(("de", "en"), key=lambda name: sum(of_word(w, name) for w in text.split())) for text in asked]
    model = language.fit(documents(texts["en"]).union(documents(texts["de"], "de")), "doc_id")
    found = documents(asked).select("doc_id", language.identify(F.col("text"), model)["lang_pred"]).collect()
    assert [name for _, name in sorted(map(tuple, found))] == expected


def test_without_labels_every_language_is_unknown(documents):
    model = language.fit(documents(["some text"], lang=None), "doc_id")
    found = documents(["some text", None]).select(language.identify(F.col("text"), model).alias("x")).select("x.*").collect()
    assert {tuple(r) for r in found} == {("und", 0.0)}


def test_quality_of_held_out_texts(spark, documents):
    good, bad = sentences("en", 120, 3), [s.upper().replace(" ", "!! ") for s in sentences("en", 120, 4)]
    docs = documents(good + bad)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 4], "doc_id bigint, quality int")
    scores = docs.select("doc_id", quality.quality_score(F.col("text"), quality.fit(docs, labels)).alias("s")).collect()
    assert all((r.s >= 0.7) == (r.doc_id < 120) for r in scores if r.doc_id % 4 == 0)


def plain_boosting(x, y, trees, depth, bins, rate, ridge):
    """Scores of the rows of ``x`` by trees that try every border on every row."""
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    share = (y.sum() + 0.5) / (len(y) + 1)
    total = np.full(len(y), math.log(share / (1 - share)))

    def grow(rows, left, slope, curve, added):
        def worth(part):
            return slope[part].sum() ** 2 / (curve[part].sum() + ridge)

        splits = [(rows[x[rows, f] <= e], rows[x[rows, f] > e]) for f in range(x.shape[1]) for e in edges[:, f]] if left else []
        gains = [worth(a) + worth(b) - worth(rows) for a, b in splits]
        if gains and max(gains) > 1e-9:
            for part in splits[int(np.argmax(gains))]:
                grow(part, left - 1, slope, curve, added)
        else:
            added[rows] = rate * slope[rows].sum() / (curve[rows].sum() + ridge)

    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        added = np.zeros(len(y))
        grow(np.arange(len(y)), depth, y - p, p * (1 - p), added)
        total += added
    return 1 / (1 + np.exp(-total))


def test_histogram_trees_equal_plain_ones():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 4))
    x[:, 3] = rng.integers(0, 3, 300)  # few distinct values, so many borders are equal
    y = (x[:, 0] * x[:, 1] + x[:, 3] + rng.normal(size=300) > 1).astype(float)
    settings = {"trees": 6, "depth": 3, "bins": 8, "rate": 0.3, "ridge": 1.0}
    model = quality.grow(x, y, **settings)
    assert np.allclose(model.score(x), plain_boosting(x, y, **settings))


def test_documents_with_conflicting_labels_teach_nothing(spark, documents):
    docs = documents(["a b c", "D! E!", "f g h"])
    rows = [(0, 1), (0, 1), (1, 0), (1, 1), (2, None)]
    model = quality.fit(docs, spark.createDataFrame(rows, "doc_id bigint, quality int"))
    assert np.allclose(model.score(np.zeros((1, quality.N_STATISTICS))), 1.5 / 2)


def test_quality_without_labels_or_with_one(spark, documents):
    docs = documents(["", None, "x", "word " * 30_000])
    for rows, expected in (([], 0.5), ([(0, 1), (2, 1)], 2.5 / 3)):
        model = quality.fit(docs, spark.createDataFrame(rows, "doc_id bigint, quality int"))
        found = docs.select(quality.quality_score(F.col("text"), model)).collect()
        assert np.allclose([r[0] for r in found], expected)


def test_a_rare_language_is_learnt_beside_a_large_one(documents):
    rows = documents(sentences("en", 900, 5)).union(documents(["το σπίτι και ο κήπος"], "el"))
    model = language.fit(rows, "doc_id", most_rows=30)
    found = documents(["ο κήπος και το σπίτι", "they water the garden"]).select(
        "doc_id", language.identify(F.col("text"), model).alias("x")).select("doc_id", "x.lang_pred").collect()
    assert dict(map(tuple, found)) == {0: "el", 1: "en"}
