"""Near-duplicate groups against a comparison of all pairs."""

import itertools

import numpy as np

from bargrade.llm.components import connected_components
from bargrade.llm.near_duplicates import near_duplicates, possible_links
from bargrade.llm.set_sketch import registers, shingles, similarity


def brute_force(texts, size, percent):
    sets = [set(shingles(t, size).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group, [len(s) for s in sets]


def test_groups_equal_all_pairs(documents):
    rng = np.random.default_rng(5)
    texts = ["", None, "one", "ONE", "two words", "two  words\n", "\x0b"]
    for _ in range(12):
        base = rng.integers(0, 500, 120).astype(str)
        for _ in range(10):
            copy = base.copy()
            copy[rng.integers(0, 120, rng.integers(0, 14))] = "x"
            texts.append(" ".join(copy))
    for size in (2, 5):
        rows = near_duplicates(documents(texts), size, 80).orderBy("doc_id").collect()
        group, sizes = brute_force(texts, size, 80)
        assert [r.component_id for r in rows] == group
        assert [r.n_shingles for r in rows] == sizes


def test_rows_without_id_and_empty_tables(spark, documents):
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")], "doc_id bigint, text string")
    found = near_duplicates(rows, 2, 80).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 1)]
    assert near_duplicates(documents(["x"]).limit(0)).count() == 0


def test_sketches_estimate_similarity():
    words = [str(i) for i in range(900)]
    a, b = shingles(" ".join(words[:800]), 1), shingles(" ".join(words[100:]), 1)
    estimate = similarity(registers(a)[None], registers(b)[None], np.array([800]), np.array([800]))
    assert abs(estimate[0] - 700 / 900) < 0.12


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (3, 2)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_documents_of_one_template_meet_only_their_copies(spark):
    rng = np.random.default_rng(8)
    template = " ".join(f"t{i}" for i in range(200))
    texts = [template + "".join(f" {w}" for w in rng.integers(0, 1 << 40, rng.integers(27, 60))) for _ in range(400)]
    texts += [t + " end" for t in texts[:10]]
    sets = [shingles(t, 2) for t in texts]
    rows = [(i, i, len(s), s.tobytes()) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "rep bigint, component bigint, n bigint, hashes binary")
    assert {tuple(r) for r in possible_links(table, 80).collect()} == {(i, 400 + i) for i in range(10)}
