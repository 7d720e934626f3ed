"""Group documents whose word shingles overlap by at least a given share.

1. Each document's shingle set gets a SetSketch. Documents with equal sets form a class, and one
   member stands for it from here on.
2. Bands of registers deal the classes into buckets. Alike sets share a bucket nearly surely.
3. Each member of a bucket is compared with the bucket's first member: the sketches give the
   likeliest similarity, and the full sets confirm it. Confirmed links form components.
4. Where a bucket still spans several components, links may bypass its first member. An exact prefix
   filter finds them: two sets that overlap enough share one of their rarest shingles. Documents that
   have only a common template in common do not, so they never meet, however many there are.

Documents, sets and links stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargrade.llm import set_sketch
from bargrade.llm.arrow import by_slices, text_udf
from bargrade.llm.components import connected_components

COUNTER_BITS = 20  # shingles are counted in so many bits' worth of counters
SIZE_STEP = 1.05  # sets meet only those whose sizes fall in matching classes of this width
DOUBT = 0.12  # sketches may err by this much before a pair is ruled out without its full sets

SKETCH = pa.struct([("n", pa.int64()), ("set_key", pa.binary()), ("bands", pa.list_(pa.int64()))])
SET = pa.struct([("n", pa.int64()), ("registers", pa.binary()), ("hashes", pa.binary())])


def _sketch(text: Column, size: int) -> Column:
    """Size and key of the shingle set, and its band keys. Equal sets have equal keys."""

    def one(text: str | None) -> dict:
        hashes = set_sketch.shingles(text, size)
        return {"n": len(hashes), "set_key": set_sketch.digest(hashes),
                "bands": set_sketch.band_keys(set_sketch.registers(hashes))}

    def work(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lambda part: pa.array([one(t) for t in part.to_pylist()], SKETCH), SKETCH)

    return text_udf(work, "struct<n:bigint,set_key:binary,bands:array<bigint>>")(text)


def _full_set(text: Column, size: int) -> Column:
    """The registers and all hashes of the shingle set."""

    def one(text: str | None) -> dict:
        hashes = set_sketch.shingles(text, size)
        return {"n": len(hashes), "registers": set_sketch.registers(hashes).tobytes(), "hashes": hashes.tobytes()}

    def work(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lambda part: pa.array([one(t) for t in part.to_pylist()], SET), SET)

    return text_udf(work, "struct<n:bigint,registers:binary,hashes:binary>")(text)


def _registers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, set_sketch.REGISTERS)


def _overlap(a: bytes, b: bytes, percent: int) -> bool:
    a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _linked(first: Column, second: Column, percent: int) -> Column:
    """Whether two sets overlap enough: likely by their sketches, and then by the full sets."""

    def work(a: pa.Array, b: pa.Array) -> pa.Array:
        sizes = [x.field("n").to_numpy() for x in (a, b)]
        likely = set_sketch.similarity(_registers(a.field("registers")), _registers(b.field("registers")), *sizes)
        hashes = zip(a.field("hashes"), b.field("hashes"))
        return pa.array([bool(s >= percent / 100 - DOUBT) and _overlap(x.as_py(), y.as_py(), percent)
                         for s, (x, y) in zip(likely, hashes)], pa.bool_())

    return text_udf(work, "boolean")(first, second)


def _commonness(sets: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are, in steps of a quarter power of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch["hashes"].to_pylist()), np.uint64)
            total += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch({"counter": used, "n": total[used]})

    counts = (sets.select("hashes").mapInArrow(count, "counter bigint, n bigint")
              .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    common = np.zeros(1 << COUNTER_BITS, np.uint8)
    common[counts["counter"].to_numpy()] = 4 * np.log2(counts["n"].to_numpy())
    return common


def _rarest(hashes: Column, common: np.ndarray, percent: int) -> Column:
    """The rarest shingles of a set, rarest first: so many that the others alone cannot overlap enough."""

    def one(raw: bytes) -> np.ndarray:
        own = np.frombuffer(raw, np.uint64)
        order = np.argsort(common[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)], kind="stable")
        return own[order[:len(own) - -(-percent * len(own) // 100) + 1]].view(np.int64)

    return text_udf(lambda sets: pa.array([one(s) for s in sets.to_pylist()], pa.list_(pa.int64())), "array<bigint>")(hashes)


def _strays(rows: DataFrame, key: str) -> DataFrame:
    """The rows of keys that span several components; ``stray`` marks those outside the key's main one."""
    sizes = rows.groupBy(key, "component").agg(F.count("*").alias("size"))
    mixed = (sizes.groupBy(key).agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                    F.count("*").alias("components"))
             .where("components > 1").drop("components"))
    return rows.join(mixed, key).withColumn("stray", F.col("component") != F.col("main")).drop("main")


def possible_links(sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: all pairs of ``sets`` (``rep, component, n, hashes``) of different components that may overlap enough.

    All sets order their shingles alike, rare ones first. If two sets of ``n`` and ``m`` shingles overlap enough,
    their first common shingle leaves at least ``percent * (n + m) / (100 + percent)`` in each. This bounds the
    sizes that a shingle at a given place can meet, and the smaller set needs fewer places than the larger one.
    """
    n, left = F.col("n"), F.col("n") - F.col("at")
    most = F.least(n, F.floor(((100 + percent) * left - percent * n) / percent))  # size of the smaller set

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / float(np.log(SIZE_STEP)))

    as_smaller = F.when((100 + percent) * left >= 2 * percent * n, F.array(F.struct(size_class(n).alias("class"), F.lit(True).alias("smaller"))))
    least = n * percent / 100
    as_larger = F.when(most >= least, F.transform(F.sequence(size_class(least), size_class(most)),
                                                  lambda c: F.struct(c.alias("class"), F.lit(False).alias("smaller"))))
    nowhere = F.expr("CAST(array() AS array<struct<class:bigint,smaller:boolean>>)")
    places = F.concat(F.coalesce(as_smaller, nowhere), F.coalesce(as_larger, nowhere))
    rows = (sets.select("rep", "component", "n", F.posexplode(_rarest(F.col("hashes"), _commonness(sets), percent)).alias("at", "hash"))
            .select("rep", "component", "n", "at", "hash", F.inline(places))
            .select(F.xxhash64("hash", "class").alias("key"), "smaller", "rep", "component", "n", "at"))
    met = _strays(rows, "key").checkpoint()
    x, y = met.where("stray").alias("x"), met.alias("y")
    enough = F.expr(f"{100 + percent} * least(x.n - x.at, y.n - y.at) >= {percent} * (x.n + y.n)")
    in_order = F.expr("x.smaller = (struct(x.n, x.rep) < struct(y.n, y.rep))")
    return (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.smaller") == ~F.col("y.smaller"))
                   & (F.col("x.component") != F.col("y.component")) & in_order & enough)
            .select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct())


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents`` (``doc_id``, ``text``).

    ``size`` is the number of words in a shingle. Two documents are linked when their sets overlap by
    ``percent`` of the union; ``component_id`` is the smallest id reachable over links. Documents without
    words, or without an id, are linked with nothing. Rows that repeat an id belong to one document.
    """
    documents = documents.select("doc_id", "text")
    sketched = (documents.select("doc_id", _sketch(F.col("text"), size).alias("x"))
                .select("doc_id", "x.*").checkpoint())
    classes = (sketched.where("n > 0 AND doc_id IS NOT NULL").groupBy("set_key")
               .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")).checkpoint())
    rows = classes.select("rep", F.explode("bands").alias("band"))
    buckets = (rows.groupBy("band").agg(F.min("rep").alias("first"), F.count("*").alias("members"))
               .where("members > 1"))
    shared = rows.join(buckets, "band").checkpoint()

    alike = shared.select("rep").distinct()
    sets = (documents.join(alike, documents["doc_id"] == alike["rep"]).select("rep", _full_set(F.col("text"), size).alias("x"))
            .select("rep", "x.*").checkpoint())
    whole = F.struct("n", "registers", "hashes")

    def confirmed(pairs: DataFrame) -> DataFrame:
        compared = (pairs.join(sets.select(F.col("rep").alias("a"), whole.alias("x")), "a")
                    .join(sets.select(F.col("rep").alias("b"), whole.alias("y")), "b"))
        return compared.where(_linked(F.col("x"), F.col("y"), percent)).select("a", "b").checkpoint()

    links = confirmed(shared.where("rep != first").select(F.col("first").alias("a"), F.col("rep").alias("b")).distinct())
    components = connected_components(links)

    # Pairs with a bucket's first member are done, so buckets of two need no second look.
    others = (shared.where("rep != first AND members > 2").select("band", "rep")
              .join(components.withColumnRenamed("id", "rep"), "rep", "left")
              .withColumn("component", F.coalesce("component", "rep")))
    unsettled = _strays(others, "band").select("rep", "component").distinct().join(sets, "rep").checkpoint()
    more = confirmed(possible_links(unsettled, percent))
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    named = classes.join(components.withColumnRenamed("id", "rep"), "rep", "left").select(
        "set_key", F.coalesce("component", "rep").alias("component_id"))
    return (sketched.select("doc_id", "n", F.when(F.expr("n > 0 AND doc_id IS NOT NULL"), F.col("set_key")).alias("set_key"))
            .join(named, "set_key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
