"""Find credentials in texts, with built-in Spark expressions only.

Three patterns catch assignments, cloud access keys and long hexadecimal strings. Two character
Markov models catch the rest: one of random strings, one of ordinary identifiers. A long token is
a secret when the random model explains its characters much better, measured by the
log-likelihood ratio. Both models are bigram tables learnt from labelled samples.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bargrade.llm.sampling import about
from bargrade.llm.spans import blocks, bound, merged, running

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SEPARATORS = "+/_=-"
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{%d,}"
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{4,15}(?![A-Za-z0-9+/_=-])"  # too short to be judged as a secret
LEAST_VALUE = 6
SMOOTHING = 5
KINDS = ["assign", "access", "hex", "random"]


SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def _spans(text: Column, pattern: str, kind: str, keep=lambda match: F.lit(True)) -> Column:
    """``array<struct<start, kind, end>>`` of the matches that ``keep`` accepts, in code points, end exclusive."""
    # Text before each match; the stretch after the last one has no match beside it.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def located(parts: Column) -> Column:
        ends = running(parts, F.lit(0), lambda at, part: at + F.length(part["gap"]) + F.length(part["hit"]), "bigint")
        hits = F.filter(F.zip_with(parts, ends, lambda part, end: F.struct(part["hit"].alias("hit"), end.alias("end"))),
                        lambda x: x["hit"].isNotNull() & keep(x["hit"]))
        return F.transform(hits, lambda x: F.struct(
            (x["end"] - F.length(x["hit"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end")))

    return F.when(text.rlike(pattern), bound(parts, located)).otherwise(F.array()).cast(SPANS)


def labelled_samples(documents: DataFrame, key: str, most_documents: int = 2_000, n_random: int = 20_000) -> DataFrame:
    """``token, is_secret``: words of about ``most_documents`` documents without a pattern match,
    and ``n_random`` random strings in base 64, hexadecimal and capitals, made from hashes of numbers."""
    spark: SparkSession = documents.sparkSession
    texts = about(documents.where(F.col("text").isNotNull()), F.col(key), most_documents)
    clean = texts.where(~F.col("text").rlike("|".join([ASSIGN, ACCESS, HEX])))
    words = clean.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("token"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.base64(F.unhex(digest))
    random = spark.range(n_random).select(
        F.when(F.col("id") % 3 == 0, digest).when(F.col("id") % 3 == 1, coded).otherwise(F.upper(coded)).alias("token"))
    return words.withColumn("is_secret", F.lit(False)).unionByName(random.withColumn("is_secret", F.lit(True)))


def _codes(token: Column) -> Column:
    """Positions of the token's characters in the alphabet, from 1; others are 0."""
    return F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _steps(codes: Column) -> Column:
    """A number for each two neighbouring characters."""
    width = len(ALPHABET) + 1
    after = F.slice(codes, F.lit(2), F.greatest(F.size(codes) - 1, F.lit(0)))
    return F.filter(F.zip_with(codes, after, lambda a, b: a * width + b), lambda s: s.isNotNull())


def fit(samples: DataFrame) -> list[float]:
    """For each two neighbouring characters, how much likelier the second is in random strings (log ratio).

    Only counts per pair reach the driver, at most one for each pair of the alphabet and label.
    Without samples, every ratio is 0 and no token is called a secret.
    """
    width = len(ALPHABET) + 1
    pairs = samples.select("is_secret", F.explode(_steps(_codes(F.col("token")))).alias("step"))
    counts = {True: [0] * width ** 2, False: [0] * width ** 2}
    for row in pairs.groupBy("is_secret", "step").count().collect():
        counts[row[0]][row[1]] += row[2]
    random, ordinary = _chances(counts[True], width), _chances(counts[False], width)
    return [math.log(a / b) for a, b in zip(random, ordinary)]


def _chances(counts: list[int], width: int) -> list[float]:
    """How likely each character is after each other one; after a rare one, its overall share counts more."""
    total = sum(counts)
    share = [(sum(counts[b::width]) + 0.5) / (total + 0.5 * width) for b in range(width)]
    after = [sum(counts[a * width:(a + 1) * width]) for a in range(width)]
    return [(n + SMOOTHING * share[s % width]) / (after[s // width] + SMOOTHING) for s, n in enumerate(counts)]


def find_secrets(text: Column, ratios: list[float], least_length: int = 16, least_ratio: float = 12.0) -> Column:
    """``array<struct<start, kind, end>>`` of each whole text, sorted; ``kind`` indexes ``KINDS``. Null counts as empty.

    A token of ``least_length`` characters with a letter is a secret when it, or a stretch of it of that length,
    has a log-likelihood ratio of at least ``least_ratio``: words in a path do not hide a key beside them. It is left out if matches of the
    patterns cover it whole.
    """
    text = F.coalesce(text, F.lit(""))
    width = len(ALPHABET) + 1
    apart = {ALPHABET.index(c) + 1 for c in SEPARATORS}
    within = [0.0 if {i // width, i % width} & apart else r for i, r in enumerate(ratios)]
    table, inner = (F.split(F.lit(",".join(f"{r:.4f}" for r in x)), ",").cast("array<double>") for x in (ratios, within))

    def is_random(token: Column) -> Column:
        """Whether the whole token, or a stretch of it that is long enough, is likelier random. ``here`` is the
        ratio of the best stretch that ends at a step; separators neither speak for a stretch nor against it."""

        def add(s: Column, step: Column) -> Column:
            here = F.greatest(s["here"] + F.get(inner, step), F.lit(0.0))
            n = F.when(here > 0, s["n"] + 1).otherwise(0)
            best = F.when(n + 1 >= least_length, F.greatest(s["best"], here)).otherwise(s["best"])
            return F.struct((s["total"] + F.get(table, step)).alias("total"), here.alias("here"), n.alias("n"), best.alias("best"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("here"), F.lit(0).alias("n"), F.lit(0.0).alias("best"))
        return F.aggregate(_steps(_codes(token)), start, add, lambda s: F.greatest(s["total"], s["best"])) >= least_ratio

    def long_value(match: Column) -> Column:
        return F.length(F.regexp_extract(match, ASSIGN, 1)) >= LEAST_VALUE

    base = F.concat(_spans(text, ASSIGN, "assign", long_value), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    random = _spans(text, TOKEN % least_length, "random", is_random)

    def uncovered(random: Column, covers: Column) -> Column:
        """Random spans that reach beyond the last stretch of pattern matches begun by then."""
        known = F.transform(covers, lambda c: F.struct(c["start"].alias("start"), F.lit(-1).alias("kind"), c["end"].alias("end")))
        return bound(F.sort_array(F.concat(known, random)), lambda spans: F.transform(F.filter(F.zip_with(
            spans, running(spans, F.lit(0), lambda reach, s: F.when(s["kind"] < 0, s["end"]).otherwise(reach), "bigint"),
            lambda s, reach: F.struct(s.alias("span"), reach.alias("reach"))),
            lambda x: (x["span"]["kind"] >= 0) & (x["span"]["end"] > x["reach"])), lambda x: x["span"]))

    def together(found: Column) -> Column:
        new = F.when((F.size(found["base"]) == 0) | (F.size(found["random"]) == 0), found["random"]).otherwise(
            uncovered(found["random"], merged(found["base"], touching=True)))
        return F.sort_array(F.concat(found["base"], new))

    return bound(F.struct(F.sort_array(base).alias("base"), random.alias("random")), together)


def mask(text: Column, spans: Column, by: str = "[SECRET]") -> Column:
    """The text with each stretch of sorted, possibly overlapping spans replaced. Without spans it stays as it is."""

    def kept(gaps: Column) -> Column:
        """The text in the gaps. Characters are counted from the start of a block of gaps, not of the text."""
        return F.flatten(F.transform(blocks(gaps), lambda block: bound(
            F.struct(F.get(block, 0)["start"].alias("first"), F.substring(
                text, (F.get(block, 0)["start"] + 1).cast("int"),
                (F.element_at(block, -1)["end"] - F.get(block, 0)["start"]).cast("int")).alias("text")),
            lambda part: F.transform(block, lambda gap: F.substring(
                part["text"], (gap["start"] - part["first"] + 1).cast("int"), (gap["end"] - gap["start"]).cast("int"))))))

    def gaps(covers: Column) -> Column:
        since = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(covers, lambda c: c["end"]))
        until = F.concat(F.transform(covers, lambda c: c["start"]), F.array(F.length(text).cast("bigint")))
        return F.zip_with(since, until, lambda a, b: F.struct(a.alias("start"), b.alias("end")))

    masked = bound(bound(merged(spans, touching=False), gaps), lambda g: F.array_join(kept(g), by))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
