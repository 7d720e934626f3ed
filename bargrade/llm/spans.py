"""Running sums and merged spans over arrays, in built-in expressions whose work stays near linear.

An expression inside a lambda is evaluated again for every element, and appending to an array copies it. Values are
therefore bound once, and long arrays are handled in blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 128


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value evaluated once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def blocks(items: Column) -> Column:
    """The array cut into arrays of up to ``BLOCK`` elements. ``items`` should be bound."""
    n = F.ceil(F.size(items) / BLOCK).cast("int")
    numbers = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(numbers, lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))


def running(items: Column, start: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """The state after each element, from ``step(state before, element)``. ``kind`` is the state's SQL type."""
    none, no_blocks = F.array().cast(f"array<{kind}>"), F.array().cast(f"array<array<{kind}>>")

    def add(done: Column, item: Column) -> Column:
        return bound(step(done["now"], item), lambda now: F.struct(
            now.alias("now"), F.array_append(done["all"], now).alias("all")))

    def add_block(done: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(done["now"].alias("now"), none.alias("all")), add)
        return bound(inner, lambda x: F.struct(x["now"].alias("now"), F.array_append(done["all"], x["all"]).alias("all")))

    first = F.struct(start.cast(kind).alias("now"), no_blocks.alias("all"))
    return bound(items, lambda x: F.aggregate(blocks(x), first, add_block, lambda done: F.flatten(done["all"])))


def merged(spans: Column, touching: bool) -> Column:
    """``array<struct<start, end>>``: what sorted spans with ``start`` and ``end`` cover together.

    Spans that overlap become one; with ``touching``, so do spans that follow each other without a gap.
    """
    def step(now: Column, span: Column) -> Column:
        joins = span["start"] <= now["end"] if touching else span["start"] < now["end"]
        return F.struct(F.when(joins, now["start"]).otherwise(span["start"]).alias("start"),
                        F.when(joins, F.greatest(now["end"], span["end"])).otherwise(span["end"]).alias("end"))

    before = F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("end"))
    states = running(spans, before, step, "struct<start:bigint,end:bigint>")
    # The last state of each stretch has its end.
    return bound(states, lambda s: F.filter(s, lambda x, i: F.coalesce(F.get(s, i + 1)["start"] != x["start"], F.lit(True))))
