"""Column-expression helpers shared by the operators.

All but the rolling robust score are built-in expressions, so they stay inside whole-stage
code generation wherever the surrounding operator supports it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from bargrade.functions.robust import MAD_SCALE, latest_robust_scores

INF = float("inf")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing in the feeds; Spark treats NaN as a value, so map it to NULL."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def is_finite(c: str | Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double; false otherwise (never NULL)."""
    x = col_(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF)), F.lit(False))


def finite_or_null(c: str | Column) -> Column:
    return F.when(is_finite(c), col_(c))


def false_if_null(pred: Column) -> Column:
    """A comparison with a missing value counts as false, never NULL."""
    return F.coalesce(pred, F.lit(False))


def clamp01(c: str | Column) -> Column:
    """Clamp to [0, 1]; NULL and NaN count as 0 (Spark would clamp NaN to 1)."""
    x = F.coalesce(F.nanvl(col_(c), F.lit(0.0)), F.lit(0.0))
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def weekdays_before(d: str | Column) -> Column:
    """Number of weekdays from Monday 1970-01-05 up to, not including, date ``d``.

    With k days since that Monday, the count is ``5 * floor(k / 7) + least(pmod(k, 7), 5)``,
    so the weekdays in ``[a, b]`` are ``weekdays_before(b + 1) - weekdays_before(a)``.
    """
    k = F.datediff(col_(d), F.lit("1970-01-05").cast("date"))
    return F.floor(k / 7) * 5 + F.least(F.pmod(k, F.lit(7)), F.lit(5))


def weekdays_between(a: str | Column, b: str | Column) -> Column:
    """Weekdays from ``a`` to ``b`` inclusive (0 when ``b < a``)."""
    n = weekdays_before(F.date_add(col_(b), 1)) - weekdays_before(a)
    return F.greatest(n, F.lit(0))


def is_weekday(d: str | Column) -> Column:
    # F.weekday: Monday = 0 ... Sunday = 6
    return F.weekday(col_(d)) < 5


def sorted_median(arr: Column, n: Column | None = None) -> Column:
    """Median of an ascending array of ``n`` elements: the mean of its middle one or two
    elements, NULL when empty.

    ``arr`` is referenced once (a ``slice`` of the middle summed by ``aggregate``), so
    the result stays cheap even where the optimizer inlines ``arr`` as an expression.
    """
    n = F.size(arr) if n is None else n
    start = F.floor((n - 1) / 2).cast("int") + 1
    length = F.lit(2) - F.pmod(n, F.lit(2))
    middle = F.aggregate(F.slice(arr, start, length), F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n > 0, middle / length)


def with_rolling_robust_score(df: DataFrame, value: str, frame: WindowSpec, min_count: int,
                              out: str) -> DataFrame:
    """Add ``out``: the modified z-score of each row against the non-null values of its
    window ``frame``.

    ``(x - median) / (1.4826 * MAD)``, with ``x`` the frame's latest non-null value, the
    median and MAD those of the frame's values (means of the two middle values for even
    counts); 0 when fewer than ``min_count`` values, when the MAD is 0 or NaN, or when
    the result is NaN.

    Spark has no rolling median, so the frame's values are gathered with
    ``collect_list`` (at most the frame's length, NULLs dropped) and scored in Arrow
    batches, thousands of frames at a time.
    """
    def score(frames: pa.Array) -> pa.Array:
        return pa.array(latest_robust_scores(frames, min_count))

    # A filter on the score must not be pushed below it, as it would be computed twice.
    score = F.arrow_udf(score, "double").asNondeterministic()
    df = df.select("*", F.collect_list(value).over(frame).alias("_win"))
    return df.withColumn(out, score("_win")).drop("_win")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` with IEEE semantics at a zero denominator instead of an ANSI error.

    ``x / 0`` is +inf for ``x > 0``, -inf for ``x < 0`` and NULL for ``0 / 0``.
    """
    n, d = col_(num), col_(den)
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n / d)
        .when(n > 0, F.lit(INF))
        .when(n < 0, F.lit(-INF))
    )


def utc_seconds_of_day(ts: Column) -> Column:
    """Seconds since midnight UTC, whatever the session's time zone."""
    return F.pmod(F.unix_seconds(ts), F.lit(86_400))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(((F.unix_seconds(ts) - utc_seconds_of_day(ts)) / 86_400).cast("int"))


def utc_minute(ts: Column) -> Column:
    """The instant at which the minute of ``ts`` began."""
    return F.timestamp_seconds(F.unix_seconds(ts) - F.pmod(F.unix_seconds(ts), F.lit(60)))
