"""Daily returns and rolling realised volatility."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bargrade.functions.columns import INF, finite_or_null, safe_ratio
from bargrade.functions.robust import deviations_of_full

TRADING_DAYS = 252


def by_date() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def simple_return(close: F.Column, prev: F.Column) -> F.Column:
    """``close / prev - 1``; a zero ``prev`` gives +inf or -inf, and 0/0 NULL."""
    return safe_ratio(close, prev) - 1


def log_return(close: F.Column, prev: F.Column) -> F.Column:
    """``ln(close / prev)``: -inf for a zero close after a non-zero one, +inf for a
    positive close after zero, NULL for 0/0 and negative ratios."""
    r = safe_ratio(close, prev)
    return (
        F.when(r.isNull(), F.lit(None).cast("double"))
        .when(r == 0, F.lit(-INF))
        .when(r == INF, F.lit(INF))
        .when(r > 0, F.log(r))
    )


def add_returns(filled: DataFrame) -> DataFrame:
    """Add ``simple_return`` and ``log_return`` against the previous aligned row."""
    prev = F.lag("close").over(by_date())
    out = filled.withColumn("prev_close", prev)
    return out.withColumns({
        "simple_return": simple_return(F.col("close"), F.col("prev_close")),
        "log_return": log_return(F.col("close"), F.col("prev_close")),
    }).drop("prev_close")


def vol_col(n: int) -> str:
    return f"realized_vol_{n}d"


def add_realized_vol(df: DataFrame, windows=(20, 60), value: str = "log_return") -> DataFrame:
    """Sample deviation of the last ``N`` rows' returns times sqrt(252), only when all
    ``N`` rows of the trailing frame exist and are finite (so ``N = 1`` is always NULL)."""
    for n in windows:
        if not isinstance(n, int) or n <= 0:
            raise ValueError("volatility windows must be positive integers")
    cols = {}
    for n in windows:
        w = by_date().rowsBetween(-(n - 1), 0)
        cols[f"_last_{n}"] = F.collect_list(finite_or_null(value)).over(w)
    df = df.withColumns(cols)
    return df.withColumns({vol_col(n): _deviation(n)(f"_last_{n}") * F.lit(math.sqrt(TRADING_DAYS))
                           for n in windows}).drop(*cols)


def _deviation(n: int) -> Callable[[str], F.Column]:
    """The sample deviation of a list of ``n`` numbers; NULL for shorter lists."""
    def deviation(lists: pa.Array) -> pa.Array:
        return deviations_of_full(lists, n)

    return F.arrow_udf(deviation, "double")
