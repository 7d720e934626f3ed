"""Research tables built on the clean daily series: one currency, survivorship bias, and a panel for backtests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bargrade.operators.assets import fx_cross_rates
from bargrade.operators.fundamentals import month_ends, point_in_time
from bargrade.operators.returns import by_date, log_return
from bargrade.schemas import PRICE_COLS
from bargrade.sources.bars import latest_per_key, standardize_rows, ticker_key

FUNDAMENTALS = ("revenue", "net_income", "eps", "shares_outstanding", "book_value")


def daily_rates(fx: DataFrame, target: str, until: dt.date) -> DataFrame:
    """Per currency and day up to ``until``: the latest rate to ``target`` so far, and its date.

    Each rate is repeated on the days until the next one, so that bars find theirs by an equality join.
    The table has at most one row per currency and day.
    """
    rates = fx_cross_rates(fx).where((F.col("to_ccy") == target) & (F.col("rate_date") <= F.lit(until)))
    following = F.lead("rate_date").over(Window.partitionBy("from_ccy").orderBy("rate_date"))
    rates = rates.withColumn("last_day", F.coalesce(F.date_sub(following, 1), F.lit(until)))
    return rates.select(F.col("from_ccy").alias("currency"), F.col("rate").alias("fx_rate"), F.col("rate_date").alias("fx_date"),
                        F.explode(F.sequence("rate_date", "last_day")).alias("date"))


def common_currency_bars(clean: DataFrame, instruments: DataFrame, fx: DataFrame, until: dt.date,
                         target: str = "USD") -> DataFrame:
    """Clean prices converted to ``target`` at the latest rate known on each day, and returns on them.

    ``until`` is the last day of the bars, or later. Prices without a rate are null.
    """
    currency = instruments.select(ticker_key("ticker").alias("ticker"), "currency")
    rows = clean.select("ticker", "date", *PRICE_COLS, "volume").join(currency, "ticker", "left")
    rows = rows.join(daily_rates(fx, target, until), ["currency", "date"], "left")
    same = F.col("currency") == target
    rows = rows.withColumns({"fx_rate": F.when(same, 1.0).otherwise(F.col("fx_rate")),
                             "fx_date": F.when(same, F.col("date")).otherwise(F.col("fx_date"))})
    rows = rows.withColumns({c: F.col(c) * F.col("fx_rate") for c in PRICE_COLS})
    return rows.select("ticker", "date", "currency", "fx_rate", "fx_date", *PRICE_COLS, "volume",
                       log_return(F.col("close"), F.lag("close").over(by_date())).alias("log_return"))


def survivorship_bias(clean: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per year, the average return of all tickers, of those never delisted, and the difference.

    A year's return runs from the last close of the year before to the ticker's last close in the year.
    """
    listed = instruments.select(ticker_key("ticker").alias("ticker"), F.col("delisted_on").isNull().alias("survives"))
    years = clean.groupBy("ticker", F.year("date").alias("year")).agg(F.max_by("close", "date").alias("close"))
    earlier = Window.partitionBy("ticker").orderBy("year").rangeBetween(-1, -1)
    years = years.withColumn("before", F.first("close").over(earlier))
    returns = years.withColumn("return", F.when(F.col("before") > 0, F.col("close") / F.col("before") - 1))
    survivor = F.when(F.col("survives"), F.col("return"))
    means = returns.where(F.col("return").isNotNull()).join(listed, "ticker").groupBy("year").agg(
        F.count("*").alias("n_all"), F.count(survivor).alias("n_survivors"),
        F.avg("return").alias("mean_return_all"), F.avg(survivor).alias("mean_return_survivors"))
    return means.withColumn("bias", F.col("mean_return_survivors") - F.col("mean_return_all"))


def backtest_panel(raw: DataFrame, clean: DataFrame, revisions: DataFrame, start: dt.date = dt.date(2015, 1, 31),
                   end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Per ticker and month end: price and fundamentals as known then, and the next month's adjusted return.

    A bar only matters to its own month, so every bar is read once: its versions received by the end of
    that month compete, and the latest bar with a close gives the price.
    """
    month_end = F.last_day("date")
    known = F.unix_seconds("received_at") < (F.unix_date(month_end) + 1).cast("long") * 86_400
    bars = latest_per_key(standardize_rows(raw).where(known & month_end.between(F.lit(start), F.lit(end))))
    prices = bars.where(F.col("close").isNotNull()).groupBy("ticker", month_end.alias("as_of")).agg(
        F.max("date").alias("price_date"), F.max_by("close", "date").alias("close"))

    facts = point_in_time(revisions.where(F.col("field").isin(*FUNDAMENTALS)), month_ends(start, end))
    facts = facts.groupBy("ticker", "as_of").agg(
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in FUNDAMENTALS])

    # The clean series has every weekday of its span, so the following row is the following month.
    months = clean.groupBy("ticker", month_end.alias("as_of")).agg(F.max_by("close", "date").alias("this"))
    following = F.lead("this").over(Window.partitionBy("ticker").orderBy("as_of"))
    growth = months.select("ticker", "as_of", F.when(F.col("this") != 0, following / F.col("this") - 1).alias("next_return"))
    return prices.join(facts, ["ticker", "as_of"], "left").join(growth, ["ticker", "as_of"], "left").select(
        "ticker", "as_of", "price_date", "close", *FUNDAMENTALS, "next_return")
