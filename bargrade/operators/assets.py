"""Asset-class adjustments: futures roll back-adjustment, FX cross rates and bond
accrued interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bargrade.functions.columns import is_finite
from bargrade.schemas import PRICE_COLS

FUTURE_SUFFIX = "1!"
# Preferred intermediate currencies for crosses, in order; then alphabetical.
PIVOTS = ("USD", "EUR")
DAY_COUNTS = ("30/360", "ACT/365")
FREQUENCIES = (1, 2, 3, 4, 6, 12)  # coupons a year


def valid_rolls(rolls: DataFrame) -> DataFrame:
    """Distinct roll rows with positive old and new prices, and their ratio."""
    ok = (F.col("old_price") > 0) & (F.col("new_price") > 0)
    return rolls.dropDuplicates().where(F.coalesce(ok, F.lit(False))).select(
        "root", "roll_date", (F.col("new_price") / F.col("old_price")).alias("ratio"))


def contract_roll(bars: DataFrame, rolls: DataFrame) -> DataFrame:
    """Ratio back-adjustment of continuous futures (tickers ending in '1!').

    As with splits, bars and rolls are unioned per root and a running product over
    descending dates (bars before rolls of the same date) gives each bar the product of
    the ratios of strictly later rolls. Prices are multiplied; volume is unchanged.
    """
    fut = bars.where(F.col("ticker").endswith(FUTURE_SUFFIX)).withColumn(
        "root", F.expr("substring(ticker, 1, length(ticker) - 2)"))
    b = fut.select("root", "ticker", "date", *PRICE_COLS, "volume", F.lit(0).alias("k"),
                   F.lit(None).cast("double").alias("ratio"))
    r = valid_rolls(rolls).select(
        "root", F.lit(None).cast("string").alias("ticker"), F.col("roll_date").alias("date"),
        *[F.lit(None).cast("double").alias(c) for c in (*PRICE_COLS, "volume")],
        F.lit(1).alias("k"), "ratio")
    w = Window.partitionBy("root").orderBy(F.col("date").desc(), F.col("k").asc()).rowsBetween(
        Window.unboundedPreceding, 0)
    u = b.unionByName(r).withColumn("roll_factor", F.product(F.coalesce("ratio", F.lit(1.0))).over(w))
    return u.where(F.col("k") == 0).select(
        "ticker", "date", *[(F.col(c) * F.col("roll_factor")).alias(c) for c in PRICE_COLS],
        "volume", "roll_factor")


def roll_errors(bars: DataFrame, rolls: DataFrame) -> DataFrame:
    """Distinct rolls that change no bar: without two positive prices, or with no bar before them."""
    first = bars.where(F.col("ticker").endswith(FUTURE_SUFFIX)).groupBy(
        F.expr("substring(ticker, 1, length(ticker) - 2)").alias("root")).agg(F.min("date").alias("first_bar"))
    priced = F.coalesce((F.col("old_price") > 0) & (F.col("new_price") > 0), F.lit(False))
    early = F.coalesce(F.col("first_bar") >= F.col("roll_date"), F.lit(True))
    return rolls.dropDuplicates().join(first, "root", "left").select(
        *rolls.columns, F.when(~priced, "unusable_price").when(early, "no_earlier_bar").alias("reason")).where(
        F.col("reason").isNotNull())


def fx_quotes(fx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable quotes (all rows of a pair and day agree on one finite rate above 0) and the rest."""
    g = fx.groupBy("rate_date", "base_ccy", "quote_ccy").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("rate").isNull()).alias("n_null"),
        F.min("rate").alias("lo"), F.max("rate").alias("hi"))
    positive = (F.col("lo") > 0) & is_finite("hi")
    ok = (F.col("n_null") == 0) & (F.col("lo") == F.col("hi")) & positive
    usable = g.where(ok).select("rate_date", "base_ccy", "quote_ccy", F.col("lo").alias("rate"))
    bad = g.where(~ok).select(
        "rate_date", "base_ccy", "quote_ccy", F.col("n_rows").cast("long"),
        F.when(F.col("n_null") > 0, "null_rate").when(~positive, "unusable_rate").otherwise("conflicting").alias("reason"))
    return usable, bad


def fx_cross_rates(fx: DataFrame) -> DataFrame:
    """Rates between currency pairs per day: direct (both directions of each usable
    quote), else through one common currency, preferring USD, then EUR, then the
    alphabetically first.

    The two-leg candidates are a self-join of the day's directed quotes on the common
    currency; a day has one row per quoted pair, so each join group is bounded by the
    number of currencies quoted that day.
    """
    usable, _ = fx_quotes(fx)
    # A pair quoted both ways on one day can disagree; the quote as given (inv = 0) wins
    # over the inverse of the opposite quote, so the choice never depends on row order.
    edges = usable.select("rate_date", F.col("base_ccy").alias("a"), F.col("quote_ccy").alias("b"), "rate",
                          F.lit(0).alias("inv")).unionByName(
        usable.select("rate_date", F.col("quote_ccy").alias("a"), F.col("base_ccy").alias("b"),
                      (1 / F.col("rate")).alias("rate"), F.lit(1).alias("inv")))
    edges = edges.where(F.col("a") != F.col("b"))
    direct = edges.groupBy("rate_date", "a", "b").agg(F.min_by("rate", "inv").alias("rate"))
    e1 = direct.select("rate_date", F.col("a").alias("from_ccy"), F.col("b").alias("via"), F.col("rate").alias("r1"))
    e2 = direct.select("rate_date", F.col("a").alias("via"), F.col("b").alias("to_ccy"), F.col("rate").alias("r2"))
    legs = e1.join(e2, ["rate_date", "via"]).where(F.col("from_ccy") != F.col("to_ccy"))
    pref = F.struct(
        F.when(F.col("via") == PIVOTS[0], 0).when(F.col("via") == PIVOTS[1], 1).otherwise(2).alias("p"),
        F.col("via").alias("v"))
    crossed = legs.groupBy("rate_date", "from_ccy", "to_ccy").agg(
        F.min_by(F.struct((F.col("r1") * F.col("r2")).alias("rate"), F.col("via")), pref).alias("best"))
    d = direct.select("rate_date", F.col("a").alias("from_ccy"), F.col("b").alias("to_ccy"), "rate",
                      F.lit(None).cast("string").alias("via"))
    c = crossed.select("rate_date", "from_ccy", "to_ccy", F.col("best.rate").alias("rate"),
                       F.col("best.via").alias("via")).join(d.select("rate_date", "from_ccy", "to_ccy"),
                                                            ["rate_date", "from_ccy", "to_ccy"], "left_anti")
    return d.unionByName(c)


def bond_terms(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bonds with a known rate, a supported day count (trimmed, upper-cased) and coupons that fall whole months
    apart, and the rest with a reason. Zero-coupon bonds are among the rest: they accrue no coupon."""
    dc = F.upper(F.trim("day_count"))
    t = terms.withColumn("dc", dc)
    regular = F.coalesce(F.col("frequency").isin(*FREQUENCIES), F.lit(False))
    ok = F.col("annual_rate").isNotNull() & F.col("dc").isin(*DAY_COUNTS) & regular
    bad = t.where(~ok).select(
        "ticker", "day_count", "annual_rate",
        F.when(F.col("annual_rate").isNull(), "unknown_rate").when(~regular, "unsupported_frequency")
        .otherwise("unsupported_day_count").alias("reason"))
    return t.where(ok), bad


def coupon_schedule(terms: DataFrame) -> DataFrame:
    """Per bond, its coupon dates: maturity stepped back 12/frequency months at a time
    (each step from the previous, clamped, date), none before the issue date."""
    step = (F.lit(12) / F.col("frequency")).cast("int")
    n = (F.months_between("maturity_date", "issue_date") / step).cast("int") + 1
    sched = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        F.array(F.col("maturity_date")),
        lambda acc, _: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), -step))))
    return terms.withColumn("coupons", F.filter(sched, lambda d: d >= F.col("issue_date")))


def accrued_interest(bars: DataFrame, terms: DataFrame) -> DataFrame:
    """Interest accrued since the last coupon (or issue) per bond bar under 30/360 or
    ACT/365, on a face of 100, and the dirty price."""
    good, _ = bond_terms(terms)
    sched = coupon_schedule(good).select("ticker", "issue_date", "maturity_date", "annual_rate", "dc", "coupons")
    j = bars.select("ticker", "date", "close").join(sched, "ticker").where(
        (F.col("issue_date") <= F.col("date")) & (F.col("date") < F.col("maturity_date")))
    last = F.coalesce(F.array_max(F.filter("coupons", lambda c: c <= F.col("date"))), F.col("issue_date"))
    j = j.withColumn("last_coupon", last)
    d1 = F.least(F.dayofmonth("last_coupon"), F.lit(30))
    d2 = F.when((F.dayofmonth("date") == 31) & (d1 == 30), F.lit(30)).otherwise(F.dayofmonth("date"))
    yf_30 = (360 * (F.year("date") - F.year("last_coupon")) + 30 * (F.month("date") - F.month("last_coupon"))
             + d2 - d1) / 360.0
    yf_act = F.datediff("date", "last_coupon") / 365.0
    yf = F.when(F.col("dc") == "30/360", yf_30).otherwise(yf_act)
    out = j.withColumn("year_fraction", yf).withColumn("accrued", 100 * F.col("annual_rate") * F.col("year_fraction"))
    return out.select("ticker", "date", "last_coupon", "year_fraction", "accrued",
                      (F.col("close") + F.col("accrued")).alias("dirty_price"))
