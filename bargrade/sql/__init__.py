"""Reference SQL (DuckDB dialect) stating what the queries return.

Each ``<name>.sql`` computes the query of that name over the raw tables registered as
views under their table names. Placeholders expand to shared statements:

* ``{normalized_bars}``, ``{adjusted_bars}``, ``{clean_series}``: the normalised bars, the
  split- and dividend-adjusted bars, and the aligned, filled and enriched series;
* ``{scorecard}``: the quality scorecard; ``{period_scorecard}``: the scorecard of every
  ticker and look-back period;
* ``{feeds}``: the three vendors' bars; ``{vendor_scorecard}``: the scorecard of every ticker and vendor;
* ``{first_series}``, ``{two_year_series}``: the clean series of the bars as first delivered, and of two years;
* ``{fill_audit}``: the cell-level fill audit; ``{vendor_cells}``: both vendors' values per
  key and field; ``{normalized_bars_known}``: the normalised bars as known at the end of
  2024-06-30 UTC;
* ``{name}`` for a name in ``INCLUDABLE``: that query's own statement.

The SQL is an independent statement of the results, used to test the Spark plans; it is
not how the library computes them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

NORMALIZED_BARS = """(
  SELECT ticker, date, b.open AS open, b.high AS high, b.low AS low, b.close AS close,
         b.volume AS volume, b.received_at AS received_at
  FROM (
    SELECT ticker, date,
           arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume,
                    'received_at': received_at},
                   (received_at,
                    (open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT
                    + (close IS NOT NULL)::INT + (volume IS NOT NULL)::INT,
                    coalesce(open, '-inf'::DOUBLE), coalesce(high, '-inf'::DOUBLE),
                    coalesce(low, '-inf'::DOUBLE), coalesce(close, '-inf'::DOUBLE),
                    coalesce(volume, '-inf'::DOUBLE))) AS b
    FROM (
      SELECT upper(trim(symbol)) AS ticker, CAST(bar_time AS DATE) AS date,
             CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
             CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
             CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
             CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
             CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume, received_at
      FROM daily_bars
    )
    GROUP BY 1, 2
  )
)"""


ADJUSTED_BARS = """(
  WITH nb AS (SELECT * FROM {normalized_bars}),
  sp AS (SELECT DISTINCT upper(trim(ticker)) AS ticker, ex_date, ratio FROM split_events
         WHERE ratio IS NOT NULL AND NOT isnan(ratio) AND ratio > 0),
  sa AS (
    SELECT b.ticker, b.date, b.open / f AS open, b.high / f AS high, b.low / f AS low,
           b.close / f AS close, b.volume * f AS volume, f AS split_factor
    FROM nb b JOIN (
      SELECT b.ticker, b.date, coalesce(product(sp.ratio), 1.0) AS f
      FROM nb b LEFT JOIN sp ON sp.ticker = b.ticker AND sp.ex_date > b.date GROUP BY 1, 2
    ) USING (ticker, date)
  ),
  dv AS (SELECT DISTINCT upper(trim(ticker)) AS ticker, ex_date, amount FROM dividend_events
         WHERE amount IS NOT NULL AND NOT isnan(amount)),
  an AS (
    SELECT dv.ticker, dv.ex_date, dv.amount,
           (SELECT max(date) FROM sa WHERE sa.ticker = dv.ticker AND sa.date < dv.ex_date) AS anchor_date
    FROM dv
  ),
  anchors AS (
    SELECT an.ticker, an.anchor_date, sa.close AS anchor_close, sum(an.amount) AS total_amount,
           count(*) AS n_dividends
    FROM an JOIN sa ON sa.ticker = an.ticker AND sa.date = an.anchor_date
    GROUP BY an.ticker, an.anchor_date, sa.close
  ),
  good AS (SELECT ticker, anchor_date, 1 - total_amount / anchor_close AS factor FROM anchors
           WHERE anchor_close > 0 AND total_amount < anchor_close)
  SELECT sa.ticker, sa.date, sa.open * g AS open, sa.high * g AS high, sa.low * g AS low,
         sa.close * g AS close, sa.volume AS volume, sa.split_factor, g AS dividend_factor
  FROM sa JOIN (
    SELECT sa.ticker, sa.date, coalesce(product(good.factor), 1.0) AS g
    FROM sa LEFT JOIN good ON good.ticker = sa.ticker AND good.anchor_date >= sa.date GROUP BY 1, 2
  ) USING (ticker, date)
)"""

CLEAN_SERIES = """(
  WITH adj AS (SELECT * FROM {adjusted_bars}),
  span AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM adj GROUP BY ticker),
  days AS (
    SELECT span.ticker, CAST(x AS DATE) AS date
    FROM span, LATERAL (SELECT * FROM range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)) r
    WHERE isodow(x) <= 5
  ),
  al AS (
    SELECT days.ticker, days.date, adj.open, adj.high, adj.low, adj.close, adj.volume,
           adj.date IS NOT NULL AS present
    FROM days LEFT JOIN adj USING (ticker, date)
  ),
  fl AS (
    SELECT ticker, date, present,
           (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS any_null,
           (open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT
           + (volume IS NULL)::INT AS n_null,
           al.open AS o_open, al.high AS o_high, al.low AS o_low, al.close AS o_close, al.volume AS o_volume,
           last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
           last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
           coalesce(volume, 0.0) AS volume
    FROM al WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ),
  rt AS (
    SELECT *, CASE WHEN close IS NULL OR prev IS NULL THEN NULL WHEN prev <> 0 THEN close / prev
                   WHEN close > 0 THEN 'inf'::DOUBLE WHEN close < 0 THEN '-inf'::DOUBLE END AS ratio
    FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM fl)
  ),
  lr AS (
    SELECT *, ratio - 1 AS simple_return,
           CASE WHEN ratio IS NULL THEN NULL WHEN ratio = 0 THEN '-inf'::DOUBLE
                WHEN ratio = 'inf'::DOUBLE THEN 'inf'::DOUBLE WHEN ratio > 0 THEN ln(ratio) END AS log_return
    FROM rt
  ),
  vl AS (
    SELECT *,
      CASE WHEN count_if(isfinite(log_return)) OVER w20 = 20
           THEN stddev_samp(CASE WHEN isfinite(log_return) THEN log_return END) OVER w20 * sqrt(252) END
        AS realized_vol_20d,
      CASE WHEN count_if(isfinite(log_return)) OVER w60 = 60
           THEN stddev_samp(CASE WHEN isfinite(log_return) THEN log_return END) OVER w60 * sqrt(252) END
        AS realized_vol_60d,
      list_filter(list(log_return) OVER w63, lambda x: x IS NOT NULL) AS win
    FROM lr
    WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           w60 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
           w63 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
  ),
  md AS (SELECT *, list_median(win) AS m FROM vl),
  mz AS (SELECT *, list_median(list_transform(win, lambda x: abs(x - m))) AS mad FROM md),
  sc AS (
    SELECT *, CASE WHEN len(win) < 20 OR mad IS NULL OR mad = 0 OR isnan(mad) THEN 0.0
                   ELSE (win[len(win)] - m) / (1.4826 * mad) END AS z0
    FROM mz
  )
  SELECT ticker, date, open, high, low, close, volume, o_open, o_high, o_low, o_close, o_volume,
         present, any_null, n_null, simple_return,
         log_return, realized_vol_20d, realized_vol_60d,
         CASE WHEN isnan(z0) THEN 0.0 ELSE z0 END AS modified_z,
         abs(CASE WHEN isnan(z0) THEN 0.0 ELSE z0 END) > 3.5 AS is_outlier
  FROM sc
)"""


FILL_AUDIT = """(
  WITH s AS (SELECT * FROM {clean_series})
  SELECT ticker, date, 'open' AS column_name, o_open AS original_value, open AS new_value
  FROM s WHERE NOT coalesce(o_open = open, false)
  UNION ALL SELECT ticker, date, 'high', o_high, high FROM s WHERE NOT coalesce(o_high = high, false)
  UNION ALL SELECT ticker, date, 'low', o_low, low FROM s WHERE NOT coalesce(o_low = low, false)
  UNION ALL SELECT ticker, date, 'close', o_close, close FROM s WHERE NOT coalesce(o_close = close, false)
  UNION ALL SELECT ticker, date, 'volume', o_volume, volume FROM s WHERE NOT coalesce(o_volume = volume, false)
)"""

# Bars as known at the end of 2024-06-30 UTC: the same normalisation over earlier receipts.
NORMALIZED_BARS_KNOWN = NORMALIZED_BARS.replace(
    "FROM daily_bars", "FROM daily_bars WHERE received_at <= TIMESTAMPTZ '2024-06-30 23:59:59.999999+00'")


# Normalised vendor A bars beside vendor B's (NaN as NULL), full outer joined on the key,
# one row per key and field with its threshold.
VENDOR_CELLS = """(
  WITH s1 AS (SELECT ticker, date, open, high, low, close, volume, true AS in1 FROM {normalized_bars}),
  s2 AS (
    SELECT upper(trim(ticker)) AS ticker, bar_date AS date,
           CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
           CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
           CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
           CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
           CASE WHEN isfinite(volume) OR isinf(volume) THEN volume END AS volume, true AS in2
    FROM vendor_bars
  ),
  p AS (
    SELECT coalesce(s1.ticker, s2.ticker) AS ticker, coalesce(s1.date, s2.date) AS date,
           s1.open AS o1, s1.high AS h1, s1.low AS l1, s1.close AS c1, s1.volume AS v1,
           s2.open AS o2, s2.high AS h2, s2.low AS l2, s2.close AS c2, s2.volume AS v2,
           coalesce(s1.in1, false) AS in1, coalesce(s2.in2, false) AS in2
    FROM s1 FULL JOIN s2 ON s1.ticker = s2.ticker AND s1.date = s2.date
  ),
  c AS (
    SELECT ticker, date, in1, in2, 'open' AS field, o1 AS value_1, o2 AS value_2, 0.005::DOUBLE AS thr FROM p
    UNION ALL SELECT ticker, date, in1, in2, 'high', h1, h2, 0.005 FROM p
    UNION ALL SELECT ticker, date, in1, in2, 'low', l1, l2, 0.005 FROM p
    UNION ALL SELECT ticker, date, in1, in2, 'close', c1, c2, 0.005 FROM p
    UNION ALL SELECT ticker, date, in1, in2, 'volume', v1, v2, 0.05 FROM p
  ),
  r AS (SELECT *, CASE WHEN value_1 IS NOT NULL AND value_2 IS NOT NULL AND value_1 <> 0
                       THEN abs(value_2 - value_1) / abs(value_1) END AS rel_diff FROM c)
  SELECT *, coalesce(rel_diff > thr, false) AS flagged, coalesce(value_1, value_2) AS chosen FROM r
)"""


# The look-back periods ending 2024-12-31, with their lengths in months.
PERIODS = """(SELECT * FROM (VALUES ('1mo', 1), ('3mo', 3), ('6mo', 6), ('1y', 12), ('2y', 24), ('5y', 60),
  ('10y', 120), ('ytd', NULL), ('max', NULL)) t(period, months))"""


# The three vendors' bars in one table, named a, b and c in order of trust.
FEEDS = """(
  SELECT 'a' AS feed, ticker, date, open, high, low, close, volume FROM {normalized_bars}
  UNION ALL
  SELECT feed, ticker, bar_date, CASE WHEN NOT isnan(open) THEN open END, CASE WHEN NOT isnan(high) THEN high END,
         CASE WHEN NOT isnan(low) THEN low END, CASE WHEN NOT isnan(close) THEN close END,
         CASE WHEN NOT isnan(volume) THEN volume END
  FROM (SELECT 'b' AS feed, ticker, bar_date, open, high, low, close, volume FROM vendor_bars
        UNION ALL SELECT 'c', ticker, bar_date, open, high, low, close, volume FROM backup_bars)
)"""


def keyed_scorecard(bars: str, keys: str) -> str:
    """The quality scorecard of ``bars``, whose ticker is the ticker and an upper-cased key joined by a unit
    separator. Every corporate action counts for each key of the table ``keys``."""
    text = (HERE / "quality_scorecard.sql").read_text()
    text = text.replace("{clean_series}", CLEAN_SERIES).replace("{adjusted_bars}", ADJUSTED_BARS)
    text = text.replace("{normalized_bars}", bars)
    for table, value in (("split_events", "ratio"), ("dividend_events", "amount")):
        text = text.replace(f"FROM {table}", f"""FROM (SELECT upper(trim(e.ticker)) || chr(31) || upper(k.key) AS ticker,
      e.ex_date, e.{value} FROM {table} e, {keys} k(key))""")
    return "(\n" + text + "\n)"


def period_scorecard() -> str:
    """The scorecard of every ticker and look-back period. Bars are cut to the period before any adjustment."""
    bars = f"""(
      SELECT nb.ticker || chr(31) || upper(p.period) AS ticker, nb.date, nb.open, nb.high, nb.low, nb.close,
             nb.volume, nb.received_at
      FROM {NORMALIZED_BARS} nb, {PERIODS} p
      WHERE nb.date <= DATE '2024-12-31'
        AND CASE WHEN p.period = 'ytd' THEN nb.date >= DATE '2024-01-01' WHEN p.period = 'max' THEN true
                 ELSE nb.date > CAST(DATE '2024-12-31' - to_months(p.months) AS DATE) END
    )"""
    return keyed_scorecard(bars, f"(SELECT period FROM {PERIODS})")


def vendor_scorecard() -> str:
    """The scorecard of every ticker and vendor."""
    feeds = FEEDS.replace("{normalized_bars}", NORMALIZED_BARS)
    return keyed_scorecard(f"(SELECT * REPLACE (ticker || chr(31) || upper(feed) AS ticker) FROM {feeds})",
                           "(VALUES ('a'), ('b'), ('c'))")


def series_of(bars: str) -> str:
    """The clean series computed from other bars than the normalised ones."""
    return CLEAN_SERIES.replace("{adjusted_bars}", ADJUSTED_BARS).replace("{normalized_bars}", bars)


# The bars as first delivered, and those of the two years up to 2024-12-31.
FIRST_BARS = NORMALIZED_BARS.replace("(received_at,", "(-epoch_us(received_at),")
TWO_YEAR_BARS = f"(SELECT * FROM {NORMALIZED_BARS} WHERE date > DATE '2022-12-31' AND date <= DATE '2024-12-31')"


# Statements other statements may use whole, as ``{name}``.
INCLUDABLE = ("intraday_bars", "return_histogram", "excess_kurtosis", "clean_bars", "stream_validate",
              "stream_outliers", "fx_cross_rates", "point_in_time")


def expand(sql: str) -> str:
    scorecard = "(\n" + (HERE / "quality_scorecard.sql").read_text() + "\n)"
    for name in INCLUDABLE:
        sql = sql.replace("{" + name + "}", "(\n" + (HERE / f"{name}.sql").read_text() + "\n)")
    if "{period_scorecard}" in sql:
        sql = sql.replace("{period_scorecard}", period_scorecard())
    if "{vendor_scorecard}" in sql:
        sql = sql.replace("{vendor_scorecard}", vendor_scorecard())
    sql = sql.replace("{first_series}", series_of(FIRST_BARS)).replace("{two_year_series}", series_of(TWO_YEAR_BARS))
    return (sql.replace("{feeds}", FEEDS).replace("{scorecard}", scorecard).replace("{fill_audit}", FILL_AUDIT)
            .replace("{vendor_cells}", VENDOR_CELLS)
            .replace("{normalized_bars_known}", NORMALIZED_BARS_KNOWN).replace("{clean_series}", CLEAN_SERIES)
            .replace("{adjusted_bars}", ADJUSTED_BARS).replace("{normalized_bars}", NORMALIZED_BARS))


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query with a reference statement."""
    out = {}
    for f in sorted(HERE.glob("*.sql")):
        out[f.stem] = expand(f.read_text())
    return out
