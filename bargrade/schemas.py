"""Declared schemas of the raw feeds.

Every reader in :mod:`bargrade.sources` uses these instead of schema inference, so a
changed upstream file fails loudly at read time rather than silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INSTRUMENTS = _struct(
    ("ticker", S), ("name", S), ("asset_class", S), ("exchange", S), ("currency", S),
    ("listed_on", T.DateType()), ("delisted_on", T.DateType()), ("security_code", S),
)

# Raw vendor A bars: bar_time is wall-clock (no zone), received_at an instant.
DAILY_BARS = _struct(
    ("symbol", S), ("bar_time", T.TimestampNTZType()),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D),
    ("received_at", T.TimestampType()),
)

VENDOR_BARS = _struct(
    ("ticker", S), ("bar_date", T.DateType()),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D),
)

BACKUP_BARS = _struct(
    ("ticker", S), ("exchange", S), ("currency", S), ("bar_date", T.DateType()),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D),
)

SPLIT_EVENTS = _struct(
    ("ticker", S), ("ex_date", T.DateType()), ("ratio", D), ("announced_at", T.TimestampType()),
)

DIVIDEND_EVENTS = _struct(
    ("ticker", S), ("ex_date", T.DateType()), ("amount", D), ("currency", S),
)

EXCHANGE_HOLIDAYS = _struct(
    ("exchange", S), ("holiday_date", T.DateType()), ("description", S),
)

QUOTE_TICKS = _struct(
    ("ticker", S), ("seq", T.LongType()), ("event_time", T.TimestampType()),
    ("bid", D), ("ask", D), ("last", D), ("size", D), ("venue", S), ("condition", S),
)

FUNDAMENTAL_REVISIONS = _struct(
    ("revision_id", T.LongType()), ("ticker", S), ("field", S), ("period_end", T.DateType()),
    ("known_at", T.TimestampType()), ("value", D),
)

FX_RATES = _struct(
    ("base_ccy", S), ("quote_ccy", S), ("rate_date", T.DateType()), ("rate", D),
)

COUPON_TERMS = _struct(
    ("ticker", S), ("issue_date", T.DateType()), ("maturity_date", T.DateType()),
    ("annual_rate", D), ("face", D), ("frequency", T.IntegerType()), ("day_count", S),
)

CONTRACT_ROLLS = _struct(
    ("root", S), ("roll_date", T.DateType()), ("from_contract", S), ("to_contract", S),
    ("old_price", D), ("new_price", D),
)

BAR_BATCHES = _struct(
    ("batch_id", T.LongType()), ("ticker", S),
    ("dates", T.ArrayType(S)), ("opens", T.ArrayType(D)), ("highs", T.ArrayType(D)),
    ("lows", T.ArrayType(D)), ("closes", T.ArrayType(D)), ("volumes", T.ArrayType(D)),
)

TABLES: dict[str, T.StructType] = {
    "instruments": INSTRUMENTS,
    "daily_bars": DAILY_BARS,
    "vendor_bars": VENDOR_BARS,
    "backup_bars": BACKUP_BARS,
    "split_events": SPLIT_EVENTS,
    "dividend_events": DIVIDEND_EVENTS,
    "exchange_holidays": EXCHANGE_HOLIDAYS,
    "quote_ticks": QUOTE_TICKS,
    "fundamental_revisions": FUNDAMENTAL_REVISIONS,
    "fx_rates": FX_RATES,
    "coupon_terms": COUPON_TERMS,
    "contract_rolls": CONTRACT_ROLLS,
    "bar_batches": BAR_BATCHES,
}

PRICE_COLS = ("open", "high", "low", "close")
BAR_COLS = ("open", "high", "low", "close", "volume")
