"""Clean bars and scores kept as stored tables, and brought up to date batch by batch.

A batch of new bars and corporate actions touches some tickers, each from some day on. Only these days are
computed again, from bars that begin far enough before them for every window and fill to be what it would be in a
run over everything. The result equals such a run.

A ticker is computed as a whole where a batch may change its past: with a new corporate action, with a dividend
still ahead of the changed days (it applies to the last bar before it, which may be a new one), or without enough
complete bars before them.

Tables are partitioned by year and by a hash of the ticker. A refresh reads and rewrites only partitions with
changed days; rows of other tickers in them are copied as they are. A refresh that was stopped can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargrade.functions.columns import is_weekday, weekdays_before
from bargrade.operators import fill, score, validate
from bargrade.operators.outliers import WINDOW
from bargrade.plans.comparisons import rows_differ
from bargrade.plans.daily import SCORECARD_COLUMNS, DailyRun
from bargrade.schemas import BAR_COLS, PRICE_COLS
from bargrade.sources.bars import latest_per_key, standardize_rows, ticker_key

CLEAN = ("ticker", "date", *BAR_COLS, "simple_return", "log_return", "realized_vol_20d", "realized_vol_60d",
         "modified_z", "is_outlier", "was_filled")
STORED = {"bars": ("ticker", "date", *BAR_COLS, "received_at"), "clean": CLEAN, "scorecard": SCORECARD_COLUMNS,
          "splits": ("ticker", "ex_date", "ratio"), "dividends": ("ticker", "ex_date", "amount")}
TYPES = {"date": "date", "ex_date": "date", "received_at": "timestamp", "is_outlier": "boolean", "was_filled": "boolean",
         **dict.fromkeys(("ticker", "grade", "status"), "string"),
         **dict.fromkeys(("n_rows", "n_violations", "n_filled_rows", "n_outliers"), "bigint")}  # all others are doubles
DATES = {"bars": "date", "clean": "date"}


class CleanBarStore:
    """The stored tables under ``folder``. ``parts`` is the number of groups of tickers; keep it over the store's life."""

    def __init__(self, spark: SparkSession, folder: str, parts: int = 8):
        self.spark, self.folder, self.parts = spark, folder.rstrip("/"), parts

    def read(self, name: str) -> DataFrame:
        return self._partitions(name).select(*STORED[name])

    def _partitions(self, name: str) -> DataFrame:
        columns = [f"{c} {TYPES.get(c, 'double')}" for c in STORED[name]]
        return self.spark.read.schema(", ".join([*columns, "part int", "year int"])).parquet(f"{self.folder}/{name}")

    def _placed(self, rows: DataFrame, name: str) -> DataFrame:
        year = F.year(DATES[name]) if name in DATES else F.lit(0)
        return rows.withColumns({"part": F.pmod(F.hash("ticker"), F.lit(self.parts)), "year": year})

    def _write(self, rows: DataFrame, name: str) -> None:
        """Replace the partitions that ``rows`` has rows in."""
        (self._placed(rows.select(*STORED[name]), name).repartition("part", "year").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("part", "year").parquet(f"{self.folder}/{name}"))

    def _region(self, name: str, since: dict[int, int]) -> DataFrame:
        """Stored rows of the given parts, each from its year on. The scan skips all other folders."""
        wanted = F.lit(False)
        for part, year in since.items():
            wanted = wanted | ((F.col("part") == part) & (F.col("year") >= (year if name in DATES else 0)))
        return self._partitions(name).where(wanted).select(*STORED[name])

    @staticmethod
    def _events(splits: DataFrame, dividends: DataFrame) -> dict[str, DataFrame]:
        return {"splits": splits.select(ticker_key("ticker").alias("ticker"), "ex_date", "ratio").distinct(),
                "dividends": dividends.select(ticker_key("ticker").alias("ticker"), "ex_date", "amount").distinct()}

    def create(self, raw: DataFrame, splits: DataFrame, dividends: DataFrame) -> None:
        """Fill a new store from everything known so far."""
        self._write(latest_per_key(standardize_rows(raw), keep_received_at=True), "bars")
        for name, rows in self._events(splits, dividends).items():
            self._write(rows, name)
        self._write(self._clean(self.read("bars"), self.read("splits"), self.read("dividends")), "clean")
        self._write(self._scores(self.read("bars"), self.read("clean")), "scorecard")

    @staticmethod
    def _clean(bars: DataFrame, splits: DataFrame, dividends: DataFrame) -> DataFrame:
        series = DailyRun(bars=bars.select("ticker", "date", *BAR_COLS), splits=splits, dividends=dividends).enriched
        return series.withColumn("was_filled", fill.any_null_before_fill()).select(*CLEAN)

    @staticmethod
    def _scores(bars: DataFrame, clean: DataFrame) -> DataFrame:
        counts = clean.groupBy("ticker").agg(
            F.count("*").alias("n_aligned"), F.count_if("was_filled").alias("n_filled_rows"),
            F.count("log_return").alias("n_returns"), F.count_if("is_outlier").alias("n_outliers"))
        names = ("n_rows", "n_violations", "n_aligned", "n_filled_rows", "n_returns", "n_outliers")
        joined = validate.validation_counts(bars).join(counts, "ticker", "left").fillna(0, list(names))
        graded = score.with_grade(joined.select("ticker", *names, *score.raw_components(*map(F.col, names))))
        return graded.withColumn("status", score.status(F.col("overall"))).select(*SCORECARD_COLUMNS)

    def _touched(self, new: DataFrame, events: DataFrame, bars: DataFrame, dividends: DataFrame) -> DataFrame:
        """Per touched ticker: ``since``, the first day to compute again, and ``context``, the first bar needed for it.

        ``bars`` and ``dividends`` are those stored before the batch. For a ticker to be computed as a whole, both are
        the first day of all.
        """
        whole = F.lit("0001-01-01").cast("date")
        # A bar after the last one also adds the filled days between the two.
        last = bars.groupBy("ticker").agg(F.date_add(F.max("date"), 1).alias("next_day"))
        since = new.groupBy("ticker").agg(F.min("date").alias("first_new")).join(last, "ticker", "left").select(
            "ticker", F.when(F.col("next_day").isNull(), whole).otherwise(F.least("first_new", "next_day")).alias("since"))
        ahead = dividends.groupBy("ticker").agg(F.max("ex_date").alias("last_dividend"))
        since = since.join(ahead, "ticker", "left").select(
            "ticker", F.when(F.col("last_dividend") > F.col("since"), whole).otherwise(F.col("since")).alias("since"))
        since = since.unionByName(events.select("ticker", whole.alias("since"))).groupBy("ticker").agg(F.min("since").alias("since"))
        complete = is_weekday("date") & F.greatest(*[F.col(c).isNull() for c in PRICE_COLS]).eqNullSafe(False)
        early = complete & (weekdays_before("since") - weekdays_before("date") >= WINDOW)
        context = bars.join(since, "ticker").groupBy("ticker", "since").agg(F.max(F.when(early, F.col("date"))).alias("context"))
        return since.join(context.drop("since"), "ticker", "left").select(
            "ticker", F.when(F.col("context").isNull(), whole).otherwise(F.col("since")).alias("since"),
            F.coalesce("context", whole).alias("context"))

    def refresh(self, raw: DataFrame, splits: DataFrame, dividends: DataFrame) -> DataFrame:
        """Work a batch into the store. Returns ``ticker, date, change`` of the days that are ``new`` or ``changed``."""
        new = latest_per_key(standardize_rows(raw), keep_received_at=True).checkpoint()
        events = self._events(splits, dividends)
        with_events = events["splits"].select("ticker").union(events["dividends"].select("ticker")).distinct()
        keys = self._placed(new.select("ticker").union(with_events).distinct(), "splits")
        everything = {r.part: 0 for r in keys.select("part").distinct().collect()}  # at most ``parts`` numbers

        stored = self._region("bars", everything)
        touched = self._touched(new, with_events, stored, self._region("dividends", everything)).checkpoint()
        years = self._placed(touched, "splits").groupBy("part").agg(F.min(F.year("since")).alias("year"))
        since = {r.part: r.year for r in years.collect()}

        # Each table's new partitions are checkpointed before they replace what they were made from.
        first_new = {r.part: r.year for r in self._placed(new, "bars").groupBy("part").agg(F.min("year").alias("year")).collect()}
        merged = latest_per_key(self._region("bars", first_new).unionByName(new), keep_received_at=True)
        self._write(merged.checkpoint(), "bars")
        for name, rows in events.items():
            self._write(self._region(name, everything).unionByName(rows).distinct().checkpoint(), name)

        bars, splits, dividends = (self._region(name, everything).join(touched, "ticker") for name in ("bars", "splits", "dividends"))
        again = self._clean(bars.where("date >= context"), splits.drop("since", "context"), dividends.drop("since", "context"))
        again = again.join(touched.select("ticker", "since"), "ticker").where("date >= since").drop("since").checkpoint()
        before = self._region("clean", since).join(touched.select("ticker", "since"), "ticker", "left")
        replaced = F.coalesce(F.col("date") >= F.col("since"), F.lit(False))
        changes = self._changes(before.where(replaced), again).checkpoint()
        self._write(before.where(~replaced).drop("since").unionByName(again).checkpoint(), "clean")

        names = touched.select("ticker")
        scores = self._scores(self._region("bars", everything).join(names, "ticker", "left_semi"),
                              self._region("clean", everything).join(names, "ticker", "left_semi"))
        others = self._region("scorecard", everything).join(names, "ticker", "left_anti")
        self._write(others.unionByName(scores).checkpoint(), "scorecard")
        return changes

    @staticmethod
    def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
        values = F.struct(*BAR_COLS, "is_outlier")
        both = after.select("ticker", "date", values.alias("after")).join(
            before.select("ticker", "date", values.alias("before")), ["ticker", "date"], "left")
        change = F.when(F.col("before").isNull(), "new").when(rows_differ("before", "after"), "changed")
        return both.select("ticker", "date", change.alias("change")).where("change IS NOT NULL")
