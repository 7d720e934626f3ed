"""The quality documents say what the scorecard, the checks and the gaps say, also once written as JSON."""

from pyspark.sql import functions as F

from bargrade.plans import queries
from compare import assert_same_frames


def test_documents_agree_with_the_tables_they_sum_up(spark, odd, tmp_path):
    made = queries.quality_documents(spark, odd)
    made.write.option("ignoreNullFields", "false").json(str(tmp_path / "documents"))
    documents = spark.read.schema(made.schema).json(str(tmp_path / "documents")).cache()
    card = documents.select("ticker", "validation.n_rows", "validation.n_violations", "fill.n_filled_rows",
                            "outliers.n_outliers", "score.*")
    names = ["ticker", "n_rows", "n_violations", "n_filled_rows", "n_outliers", "validity", "completeness",
             "outlier_score", "overall", "grade", "status"]
    assert_same_frames(card.select(names), queries.quality_scorecard(spark, odd).select(names))
    gaps = documents.select("ticker", F.inline("gaps"))
    assert_same_frames(gaps, queries.gap_detect(spark, odd).select(gaps.columns))
    outliers = documents.select("ticker", F.explode("outliers.outlier_dates").alias("date"))
    assert_same_frames(outliers, queries.outlier_rows(spark, odd).select("ticker", "date"))
