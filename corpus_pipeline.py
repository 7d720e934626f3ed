"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and returns a DataFrame that
is written and read again before the next step. All but the last return the columns of ``documents``.
``folder`` holds the stored tables, of which ``labels`` teaches what good quality is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargrade.llm import credentials, language, near_duplicates, quality, queries
from bargrade.session import run_folder

LEAST_LANGUAGE_SCORE = 0.6  # usual texts have about 1, other languages and random words less than 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality trees do not reject."""
    model = quality.fit(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), model) >= queries.GOOD_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like usual texts of one of the corpus's languages. A missing ``lang`` is filled in."""
    model = language.fit(docs, "doc_id")
    found = docs.select(F.struct(*docs.columns).alias("doc"), language.identify(F.col("text"), model).alias("found"))
    sure = found.where((F.col("found.lang_pred") != language.UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE))
    filled = F.coalesce("doc.lang", "found.lang_pred").alias("lang")
    return sure.select(*[filled if c == "lang" else F.col(f"doc.{c}") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each near-duplicate group, and every document without a copy. Repeated rows stay once."""
    groups = near_duplicates.near_duplicates(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced. ``n_chars`` follows where a text changed."""
    ratios = credentials.fit(credentials.labelled_samples(docs, "doc_id"))
    found = docs.select(F.struct(*docs.columns).alias("doc"), credentials.find_secrets(F.col("text"), ratios).alias("spans"))
    masked = found.withColumn("masked", credentials.mask(F.col("doc.text"), F.col("spans")))
    n_chars = F.when(F.size("spans") > 0, F.length("masked").cast("long")).otherwise(F.col("doc.n_chars"))
    new = {"text": F.col("masked").alias("text"), "n_chars": n_chars.alias("n_chars")}
    return masked.select(*[new.get(c, F.col(f"doc.{c}")) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return queries.place_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored ``documents``; each one's result is kept in the shared folder."""
    out = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
