"""The corpus pipeline over the stored tables and the odd ones."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stages_keep_columns_and_take_effect(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"score": documents_score(), "spans": documents_score()})
    # Made-up long texts in no language of the corpus; their ids are free.
    foreign = ["Wieczorem nad rzeką zrobiło się chłodno, więc wszyscy wrócili do domu i usiedli przy stole. " * 12,
               "Il commissario uscì dalla questura quando ormai era sera e la pioggia cadeva sulle strade. " * 12]
    row = documents.where("text IS NOT NULL").limit(1)
    for i, text in enumerate(foreign, 10**9):
        documents = documents.unionByName(row.withColumns({"doc_id": F.lit(i).cast("bigint"), "text": F.lit(text), "lang": F.lit(None).cast("string")}))
    docs, counts = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.dtypes == documents.dtypes
        counts.append(docs.count())
        if stage is corpus_pipeline.keep_known_languages:
            assert docs.where(f"doc_id >= {10**9}").count() == 0
    assert counts[0] > counts[1] >= counts[2] > counts[3] == counts[4]
    assert docs.where("text LIKE '%[SECRET]%'").count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def documents_score():
    """An extra column whose name clashes with those that the operators make."""
    return F.lit("extra")
