"""The operators of this package applied to whole stored tables.

Each function takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``. Vocabulary files
are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bargrade.llm import (
    alignment,
    credentials,
    infill,
    language,
    near_duplicates,
    neighbours,
    packing,
    quality,
    sentence_pieces,
    token_files,
    topk,
)
from bargrade.session import run_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
LICENSE_TEXTS = "/usr/share/common-licenses"  # where Debian and its relatives keep them
END_OF_DOCUMENT = 2
GOOD_QUALITY = 0.7
QUERY_EVERY = 20
MATCHES = 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _definition(name: str) -> str:
    with open(_vocabulary(name), encoding="utf-8") as f:
        return f.read()


def _held_out() -> Column:
    """A quarter of all documents, chosen by a checksum of their id, is kept from training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def place_documents(documents: DataFrame) -> DataFrame:
    """Tokenise documents, cut them into pieces and pack these into sequences; ids are given as a checksum."""
    cut = packing.token_pieces(F.col("text"), _definition(WORD_TOKENIZER), END_OF_DOCUMENT)
    pieces = (documents.select("doc_id", F.inline(cut))
              .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return packing.pack(pieces, ["doc_id", "start"])


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return place_documents(_table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's SentencePiece ids, and of the text they decode to."""
    model = sentence_pieces.read_model(_vocabulary(PIECE_MODEL))
    encoded = _table(spark, folder, "documents").select(
        "doc_id", sentence_pieces.encode_pieces(F.col("text"), model).alias("ids"))
    decoded = encoded.withColumn("decoded", sentence_pieces.decode_pieces(F.col("ids"), model))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language predicted for each document, by a model that never saw the held-out quarter."""
    documents = _table(spark, folder, "documents")
    model = language.fit(documents.where(~_held_out()), "doc_id")
    return (documents.select("doc_id", _held_out().alias("held_out"), language.identify(F.col("text"), model).alias("x"))
            .select("doc_id", "held_out", "x.lang_pred", "x.score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, by trees that never saw the held-out quarter."""
    documents = _table(spark, folder, "documents")
    model = quality.fit(documents, _table(spark, folder, "labels").where(~_held_out()))
    return (documents.select("doc_id", _held_out().alias("held_out"),
                             quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in each document: counts by pattern, a digest of those, and all places."""
    documents = _table(spark, folder, "documents")
    ratios = credentials.fit(credentials.labelled_samples(documents, "doc_id"))
    found = documents.select("doc_id", credentials.find_secrets(F.col("text"), ratios).alias("spans"))
    kinds = F.array(*map(F.lit, credentials.KINDS))
    random = credentials.KINDS.index("random")

    def count(kind: str) -> Column:
        code = credentials.KINDS.index(kind)
        return F.size(F.filter("spans", lambda s: s["kind"] == code)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != random)), 256).alias("base_sha256"),
        listed("spans").alias("spans"))


def _is_query() -> Column:
    return F.col("vec_id") % QUERY_EVERY == 0


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product in whole 64ths, exactly."""
    vectors = _table(spark, folder, "embeddings").where(topk.finite(F.col("embedding")) & F.col("vec_id").isNotNull())
    vectors = vectors.select("vec_id", topk.quantize(F.col("embedding"), 64).alias("vector"))
    return topk.top_k(vectors.where(_is_query()), vectors, MATCHES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others nearest to it by inner product, as the index finds them."""
    vectors = _table(spark, folder, "embeddings").where(topk.finite(F.col("embedding")) & F.col("vec_id").isNotNull())
    vectors = vectors.where(F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return neighbours.nearest(vectors.where(_is_query()), vectors, MATCHES)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document by pairs of words, and whether it stays as the group's first."""
    groups = near_duplicates.near_duplicates(_table(spark, folder, "documents"), size=2, percent=80)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its middle moved to the end: how it was cut, a digest of the result, and one of the text
    rebuilt from it."""
    rearranged = infill.middle_last(_table(spark, folder, "documents").select("doc_id", "text"))
    return rearranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compact files in order of ``doc_id``, and tell where each document lies."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    # Texts are sorted before they are tokenised, as sorting looks at its input twice.
    in_order = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    out = run_folder(spark, "token_ids")
    token_files.write_token_files(in_order, out, token_files.token_ids(_definition(BYTE_TOKENIZER), END_OF_DOCUMENT))
    stored = token_files.read_token_files(spark, out, "doc_id", documents.schema["doc_id"].dataType.simpleString())
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how usual its matches are in the corpus."""
    aligned = alignment.align_tokens(F.col("text"), _definition(BYTE_TOKENIZER),
                                     sentence_pieces.read_model(_vocabulary(PIECE_MODEL)))
    out = f"{run_folder(spark, 'aligned_tokens')}/documents"
    (_table(spark, folder, "documents").select("doc_id", aligned.alias("x"), F.monotonically_increasing_id().alias("row"))
     .select("row", "doc_id", "x.n_a", "x.n_b", "x.n_groups", "x.n_links", "x.links",
             F.when(F.col("x.groups") != "", F.sha2("x.groups", 256)).otherwise("").alias("groups_sha256"))
     .write.parquet(out))
    stored = spark.read.parquet(out)
    scored = stored.drop("links").join(alignment.score_links(stored, "row"), "row", "left")
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                         F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
