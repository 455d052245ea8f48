"""The corpus operators applied to the ``documents`` table of a folder of tables.

Every function takes ``(spark, root)`` and reads whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.llm.alignment import align, rate_links
from cinerate.llm.best_fit import pack_whole
from cinerate.llm.exact_duplicates import duplicate_groups
from cinerate.llm.hard_negatives import all_finite, mine_hard_negatives
from cinerate.llm.language_id import identify_languages
from cinerate.llm.language_model import score_texts
from cinerate.llm.licenses import find_licenses
from cinerate.llm.mixing import mix
from cinerate.llm.near_duplicates import near_duplicate_groups
from cinerate.llm.packing import pack
from cinerate.llm.quality import score_quality
from cinerate.llm.secrets import BASE_RULES, find_secrets
from cinerate.llm.text import in_bucket
from cinerate.sources.tables import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id in its group of near copies."""
    groups = near_duplicate_groups(documents(spark, root), shingle=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each document the copy that stays and how many documents have the same text."""
    return duplicate_groups(documents(spark, root))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, with a checksum."""
    pieces = pack(documents(spark, root), tokenizer_file("word_bpe_49k.json"), window=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 5, 2 and 1 in turn."""
    return mix(documents(spark, root), weights=(5, 2, 1), share=1.5, most=2.0)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts of the base kinds, a digest of their spans, and all spans."""
    def written(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["begin"], span["finish"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda span: span["kind"].isin([rule.kind for rule in BASE_RULES]))
    return find_secrets(documents(spark, root)).select(
        "doc_id", *[count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(F.array_join(F.transform(base, written), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", written), ",").alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, from a model that has not seen a quarter of them."""
    docs = documents(spark, root)
    found = identify_languages(docs, docs.where(~in_bucket(F.col("doc_id"), 4, 2)))
    return found.select("doc_id", in_bucket(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's chance of good quality, from a model that has not seen a fifth of the labels."""
    labels = spark.read.parquet(table_path(root, "labels"))
    scored = score_quality(documents(spark, root), labels.where(~in_bucket(F.col("doc_id"), 5, 0)))
    return scored.select("doc_id", in_bucket(F.col("doc_id"), 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log10 probability, from a model that has not seen a seventh of them."""
    docs = documents(spark, root)
    scored = score_texts(docs, docs.where(~in_bucket(F.col("doc_id"), 7, 2)))
    return scored.select("doc_id", in_bucket(F.col("doc_id"), 7, 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its place and how much of it is there."""
    return find_licenses(documents(spark, root), coverage=0.8)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens of each document line up, and how usual the linked tokens are in all documents."""
    aligned = align(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector and its best matches of the same label, the next best of other labels.

    Labels of every seventh vector are moved on by one, as mislabelled rows would be; components are
    rounded down to whole 256ths, so that scores are exact.
    """
    stored = spark.read.parquet(table_path(root, "embeddings")).where(all_finite("embedding"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = stored.select("vec_id", moved.alias("label"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return mine_hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def tightly_packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in sequences of 2,048 tokens that leave as little room as possible, with a checksum."""
    pieces = pack_whole(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), window=2048, end_id=0)
    return pieces.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
