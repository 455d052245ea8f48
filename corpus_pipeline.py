"""From raw documents to packed training sequences, one stage at a time.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the columns
it was given. Its result is written and read again before the next stage, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.llm.exact_duplicates import distinct_documents
from cinerate.llm.language_id import identify_languages
from cinerate.llm.mixing import mixed_documents
from cinerate.llm.near_duplicates import near_duplicate_groups
from cinerate.llm.packing import pack
from cinerate.llm.queries import documents, tokenizer_file
from cinerate.session import work_dir


#: Languages to train on. A document in any other language that the labels teach is left out.
LANGUAGES = ("de", "en", "es", "fr")
#: How clear the choice of language must be, from 0.5 (any choice) to 1. Short texts rarely reach 0.9.
LEAST_SCORE = 0.5


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: tuple[str, ...] = LANGUAGES,
                          least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents whose text is in one of ``languages`` stay; null texts and those without any letter go.

    The languages are learnt from a sample of the labelled documents; one without a label is judged by its text.
    """
    rows = docs.select(F.struct("*").alias("doc_id"), docs["text"])
    wanted = F.col("lang_pred").isin(*languages) & (F.col("score") >= least_score)
    return identify_languages(rows, docs).where(wanted).select("doc_id.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each distinct text stays: the one with the smallest ``doc_id``."""
    return distinct_documents(docs).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by SimHash the one with the smallest ``doc_id`` stays (null last).

    Texts are distinct by now, so id and text together tell rows apart even where ids are null or repeated.
    """
    key = F.struct(docs["doc_id"].isNull().alias("no_id"), docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("text_hash"))
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), docs["text"]), shingle=3, distance=2)
    kept = groups.where("doc_id = component_id").select("doc_id.*")
    same = docs["doc_id"].eqNullSafe(kept["id"]) & (F.xxhash64(docs["text"]) == kept["text_hash"])
    return docs.join(kept, same, "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeat or drop out until the sources' words are near their targets."""
    return mixed_documents(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document piece with its place in sequences of 2,048 tokens."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), window=2048, end_id=1)


STAGES = [
    ("language", keep_wanted_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, folder = documents(spark, sf_dir), work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
