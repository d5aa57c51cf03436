"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame that is written
and read again as the next one's input. All but the last keep the columns of
``documents``, extra ones too, and drop or clean rows.

Documents with null or empty texts fall to the quality rules. Repeated rows are
one document to exact deduplication. Empty tables pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dabbalake.llm import exact_duplicates, language, near_duplicates, packing, quality
from dabbalake.llm.jobs import documents, tokenizer_file
from dabbalake.llm.tables import stored, without


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    return quality.clean(docs, length_column="n_chars")


def language_id(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.keep_identified(docs, language.train(docs, tokenizer_file("byte_bpe_50k.json")))


def exact_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without(docs, stored(exact_duplicates.find(docs).where("not kept").select("doc_id"), "dropped"))


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without(docs, stored(near_duplicates.classes(docs).where("not kept").select("doc_id"), "dropped"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of all documents, piece by piece, with their places in training sequences (``packing.sequences`` joins them)."""
    return packing.pack(packing.cut(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, keep_ids=True))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
