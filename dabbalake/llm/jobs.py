"""Entry points over the lake's text tables: ``job(spark, root)`` reads ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dabbalake.llm import alignment, archive, bpe, classifier, exact_duplicates, language, line_duplicates, near_duplicates, packing, quality, token_file
from dabbalake.llm.tables import stored
from dabbalake.session import new_work_dir


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def fold(doc_id: str | Column, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the smallest id of its near-duplicates."""
    return near_duplicates.classes(documents(spark, root))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the smallest id among equal texts and their number."""
    return exact_duplicates.find(documents(spark, root))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and the line-first verdict for each document."""
    return quality.judge(documents(spark, root))


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as token shards and returns each document's place in them, as read back."""
    out = new_work_dir(spark, "tokens")
    token_file.write(documents(spark, root), tokenizer_file("word_bpe_49k.json"), out, end_id=1)
    return token_file.read(spark, out).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three folds of four."""
    docs = documents(spark, root)
    held_out = fold("doc_id", 4) == 2
    model = language.train(docs.where(~held_out), tokenizer_file("byte_bpe_50k.json"))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(documents(spark, root), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Each piece of each document with its place in a training sequence."""
    return packing.pack(packing.cut(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), end_id=0))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages and returns what each record says, as read back."""
    out = new_work_dir(spark, "archive")
    archive.write(spark.read.parquet(f"{root}/pages.parquet"), out)
    return archive.records(spark, out).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learned from four folds of five."""
    described = classifier.stored_features(documents(spark, root))
    held_out = fold("doc_id", 5) == 0
    trees = classifier.train(described, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    return classifier.score(described, trees).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document, and how usual its links are in the corpus."""
    found = alignment.align(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = stored(found.withColumn("groups_sha256", digest).withColumn("n_groups", F.col("n_links")).drop("groups"), "aligned")
    scored = alignment.score(found, alignment.translations(found))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def unshared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's lines, those that ten or more documents share, and a digest of the text without them."""
    found = line_duplicates.deduplicate(documents(spark, root), new_work_dir(spark, "lines"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
