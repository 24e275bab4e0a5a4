"""The operators applied to whole tables, as jobs taking (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scantrail.llm import (
    contamination,
    languages,
    licenses,
    neighbours,
    quality_votes,
    repeats,
    similar_sets,
    token_archive,
    token_counts,
    web_archive,
    windows,
)
from scantrail.llm.common import read_table, tokenizer_file, work_folder

SUBWORDS = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def tokenized_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token archive and report each one from it: where
    it starts, how many ids it has and their CRC-32."""
    path = work_folder(spark, "tokens")
    token_archive.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file(SUBWORDS))
    return token_archive.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report each record from the archive: payload length
    and SHA-1, record type, and for revisits the page that holds the payload."""
    path = work_folder(spark, "pages")
    web_archive.write_archive(read_table(spark, folder, "pages"), path)
    return web_archive.read_records(spark, path).drop("payload", "record")


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into windows of 2048 ids; one row for each piece."""
    docs = read_table(spark, folder, "documents")
    return windows.pack_windows(docs, tokenizer_file(SUBWORDS)).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from its text, its declared language and its source."""
    found = languages.identify_languages(languages.document_rows(read_table(spark, folder, "documents")))
    return found.withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page, from its text, markup, address suffix and host."""
    found = languages.identify_languages(languages.page_rows(read_table(spark, folder, "pages")))
    return found.withColumnRenamed("id", "page_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and vocabulary tokens of each document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file(PIECES))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the most similar window."""
    return contamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return similar_sets.group_similar(read_table(spark, folder, "documents"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).drop("text_key", "kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep, by the weighed votes of quality rules."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_votes.judge_quality(read_table(spark, folder, "documents"))
    return judged.select("doc_id", *counts, "base_failed", "kept", "good_probability")
