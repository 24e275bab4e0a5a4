"""From raw documents to training windows, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a table. All but the last
return the columns of ``documents``. ``run`` writes each stage's result to the shared
folder and reads it back for the next one.

Documents with null or empty texts go in the first stage, as they have no language.
Rows that repeat a document id are kept or dropped together. Empty tables stay empty
through all stages. Extra columns are carried along up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scantrail.llm import contamination, languages, repeats, similar_sets, windows
from scantrail.llm.common import read_table, stored, tokenizer_file
from scantrail.llm.jobs import SUBWORDS


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    found = languages.identify_languages(languages.document_rows(docs))
    return docs.join(found.where("language is not null").select(F.col("id").alias("doc_id")), "doc_id", "left_semi")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that links of similarity connect, the one with the smallest id."""
    first = similar_sets.group_similar(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds. A document of which
    nothing is left goes."""
    keys = ["doc_id", "text_key"]
    kept = repeats.remove_repeats(docs).where("kept != ''").select(*keys, "kept").dropDuplicates(keys)
    # Other columns travel together, so that they may have any names, and texts only once.
    others = F.struct(*(c for c in docs.columns if c != "text"))
    rows = docs.select("doc_id", repeats.text_key().alias("text_key"), others.alias("row")).join(kept, keys)
    new = {"text": F.col("kept"), "n_chars": F.length("kept")}
    return rows.select(*(new.get(c, F.col("row").getField(c)).cast(t).alias(c) for c, t in docs.dtypes))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = contamination.find_contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training windows, one row for each piece of a document."""
    return windows.pack_windows(docs, tokenizer_file(SUBWORDS))


STAGES = [
    ("language", with_language),
    ("similar documents", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark", without_benchmark),
    ("windows", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
