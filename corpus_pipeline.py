"""Prepare a corpus of documents for training a language model, stage by stage.

Each stage takes the session, the documents that its predecessor left, and the
folder with the tables. All but the last return the columns of `documents`.

Any column may be null, ids may repeat, and a stage given no rows returns none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peopleledger.llm import language_id, length_buckets, near_duplicates, private_data, repeated_passages, token_store
from peopleledger.sources.storage import write_table
from peopleledger.workspace import clear_run_dir, new_run_dir


def _with_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with a changed text and its size, in the order of the columns of `documents`."""
    return docs.select("doc_id", F.col(text).alias("text"), "lang", "source", F.char_length(text).cast("bigint").alias("n_chars"))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without words, and label those that have no language yet.

    A null or empty text has no words. Where no document has a language, none
    can be learned and the column stays null.
    """
    return language_id.keep_known_languages(docs, language_id.fit_languages(docs))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the least id, or one without an id if none has any.

    Ids may repeat or be null, so rows are told apart by a 64-bit hash of all
    they hold. Rows that are equal throughout count as one, also without text.
    """
    nulls = F.concat(*(F.isnull(c).cast("string") for c in docs.columns))
    rows = docs.withColumn("__row", F.xxhash64(*docs.columns, nulls))
    groups = near_duplicates.group_near_duplicates(rows, "__row").select("__row", "component_id").distinct()
    groups = groups.join(rows.select("__row", "doc_id").distinct(), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.__row")
    copy = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    return rows.withColumn("__copy", copy).where("__copy = 1").join(kept, "__row", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages that occur more than once, from all documents that hold them; a null text becomes an empty one."""
    return _with_text(repeated_passages.remove_repeated_passages(docs, carry=["lang", "source"]), "kept_text")


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; a null text stays null."""
    return _with_text(private_data.mask_private_data(docs))


def batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a training batch of documents of like length; a null text has length 0."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return length_buckets.pack_batches(token_store.with_token_counts(docs, tokenizer), "n_tokens")


STAGES = [
    ("known_languages", known_languages),
    ("one_of_near_duplicates", one_of_near_duplicates),
    ("without_repeated_passages", without_repeated_passages),
    ("without_private_data", without_private_data),
    ("batches", batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage's result is written before the next reads it, and removed once
    the next one's is written.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = new_run_dir(spark, name)
        write_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
        if before:
            clear_run_dir(spark, before)
        before = path
    return docs
