"""Jobs that apply the corpus operators to whole tables.

Each takes a session and the folder holding the tables as Parquet, and returns
one row per document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peopleledger.llm import language_id, length_buckets, license_notices, main_text, near_duplicates, neighbours, order_minhash, piece_codec, private_data, repeated_passages, token_store, vector_search
from peopleledger.workspace import new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the piece ids of every document and of the text decoded from them."""
    encoded = piece_codec.encode_texts(_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's word ids to a token store, and read their places and checksums back."""
    path = new_run_dir(spark, "token_store")
    token_store.write_token_store(_table(spark, root, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_store.document_checksums(spark, path).withColumnRenamed("key", "doc_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches, by inner product in 1/64 steps, of every vector whose id is divisible by 20."""
    vectors = vector_search.scaled_integers(_table(spark, root, "embeddings"), "vec_id", "embedding", scale=64)
    return vector_search.top_matches(vectors.where("id % 20 = 0"), vectors, k=20).withColumnRenamed("id", "vec_id")


def private_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the openly written kinds, and all spans."""
    found = private_data.find_private_data(_table(spark, root, "documents"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, private_data.KINDS), F.sha2(joined("plain"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_languages(documents.where(~held_out))
    return language_id.label_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, root, "pages")
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    texts = main_text.extract_main_text(keyed, main_text.fit_main_text(pages), id_col="page")
    return texts.select("page.page_id", "page.url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its text with the last third replaced by the start of the next one's."""
    documents = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = neighbours.with_next(documents, "doc_id", ["text", "print"], lambda df: order_minhash.with_order_minhash(df, "text", "print"))
    size = F.char_length("text")
    replaced = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - replaced), F.substring("next_text", F.lit(1), replaced))
    rows = rows.select("doc_id", "print", "next_print", size.cast("bigint").alias("n_chars"), F.coalesce(edited, "text").alias("edited"))
    rows = order_minhash.with_order_minhash(rows, "edited", "edited_print")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        order_minhash.as_text(F.col("print")).alias("fingerprint"), order_minhash.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        order_minhash.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.group_near_duplicates(_table(spark, root, "documents"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document when passages of 200 bytes that occur again are removed."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, root, "documents"))
    size = F.octet_length("kept") + F.col("n_removed")
    return cut.select("doc_id", size.cast("bigint").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def padded_batches(spark: SparkSession, root: str) -> DataFrame:
    """A training batch for every document, with documents of like numbers of tokens together."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    sizes = token_store.with_token_counts(documents, _tokenizer("word_bpe_49k.json")).drop("text")
    return length_buckets.pack_batches(sizes, "n_tokens")


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names or gives notice of."""
    found = license_notices.find_license_notices(_table(spark, root, "documents").select("doc_id", "text"))
    starts = F.transform("named", lambda n: n["start"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda n: n["label"]))), ",")

    every = F.concat("named", "notices")
    return found.select(
        "doc_id", "n_words", F.size("named").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("named")).alias("base_labels"), labels(every).alias("labels"),
        F.coalesce(F.array_max(F.transform(every, lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )
