"""The corpus jobs, each `(spark, root) -> DataFrame` over the tables in `root`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwright.llm import token_files as tf
from tipwright.llm import (
    contamination, fill_in_middle, licenses, main_text, near_duplicates, packing, phrases,
    quality, repeated_text, vector_search, warc,
)
from tipwright.llm.tokens import default_tokenizer
from tipwright.session import work_folder
from tipwright.sources.tables import read_table

#: Every this many-th vector is also a query.
QUERY_STEP = 50


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every 50th embedding, the five others with the largest inner product
    of the components in steps of 1/256."""
    usable = F.forall(
        "embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    )
    vectors = (
        read_table(spark, root, "embeddings")
        .where(usable)
        .select(
            "vec_id",
            F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"),
        )
    )
    return vector_search.top_products(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives, and what reading them back gives."""
    pages = read_table(spark, root, "pages")
    folder = work_folder(spark, "archives")
    archives = warc.write_archives(pages.withColumn("payload", F.col("html")), folder)
    return warc.record_payloads(warc.read_archives(archives, folder))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document written as ORC files, and their place and
    checksum as read back."""
    folder = work_folder(spark, "token-files")
    docs = read_table(spark, root, "documents")
    tf.write_token_files(docs, folder, default_tokenizer(), end_id=2)
    return tf.token_index(spark, folder)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages")
    return main_text.extract_main_text(pages, main_text.learn_weights(pages))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, also in edited form."""
    return contamination.find_contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )


def held_out() -> Column:
    """Whether a `doc_id` is kept from learning, to measure the classifier on it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labels."""
    labels = read_table(spark, root, "labels").where(~held_out())
    scores = quality.score_documents(read_table(spark, root, "documents"), labels)
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed with its neighbours into sequences of 2048 token ids."""
    return packing.pack_documents(read_table(spark, root, "documents"), default_tokenizer())


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and what is left."""
    docs = read_table(spark, root, "documents")
    return repeated_text.remove_repeated_text(docs, keep_text=False).drop("kept")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of every language whose words go together best."""
    return phrases.collocations(read_table(spark, root, "documents"))


def middles_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and digests of the
    result and of the source rebuilt from it."""
    docs = read_table(spark, root, "documents")
    return fill_in_middle.restored_digests(fill_in_middle.fill_in_middle(docs))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))
