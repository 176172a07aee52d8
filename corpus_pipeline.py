"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the last
return rows with the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwright.llm.contamination import find_contamination
from tipwright.llm.near_duplicates import near_duplicate_groups
from tipwright.llm.packing import pack_documents
from tipwright.llm.quality import score_documents
from tipwright.llm.repeated_text import remove_repeated_text
from tipwright.llm.tokens import default_tokenizer
from tipwright.session import work_folder
from tipwright.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scores = score_documents(docs, read_table(spark, sf_dir, "labels"))
    rejected = scores.where("score < 0.5").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    copies = near_duplicate_groups(docs, percent=80).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(COLUMNS)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier; those with nothing left go.

    A cut can fall within a character, whose other bytes then go too.  Rows without an
    id go.  Ids should be unique: rows that repeat one count as copies of each other,
    never add rows, and may all go.
    """
    left = remove_repeated_text(docs, whole_characters=True).where(
        "octet_length(kept) > 0 OR n_bytes = 0"
    )
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return docs.drop("text", "n_chars").dropDuplicates(["doc_id"]).join(
        left.select("doc_id", text.alias("text")), "doc_id"
    ).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(leaks.distinct(), "doc_id", "left_anti").select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 token ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", remove_repeats),
    ("benchmark leaks", remove_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; each result is written and read again."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
