"""Token ids of a corpus as ORC files, ordered by document id.

ORC stores the ids run-length encoded in stripes, so tasks read stripes in
parallel.  Row indexes and Bloom filters on `doc_id` let a reader that looks for
some documents skip all other stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipwright.llm.tokens import encoder

#: Documents whose ids are held as Python objects at once.
SLICE = 256

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "compression": "none",  # run-length coded ids hardly get smaller
}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write `doc_id, n_tokens, ids` of every document to ORC files in `folder`.

    Each document's ids end with `end_id`; a null or empty text has that id
    alone.  Files follow each other in ascending `doc_id`, and so do the rows of
    a file.  An empty table gives an empty dataset.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                ids = [ids_of(text.as_py()) for text in part["text"]]
                for found in ids:
                    found.append(end_id)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.frombuffer(b"".join(ids), np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(ends).astype(np.int64)), column],
                    ["doc_id", "n_tokens", "ids"],
                )

    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>")
        .write.options(**ORC_OPTIONS)
        .orc(folder)
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        ends = ids.offsets.to_numpy()
        flat = ids.values.to_numpy()
        crc = [zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["file"], pa.array(np.diff(ends).astype(np.int64)),
             pa.array(crc, pa.int64())],
            ["doc_id", "file", "n_tokens", "ids_crc32"],
        )


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """`doc_id, start, n_tokens, ids_crc32` of every document in the token files.

    `start` counts the ids of all documents before it.  Documents are numbered
    within each file and files after each other, so no task sees the whole corpus.
    """
    stored = spark.read.schema("doc_id long, n_tokens long, ids array<int>").orc(folder)
    stored = stored.withColumn("file", F.col("_metadata.file_name"))
    rows = stored.select("doc_id", "ids", "file").mapInArrow(
        _digests, "doc_id long, file string, n_tokens long, ids_crc32 long"
    )
    files = stored.groupBy("file").agg(
        F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("file_tokens")
    )
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(
        "file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start")
    )
    inside = (
        Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(starts, "file")
        .select(
            "doc_id", (F.col("file_start") + F.col("inside")).alias("start"),
            "n_tokens", "ids_crc32",
        )
    )
