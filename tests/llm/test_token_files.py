"""Token files hold exactly the ids that the tokenizers library gives."""

from __future__ import annotations

import os
import zlib
from array import array
from functools import cache

from tokenizers import Tokenizer

from tipwright.llm import token_files as tf
from tipwright.llm.tokens import default_tokenizer, encoder

TEXTS = [
    "The and attion, don't  stop\n\n now ", None, "", " ", "été 123456 \t x", "a" * 5000,
    "<|endoftext|> first", "a <|endoftext|> b", "two  <|endoftext|><|endoftext|>\n", "<|endoftext", "　全角 ｔｅｘｔ 😀", "\n", "it's we'll WE'LL", "x \n ",
]


@cache
def library():
    return Tokenizer.from_file(default_tokenizer())


def plain_ids(text):
    return library().encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_library(medium):
    import pyarrow.parquet as pq

    docs = pq.read_table(os.path.join(medium, "documents.parquet"))["text"].to_pylist()
    ids = encoder(default_tokenizer())
    for text in [*TEXTS, *docs[:300]]:
        assert ids(text).tolist() == plain_ids(text)


def test_read_back(spark, scratch_dir):
    rows = [(50 - 7 * i, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    tf.write_token_files(docs, f"{scratch_dir}/ids", default_tokenizer(), end_id=2)
    got = {r.doc_id: tuple(r)[1:] for r in tf.token_index(spark, f"{scratch_dir}/ids").collect()}
    start = 0
    for doc_id, text, _ in sorted(rows):
        ids = [*plain_ids(text), 2]
        assert got.pop(doc_id) == (start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)
    assert not got


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tf.write_token_files(docs, f"{scratch_dir}/ids", default_tokenizer(), end_id=2)
    assert tf.token_index(spark, f"{scratch_dir}/ids").count() == 0
