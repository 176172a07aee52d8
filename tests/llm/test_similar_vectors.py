"""The embedding job leaves out vectors that cannot be compared."""

from __future__ import annotations

from tipwright.llm import jobs


def test_unusable_vectors_take_no_part(spark, scratch_dir):
    rows = [
        (0, [1.0, 0.5]), (50, [0.0039, -0.0039]), (3, None), (4, [1.0, None]),
        (5, [float("nan"), 1.0]), (6, [float("-inf"), 1.0]), (7, [2.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df.write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = {tuple(r) for r in jobs.similar_vectors(spark, scratch_dir).collect()}
    # [256, 128], [0, -1] and [512, 0]
    assert got == {(0, 1, 7, 131072), (0, 2, 50, -128), (50, 1, 7, 0), (50, 2, 0, -128)}
