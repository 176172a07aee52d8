"""A quality score for every document, learnt from labelled ones.

Words get vectors by random indexing: each word has a fixed random position and
sign, and a word's vector sums those of its neighbours over the whole corpus.  A
document is the mean of its words' vectors, with the mean's length, which is large
where a few words repeat, and the number of words.  A network with one hidden layer
maps that to a probability, which a temperature fitted on rows set aside makes honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwright.llm.bytehash import TextBlock, mix, text_blocks, words
from tipwright.llm.workers import tidy

#: Words share this many vectors by their hash; this bounds the model's size.
WORD_SLOTS = 1 << 14
DIMENSIONS = 64
PLACES = [f"place_{i}" for i in range(DIMENSIONS)]
#: Bytes of text whose neighbours are summed at once.
SUMMED_BYTES = 1 << 20
#: Labelled documents the network is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Numbers that describe a document.
FEATURES = DIMENSIONS + 2
HIDDEN = 32
EPOCHS = 60


def _positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot, random position and random sign of each word."""
    slot = (hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
    h = mix(hashes + np.uint64(1))
    place = (h % np.uint64(DIMENSIONS)).astype(np.int64)
    sign = np.where(h >> np.uint64(63), 1.0, -1.0)
    return slot, place, sign


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's part of every word vector."""
    total = np.zeros(WORD_SLOTS * DIMENSIONS)
    for batch in batches:
        for block in text_blocks(batch["text"], SUMMED_BYTES):
            w = words(block, lower=False)
            if len(w.hash) < 2:
                continue
            slot, place, sign = _positions(w.hash)
            joined = np.ones(len(slot) - 1, bool)  # not from one text to the next
            edges = w.first[1:-1]
            joined[edges[(edges > 0) & (edges < len(slot))] - 1] = False
            for at, by in ((slot[:-1], slice(1, None)), (slot[1:], slice(None, -1))):
                total += np.bincount(
                    at * DIMENSIONS + place[by], sign[by] * joined, len(total)
                )
    vectors = total.reshape(WORD_SLOTS, DIMENSIONS)
    used = np.flatnonzero(vectors.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32)), *map(pa.array, vectors[used].T.copy())],
        ["slot", *PLACES],
    )


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector of length 1 per word slot, from all neighbours in all texts.

    The sums have a fixed size, `WORD_SLOTS * DIMENSIONS`, for any corpus.
    """
    parts = (
        docs.select(F.col("text").cast("string"))
        .mapInArrow(tidy(_neighbours), ", ".join(["slot int", *(f"{p} double" for p in PLACES)]))
        .groupBy("slot")
        .agg(*[F.sum(p) for p in PLACES])
    )
    out = np.zeros((WORD_SLOTS, DIMENSIONS))
    for r in parts.toLocalIterator():
        out[r[0]] = r[1:]
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pooled(block: TextBlock, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text, its length and the logarithm of the number of
    words; zeros for a text without words."""
    w = words(block, lower=False)
    out = np.zeros((len(block), FEATURES), np.float32)
    slot = (w.hash % np.uint64(WORD_SLOTS)).astype(np.int64)
    count = np.diff(w.first)
    full = np.flatnonzero(count)
    if len(full):
        mean = np.add.reduceat(vectors[slot], w.first[full], axis=0) / count[full, None]
        out[full, :DIMENSIONS] = mean
        out[full, DIMENSIONS] = np.linalg.norm(mean, axis=1)
        out[:, DIMENSIONS + 1] = np.log1p(count)
    return out


def document_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """`doc_id, vector` of every document; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                pooled = _pooled(block, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(block.first, len(block)),
                        pa.array([row.tobytes() for row in pooled]),
                    ],
                    ["doc_id", "vector"],
                )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        tidy(pool), "doc_id long, vector binary"
    )


@dataclass
class Network:
    """Two layers of weights over scaled inputs, and the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.mean) / self.scale @ self.w1 + self.b1, 0)
        return hidden @ self.w2 + self.b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return _sigmoid(self.logits(x) / self.temperature)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _log_loss(z: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, z) - y * z))


def fit_network(x: np.ndarray, y: np.ndarray, seed: int = 5) -> Network:
    """Fit on four fifths of the rows by Adam, and the temperature on the rest.

    Without rows, or with one label only, the network says how frequent label 1 is
    (0.5 without rows).
    """
    rng = np.random.default_rng(seed)
    width = FEATURES
    x = x.reshape(-1, width).astype(np.float64)
    share = (y.sum() + 0.5) / (len(y) + 1)
    flat = Network(
        np.zeros(width), np.ones(width), np.zeros((width, HIDDEN)), np.zeros(HIDDEN),
        np.zeros(HIDDEN), float(np.log(share / (1 - share))),
    )
    if len(y) < 10 or y.min() == y.max():
        return flat
    order = rng.permutation(len(y))
    fit, rest = np.split(order, [len(y) * 4 // 5])
    net = Network(
        x[fit].mean(0), x[fit].std(0) + 1e-6,
        rng.normal(0, (2 / width) ** 0.5, (width, HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, HIDDEN**-0.5, HIDDEN), 0.0,
    )
    scaled = (x - net.mean) / net.scale
    names = ["w1", "b1", "w2", "b2"]
    first = {n: np.zeros_like(getattr(net, n), dtype=float) for n in names}
    second = {n: np.zeros_like(getattr(net, n), dtype=float) for n in names}
    step = 0
    for _ in range(EPOCHS):
        rng.shuffle(fit)
        for at in range(0, len(fit), 256):
            rows = fit[at : at + 256]
            a = scaled[rows]
            hidden = np.maximum(a @ net.w1 + net.b1, 0)
            miss = (_sigmoid(hidden @ net.w2 + net.b2) - y[rows]) / len(rows)
            back = np.outer(miss, net.w2) * (hidden > 0)
            slopes = {
                "w1": a.T @ back + 1e-4 * net.w1, "b1": back.sum(0),
                "w2": hidden.T @ miss + 1e-4 * net.w2, "b2": miss.sum(),
            }
            step += 1
            for n, g in slopes.items():
                first[n] = 0.9 * first[n] + 0.1 * g
                second[n] = 0.999 * second[n] + 0.001 * g * g
                move = first[n] / (1 - 0.9**step)
                size = np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8
                setattr(net, n, getattr(net, n) - 0.003 * move / size)
    z = net.logits(x[rest])
    if len(rest):
        choices = np.geomspace(0.25, 8, 41)
        net.temperature = float(min(choices, key=lambda t: _log_loss(z / t, y[rest])))
    return net


def training_rows(labels: DataFrame, label: str, limit: int = SAMPLE_ROWS) -> DataFrame:
    """`doc_id, label` of the labelled rows that fitting may see: about `limit`
    at most, chosen by a hash of the id.  Of repeated ids the largest label counts."""
    usable = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    step = -(-max(1, usable.count()) // limit)
    return usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)


def score_documents(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """`doc_id, score` of every row of `doc_id, text`: how likely `label` is 1.

    Only the text counts.  Empty and null texts get the score that the network
    gives to a text without words; repeated rows are all scored.  `labels` are the
    rows to learn from, with `doc_id` and the label column.
    """
    vectors = document_vectors(docs, word_vectors(docs))
    rows = (
        vectors.join(training_rows(labels, label), "doc_id")
        .select("vector", "label")
        .toArrow()
    )
    x = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float32)
    net = fit_network(x, rows["label"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch["vector"].to_pylist()), np.float32)
            scores = net.scores(x.reshape(-1, FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores)], ["doc_id", "score"]
            )

    return vectors.mapInArrow(tidy(score), "doc_id long, score double")
