"""Token sequences of one length, filled with documents that share rare words.

Token ids are counted over all documents first, and documents that share rare ones are
brought together.  Each shard of them has its own inverted index.  A window begins with the next
unused document; the best unused matches by BM25 follow until the window is full.
The document that does not fit is cut, and its rest begins the next window, so only
the last window of a task is not full.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwright.llm.tokens import encoder
from tipwright.llm.workers import tidy
from tipwright.session import work_folder

WINDOW = 2048
#: A shard's documents: as many as come until it holds this many token ids.
SHARD_TOKENS = 4_000_000
#: Documents with one first topic that are sent to the same task, about.
TOPIC_DOCS = 4096
#: Neighbours of a document that are sorted at first, about.
BEST = 32
#: BM25's saturation of counts and its weight of lengths.
K1, B = 1.2, 0.75

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


def _packed(ids: np.ndarray) -> bytes:
    """Ids as bytes, all lower halves before the upper ones, which compress to nothing
    in vocabularies of up to 65,536 tokens."""
    return ids.view(np.uint16).reshape(-1, 2).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint16).reshape(2, -1).T).view(np.uint32)[:, 0]


def _tokens(tokenizer: str, end_id: int):
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer)
        for batch in batches:
            out = []
            for text in batch["text"]:
                ids = ids_of(text.as_py())
                ids.append(end_id)
                out.append(_packed(np.frombuffer(ids, np.uint32)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(out, pa.binary())], ["doc_id", "ids"]
            )

    return tokens


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents each token id stands."""
    seen = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for data in batch["ids"]:
            terms = np.unique(_unpacked(data.as_py()))
            if terms[-1] >= len(seen):
                seen = np.pad(seen, (0, int(terms[-1]) + 1 - len(seen)))
            seen[terms] += 1
    terms = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(seen[terms])], ["term", "documents"])


def _document_counts(tokens: DataFrame) -> np.ndarray:
    """In how many documents each token id stands; as long as the vocabulary."""
    counts = (
        tokens.mapInArrow(tidy(_count_terms), "term long, documents long")
        .groupBy("term").agg(F.sum("documents").alias("documents")).collect()
    )
    out = np.zeros(1 + max((r.term for r in counts), default=0), np.int64)
    for r in counts:
        out[r.term] = r.documents
    return out


def _idf(found_in: np.ndarray) -> np.ndarray:
    n = found_in.max()  # every document holds the end id
    return np.log1p((n - found_in + 0.5) / (found_in + 0.5)).astype(np.float32)


def _topics(found_in: np.ndarray):
    """Adds two token ids to each document, by which documents that share rare ones
    meet: the first two in an order of all ids that is random, but has rare ids early.
    Ids that no other document holds come last."""
    draws = np.random.default_rng(5).exponential(size=len(found_in)) / _idf(found_in) ** 2
    draws[found_in < 2] = np.inf
    rank = np.empty(len(draws), np.int64)
    rank[np.argsort(draws, kind="stable")] = np.arange(len(draws))

    def topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        back = np.argsort(rank)
        for batch in batches:
            first, second = [], []
            for data in batch["ids"]:
                places = rank[_unpacked(data.as_py())]
                low = places.min()
                first.append(low)
                second.append(places.min(where=places > low, initial=len(rank)))
            holders = found_in[back[np.array(first, np.int64)]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["ids"], pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(holders)],
                ["doc_id", "ids", "first", "second", "holders"],
            )

    return topics


class Index:
    """Inverted index of one shard: for each token id the documents that hold it,
    with their BM25 weights."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray):
        n = len(docs)
        lengths = np.array([len(d) for d in docs])
        norms = K1 * (1 - B + B * lengths / lengths.mean())
        counted = [np.unique(d, return_counts=True) for d in docs]
        self.queries = [terms for terms, _ in counted]
        terms = np.concatenate(self.queries)
        order = np.argsort(terms, kind="stable")
        self.places = np.repeat(np.arange(n), [len(q) for q in self.queries])[order]
        self.weights = np.concatenate(
            [idf[t] * c * (K1 + 1) / (c + norm) for (t, c), norm in zip(counted, norms)]
        )[order]
        self.first = np.searchsorted(terms[order], np.arange(len(idf) + 1))
        self.unused = np.ones(n, bool)
        self.left = self.listed = n
        self.next = 0

    def take(self, i: int) -> int:
        self.unused[i] = False
        self.left -= 1
        return i

    def shrink(self) -> None:
        """Leave used documents out of the lists once they are a tenth of them."""
        if self.left > 0.9 * self.listed:
            return
        kept = self.unused[self.places]
        self.first = np.concatenate([[0], np.cumsum(kept)])[self.first]
        self.places, self.weights = self.places[kept], self.weights[kept]
        self.listed = self.left

    def seed(self) -> int | None:
        """The next unused document in the order of the table."""
        while self.next < len(self.unused) and not self.unused[self.next]:
            self.next += 1
        return self.take(self.next) if self.next < len(self.unused) else None

    def neighbours(self, i: int) -> Iterator[int]:
        """Unused documents that share terms with document `i`, best first."""
        self.shrink()
        spans = [slice(self.first[t], self.first[t + 1]) for t in self.queries[i]]
        places = np.concatenate([self.places[s] for s in spans])
        weights = np.concatenate([self.weights[s] for s in spans])
        scores = np.bincount(places, weights, len(self.unused))
        left = np.flatnonzero(self.unused & (scores > 0))
        # A window has room for few of them, so the best are sorted before the others.
        scores = -scores[left]
        least = np.partition(scores, BEST)[BEST] if len(left) > BEST else np.inf
        for part in (scores <= least, scores > least):
            some = np.flatnonzero(part)
            for at in left[some[np.argsort(scores[some], kind="stable")]]:
                yield self.take(int(at))


def _order(docs: list[np.ndarray], idf: np.ndarray, room: int, window: int) -> Iterator[int]:
    """All documents of a shard in the order in which they fill windows; `room` is
    what the window begun before still holds."""
    index = Index(docs, idf)
    while (seed := index.seed()) is not None:
        yield seed
        room -= len(docs[seed])
        last = seed
        while room > 0:
            found = False
            for i in index.neighbours(last):
                found = True
                yield i
                room -= len(docs[i])
                last = i
                if room <= 0:
                    break
            if not found:
                break
        if room <= 0:
            room = window - (-room) % window


def _packer(idf: np.ndarray, window: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers of tasks never meet: a task has fewer than 2 ** 40 windows.
        sequence = TaskContext.get().partitionId() << 40
        offset = 0
        doc_ids: list[int] = []
        docs: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            nonlocal sequence, offset
            out = [array("q") for _ in range(7)]
            places = []
            for i in _order(docs, idf, window - offset, window):
                ids, start = docs[i], 0
                while start < len(ids):
                    piece = ids[start : start + window - offset]
                    row = (start, len(piece), zlib.crc32(piece), len(ids), sequence, offset)
                    places.append(i)
                    for column, value in zip(out[1:], row):
                        column.append(value)
                    start += len(piece)
                    offset += len(piece)
                    if offset == window:
                        sequence, offset = sequence + 1, 0
            names = [c.split()[0] for c in PIECES.split(", ")]
            columns = [pa.array(doc_ids, pa.int64()).take(pa.array(places))]
            columns += [pa.array(np.frombuffer(c, np.int64)) for c in out[1:]]
            doc_ids.clear()
            docs.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        held = 0
        for batch in batches:
            for doc_id, data in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids = _unpacked(data.as_py())
                doc_ids.append(doc_id)
                docs.append(ids)
                held += len(ids)
                if held >= SHARD_TOKENS:
                    yield shard()
                    held = 0
        if docs:
            yield shard()

    return pack


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = WINDOW
) -> DataFrame:
    """Pack every row of `doc_id, text` into sequences of `window` token ids.

    A row per piece of a document: `start` and `length` count its ids, `ids_crc32`
    is the checksum of the piece's ids as little-endian 32-bit numbers, `doc_tokens`
    the number of all ids of the document, `sequence_id` and `offset` where the
    piece lies.  Each document ends with `end_id`; null and empty texts have that id
    alone.  Repeated rows are packed each on their own.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "packing")
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        tidy(_tokens(tokenizer, end_id)), "doc_id long, ids binary"
    ).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.schema("doc_id long, ids binary").parquet(folder)
    found_in = _document_counts(tokens)
    # A topic of very many documents is spread over several tasks.
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("holders") / TOPIC_DOCS))
    return (
        tokens.mapInArrow(
            tidy(_topics(found_in)), "doc_id long, ids binary, first long, second long, holders long"
        )
        .repartition("first", salt)
        .sortWithinPartitions("first", "second", "doc_id")
        .select("doc_id", "ids")
        .mapInArrow(tidy(_packer(_idf(found_in), window)), PIECES)
    )
