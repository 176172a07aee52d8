"""Groups of documents whose word shingles are nearly the same.

Each distinct shingle set has a signature of 16 bits per MinHash function.  It is cut
into chunks.  Two signatures that differ in fewer than two places per chunk hold a
chunk with at most one difference (pigeonhole), so each chunk gives a key for every
place left out, and all such pairs share a key.  Pairs that differ in more places are
not looked for; the number of chunks makes them unlikely.

Within a key, sets are first compared with the smallest one only.  What this leaves
apart is then compared in blocks by parity sketches: the bits in which two sketches
differ are a lower bound on the shingles in which the sets differ.  A block first
gives one likely link for each two groups that it would join, and only for groups
that are apart even then, every pair the bound allows.  So a large group of near
copies gives about as many pairs as it has members.  Every link is confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwright.llm.bytehash import mix, signed, text_blocks, word_grams, words
from tipwright.llm.workers import tidy
from tipwright.operators.components import component_labels
from tipwright.session import cut_lineage

SHINGLE_WORDS = 5
#: Places of a signature at most; each gives a key.
MAX_PLACES = 48
#: How likely two sets exactly as similar as the threshold may differ in more places
#: than the chunks can take.
MISSED = 5e-5
#: Sets of one key that a task compares with each other.
BLOCK_SETS = 4096

_FACTORS = np.random.default_rng(11).integers(0, 2**63, MAX_PLACES, dtype=np.uint64) * np.uint64(
    2
) + np.uint64(1)


class Scheme(NamedTuple):
    """How signatures are cut: chunks, and places of a chunk."""

    chunks: int
    chunk_places: int

    @property
    def places(self) -> int:
        return self.chunks * self.chunk_places

    @property
    def max_distance(self) -> int:
        """In how many places two signatures may differ and still share a key for sure."""
        return 2 * self.chunks - 1


def _more_than(k: int, n: int, chance: float) -> float:
    """Probability that more than `k` of `n` places differ."""
    return sum(comb(n, i) * chance**i * (1 - chance) ** (n - i) for i in range(k + 1, n + 1))


def scheme(percent: int) -> Scheme:
    """The longest chunks, whose keys are shared by the fewest others, that still find
    pairs with a similarity of `percent`."""
    cuts = [Scheme(n, size) for size in range(MAX_PLACES, 0, -1) for n in range(1, MAX_PLACES // size + 1)]
    differs = 1 - percent / 100
    return next(c for c in cuts if _more_than(c.max_distance, c.places, differs) <= MISSED)


def _sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For blocks of texts: the first one's place and the distinct shingles of each."""
    for block in text_blocks(column):
        w = words(block)
        grams, at = word_grams(w, SHINGLE_WORDS)
        bounds = np.searchsorted(at, w.first)
        yield block.first, [np.unique(grams[a:b]) for a, b in zip(bounds, bounds[1:])]


def _signatures(n_places: int):
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _sets(batch["text"]):
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                places = np.zeros((len(sets), n_places), np.uint16)
                sums = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    every = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    for k, factor in enumerate(_FACTORS[:n_places]):
                        low = np.minimum.reduceat(every * factor, starts)
                        places[full, k] = mix(low) >> np.uint64(48)
                    sums[0, full] = np.add.reduceat(every, starts)
                    sums[1, full] = np.add.reduceat(mix(every + np.uint64(1)), starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(sets)), pa.array(sizes.astype(np.int64)),
                        pa.array(signed(sums[0])), pa.array(signed(sums[1])),
                        pa.array([row.tobytes() for row in places]),
                    ],
                    ["doc_id", "n_shingles", "sum_a", "sum_b", "signature"],
                )

    return signatures


def _keys(cut: Scheme):
    """A key for each chunk and each place in it that may differ."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            places = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16)
            chunks = places.reshape(-1, cut.chunks, cut.chunk_places).astype(np.uint64)
            out = np.empty(chunks.shape, np.uint64)
            for gone in range(cut.chunk_places):
                value = np.arange(cut.chunks, dtype=np.uint64) * np.uint64(cut.chunk_places) + np.uint64(gone)
                for k in range(cut.chunk_places):
                    if k != gone:
                        value = mix(value + np.uint64(1)) + chunks[:, :, k]
                out[:, :, gone] = mix(value)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(np.arange(batch.num_rows).repeat(cut.places))),
                 pa.array(signed(out.ravel()))],
                ["doc_id", "key"],
            )

    return keys


def _sketch(shingles: np.ndarray) -> bytes:
    """Per slot, whether an odd number of shingles falls there.

    There are as many slots as shingles, up to the next power of two.  Folding the
    halves onto each other gives the sketch with half the slots.
    """
    slots = max(64, 1 << (len(shingles) - 1).bit_length())
    at = (shingles & np.uint64(slots - 1)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=slots) & 1).astype(np.uint8)).tobytes()


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in _sets(batch["text"]):
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(first, len(sets)),
                    pa.ListArray.from_arrays(
                        pa.array(ends), pa.array(signed(np.concatenate(sets)))
                    ),
                    pa.array([_sketch(s) for s in sets]),
                ],
                ["doc_id", "shingles", "sketch"],
            )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs `a, b` whose sets share at least `percent` of their union."""
    left, right = (
        sets.select(F.col("doc_id").alias(n), F.col("shingles").alias(f"{n}_set")) for n in "ab"
    )
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return (
        pairs.join(right, "b").join(left, "a").where(100 * shared >= percent * union)
        .select("a", "b")
    )


def _labels(links: DataFrame) -> DataFrame:
    """`doc_id, label` of every set in a link: the smallest one it is tied to."""
    ends = links.select(F.col("a").alias("node"), F.col("a").alias("value")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("value"))
    )
    return component_labels(ends.select("node").distinct(), ends).withColumnRenamed(
        "node", "doc_id"
    )


def _folded(sketches: list[bytes], slots: int) -> np.ndarray:
    """Sketches of `slots` slots or twice as many, as rows of `slots` slots."""
    rows = np.zeros((len(sketches), slots // 64), np.uint64)
    for row, sketch in zip(rows, sketches):
        for half in np.frombuffer(sketch, np.uint64).reshape(-1, len(row)):
            row ^= half
    return rows


def _close_pairs(percent: int, spanning: bool):
    """Pairs of one block or two whose sets are in different groups and may be linked.

    With `spanning`, a pair is left out if earlier ones already join its groups.
    """
    cut = scheme(percent)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        ids, label, size, side = (
            rows[n].to_numpy() for n in ("doc_id", "label", "n_shingles", "side")
        )
        label = label.copy()
        places = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16)
        places = places.reshape(-1, cut.places)
        sketches = rows["sketch"].to_pylist()
        slots = np.array([8 * len(s) for s in sketches])
        two_blocks = side.min() != side.max()
        found = [np.zeros((0, 2), np.int64)]
        # Sets whose slots differ by more than a factor of two differ too much in size.
        for level in np.unique(slots):
            here = np.flatnonzero((slots == level) | (slots == 2 * level))
            bits = _folded([sketches[i] for i in here], level)
            for k in np.flatnonzero(slots[here] == level):
                i = here[k]
                apart = (label[here] != label[i]) & ((slots[here] > level) | (ids[here] > ids[i]))
                if two_blocks:
                    apart &= side[here] != side[i]
                other = np.flatnonzero(apart)
                far = (places[here[other]] != places[i]).sum(axis=1)
                other = other[far <= cut.max_distance]
                total = size[i] + size[here[other]]
                differ = np.bitwise_count(bits[other] ^ bits[k]).sum(axis=1).astype(np.int64)
                differ = np.maximum(differ, np.abs(size[i] - size[here[other]]))
                # The sets share (total - differ) / 2 shingles of (total + differ) / 2.
                able = 100 * (total - differ) >= percent * (total + differ)
                near = here[other[able]]
                if spanning and len(near):
                    near = near[np.argsort(differ[able], kind="stable")]
                    joined, first = np.unique(label[near], return_index=True)
                    near = near[first]
                    label[np.isin(label, joined)] = label[i]
                found.append(
                    np.stack([np.minimum(ids[near], ids[i]), np.maximum(ids[near], ids[i])], axis=1)
                )
        pairs = np.unique(np.concatenate(found), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return close


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """`key, doc_id, members, label` of the keys whose sets are in different groups;
    of keys with the same sets, one."""
    rows = members.where("members > 2").join(_labels(links), "doc_id", "left").select(
        "key", "doc_id", "a", "members", F.coalesce("label", "doc_id").alias("label")
    )
    mixed = (
        rows.groupBy("key", "a", "members")
        .agg(
            F.min("label").alias("least"), F.max("label").alias("most"),
            F.bit_xor(F.xxhash64("doc_id")).alias("who"),
        )
        .where("least <> most")
        .groupBy("a", "members", "who")
        .agg(F.min("key").alias("key"))
    )
    return cut_lineage(rows.drop("a").join(mixed.select("key"), "key"))


def _pairs(rows: DataFrame, facts: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """The pairs `a, b` to confirm, from all pairs of blocks of each key."""
    blocks = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    return (
        rows.join(facts, "doc_id")
        .withColumn("blocks", blocks)
        .withColumn("side", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("side", "other"))
        .withColumn("high", F.greatest("side", "other"))
        .select(
            "key", "low", "high", "side", "doc_id", "label", "n_shingles", "signature", "sketch"
        )
        .groupBy("key", "low", "high")
        .applyInArrow(_close_pairs(percent, spanning), "a long, b long")
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """`doc_id, n_shingles, component_id, kept` of every row of `doc_id, text`.

    Documents are linked if their sets of five-word shingles share at least
    `percent` of their union.  `component_id` is the smallest id that links lead to,
    and `kept` says whether it is the document itself.  A text with fewer words has
    one shingle; null texts and texts without words have none and are linked with
    nothing.  Ids should be unique: rows that repeat one belong together.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    cut = scheme(percent)
    signatures = cut_lineage(
        docs.mapInArrow(
            tidy(_signatures(cut.places)),
            "doc_id long, n_shingles long, sum_a long, sum_b long, signature binary",
        )
    )
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = (
        signatures.where("n_shingles > 0")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    )
    keys = classes.mapInArrow(tidy(_keys(cut)), "doc_id long, key long")
    shared = (
        keys.groupBy("key")
        .agg(F.min("doc_id").alias("a"), F.count("*").alias("members"))
        .where("members > 1")
    )
    members = cut_lineage(keys.join(shared, "key").select("key", "doc_id", "a", "members"))
    candidates = members.select("doc_id").distinct()
    sets = cut_lineage(docs.join(candidates, "doc_id", "left_semi").mapInArrow(
        tidy(_shingles), "doc_id long, shingles array<long>, sketch binary"
    ))
    stars = members.where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct()
    links = cut_lineage(_linked(stars, sets, percent))

    facts = classes.select("doc_id", "n_shingles", "signature").join(
        sets.select("doc_id", "sketch"), "doc_id"
    )
    for spanning in (True, False):
        pairs = _pairs(_apart(members, links), facts, percent, spanning)
        links = cut_lineage(links.unionByName(_linked(pairs, sets, percent)))
    labels = _labels(links)

    of_class = classes.join(labels, "doc_id", "left").select(
        *same, F.coalesce("label", "doc_id").alias("component_id")
    )
    return (
        signatures.join(of_class, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
