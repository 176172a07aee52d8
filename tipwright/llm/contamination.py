"""Training documents that hold passages of a benchmark, also edited ones.

Short word n-grams tie a document to a test item, where they are rare among documents.
Around those seeds the item is aligned with the document's words by the Smith-Waterman
algorithm, so replaced, added and dropped words only lower the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwright.llm.bytehash import Words, mix, signed, text_blocks, word_grams, words
from tipwright.llm.workers import tidy
from tipwright.session import cut_lineage

#: Words of the shortest seeds, and how often that doubles for longer ones.
SEED_WORDS, LEVELS = 3, 3
#: An n-gram is rare if at most so many documents hold it.
RARE_DOCS = 50
#: One that is not serves all the same if at least one in so many documents that hold it
#: also hold the item's words beside it: these are copies of the item.
COPIES_AMONG = 20
#: An item is found in a document from this share of its best possible score.
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Documents' n-grams first pass a filter of `2 ** FILTER_BITS` bits.
FILTER_BITS = 24


def _filter(seeds: DataFrame) -> np.ndarray:
    """The seeds' leading bits as set bits of a byte array, whose size is fixed; a
    seed's bit is always set."""
    place = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    parts = (
        seeds.select(place.alias("place"))
        .groupBy(F.shiftright("place", 6).alias("part"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 AS int))")).alias("bits"))
    )
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for r in parts.toLocalIterator():
        out[r.part] = r.bits
    return out.view(np.uint8)


def _passes(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    place = grams >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).view(bool)


def _levels(w: Words, bits: np.ndarray | None = None):
    """For each length of seeds: the n-grams of a block, the place of their first word,
    and their text.  With a filter, only n-grams whose every part passes it."""
    grams, at = word_grams(w, SEED_WORDS)
    text = np.searchsorted(w.first, at, side="right") - 1
    for level in range(LEVELS):
        if bits is not None:
            passed = _passes(bits, grams)
            grams, at, text = grams[passed], at[passed], text[passed]
        yield level, grams, at, text
        # Two side by side make one of twice the words.
        beside = np.searchsorted(at, at + (SEED_WORDS << level))
        beside = np.minimum(beside, len(at) - 1)
        pair = (at[beside] == at + (SEED_WORDS << level)) & (text[beside] == text)
        grams = mix(mix(grams[pair]) + grams[beside[pair]])
        at, text = at[pair], text[pair]


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            w = words(block)
            for level, grams, at, item in _levels(w):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["item_id"].take(pa.array(block.first + item)),
                        pa.array(np.diff(w.first)[item].astype(np.int32)),
                        pa.array(np.full(len(at), level, np.int32)), pa.array(signed(grams)),
                        pa.array((at - w.first[item]).astype(np.int32)),
                    ],
                    ["item_id", "item_words", "level", "seed", "item_at"],
                )


def _holders(bits: np.ndarray):
    """How many documents of a block hold each n-gram."""

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                for _, grams, _, text in _levels(words(block), bits):
                    order = np.lexsort((text, grams))
                    grams, text = grams[order], text[order]
                    new = np.ones(len(grams), bool)
                    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
                    seeds, docs = np.unique(grams[new], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signed(seeds)), pa.array(docs.astype(np.int64))], ["seed", "docs"]
                    )

    return holders


def _choose(item: pa.Table) -> pa.Table:
    """The n-grams of one item that serve as seeds; `docs` says how many documents hold
    each, and those that none holds are absent."""
    level, at, docs = (item[n].to_numpy() for n in ("level", "item_at", "docs"))
    n_words = item["item_words"][0].as_py()
    held = np.zeros((LEVELS + 1, n_words), np.int64)
    held[level, at] = docs
    chosen = np.zeros(len(at), bool)
    known = np.zeros(n_words + 1, np.int64)  # words before which a chosen seed begins
    for k in range(LEVELS):
        size = SEED_WORDS << k
        here = np.flatnonzero(level == k)
        copies = np.zeros(len(here), np.int64)
        for back in range(min(size, n_words - 1) + 1):
            copies = np.maximum(copies, np.where(at[here] >= back, held[k + 1, at[here] - back], 0))
        fits = (docs[here] <= RARE_DOCS) | (docs[here] <= COPIES_AMONG * copies)
        if n_words < 2 * size or k == LEVELS - 1:
            fits[:] = True  # the item has no longer ones
        # Documents with a chosen part of an n-gram are found without it.
        last = np.minimum(at[here] + size // 2 + 1, n_words)
        fits &= known[last] == known[at[here]]
        chosen[here[fits]] = True
        begins = np.zeros(n_words, np.int64)
        begins[at[chosen]] = 1
        known[1:] = np.cumsum(begins)
    return item.filter(pa.array(chosen)).select(["item_id", "item_words", "seed", "item_at"])


def choose_seeds(texts: DataFrame, items: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """`item_id, item_words, seed, item_at` of the n-grams that tie documents to items, and
    the filter for the n-grams of all items.

    Where an n-gram of an item is common among documents, longer ones take its place.
    One that is common because the item itself was copied often stays.
    """
    grams = items.mapInArrow(
        _item_seeds, "item_id long, item_words int, level int, seed long, item_at int"
    )
    bits = _filter(grams)
    docs = texts.select("text").mapInArrow(tidy(_holders(bits)), "seed long, docs long")
    counted = grams.join(docs.groupBy("seed").agg(F.sum("docs").alias("docs")), "seed")
    seeds = counted.groupBy("item_id").applyInArrow(
        _choose, "item_id long, item_words int, seed long, item_at int"
    )
    return cut_lineage(seeds), bits


def _document_hits(every: np.ndarray, chosen: np.ndarray):
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                w = words(block)
                for _, grams, at, doc in _levels(w, every):
                    keep = _passes(chosen, grams)
                    grams, at, doc = grams[keep], at[keep], doc[keep]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["doc_id"].take(pa.array(block.first + doc)),
                            pa.array(signed(grams)),
                            pa.array((at - w.first[doc]).astype(np.int32)),
                        ],
                        ["doc_id", "seed", "doc_at"],
                    )

    return hits


def alignment_scores(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each pair of word sequences.

    All pairs advance together, one word of `b` at a time.  A gap within a row is
    a running maximum, since each further gap costs the same.
    """
    if not a:
        return np.zeros(0, np.int64)
    width, height = max(map(len, a)), max(map(len, b))
    left = np.zeros((len(a), width), np.uint64)
    right = np.ones((len(a), height), np.uint64)  # filling never equals filling
    for i, (x, y) in enumerate(zip(a, b)):
        left[i, : len(x)] = x | np.uint64(2)
        right[i, : len(y)] = y | np.uint64(2)
    slope = -GAP * np.arange(width + 1)
    row = np.zeros((len(a), width + 1), np.int64)
    best = np.zeros(len(a), np.int64)
    for j in range(height):
        step = np.where(left == right[:, j, None], MATCH, MISMATCH)
        new = np.zeros_like(row)
        np.maximum(row[:, :-1] + step, row[:, 1:] + GAP, out=new[:, 1:])
        np.maximum(new, 0, out=new)
        row = np.maximum.accumulate(new + slope, axis=1) - slope
        np.maximum(best, row.max(axis=1), out=best)
    return best


def _split_words(column: pa.Array) -> list[np.ndarray]:
    out = []
    for block in text_blocks(column):
        w = words(block)
        out += [w.hash[a:b] for a, b in zip(w.first, w.first[1:])]
    return out


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, passages = _split_words(batch["item_text"]), _split_words(batch["passage"])
        share = np.zeros(len(items))
        longest = np.array([max(len(x), len(y)) for x, y in zip(items, passages)], np.int64)
        order = np.argsort(longest)
        start = 0
        while start < len(order):  # pairs of like length, so that a long one delays no others
            end = np.searchsorted(longest[order], 2 * longest[order[start]] + 8, side="right")
            part = order[start : min(end, start + 512)]
            best = alignment_scores([items[i] for i in part], [passages[i] for i in part])
            share[part] = best / [MATCH * max(1, len(items[i])) for i in part]
            start += len(part)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["item_id"], batch["first_word"], pa.array(share)],
            ["doc_id", "item_id", "first_word", "score"],
        )


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the words around the seeds out of each text."""
    for batch in batches:
        rows: dict[str, list] = {n: [] for n in ("doc_id", "item_id", "first_word", "passage")}
        regions, ids = batch["regions"].to_pylist(), batch["doc_id"].to_pylist()
        for block in text_blocks(batch["text"]):
            w = words(block)
            for i in range(len(block)):
                lo, hi = w.first[i], w.first[i + 1]
                for r in regions[block.first + i]:
                    a = lo + max(0, r["low"])
                    b = min(hi, lo + r["high"])
                    rows["doc_id"].append(ids[block.first + i])
                    rows["item_id"].append(r["item_id"])
                    rows["first_word"].append(int(a - lo))
                    rows["passage"].append(block.data[w.start[a] : w.end[b - 1]].tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(rows["doc_id"], pa.int64()), pa.array(rows["item_id"], pa.int64()),
                pa.array(rows["first_word"], pa.int32()), pa.array(rows["passage"], pa.binary()),
            ],
            list(rows),
        )


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`doc_id, item_id, score, first_word`: each test item found in a document.

    `score` is the alignment score as a share of that of a full copy, and
    `first_word` the place in the document where the aligned passage begins.

    An item is looked for by three words in a row that it keeps and few documents hold.
    Where all are common, six or twelve in a row must be left (see `choose_seeds`).  An
    item with fewer than `SEED_WORDS` words has one seed, all its words; documents count as holding it
    only if they have no other words.  Upper and lower case are the same.  Null and
    empty texts match nothing; repeated rows count once.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), F.lower("text").alias("text")
    ).where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    seeds, every = choose_seeds(texts, items)
    hits = texts.mapInArrow(
        tidy(_document_hits(every, _filter(seeds))), "doc_id long, seed long, doc_at int"
    )
    # Where the item would begin in the document; seeds of one copy agree nearly.
    found = hits.join(seeds, "seed").select(
        "doc_id", "item_id", "item_words",
        (F.col("doc_at") - F.col("item_at")).alias("begins"),
    )
    step = F.greatest(F.col("item_words"), F.lit(8))
    regions = found.groupBy(
        "doc_id", "item_id", "item_words", F.floor(F.col("begins") / step).alias("cell")
    ).agg(F.min("begins").alias("first"), F.max("begins").alias("final"))
    margin = F.ceil(F.col("item_words") / 2)
    regions = regions.groupBy("doc_id").agg(
        F.collect_list(
            F.struct(
                "item_id",
                (F.col("first") - margin).cast("int").alias("low"),
                (F.col("final") + F.col("item_words") + margin).cast("int").alias("high"),
            )
        ).alias("regions")
    )
    passages = texts.join(regions, "doc_id").mapInArrow(
        tidy(_passages), "doc_id long, item_id long, first_word int, passage binary"
    )
    scored = passages.join(
        items.select("item_id", F.col("text").alias("item_text")), "item_id"
    ).mapInArrow(tidy(_align), "doc_id long, item_id long, first_word int, score double")
    best = F.max(F.struct("score", (-F.col("first_word")).alias("at")))
    return (
        scored.where(F.col("score") >= MIN_SCORE)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.score", (-F.col("best.at")).alias("first_word"))
    )
