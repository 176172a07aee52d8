"""Removal of passages that already stand earlier in the corpus.

A byte goes if a string of `WIDTH` bytes covers it that also starts earlier.  Every
such string holds an anchor: its short substring with the smallest hash.  Equal
strings have equal anchors, so only anchors that occur twice matter.  Each of those is
sent with the bytes around it to the task that has all its copies, where suffix
sorting tells which strings repeat earlier ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwright.llm.bytehash import PrefixHash, TextBlock, mix, signed, text_blocks
from tipwright.llm.suffixes import (
    common_extension, longest_shared, repeats_earlier, same_bytes,
)
from tipwright.llm.workers import tidy

#: Bytes of a repeated string, and of its anchor.
WIDTH, ANCHOR = 100, 36
#: Bytes before an anchor that a string with it can begin.
REACH = WIDTH - ANCHOR
#: Documents with one anchor that a task compares with each other.
BLOCK_COPIES = 20_000
#: Bytes of copies compared at once.
CHUNK_BYTES = 1 << 20
#: Bytes of text hashed at once, so that the arrays stay in the processor's cache.
HASHED_BYTES = 1 << 18


def _sliding(ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """`ufunc` over each `width` consecutive values."""
    out, span = values, 1
    while span * 2 <= width:
        out = ufunc(out[:-span], out[span:])
        span *= 2
    n = len(values) - width + 1
    return ufunc(out[:n], out[width - span : width - span + n]) if span < width else out


def _anchors(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, hash and text number of every anchor of a block."""
    size = len(block.data)
    none = np.zeros(0, np.int64)
    if size < WIDTH:
        return none, none.view(np.uint64), none
    hashes = PrefixHash(block.data).windows(ANCHOR)
    lowest = _sliding(np.minimum, hashes, REACH + 1)
    for end in block.ends:  # strings do not run over a text's end
        lowest[max(0, end - WIDTH + 1) : end] = 0
    # An anchor is the lowest of some string that holds it.
    gap = np.zeros(REACH, np.uint64)
    highest = _sliding(np.maximum, np.concatenate([gap, lowest, gap]), REACH + 1)
    at = np.flatnonzero((highest == hashes) & (hashes > 0))
    return at, hashes[at], np.searchsorted(block.starts, at, side="right") - 1


def _anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct anchors, and whether it holds them twice."""
    for batch in batches:
        for block in text_blocks(batch["text"], HASHED_BYTES):
            _, keys, text = _anchors(block)
            order = np.lexsort((keys, text))
            keys, text = keys[order], text[order]
            new = np.flatnonzero(
                np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])][: len(keys)]
            )
            copies = np.diff(np.r_[new, len(keys)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(block.first + text[new])),
                    pa.array(signed(keys[new])), pa.array(copies > 1),
                ],
                ["doc_id", "key", "twice"],
            )


COPIES = "key long, blocks int, doc_id long, at int, left int, around binary"


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated anchors of each document with the bytes around them.

    Of copies that agree in all these bytes, a task sends the first one it meets in
    document order; for the others, which only repeat it, `around` is null and `left`
    the number of bytes that go.
    """
    for batch in batches:
        wanted = batch["anchors"]
        offsets = wanted.offsets.to_numpy()
        keys, blocks = (wanted.values.field(n).to_numpy() for n in ("key", "blocks"))
        for block in text_blocks(batch["text"], HASHED_BYTES):
            at, found, text = _anchors(block)
            low, high = offsets[block.first], offsets[block.first + len(block)]
            owner = np.repeat(
                np.arange(len(block)), np.diff(offsets[block.first : block.first + len(block) + 1])
            )
            tag = lambda key, text: mix(key ^ mix(text.astype(np.uint64) + np.uint64(1)))
            asked = tag(keys[low:high].view(np.uint64), owner)
            order = np.argsort(asked)
            place = np.searchsorted(asked[order], have := tag(found, text))
            place = np.minimum(place, max(0, len(order) - 1))
            hit = np.flatnonzero(asked[order[place]] == have) if len(order) else place[:0]
            if not len(hit):
                continue
            split = blocks[low:high][order[place[hit]]]
            at, found, text = at[hit], found[hit], text[hit]
            begin = np.maximum(at - REACH, block.starts[text])
            end = np.minimum(at + WIDTH, block.ends[text])
            ids = batch["doc_id"].to_numpy()[block.first + text]
            whole = mix(PrefixHash(block.data).ranges(begin, end)) + (at - begin).astype(np.uint64)
            order = np.lexsort((at, ids, whole))
            again = np.r_[False, whole[order[1:]] == whole[order[:-1]]]
            first = order[np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))]
            size = end - begin
            again &= (size[order] == size[first]) & (size[order] >= WIDTH)
            check = np.flatnonzero(again)
            again[check] = same_bytes(
                block.data, begin[order[check]], begin[first[check]], size[order[check]]
            )
            sent, known = order[~again], order[again]
            data = block.data.tobytes()
            around = [data[a:b] for a, b in zip(begin[sent], end[sent])] + [None] * len(known)
            every = np.concatenate([sent, known])
            left = np.concatenate([(at - begin)[sent], size[known]])
            place = np.concatenate([at[sent], begin[known]]) - block.starts[text[every]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(signed(found[every])), pa.array(split[every]),
                    pa.array(ids[every]), pa.array(place.astype(np.int32)),
                    pa.array(left.astype(np.int32)), pa.array(around, pa.binary()),
                ],
                ["key", "blocks", "doc_id", "at", "left", "around"],
            )


def _repeated_spans(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, starts and ends of what repeats earlier text, among whole groups of
    copies in the order of group, document and place."""
    doc, place, left = (rows[n].to_numpy() for n in ("doc_id", "at", "left"))
    groups = np.stack([rows[n].to_numpy() for n in ("key", "low", "high")])
    around = rows["around"].combine_chunks().cast(pa.large_binary())
    ends = np.frombuffer(around.buffers()[1], np.int64)[around.offset :][: len(doc) + 1]
    data = np.frombuffer(around.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    begin, end = ends[:-1], ends[1:]
    text = PrefixHash(data)
    group = np.cumsum(np.r_[False, (groups[:, 1:] != groups[:, :-1]).any(axis=0)])
    # The furthest and nearest start of a repeated string before the anchor.
    far, near = np.full(len(doc), -1), np.full(len(doc), WIDTH)

    # Copies that agree in all bytes around the anchor.
    whole = text.ranges(begin, end)
    order = np.lexsort((np.arange(len(doc)), whole, left, group))
    same = lambda x: x[order[1:]] == x[order[:-1]]
    again = np.r_[False, same(group) & same(whole) & same(left) & same(end - begin)]
    first = order[np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))]
    again[again] = same_bytes(
        data, begin[order[again]], begin[first[again]], (end - begin)[order[again]]
    )
    known = order[again]
    fits = known[(end - begin)[known] >= WIDTH]
    far[fits], near[fits] = left[fits], WIDTH - (end - begin - left)[fits]
    kinds = np.sort(order[~again])

    # How far the others agree with the first copy of the group.
    g = group[kinds]
    head = kinds[np.searchsorted(g, g)]
    anchor = begin + left
    right = end - anchor
    rest = head != kinds
    kinds, head = kinds[rest], head[rest]
    a, b = anchor[kinds], anchor[head]
    back = common_extension(text, a, b, np.minimum(left[kinds], left[head]), back=True)
    on = common_extension(text, a, b, np.minimum(right[kinds], right[head]))
    sure = same_bytes(data, a - back, b - back, back + on) & (back + on >= WIDTH)
    far[kinds[sure]] = back[sure]
    near[kinds[sure]] = np.maximum(0, WIDTH - on[sure])

    # Strings that the first copy does not have may repeat one another, as far as
    # some other copy agrees before and after the anchor.
    g = group[kinds]
    filled = np.concatenate([data, np.zeros(WIDTH, np.uint8)])
    after = longest_shared(PrefixHash(filled), filled, anchor[kinds], g, WIDTH)
    filled = np.concatenate([data[::-1], np.zeros(WIDTH, np.uint8)])
    prior = longest_shared(PrefixHash(filled), filled, len(data) - anchor[kinds], g, REACH)
    low = WIDTH - np.minimum(after, right[kinds])
    high = np.minimum(prior, left[kinds])
    count = np.maximum(0, high - low + 1)
    who = np.repeat(np.arange(len(kinds)), count)
    before = np.arange(len(who)) - np.repeat(np.cumsum(count) - count, count) + low[who]
    who = kinds[who]
    other = (before > far[who]) | (before < near[who])
    who, before = who[other], before[other]
    segment = group[who] * (REACH + 1) + before
    order = np.argsort(segment, kind="stable")
    who, before, segment = who[order], before[order], segment[order]
    alone = np.r_[True, segment[1:] != segment[:-1]] & np.r_[segment[1:] != segment[:-1], True]
    who, before, segment = who[~alone[: len(who)]], before[~alone[: len(who)]], segment[~alone[: len(who)]]
    found = repeats_earlier(text, data, anchor[who] - before, segment, WIDTH)
    np.maximum.at(far, who[found], before[found])
    np.minimum.at(near, who[found], before[found])

    hit = np.flatnonzero(far >= 0)
    return doc[hit], place[hit] - far[hit], place[hit] - near[hit] + WIDTH


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans from sorted copies; whole groups are compared, some of them at once."""
    names = ["doc_id", "begins", "ends"]
    kept: list[pa.RecordBatch] = []
    size = 0

    def spans(table: pa.Table) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(x.astype(np.int64)) for x in _repeated_spans(table)], names
        )

    for batch in batches:
        known = batch.filter(batch["around"].is_null())
        if known.num_rows:
            start = known["at"].to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [known["doc_id"], pa.array(start), pa.array(start + known["left"].to_numpy())],
                names,
            )
        batch = batch.filter(batch["around"].is_valid())
        if not batch.num_rows:
            continue
        kept.append(batch)
        size += batch["around"].nbytes
        if size >= CHUNK_BYTES:
            table = pa.Table.from_batches(kept)
            key = table["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))  # the last group may go on
            if cut:
                yield spans(table.slice(0, cut))
            kept = table.slice(cut).to_batches()
            size = sum(b["around"].nbytes for b in kept)
    if kept:
        yield spans(pa.Table.from_batches(kept))


def _whole_copies(texts: DataFrame) -> DataFrame:
    """`doc_id, begins, ends` of texts that equal an earlier document's, all of which
    goes.  Only digests are grouped."""
    size = F.octet_length("text").cast("long")
    digests = texts.select("doc_id", size.alias("ends"), F.sha2("text", 256).alias("digest"))
    digests = digests.where(F.col("ends") >= WIDTH)
    first = (
        digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return digests.join(first, "digest").where("doc_id <> first").select(
        "doc_id", F.lit(0).cast("long").alias("begins"), "ends"
    )


def repeated_spans(texts: DataFrame) -> DataFrame:
    """`doc_id, begins, ends` (bytes) of text that repeats earlier text; spans overlap."""
    anchors = texts.mapInArrow(tidy(_anchor_keys), "doc_id long, key long, twice boolean")
    repeated = (
        anchors.groupBy("key")
        .agg(F.count("*").alias("holders"), F.max("twice").alias("twice"))
        .where("holders > 1 OR twice")
        .select("key", F.ceil(F.col("holders") / BLOCK_COPIES).cast("int").alias("blocks"))
    )
    wanted = (
        anchors.select("doc_id", "key").join(repeated, "key")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("key", "blocks")).alias("anchors"))
    )
    copies = texts.join(wanted, "doc_id").select("doc_id", "text", "anchors").mapInArrow(
        tidy(_copies), COPIES
    )
    # Very common anchors are compared block by block, in every pair of blocks.
    side = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    partners = F.when(
        F.col("around").isNotNull(), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(F.lit(0)))
    # What is known already needs no comparison and goes anywhere.
    known = F.col("around").isNull()
    anywhere = F.hash("doc_id", "at")
    paired = (
        copies.withColumn("side", side)
        .withColumn("other", F.explode(partners))
        .select(
            "key", F.when(known, anywhere).otherwise(F.least("side", "other")).alias("low"),
            F.greatest("side", "other").alias("high"), "doc_id", "at", "left", "around",
        )
    )
    order = ["key", "low", "high"]
    return (
        paired.repartition(*order)
        .sortWithinPartitions(*order, "doc_id", "at")
        .mapInArrow(tidy(_compare), "doc_id long, begins long, ends long")
    )


def _whole_characters(data: np.ndarray, begins: int, ends: int) -> tuple[int, int]:
    """The span `begins, ends` widened to the characters that it cuts."""
    inside = lambda at: 0 < at < len(data) and data[at] & 0xC0 == 0x80
    for _ in range(3):
        begins -= inside(begins)
        ends += inside(ends)
    return begins, ends


def _remaining(keep_text: bool, whole_characters: bool):
    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["spans"].to_pylist()
            for block in text_blocks(batch["text"]):
                out = []
                for i in range(len(block)):
                    data = block.data[block.starts[i] : block.ends[i]]
                    merged: list[list[int]] = []
                    for s in sorted((s["begins"], s["ends"]) for s in spans[block.first + i] or ()):
                        if merged and s[0] <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], s[1])
                        else:
                            merged.append(list(s))
                    edges = [0, *(e for s in merged for e in s), len(data)]
                    rest = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]))
                    row = [len(data), len(data) - len(rest), len(merged)]
                    row.append(hashlib.sha256(rest).hexdigest())
                    if whole_characters and merged:
                        wide = (_whole_characters(data, *s) for s in merged)
                        edges = [0, *(e for s in wide for e in s), len(data)]
                        rest = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]))
                    out.append([*row, rest if keep_text else None])
                columns = [pa.array(c) for c in zip(*out)]
                columns[4] = columns[4].cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, len(block)), *columns],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                )

    return remaining


def remove_repeated_text(
    docs: DataFrame, keep_text: bool = True, whole_characters: bool = False
) -> DataFrame:
    """Every row of `doc_id, text` without the passages that stand earlier.

    Returns `doc_id, n_bytes, n_removed, n_spans, kept_sha256` and, with `keep_text`,
    the remaining bytes as `kept`.  A passage can begin or end within a character; with
    `whole_characters`, `kept` is without the other bytes of that character too, which
    the counts and the digest leave out of account.  Earlier is a smaller `doc_id` or, in one document,
    an earlier start.  What repeats is judged on the texts as they are, not on what is
    left.  Null texts are empty.  Ids must be unique and not null.
    """
    docs = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    texts = docs.repartition("doc_id")  # all joins below use this one shuffle
    copies = _whole_copies(docs)
    # Not an anti join, which the optimizer would move below the shuffle.
    marked = texts.join(copies.select("doc_id", F.col("ends").alias("copied")), "doc_id", "left")
    spans = (
        repeated_spans(marked.where("copied IS NULL").drop("copied"))
        .unionByName(copies)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("begins", "ends")).alias("spans"))
    )
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        tidy(_remaining(keep_text, whole_characters)),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
    )
