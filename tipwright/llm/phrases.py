"""Phrases of two to four words whose words belong together, per language.

Every phrase keys a stripe: a counter of the words that follow it.  Tasks build
stripes of their own texts, and merging adds equal stripes up word by word.  A
merged stripe gives the counts of all longer phrases that start with its phrase,
its total is the phrase's own count, and its largest entries tell whether a longer
phrase stands for it.

Stripes of longer phrases are built only where both shorter phrases inside are
frequent, which a filter of fixed size tells.  It may let others through, and
exact counts then drop them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipwright.llm.workers import tidy
from tipwright.session import work_folder

#: Most words of a phrase.
LONGEST = 4
#: A common phrase has a long stripe, so each is spread over this many parts by
#: the following word.
PARTS = 16
#: Words that a task counts at once, and bytes of text that it splits at once.
TASK_WORDS = 4_000_000
BLOCK = 4 << 20
#: Stripes handed to Spark at once.
SLICE = 50_000
#: The filter of frequent phrases has two to this power bits (16 MB).
FILTER_BITS = 27

#: Ends a piece of text.  No UTF-8 text holds this byte.
BREAK = b"\xff"
LOWER = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r",
    b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10,
)

#: Stripe entries that a task merges at once.
TASK_ENTRIES = 1_000_000
#: Groups in which phrases are ranked before they are ranked together.
RANK_GROUPS = 64

STRIPES = "lang string, prefix string, part int, next array<string>, counts array<int>"


def _words(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Lower-case words of the texts in blocks, with a break after each piece."""
    joined = (BREAK.join(texts) + BREAK).translate(LOWER)
    at = 0
    while at < len(joined):
        end = at + BLOCK
        if end < len(joined):
            ends = [e for e in (joined.find(b" ", end), joined.find(BREAK, end)) if e >= 0]
            end = min(ends)
        yield joined[at:end].replace(BREAK, b" \xff ").split(b" ")
        at = end


class _Texts:
    """Words of one language as numbers; 0 is a break and 1 an empty string."""

    def __init__(self) -> None:
        self.start()

    def start(self, words: list[bytes] = ()) -> None:
        self.numbers: dict[bytes, int] = defaultdict(lambda: len(self.numbers))
        self.blocks: list[np.ndarray] = []
        self.size = 0
        self.add([BREAK] * LONGEST + [b"", *words])

    def add(self, words: list[bytes]) -> None:
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self.blocks.append(found[found != 1])
        self.size += len(self.blocks[-1])


def _hashes(words: list[bytes], lang: str) -> np.ndarray:
    seed = zlib.crc32(lang.encode())
    return np.array([zlib.crc32(word, seed) for word in words], np.uint64)


def _place(hashes: list[np.ndarray]) -> np.ndarray:
    """The filter bit of each phrase, from the hashes of its words."""
    mixed = np.zeros(len(hashes[0]), np.uint64)
    for part in hashes:
        mixed = (mixed + part + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - FILTER_BITS)


def _count(texts: _Texts, lang: str, length: int, frequent: np.ndarray | None) -> pa.Table:
    """The stripes of all phrases of `length` words in the texts."""
    words = list(texts.numbers)
    ids = np.concatenate(texts.blocks)
    columns = [ids[k : len(ids) - length + k] for k in range(length + 1)]
    inside = np.logical_and.reduce([column > 0 for column in columns[:length]])
    if frequent is not None:
        hashes = _hashes(words, lang)[ids]
        bit = _place([hashes[k : len(ids) - length + 1 + k] for k in range(length)])
        known = (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
        inside &= (columns[length] > 0) & known[:-1] & known[1:]
    columns = [column[inside] for column in columns]

    # Number the phrases, then count each with the word after it.
    prefix, firsts = columns[0], [np.arange(len(words))]
    for column in columns[1:length]:
        pairs, prefix = np.unique(prefix * len(words) + column, return_inverse=True)
        firsts = [first[pairs // len(words)] for first in firsts] + [pairs % len(words)]
    part = np.array([zlib.crc32(word) % PARTS for word in words])
    after = columns[length]
    cells, counts = np.unique(
        (prefix * PARTS + part[after]) * len(words) + after, return_counts=True
    )
    stripes, starts = np.unique(cells // len(words), return_index=True)
    words[0] = b""
    strings = pa.array(words, pa.binary()).cast(pa.string())
    phrase = pc.binary_join_element_wise(
        *(strings.take(pa.array(first[stripes // PARTS])) for first in firsts), " "
    )
    ends = pa.array(np.append(starts, len(cells)), pa.int32())
    return pa.table({
        "lang": pa.repeat(lang, len(stripes)),
        "prefix": phrase,
        "part": pa.array(stripes % PARTS, pa.int32()),
        "next": pa.ListArray.from_arrays(ends, strings.take(pa.array(cells % len(words)))),
        "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
    })


def _add_up(tables: list[pa.Table]) -> pa.Table:
    """Entries of equal stripes and words as one."""
    keys = ["key", "lang", "prefix", "next"]
    merged = pa.concat_tables(tables).group_by(keys).aggregate([("count", "sum")])
    return merged.rename_columns([*keys, "count"])


def _merge(least: int, totals: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merges stripes that come ordered by `key`, and keeps their frequent entries.

    The total of a stripe comes first, as an entry without a word."""

    def kept(entries: pa.Table) -> Iterator[pa.RecordBatch]:
        if totals:
            names = ["lang", "prefix"]
            total = entries.group_by(names).aggregate([("count", "sum")])
            nothing = pa.nulls(len(total), pa.string())
            yield from pa.table(
                [total["lang"], total["prefix"], nothing, total["count_sum"]], [*names, "next", "count"]
            ).to_batches(SLICE)
        frequent = pc.and_(pc.greater_equal(entries["count"], least), pc.not_equal(entries["next"], ""))
        yield from entries.filter(frequent).drop_columns(["key"]).to_batches(SLICE)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, limit = [], 0, TASK_ENTRIES
        for batch in batches:
            row = pc.list_parent_indices(batch["next"])
            columns = {name: batch[name].take(row) for name in ("key", "lang", "prefix")}
            columns["next"] = batch["next"].flatten()
            columns["count"] = batch["counts"].flatten().cast(pa.int64())
            held.append(pa.table(columns))
            size += len(row)
            if size >= limit:
                merged = _add_up(held)
                going_on = pc.equal(merged["key"], batch["key"][-1])
                yield from kept(merged.filter(pc.invert(going_on)))
                held = [merged.filter(going_on)]
                size = len(held[0])
                limit = max(TASK_ENTRIES, 2 * size)
        if held:
            yield from kept(_add_up(held))

    return merge


def _stripes(
    texts: DataFrame, length: int, least: int, task_words: int, frequent: np.ndarray | None = None
) -> DataFrame:
    """Frequent entries of the stripes of all phrases of `length` words: `lang,
    prefix, next, count`.

    Stripes of single words also give their totals, one for each part, with a null
    `next`.  They count the ends of pieces as well, as an empty word."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, _Texts] = defaultdict(_Texts)
        for batch in batches:
            by_lang = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_lang[lang].append(text)
            del batch
            for lang in list(by_lang):
                for words in _words(by_lang.pop(lang)):
                    held[lang].add(words)
                    if held[lang].size >= task_words:
                        yield from _count(held[lang], lang, length, frequent).to_batches(SLICE)
                        # Phrases may go on in the next block.
                        names = list(held[lang].numbers)
                        last = np.concatenate(held[lang].blocks)[-length:]
                        held[lang].start([names[i] for i in last])
                if sum(t.size for t in held.values()) >= task_words:
                    for other in list(held):
                        yield from _count(held.pop(other), other, length, frequent).to_batches(SLICE)
        for lang in list(held):
            yield from _count(held.pop(lang), lang, length, frequent).to_batches(SLICE)

    return (
        texts.mapInArrow(tidy(build), STRIPES)
        .select(F.xxhash64("lang", "prefix", "part").alias("key"), "lang", "prefix", "next", "counts")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            tidy(_merge(least, length == 1)), "lang string, prefix string, next string, count long"
        )
    )


def _frequent_filter(phrases: DataFrame) -> np.ndarray:
    """A bit array of fixed size that knows every one of the phrases."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist())
            hashes = [_hashes(phrase.encode().split(b" "), lang) for lang, phrase in rows]
            if hashes:
                bit = _place(list(np.array(hashes).T)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(bit)], ["bit"])

    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    merged = (
        phrases.select("lang", "phrase").mapInArrow(places, "bit long")
        .groupBy((F.col("bit") / 8).cast("int").alias("byte"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(bit % 8 AS int))")).alias("set"))
        .toArrow()
    )
    bits[merged["byte"].to_numpy()] = merged["set"].to_numpy()
    return bits


def _cut(phrase: Column, first: Column | int, words: Column | int) -> Column:
    return F.array_join(F.slice(phrase, first, words), " ")


def count_phrases(
    docs: DataFrame, least: int = 30, task_words: int = TASK_WORDS
) -> DataFrame:
    """`lang, phrase, words, count` of all words, and of all phrases of two to four
    words that occur at least `least` times in their language."""
    spark = docs.sparkSession
    folder = work_folder(spark, "phrases")
    texts = docs.where(F.col("text").isNotNull()).select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.col("text").cast("string").cast("binary").alias("text"),
    )
    filled = None
    counted = []
    for length in range(1, LONGEST):
        path = f"{folder}/{length}"
        _stripes(texts, length, least, task_words, filled).write.parquet(path)
        stripes = spark.read.parquet(path)
        if length == 1:
            words = stripes.where(F.col("next").isNull()).groupBy("lang", "prefix")
            counted.append(words.agg(F.sum("count").alias("count")).select(
                "lang", F.col("prefix").alias("phrase"), F.lit(1).alias("words"), "count"
            ))
        longer = stripes.where(F.col("next").isNotNull()).select(
            "lang", F.concat_ws(" ", "prefix", "next").alias("phrase"),
            F.lit(length + 1).alias("words"), "count",
        )
        counted.append(longer)
        if length + 1 < LONGEST:
            filled = _frequent_filter(longer)
    out = counted[0]
    for more in counted[1:]:
        out = out.unionByName(more)
    return out


def collocations(
    docs: DataFrame, least: int = 30, subsumed_percent: int = 80, top: int = 2000,
    task_words: int = TASK_WORDS,
) -> DataFrame:
    """The `top` phrases of every language whose words go together best.

    Returns `lang, rank, phrase, a, l, r, n, score`.  Texts are lower-cased (A to
    Z), split into pieces at punctuation and line ends, and those into words at
    spaces and tabs.  `a` counts the phrase, `l` and `r` the parts before and after
    the cut at which they go together least, `n` all words of the language, and
    `score` is 2,000,000 a / (l + r).  A phrase is left out if one longer phrase
    accounts for `subsumed_percent` of its places.

    Rows with a null `lang` have the language `und`; null and empty texts add
    nothing.  Repeated rows count each time.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "phrase-counts")
    count_phrases(docs, least, task_words).write.parquet(folder)
    counted = spark.read.parquet(folder)
    totals = counted.where("words = 1").groupBy("lang").agg(F.sum("count").alias("n"))
    known = counted.where(F.col("count") >= least).select("lang", "phrase", "count")
    found = (
        counted.where("words > 1")
        .withColumnRenamed("count", "a")
        .withColumn("split", F.split("phrase", " "))
    )
    # Only phrases longer by one word matter: any longer one holds one of them.
    inside = F.explode(F.array(
        _cut(F.col("split"), 1, F.col("words") - 1), _cut(F.col("split"), 2, F.col("words") - 1)
    ))
    largest = (
        found.where("words > 2").select("lang", inside.alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    kept = found.join(largest, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < subsumed_percent * F.col("a"), F.lit(True))
    )
    cuts = kept.select(
        "lang", "phrase", "a", "split", "words",
        F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"),
    ).select(
        "lang", "phrase", "a", "k",
        _cut(F.col("split"), 1, F.col("k")).alias("left"),
        _cut(F.col("split"), F.col("k") + 1, F.col("words") - F.col("k")).alias("right"),
    )
    part = lambda side, name: known.select(
        "lang", F.col("phrase").alias(side), F.col("count").alias(name)
    )
    score = F.expr("cast(2000000 AS decimal(10)) * cast(a AS decimal(20)) div (l + r)")
    worst = (
        cuts.join(part("left", "l"), ["lang", "left"])
        .join(part("right", "r"), ["lang", "right"])
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    for rows in (Window.partitionBy("lang", group), Window.partitionBy("lang")):
        worst = worst.withColumn("rank", F.row_number().over(rows.orderBy(*order)))
        worst = worst.where(F.col("rank") <= top)
    return worst.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )
