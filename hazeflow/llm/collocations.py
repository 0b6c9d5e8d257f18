"""Finds phrases whose words stand together more often than their own frequencies explain.

Words become numbers, and runs of two or three of them packed keys.  Counting quotient filters
hold those: an invertible permutation spreads the keys evenly, one part of a key is its slot and
the rest is stored in full, so nothing is lost.  Each task sends sorted filters, cut by ranges of
slots; each range is merged by one task, which turns frequent keys back into words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeflow.llm.graph import stored
from hazeflow.llm.hashes import mixed

LEAST = 10  # occurrences of a phrase
PERCENT = 50  # of a phrase's occurrences inside a longer one, from which it's left out
TOP = 2000  # phrases of a language
BREAK = re.compile(rb"[.,;:!?\n-\r]+")
PAGE_BYTES = 4 << 20  # text that shares one list of words
KEYS = 4 << 20  # held by a task before it makes or merges a filter
SALTS = 64  # parts of a language that are ranked apart first


# ---- texts as numbered words

class Page:
    """Texts of one language as numbers of their different words; zero stands between pieces."""

    def __init__(self):
        self.words = defaultdict(count(1).__next__, {b".": 0})
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        found = BREAK.sub(b" . ", text.lower() + b".").split()
        self.parts.append(np.fromiter(map(self.words.__getitem__, found), np.uint32, len(found)))
        self.size += len(text) + 1


def pages(docs: DataFrame, lang: str, text: str) -> DataFrame:
    """All texts as pages: ``page``, ``lang``, ``words``, ``counts`` and ``numbers``, the words in order."""
    names = ["page", "lang", "words", "counts", "numbers"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ids, opened = count(TaskContext.get().partitionId() << 32), defaultdict(Page)

        def closed(key: str) -> pa.RecordBatch:
            page = opened.pop(key)
            numbers, words = np.concatenate(page.parts), list(page.words)[1:]
            counts = np.bincount(numbers, minlength=len(words) + 1)[1:]
            columns = (next(ids), key, pa.array(words, pa.binary()).cast(pa.string()).to_pylist(), counts, numbers.tobytes())
            return pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], names=names)

        total = 0
        for batch in batches:
            for key, t in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                page = opened[key]
                page.add(t.as_py())
                total += len(t.as_py())
                if page.size > PAGE_BYTES:
                    total -= page.size
                    yield closed(key)
                elif total > 8 * PAGE_BYTES:
                    yield from map(closed, list(opened))
                    total = 0
        yield from map(closed, list(opened))

    source = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")), F.col(f"`{text}`").cast("string").alias("text"))
    return source.where("text <> ''").mapInArrow(
        number, "page bigint, lang string, words array<string>, counts array<bigint>, numbers binary")


def numbered(words: DataFrame) -> DataFrame:
    """Stored rows with an ``id`` from one on, without gaps."""
    sizes = dict(words.groupBy(F.spark_partition_id()).count().collect())
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))]).tolist()
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return words.withColumn("id", F.array(*map(F.lit, before))[F.spark_partition_id()] + within + 1)


# ---- counting quotient filters

def scrambled(a: np.ndarray, b: np.ndarray, c: np.ndarray, bits: int, back: bool = False) -> tuple[np.ndarray, ...]:
    """A permutation of all triples of numbers below ``2**bits``, up to 32 bits each, or its inverse."""
    x, mask = [a, b, c], np.uint64((1 << bits) - 1)
    for step in range(5, -1, -1) if back else range(6):
        one, two = x[(step + 1) % 3], x[(step + 2) % 3]
        x[step % 3] = x[step % 3] ^ mixed((one << np.uint64(32) | two) + np.uint64(step + 1)) & mask
    return tuple(x)


def summed(slot: np.ndarray, rest: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Each different key once, in order, with its counts added up."""
    order = np.lexsort((rest, slot))
    slot, rest = slot[order], rest[order]
    starts = np.flatnonzero(np.append(True, (slot[1:] != slot[:-1]) | (rest[1:] != rest[:-1]))[:len(slot)])
    if counts is None:
        counts = np.diff(np.append(starts, len(slot)))
    else:
        counts = np.add.reduceat(counts[order], starts) if len(starts) else counts
    return slot[starts], rest[starts], counts


def packed(slot: np.ndarray, rest: np.ndarray, counts: np.ndarray, slots: int, bits: int) -> tuple[bytes, ...]:
    """A filter of sorted keys: ``runs``, ``rests``, ``counts`` and ``more``.

    ``runs`` has a one for every key and a zero behind every slot, ``rests`` the keys' other parts
    in whole bytes, and ``counts`` a byte each; 255 means that ``more`` has the number.
    """
    runs = np.zeros(slots + len(slot), bool)
    runs[slot.astype(np.int64) + np.arange(len(slot))] = True
    rests = rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-2 * bits // 8)]
    return (np.packbits(runs).tobytes(), rests.tobytes(), np.minimum(counts, 255).astype(np.uint8).tobytes(),
            counts[counts >= 255].astype("<i8").tobytes())


def unpacked(runs: bytes, rests: bytes, counts: bytes, more: bytes, bits: int) -> tuple[np.ndarray, ...]:
    """The slots, other parts and counts of the keys of a filter."""
    found = np.frombuffer(counts, np.uint8).astype(np.int64)
    found[found == 255] = np.frombuffer(more, "<i8")
    whole = np.zeros((len(found), 8), np.uint8)
    whole[:, :-(-2 * bits // 8)] = np.frombuffer(rests, np.uint8).reshape(len(found), -1)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(runs, np.uint8)))
    return (ones - np.arange(len(ones))).astype(np.uint64), whole.view("<u8").ravel(), found


def count_runs(numbered_pages: DataFrame, bits: int, ranges: int, least: int) -> DataFrame:
    """Runs of two or three words that occur often: ``one``, ``two``, ``three`` (0: none) and ``a``.

    ``numbered_pages`` has the ``numbers`` of each page and the ``ids`` that they stand for; zero
    is no word.  ``ranges``, a power of two, is the number of parts in which filters are merged.
    """
    slots = (1 << bits) // ranges

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[tuple[np.ndarray, ...]] = []

        def filters() -> pa.RecordBatch:
            slot, b, c = scrambled(*(np.concatenate(x) for x in zip(*keys)), bits)
            keys.clear()
            slot, rest, counts = summed(slot, b << np.uint64(bits) | c)
            cuts = np.searchsorted(slot, np.arange(ranges + 1, dtype=np.uint64) * np.uint64(slots))
            parts = [(k, *packed(slot[i:j] - np.uint64(k * slots), rest[i:j], counts[i:j], slots, bits))
                     for k, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*parts)], names=["part", "runs", "rests", "counts", "more"])

        for batch in batches:
            for numbers, ids in zip(batch.column(0), batch.column(1)):
                words = np.append(np.uint64(0), ids.values.to_numpy().astype(np.uint64))[np.frombuffer(numbers.as_py(), np.uint32)]
                for i in range(0, len(words), KEYS):
                    a, b, c = (words[i + k:i + k + KEYS] for k in range(3))
                    two = np.flatnonzero((a[:len(b)] > 0) & (b > 0))
                    three = np.flatnonzero((a[:len(c)] > 0) & (b[:len(c)] > 0) & (c > 0))
                    keys.append((a[two], b[two], np.zeros(len(two), np.uint64)))
                    keys.append((a[three], b[three], c[three]))
                    if sum(len(k[0]) for k in keys) > KEYS:
                        yield filters()
        if any(len(k[0]) for k in keys):
            yield filters()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []

        def frequent() -> pa.RecordBatch:
            slot, rest, counts = summed(*(np.concatenate(x) for x in zip(*held)))
            held.clear()
            slot, rest, counts = slot[counts >= least], rest[counts >= least], counts[counts >= least]
            ids = scrambled(slot + np.uint64(part * slots), rest >> np.uint64(bits), rest & np.uint64((1 << bits) - 1), bits, back=True)
            return pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int64)) for x in ids), pa.array(counts)],
                                              names=["one", "two", "three", "a"])

        for batch in batches:
            for row in zip(*batch.columns):
                if held and row[0].as_py() != part:
                    yield frequent()
                part = row[0].as_py()
                held.append(unpacked(*(x.as_py() for x in row[1:]), bits))
                if len(held) > 1 and sum(len(h[0]) for h in held[1:]) > KEYS:
                    held[:] = [summed(*(np.concatenate(x) for x in zip(*held)))]
        if held:
            yield frequent()

    made = numbered_pages.select("numbers", "ids").mapInArrow(make, "part bigint, runs binary, rests binary, counts binary, more binary")
    return made.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "one bigint, two bigint, three bigint, a bigint")


# ---- phrases

def score(a: str, left: str, right: str, cut: int):
    """A cut's ``score`` (millionths of ``a * a / (l * r)``, exact), place and parts."""
    a, left, right = (f"cast({x} as decimal(19, 0))" for x in (a, left, right))
    return F.struct(F.expr(f"(1000000 * {a} * {a}) div ({left} * {right})").alias("score"), F.lit(cut).alias("cut"),
                    F.expr(f"bigint({left})").alias("l"), F.expr(f"bigint({right})").alias("r"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, percent: int = PERCENT,
                 top: int = TOP) -> DataFrame:
    """The best phrases of two or three words of each language.

    Words stand between spaces or tabs, with A-Z in lower case; phrases never cross one of
    ``.,;:!?`` or a line's end.  Of a phrase with ``a`` occurrences, cut in two parts that occur
    ``l`` and ``r`` times, the ``score`` is ``a * a / (l * r)`` in millionths, for the worst cut.  A
    phrase is left out if a longer one holds it in at least ``percent`` of its places.

    Returns ``lang`` (null: ``und``), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.  Null and empty texts have no words; repeated rows count each.
    """
    texts = stored(pages(docs, lang, text))
    found = texts.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("x")).groupBy("lang", F.col("x.words").alias("word")) \
        .agg(F.sum("x.counts").alias("f"))
    words = numbered(stored(found.where(F.col("f") >= least)))
    totals = texts.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda s, x: s + x)).alias("n"))
    size, number = (df.first()[0] or 0 for df in (words.agg(F.max("id")), totals.agg(F.sum("n"))))
    bits = max(1, int(size).bit_length())
    ranges = 1 << min(bits, max(0, int(2 * number // KEYS).bit_length()))

    places = texts.select("page", "lang", F.posexplode("words").alias("place", "word")).join(words, ["lang", "word"], "left")
    ids = places.groupBy("page").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", F.coalesce("id", F.lit(0)).alias("id")))),
                                                 lambda x: x["id"]).alias("ids"))
    runs = stored(count_runs(texts.select("page", "numbers").join(ids, "page"), bits, ranges, least))

    pairs, triples = runs.where("three = 0").drop("three"), runs.where("three > 0")
    inside = triples.select("a", F.explode(F.array(F.struct("one", "two"), F.struct(F.col("two").alias("one"), F.col("three").alias("two")))).alias("x")) \
        .groupBy("x.one", "x.two").agg(F.max("a").alias("longer"))
    pairs_left = pairs.join(inside, ["one", "two"], "left").where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True)))
    one, two, three = (words.select(F.col("id").alias(k), F.col("word").alias(f"{k}_word"), F.col("f").alias(f"{k}_f"), *x)
                       for k, x in (("one", ["lang"]), ("two", []), ("three", [])))
    scored = pairs_left.join(one, "one").join(two, "two").select(
        "lang", F.concat_ws(" ", "one_word", "two_word").alias("phrase"), "a", score("a", "one_f", "two_f", 1).alias("best"))
    longer = triples.join(pairs.select("one", "two", F.col("a").alias("first_f")), ["one", "two"]) \
        .join(pairs.select(F.col("one").alias("two"), F.col("two").alias("three"), F.col("a").alias("last_f")), ["two", "three"]) \
        .join(one, "one").join(two, "two").join(three, "three")
    scored = scored.unionAll(longer.select("lang", F.concat_ws(" ", "one_word", "two_word", "three_word"), "a", F.least(
        score("a", "one_f", "last_f", 1), score("a", "first_f", "three_f", 2))))

    order = [F.desc("best.score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    ranked = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language of the documents in ``folder``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
