"""Finds passages of benchmark items in documents with Wu-Manber multi-pattern search.

Every run of ``WINDOW`` consecutive words of an item is a test string; an item with fewer
words is one test string.  Documents and items are compared as lower-case words.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.llm.batches import map_texts
from hazeflow.llm.words import folded_words

WINDOW = 13
# Item text searched for in one pass over the documents; a larger benchmark takes several.
PASS_BYTES = 2 << 20
LANE = 1024  # bytes of text that one search pointer walks through
KEY_BITS = 18


def spaced(words: list[bytes]) -> bytes:
    """Words with one space around each, so that only whole words can match."""
    return b" " + b" ".join(words) + b" " if words else b" "


def windows(words: list[bytes], size: int = WINDOW) -> list[bytes]:
    """The test strings of one item."""
    return [spaced(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


class WuManber:
    """Searches byte strings of at least ``least`` bytes.

    A table keyed by the hash of a block of bytes tells how far the search may shift; where
    it may not, the block's bucket names the test strings to compare directly.
    """

    def __init__(self, strings: list[bytes], least: int):
        self.block = next(b for b in (8, 4, 2, 1) if b <= max(1, least // 2))
        self.least = least
        heads = np.frombuffer(b"".join(s[:least] for s in strings), np.uint8).reshape(-1, least)
        shifts = np.full(1 << KEY_BITS, least - self.block + 1, np.int64)
        for at in range(least - self.block + 1):
            block = np.ascontiguousarray(heads[:, at:at + self.block])
            np.minimum.at(shifts, self.keys(block.view(f"<u{self.block}")[:, 0]), least - self.block - at)
        self.shifts = shifts
        last = self.keys(np.ascontiguousarray(heads[:, least - self.block:]).view(f"<u{self.block}")[:, 0])
        order = np.argsort(last, kind="stable")
        self.buckets = last[order]
        self.strings = [strings[i] for i in order]
        self.heads = np.ascontiguousarray(heads[order][:, :self.block]).view(f"<u{self.block}")[:, 0]

    def keys(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - KEY_BITS)

    def find(self, text: bytes) -> list[tuple[int, bytes]]:
        """(start, test string) of every occurrence in ``text``."""
        last = len(text) - self.least  # the last possible start
        if last < 0:
            return []
        blocks = np.ndarray(len(text) - self.block + 1, f"<u{self.block}", text, strides=(1,))
        at = np.arange(0, last + 1, LANE)
        end = np.minimum(at + LANE, last + 1)
        found = []
        while len(at):
            key = self.keys(blocks[at + self.least - self.block])
            shift = self.shifts[key]
            hit = shift == 0
            if hit.any():
                found += self.compare(text, blocks, at[hit], key[hit])
            at = at + np.maximum(shift, 1)
            on = at < end
            at, end = at[on], end[on]
        return found

    def compare(self, text: bytes, blocks: np.ndarray, at: np.ndarray, key: np.ndarray) -> list[tuple[int, bytes]]:
        low, high = (np.searchsorted(self.buckets, key, side) for side in ("left", "right"))
        count = high - low
        start = np.repeat(at, count)
        which = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        same = blocks[start] == self.heads[which]
        return [(p, self.strings[w]) for p, w in zip(start[same].tolist(), which[same].tolist())
                if text.startswith(self.strings[w], p)]


class Searcher:
    """Test strings of some items, in one search per range of lengths."""

    def __init__(self, items: list[tuple[str | None, bytes | None]]):
        self.owners: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            for window in windows(folded_words(text)):
                self.owners[window].update([] if item is None else [item])
        tiers = defaultdict(list)
        for window in self.owners:
            tiers[next(least for least in (24, 12, 6, 3) if len(window) >= least)].append(window)
        self.tiers = [WuManber(strings, min(map(len, strings))) for strings in tiers.values()]

    def search(self, documents: list[list[bytes]]) -> list[tuple[list[dict], list[str]]]:
        """For the words of each document: runs of hit words, and the items that occur."""
        texts = [spaced(words) for words in documents]
        starts = [0, *itertools.accumulate(map(len, texts))]
        text = b"".join(texts)  # two spaces between documents: no test string matches across
        hits = sorted((hit for tier in self.tiers for hit in tier.find(text)), key=lambda hit: hit[0])
        result = [([], []) for _ in documents]
        of = np.searchsorted(starts, [p for p, _ in hits], "right") - 1
        for k, group in itertools.groupby(zip(of.tolist(), hits), key=lambda x: x[0]):
            found = [hit for _, hit in group]
            items = set().union(*(self.owners[s] for s in {s for _, s in found}))
            result[k] = word_runs(text, starts[k], found), sorted(items)
        return result


def word_runs(text: bytes, at: int, found: list[tuple[int, bytes]]) -> list[dict]:
    """Occurrences in one document, which starts ``at``, as disjoint runs of word numbers."""
    runs: list[list[int]] = []
    for start, string in found:  # from the space before the first word to that after the last
        end = start + len(string) - 1
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    words, result = 0, []
    for start, end in runs:
        words += text.count(b" ", at, start)
        result.append({"first": words, "end": words + text.count(b" ", start, end)})
        words, at = result[-1]["end"], end
    return result


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Where benchmark items occur in each document.

    Returns one row per document: ``row`` (its columns), ``n_words``, ``spans`` (runs of hit
    words, first word and end) and ``items`` (the occurring items' ids as sorted strings).
    A null or wordless text has no words and no spans; items without words never occur; an
    item without an id hits words but is not listed.  Repeated rows are judged each.

    The documents are read once for every ``PASS_BYTES`` of item text, and never shuffled.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"),
                             F.col(f"`{item_text}`").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_BYTES))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    if passes > 1 and keep and text not in keep:
        keep = [*keep, text]
    found = None
    for k in range(passes):
        searcher = spark.sparkContext.broadcast(Searcher([tuple(r) for r in items.where(part == k).collect()]))

        def make(searcher=searcher):
            def search(texts):
                documents = [folded_words(t) for t in texts]
                spans, names = zip(*searcher.value.search(documents))
                return [[len(words) for words in documents], spans, names]
            return search

        if found is None:
            found = map_texts(docs, text, make, SCHEMA, keep)
            continue
        # a further pass works on the rows of the one before and adds to what that found
        more = map_texts(found, F.col(f"row.`{text}`"), make, SCHEMA)
        found = more.select("row.row", "n_words", merge_spans("row.spans", "spans").alias("spans"),
                            F.array_sort(F.array_union("row.items", "items")).alias("items"))
    return found


SCHEMA = "n_words bigint, spans array<struct<first: bigint, end: bigint>>, items array<string>"


def merge_spans(a: str, b: str):
    """Two arrays of spans as one of disjoint spans in order."""
    kind = "array<struct<first: bigint, end: bigint>>"
    joined = F.array_sort(F.concat(F.col(a), F.col(b)))
    return F.aggregate(joined, F.array().cast(kind), lambda out, s: F.when(
        (F.size(out) > 0) & (s["first"] <= F.element_at(out, -1)["end"]),
        F.concat(F.slice(out, 1, F.size(out) - 1), F.array(F.struct(
            F.element_at(out, -1)["first"].alias("first"),
            F.greatest(F.element_at(out, -1)["end"], s["end"]).alias("end")))),
    ).otherwise(F.concat(out, F.array(s))))


def hit_words():
    """Number of words in ``spans``."""
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])


def is_contaminated():
    """At least one word in twenty stands in a benchmark passage."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without those in which at least a twentieth of the words are benchmark passages."""
    return find_benchmark_passages(docs, benchmark, text).where(~is_contaminated()).select("row.*")


def benchmark_contamination(spark, folder: str) -> DataFrame:
    """Benchmark items and hit words of every document in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"])
    return found.select(
        "row.doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"), "spans")
