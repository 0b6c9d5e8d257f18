"""Joins documents whose sets of word n-grams are alike, with a rare-first prefix filter.

Two sets can only reach the threshold if they share one of their rarest n-grams, so only
those are joined.  Length, positional and suffix filters drop most of the pairs that meet;
each of the others is verified once, on the whole sets.  Equal sets are joined as one class.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeflow.llm.batches import map_texts
from hazeflow.llm.graph import connected_components, stored
from hazeflow.llm.hashes import RunHashes, mixed

SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
NEEDED = 1 << 24  # bits that mark the documents whose sets are verified
PARITY = 256  # bits of the suffix filter
ROUNDS = 2  # of trying each class's likeliest partner
REACH = 16  # others that a class is held against in each list of a round
COUNTER_BYTES = 64  # text for which n-grams get another counter
MOST_COUNTERS = 1 << 27  # a byte each; with more text the order of n-grams becomes coarser, and only that
SLICE = 1 << 16  # counters summed together


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of every word between ASCII white space, with A-Z in lower case."""
    codes = np.frombuffer(text.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(~SPACES[codes], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    return RunHashes(codes).of(start, end)


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """The distinct runs of so many words, as sorted hashes; a shorter text is one run."""
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    runs = np.zeros(len(hashes) - words + 1, np.uint64)
    for i in range(words):
        runs = mixed(runs + hashes[i:i + len(runs)])
    return np.unique(runs)


@dataclass(frozen=True)
class Likeness:
    """How many words make an n-gram, and the least share of common n-grams, in percent."""

    words: int = 5
    percent: int = 80

    def prefix(self, size: int) -> int:
        return size + self.percent * size // -100 + 1

    def enough(self, common: Column, one: Column, two: Column) -> Column:
        """``common`` n-grams of sets of two sizes reach the threshold."""
        return (100 + self.percent) * common >= self.percent * (one + two)

    def may_link(self, a: str, b: str) -> Column:
        """Length, positional and suffix filters on rows ``a`` and ``b``."""
        one, two = F.col(f"{a}.size"), F.col(f"{b}.size")
        length = self.enough(F.least(one, two), one, two)
        # sets whose parities differ in so many bits differ in at least as many n-grams
        differ = sum((F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i]))
                      for i in range(PARITY // 64)), F.lit(0))
        suffix = 2 * self.percent * (one + two) <= (100 + self.percent) * (one + two - differ)
        left = F.least(one - F.col(f"{a}.place"), two - F.col(f"{b}.place"))  # n-grams from the common one on
        return length & self.enough(left, one, two) & suffix

    def possible(self, i: np.ndarray, j: np.ndarray, size: np.ndarray, parity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those rows ``i`` that pass the length and suffix filters with their ``j``, and how many parities differ."""
        differ = np.bitwise_count((parity[i] ^ parity[j]).view(np.uint64)).sum(1, dtype=np.int64)
        both = size[i].astype(np.int64) + size[j]
        may = (2 * self.percent * both <= (100 + self.percent) * (both - differ)) & (
            (100 + self.percent) * np.minimum(size[i], size[j]) >= self.percent * both)
        return i[may], differ[may]


def packed(counts: np.ndarray) -> bytes:
    """Compressed by runs only: most counters of a task are 0, and longer repeats hardly occur."""
    runs = zlib.compressobj(strategy=zlib.Z_RLE)
    return runs.compress(counts) + runs.flush()


def frequencies(docs: DataFrame, text: str, like: Likeness) -> np.ndarray:
    """How often the n-grams of each counter occur in all texts, as a logarithm in one byte.

    Their order is all that matters: it decides which n-grams of a set count as its rarest.
    """
    size = docs.agg(F.sum(F.octet_length(docs[text].cast("string")).cast("bigint"))).first()[0] or 0
    counters = min(MOST_COUNTERS, max(SLICE, 1 << (size // COUNTER_BYTES).bit_length()))

    def slices(numbers, counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([packed(c) for c in counts], pa.binary())],
                                          names=["slice", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters, np.uint8)
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                found = [shingles(t, like.words) for t in batch.column(0).slice(i, 2000).cast(pa.binary()).to_pylist()]
                place, new = np.unique(np.concatenate(found) % np.uint64(counters), return_counts=True)
                total[place] = np.minimum(total[place] + new, 255)
        for i in range(0, counters // SLICE, 64):
            some = total[i * SLICE:(i + 64) * SLICE].reshape(-1, SLICE)
            yield slices(np.arange(i, i + len(some)), some)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, c in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[k] = sums.get(k, 0) + np.frombuffer(zlib.decompress(c.as_py()), np.uint8).astype(np.uint32)
        for k, total in sums.items():
            yield slices([k], [(6 * np.log2(1 + total)).astype(np.uint8)])

    schema, out = "slice int, counts binary", np.zeros((counters // SLICE, SLICE), np.uint8)
    parts = docs.select(docs[text].cast("string").alias("text")).mapInArrow(count, schema)
    for row in parts.repartition("slice").mapInArrow(add, schema).toLocalIterator():
        out[row["slice"]] = np.frombuffer(zlib.decompress(row["counts"]), np.uint8)
    return out.ravel()


def sketches(docs: DataFrame, text: str, like: Likeness, counts, keep: list[str] | None) -> DataFrame:
    """``row``, ``size`` of its set, the set's ``class``, its rarest n-grams and its parity bits."""
    def make():
        common = counts.value

        def sketch(texts):
            out = []
            for t in texts:
                found = shingles(t, like.words)
                order = np.argsort(common[found % np.uint64(len(common))], kind="stable")
                rare = found[order[:like.prefix(len(found))]] if len(found) else found
                odd = np.bincount((found >> np.uint64(40)).astype(np.int64) % PARITY, minlength=PARITY) % 2
                out.append((len(found), class_of(found), rare.view(np.int64), np.packbits(odd.astype(bool)).view(np.int64)))
            return list(zip(*out))
        return sketch

    return map_texts(docs, text, make, "size bigint, class bigint, rare array<bigint>, parity array<bigint>", keep)


def class_of(found: np.ndarray) -> int:
    """One number for a whole set."""
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def marks(ids: DataFrame) -> np.ndarray:
    """Bits of the hashes of all ``ids``; the number of bits doesn't depend on that of the ids."""
    bit = F.pmod(F.xxhash64("id"), F.lit(NEEDED))
    words = ids.select((bit / 64).cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int")).alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(NEEDED // 64, np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, id: str, text: str, like: Likeness) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose whole sets reach the threshold."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    bits = docs.sparkSession.sparkContext.broadcast(marks(classes.join(needed, "class").select(F.col("first").alias("id"))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.filter(pa.array(bits.value[batch.column(0).to_numpy()]))
            for i in range(0, some.num_rows, 500):
                found = [shingles(t, like.words) for t in some.column(1).slice(i, 500).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([class_of(s) for s in found], pa.int64()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                    names=["class", "set"])

    source = docs.select(F.pmod(F.xxhash64(docs[id]), F.lit(NEEDED)).alias("bit"), docs[text].cast("string").alias("text"))
    whole = source.mapInArrow(sets, "class bigint, set array<bigint>").groupBy("class").agg(F.first("set").alias("set"))
    both = pairs.join(whole.select(F.col("class").alias("a"), F.col("set").alias("one")), "a") \
        .join(whole.select(F.col("class").alias("b"), F.col("set").alias("two")), "b")
    common = F.size(F.array_intersect("one", "two"))
    return both.where(like.enough(common, F.size("one"), F.size("two"))).select("a", "b")


def similar_classes(docs: DataFrame, id: str, text: str, like: Likeness) -> tuple[DataFrame, DataFrame]:
    """Every row's ``id``, ``size`` and ``class``, and each linked class's ``component``."""
    spark = docs.sparkSession
    counts = spark.sparkContext.broadcast(frequencies(docs, text, like))
    rows = stored(sketches(docs, text, like, counts, [id]).withColumn("id", F.col(f"row.`{id}`")).drop("row"))
    classes = stored(rows.where("size > 0").groupBy("class").agg(
        F.min("id").alias("first"), *[F.first(c).alias(c) for c in ("size", "parity", "rare")]))
    postings = classes.select("class", F.col("size").cast("int").alias("size"), F.posexplode("rare").alias("place", "gram"))
    order = Window.partitionBy("gram").orderBy("class")
    met = postings.withColumn("met", F.coalesce(F.lag("class").over(order), F.lead("class").over(order)))
    met = stored(distinct_lists(met.where("met is not null").drop("met").join(classes.select("class", "parity"), "class"), like))

    # Each class first tries its likeliest partner: that joins large groups without all their pairs.
    links = tried = None
    several = met.withColumn("component", F.col("class"))
    for _ in range(ROUNDS):
        pairs = stored(likeliest(several, like) if tried is None else likeliest(several, like).join(tried, ["a", "b"], "left_anti"))
        found = stored(verified(pairs, classes, docs, id, text, like))
        links, tried = (found, pairs) if links is None else (links.unionAll(found), tried.unionAll(pairs))
        several = in_several_groups(met, links)

    # Then every other pair that meets and isn't connected yet.
    other = several.where("component <> largest").alias("x").join(several.alias("y"), (F.col("x.gram") == F.col("y.gram"))
        & (F.col("x.component") != F.col("y.component")) & like.may_link("x", "y"))
    other = other.select(F.greatest("x.class", "y.class").alias("a"), F.least("x.class", "y.class").alias("b")).distinct()
    other = stored(other.join(tried, ["a", "b"], "left_anti"))
    links = links.unionAll(verified(other, classes, docs, id, text, like))
    return rows.select("id", "size", "class"), connected_components(links).withColumnRenamed("node", "class")


def distinct_lists(met: DataFrame, like: Likeness) -> DataFrame:
    """``met`` with one list for all n-grams that the same classes share, at their lowest places.

    Like documents share many n-grams, but the first of them decides whether they may link.  Classes
    that can link with no other of a list, which they are in by chance, are left out of it.
    """
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            gram, name, size = (batch.column(i).to_numpy() for i in range(3))
            parity = batch.column(3).flatten().to_numpy().reshape(-1, PARITY // 64)
            _, place, length = np.unique(gram, return_inverse=True, return_counts=True)
            cut = (gram == gram[0]) | (gram == gram[-1])  # lists that may go on in another batch stay as they are
            keep = cut | (length[place] > REACH + 1)
            for step in range(1, min(REACH, len(gram) - 1) + 1):
                i = np.flatnonzero(gram[step:] == gram[:-step])
                i, _ = like.possible(i, i + step, size, parity)
                keep[i] = keep[i + step] = True
            members = np.zeros(len(length), np.uint64)
            np.add.at(members, place[keep], mixed(name[keep].view(np.uint64)))
            number = np.where(cut, gram, members[place].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(number), *batch.columns[1:]], names=batch.schema.names).filter(pa.array(keep))

    met = met.select("gram", "class", "size", "parity", "place").repartition("gram").sortWithinPartitions("gram")
    return met.mapInArrow(lists, met.schema).groupBy("gram", "class", "size", "parity").agg(F.min("place").alias("place"))


def in_several_groups(met: DataFrame, links: DataFrame) -> DataFrame:
    """The lists of ``met`` whose classes aren't all connected, with each class's ``component``."""
    group = connected_components(links).withColumnRenamed("node", "class")
    met = met.join(group, "class", "left").withColumn("component", F.coalesce("component", "class"))
    lists = met.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                    F.mode("component").alias("largest")).where("low < high")
    return stored(met.join(lists.select("gram", "largest"), "gram"))


def likeliest(met: DataFrame, like: Likeness) -> DataFrame:
    """For each class the partner in another component that differs least by parity: ``a``, ``b``.

    In each list a class is held against the next few in an order of the list's own.
    """
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram, name, size, component = (batch.column(i).to_numpy() for i in range(4))
            parity = batch.column(4).flatten().to_numpy().reshape(-1, PARITY // 64)
            for step in range(1, min(REACH, len(gram) - 1) + 1):
                i = np.flatnonzero((gram[step:] == gram[:-step]) & (component[step:] != component[:-step]))
                i, differ = like.possible(i, i + step, size, parity)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (
                    (name[i], name[i + step]), (name[i + step], name[i]), (differ, differ))], names=["class", "partner", "differ"])

    lists = met.select("gram", "class", "size", "component", "parity").repartition("gram") \
        .sortWithinPartitions("gram", F.xxhash64("gram", "class"))
    best = lists.mapInArrow(near, "class bigint, partner bigint, differ bigint").groupBy("class").agg(
        F.min(F.struct("differ", "partner")).alias("best"))
    return best.select(F.greatest("class", "best.partner").alias("a"), F.least("class", "best.partner").alias("b")).distinct()


def link_similar(docs: DataFrame, id: str = "doc_id", text: str = "text", like: Likeness = Likeness()) -> DataFrame:
    """Per document: ``id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents link when their sets of n-grams reach the threshold.  Texts without words,
    null ones included, have no n-grams and link with nothing.  Equal texts always link.  A
    row without an id belongs to its group but doesn't name it.
    """
    rows, components = similar_classes(docs, id, text, like)
    known = rows.where("size > 0").groupBy("class").agg(F.min("id").alias("first")).join(components, "class", "left") \
        .withColumn("component", F.coalesce("component", "class"))
    least = known.groupBy("component").agg(F.min("first").alias("component_id"))
    known = known.join(least, "component").select("class", "component_id")
    linked = rows.where("size > 0").join(known, "class").select("id", "size", "component_id")
    return linked.unionAll(rows.where("size = 0").select("id", "size", F.col("id").alias("component_id"))) \
        .withColumnRenamed("size", "n_shingles")


def drop_similar(docs: DataFrame, id: str = "doc_id", text: str = "text", like: Likeness = Likeness()) -> DataFrame:
    """``docs`` with one row of each group of linked documents, that of the smallest id.

    Texts without words all stay.
    """
    rows, components = similar_classes(docs, id, text, like)
    first = rows.where("size > 0").groupBy("class").agg(F.min("id").alias("id")).join(components, "class", "left")
    kept = first.groupBy(F.coalesce("component", "class").alias("component")).agg(
        F.min_by("class", F.struct(F.col("id").isNull(), "id", "class")).alias("class"), F.min("id").alias("id"))
    kept = kept.select(F.xxhash64("class", "id").alias("key"))

    def make():
        def classes(texts):
            found = [shingles(t, like.words) for t in texts]
            return [[class_of(s) if len(s) else None for s in found]]
        return classes

    classed = map_texts(docs, text, make, "class bigint")
    # a text without words has a key of its own, so that many of them don't meet
    key = F.when(F.col("class").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("class", f"row.{id}"))
    joined = classed.withColumn("key", key).join(kept.withColumn("kept", F.lit(True)), "key", "left")
    return joined.where("class is null or kept").dropDuplicates(["key"]).select("row.*")


def similar_documents(spark, folder: str) -> DataFrame:
    """Groups of documents in ``folder`` that share nine tenths of their three-word runs."""
    linked = link_similar(spark.read.parquet(f"{folder}/documents.parquet"), like=Likeness(words=3, percent=90))
    return linked.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
