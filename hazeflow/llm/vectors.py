"""Finds vectors that point nearly the same way, with binary codes of random rotations.

A rotated vector's signs are its code.  It is made once and stored with a correction factor
and the vector in steps of four bits.  The codes of vectors that share a band of signs meet;
there they estimate each pair's cosine without bias.  Only where the confidence interval of a
pair reaches the threshold do whole vectors follow, to be compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.llm.graph import connected_components, stored

COSINE = 0.95
MISSED = 1e-5  # chance that a pair right at the threshold shares no band
SHARED = 128  # unrelated vectors that meet in a band, on average
CONFIDENCE = 5.0  # standard deviations of the estimate
BLOCK = 1024  # vectors compared at once; larger groups are split into pairs of blocks


def bands(vectors: int, cosine: float) -> tuple[int, int]:
    """Signs in a band, and bands, for so many vectors."""
    signs = min(31, max(4, round(math.log2(max(2, vectors / SHARED)))))
    same = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(MISSED) / math.log(1 - same))


def rotation(dimensions: int, signs: int) -> np.ndarray:
    """Turns vectors into a space of at least ``signs`` dimensions; keeps all their products."""
    size = max(dimensions, signs)
    turned, _ = np.linalg.qr(np.random.default_rng(11).normal(size=(size, dimensions)))
    return turned


def codes(unit: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs (+1 or -1) of rotated unit vectors, and each vector's product with its code's direction."""
    rotated = unit @ turned.T
    signs = np.where(rotated >= 0, 1, -1).astype(np.float32)
    return signs, (rotated * signs).sum(1) / math.sqrt(len(turned))


def band_keys(signs: np.ndarray, width: int, count: int) -> np.ndarray:
    """The signs of each band as one number."""
    bits = signs[:, :width * count].reshape(len(signs), count, width) > 0
    return (bits * (1 << np.arange(width, dtype=np.int64))).sum(2)


def rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in sixteen steps, two to a byte, and the size of a step; rounded at random, so without bias."""
    step = np.abs(unit).max(1) / 7
    steps = np.floor(unit / step[:, None] + np.random.default_rng(5).random(unit.shape)).astype(np.int8) + 8
    steps = np.pad(np.clip(steps, 0, 15), ((0, 0), (0, unit.shape[1] % 2))).astype(np.uint8)
    return steps[:, ::2] | steps[:, 1::2] << 4, step.astype(np.float32)


def restored(steps: np.ndarray, step: np.ndarray, dimensions: int) -> np.ndarray:
    values = np.stack([steps & 15, steps >> 4], 2).reshape(len(steps), -1)[:, :dimensions]
    return (values.astype(np.float32) - 8) * step[:, None]


class Comparison:
    """Compares vectors of one length that meet in a band, by their codes."""

    def __init__(self, dimensions: int, width: int, count: int):
        self.dimensions, self.width, self.count = dimensions, width, count
        self.turned = rotation(dimensions, width * count)

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, ...]:
        """Packed signs, factors, rounded vectors with their steps, and band keys."""
        signs, factor = codes(unit, self.turned)
        return np.packbits(signs > 0, axis=1), factor.astype(np.float32), *rounded(unit), band_keys(signs, self.width, self.count)

    def signs(self, packed: np.ndarray) -> np.ndarray:
        return np.unpackbits(packed, axis=1, count=len(self.turned)).astype(np.float32) * 2 - 1

    def directions(self, packed: np.ndarray) -> np.ndarray:
        """The unit vectors that codes stand for, turned back."""
        return self.signs(packed) @ self.turned.astype(np.float32) / np.float32(math.sqrt(len(self.turned)))

    def open(self, direction: np.ndarray, factor: np.ndarray, other: np.ndarray, step: np.ndarray, cosine: float) -> np.ndarray:
        """Which pairs may have the cosine: one vector's code against the other, rounded vector, over the factor."""
        estimate = direction @ other.T / factor[:, None]
        of_code = (1 - factor ** 2).clip(0) / (len(self.turned) - 1)
        error = np.sqrt(of_code[:, None] + step ** 2 / 4) / factor[:, None]
        return estimate + CONFIDENCE * error >= cosine

    def first_met(self, i: np.ndarray, j: np.ndarray, a: np.ndarray, b: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs ``i``, ``j`` of the packed signs ``a`` and ``b`` that share no band before this one."""
        if band and len(i):
            a, b = (band_keys(self.signs(x), self.width, band) for x in (a, b))
            for earlier in range(band):
                new = a[i, earlier] != b[j, earlier]
                i, j = i[new], j[new]
        return i, j


def roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each member of a group reaches."""
    found = ids.copy()
    i, j = np.nonzero(linked)
    while True:
        before = found.copy()
        np.minimum.at(found, i, before[j])
        np.minimum.at(found, j, found[i])
        if (found == before).all():
            return found


def valid_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """``vector`` as doubles, or null where it has no direction."""
    v = vectors[vector].cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.withColumn(vector, F.when(finite & F.exists(v, lambda x: x != 0), v))


def link_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Per vector: ``id``, ``n_links`` (other vectors with at least ``cosine``) and ``component_id``
    (the smallest id reachable by links).

    Null or zero vectors, and those with null or non-finite components, link with nothing;
    vectors of different lengths never link.  Equal vectors are compared once and counted as
    often as they occur.  A group that meets in one band is compared in blocks, spread over
    tasks, and returns counts and not pairs.
    """
    rows = valid_vectors(vectors.select(F.col(f"`{id}`").alias("id"), F.col(f"`{vector}`").alias("vector")), "vector")
    rows = rows.select("id", "vector", F.xxhash64("vector").alias("class"))
    same = stored(rows.where("vector is not null").groupBy("class").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies")))
    lengths = [(r["n"], r["count"]) for r in same.groupBy(F.size("vector").alias("n")).count().collect()]
    links = None
    for length, count in lengths:
        found = compare(same.where(F.size("vector") == length), length, count, cosine)
        links = found if links is None else links.unionAll(found)
    if links is None:
        return rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    links = stored(links)
    number = links.groupBy("class").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    ids = rows.where("vector is not null").groupBy("class").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    ids = ids.join(number, "class", "left").join(components.withColumnRenamed("node", "class"), "class", "left") \
        .withColumn("component", F.coalesce("component", "class"))
    least = ids.groupBy("component").agg(F.min("first").alias("component_id"))
    known = ids.join(least, "component").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = rows.where("vector is null").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return rows.where("vector is not null").select("id", "class").join(known, "class") \
        .select("id", "n_links", "component_id").unionAll(alone)


def compare(same: DataFrame, length: int, count: int, cosine: float) -> DataFrame:
    """Links among different vectors of one length, per band: ``class``, ``links``, ``root``."""
    width, number = bands(count, cosine)
    comparison = Comparison(length, width, number)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                code, factor, small, step, keys = comparison.encode(unit_vectors(batch.column(1), length))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), as_binary(code), pa.array(factor), as_binary(small), pa.array(step), pa.array(list(keys))],
                    names=["class", "code", "factor", "small", "step", "keys"])

    coded = stored(same.select("class", "vector").mapInArrow(
        encode, "class bigint, code binary, factor float, small binary, step float, keys array<bigint>"))
    met = coded.select("class", "code", "factor", "small", "step", F.posexplode("keys").alias("band", "key"))
    # At most number * count / most groups can hold more than ``most`` vectors: 10,000 or fewer.
    most = max(BLOCK, number * count // 10_000)
    large = met.groupBy("band", "key").count().where(F.col("count") > most) \
        .select("band", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    met = met.join(F.broadcast(large), ["band", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("class", "band"), F.col("blocks")).cast("int")
    # every block meets each block once; a vector goes along with its own block's number
    met = met.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")})

    def squares(ids: np.ndarray, own: np.ndarray, two_blocks: bool) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """A group in squares of ``BLOCK`` vectors, with the pairs that are to be compared there."""
        for a in range(0, len(ids), BLOCK):
            for b in range(a, len(ids), BLOCK):
                i, j = slice(a, a + BLOCK), slice(b, b + BLOCK)
                yield i, j, own[i][:, None] != own[j] if two_blocks else ids[i][:, None] != ids[j]

    def choose(group: pa.Table) -> Iterator[list]:
        """The members of a group that take part in a pair left open."""
        band, own, ids, two_blocks = group_marks(group)
        code, small = (from_binary(group.column(name)) for name in ("code", "small"))
        factor, step = (group.column(name).to_numpy() for name in ("factor", "step"))
        direction, vector = comparison.directions(code), restored(small, step, length)
        some = np.zeros(len(ids), bool)
        for i, j, pairs in squares(ids, own, two_blocks):
            x, y = np.nonzero(pairs & comparison.open(direction[i], factor[i], vector[j], step[j], cosine))
            x, y = comparison.first_met(x, y, code[i], code[j], band)
            some[i.start + x] = some[j.start + y] = True
        if some.any():
            yield group.filter(pa.array(some)).select([*MARKS, "own", "class", "code"]).combine_chunks().columns

    def link(group: pa.Table) -> Iterator[list]:
        """Counts and smallest linked classes in one group."""
        band, own, ids, two_blocks = group_marks(group)
        unit, code = unit_vectors(group.column("vector").combine_chunks(), length), from_binary(group.column("code"))
        copies = group.column("copies").to_numpy()
        number, root = np.zeros(len(ids), np.int64), ids.copy()
        for i, j, pairs in squares(ids, own, two_blocks):
            x, y = comparison.first_met(*np.nonzero(pairs & (unit[i] @ unit[j].T >= cosine)), code[i], code[j], band)
            if not len(x):
                continue
            linked = np.zeros(pairs.shape, bool)
            linked[x, y] = True
            number[i] += linked @ copies[j]
            if i != j:
                number[j] += linked.T @ copies[i]
            both = np.zeros((sum(linked.shape),) * 2, bool)
            both[:len(linked), len(linked):] = linked
            here = np.concatenate([ids[i], ids[j]])
            reached = roots(both, here)
            less = reached != here
            yield [here[less], np.zeros(less.sum(), np.int64), reached[less]]
        some = number > 0
        yield [ids[some], number[some], root[some]]

    marks = ", ".join(f"{name} {kind}" for name, kind in MARKS.items())
    chosen = by_group(met.select(*MARKS, "own", "class", "code", "factor", "small", "step"), choose,
                      f"{marks}, own int, class bigint, code binary")
    return by_group(chosen.join(same, "class").select(*MARKS, "own", "class", "code", "copies", "vector"), link,
                    "class bigint, links bigint, root bigint")


# What tells one group of vectors that meet from another.
MARKS = {"band": "int", "key": "bigint", "one": "int", "two": "int"}


def group_marks(group: pa.Table) -> tuple[int, np.ndarray, np.ndarray, bool]:
    """The band, each member's own block and class, and whether two blocks meet."""
    first = [group.column(name)[0].as_py() for name in ("band", "one", "two")]
    return first[0], group.column("own").to_numpy(), group.column("class").to_numpy(), first[1] != first[2]


def by_group(rows: DataFrame, function: Callable[[pa.Table], Iterator[list]], schema: str) -> DataFrame:
    """What ``function`` yields, as columns, for every group of two rows or more with equal ``MARKS``."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            marks = np.stack([table.column(name).to_numpy() for name in MARKS])
            starts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1)]
            rest = table.slice(starts[-1])
            yield from results(table, starts)
        if rest is not None:
            yield from results(rest, [0, len(rest)])

    def results(table: pa.Table, starts: list[int]) -> Iterator[pa.RecordBatch]:
        found = [columns for a, b in zip(starts, starts[1:]) if b - a > 1 for columns in function(table.slice(a, b - a))]
        if found:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([
                chunk for part in column for chunk in (part.chunks if isinstance(part, pa.ChunkedArray) else [pa.array(part)])])
                for column in zip(*found)], names=names)

    return rows.repartition(*MARKS).sortWithinPartitions(*MARKS).mapInArrow(run, schema)


def as_binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of bytes."""
    return pa.array([row.tobytes() for row in rows], pa.binary())


def from_binary(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def unit_vectors(column: pa.Array, length: int) -> np.ndarray:
    values = column.flatten().to_numpy().reshape(-1, length)
    largest = np.abs(values).max(1, keepdims=True, initial=0)  # squares of tiny or huge numbers would be lost
    values = values / largest
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def linked_embeddings(spark, folder: str) -> DataFrame:
    """Links of every embedding in ``folder``; the smallest id of a linked group is kept."""
    linked = link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return linked.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                         F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
