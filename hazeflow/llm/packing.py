"""Packs tokenised documents into fixed-length sequences along a space-filling curve.

Each text becomes a hashed vector of its words, projected to three dimensions; its place on
the Hilbert curve through that space is its key.  Documents are range-partitioned and sorted
by the key, so that neighbours along the curve share sequences.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from hazeflow.llm.batches import map_texts

LENGTH = 4096  # tokens in a sequence
END = 2  # token behind each document
DIMENSIONS, BITS = 3, 10
BUCKETS = 256
RANGE_BYTES = 32 << 20  # text in one range of the curve, on average
# Words remembered by a process (about 200 bytes each).
REMEMBERED = 600_000

# A word of plain Latin letters and the punctuation behind it are encoded apart.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
# Byte-level vocabularies write the bytes that aren't printable as characters from 256 on.
UNPRINTABLE = [*range(33), *range(127, 161), 173]
WRITTEN = {b: 256 + i for i, b in enumerate(UNPRINTABLE)}


class WordTokens(dict):
    """Token ids of words between white space, as bytes; encodes words that it has not met.

    The vocabulary drops white space before it merges, so a text's ids are those of its words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def written(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if not (plain := PLAIN.fullmatch(word)):
            ids = self.written(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif plain[2] or (lower := plain[1].lower()) != word:
            ids = self[plain[1].lower()] + (self.punctuation(plain[2]) if plain[2] else b"")
        else:
            letters = lower.encode().decode("latin-1").translate(WRITTEN)
            ids = self.written([t.id for t in self.tokenizer.model.tokenize(letters)])
        self[word] = ids
        return ids

    @lru_cache(10_000)
    def punctuation(self, marks: str) -> bytes:
        return self.written(self.tokenizer.encode(marks, add_special_tokens=False).ids)

    __hash__ = object.__hash__

    def encode(self, text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python alone
            return self.written(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(1)
def word_tokens(path: str) -> WordTokens:
    """One memory of words for all tasks of a process."""
    return WordTokens(path)


def hilbert(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates below ``2**bits``.

    Goes from the coarsest bit to the finest, turning the axes as the curve does, and then
    interleaves the Gray-coded bits.
    """
    x = points.astype(np.int64).T.copy()
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in range(len(x)):
            inside = (x[axis] & bit) > 0
            swap = np.where(inside, 0, (x[0] ^ x[axis]) & (bit - 1))
            x[0] ^= np.where(inside, bit - 1, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> b & 1
    return key


def curve_keys(texts: list[bytes | None]) -> np.ndarray:
    """Hilbert keys of texts, from the first four bytes of each word."""
    axes = np.random.default_rng(7).normal(size=(BUCKETS, DIMENSIONS))
    vectors = np.zeros((len(texts), BUCKETS))
    for i, text in enumerate(texts):
        padded = b" " + (text or b"") + b"    "
        starts = np.flatnonzero(np.frombuffer(padded, np.uint8)[:-4] == 32) + 1
        heads = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))[starts]
        vectors[i] = np.bincount(heads * np.uint32(0x9E3779B1) >> np.uint32(24), minlength=BUCKETS)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return hilbert(np.clip((vectors @ axes / 6 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1))


def powers(length: int) -> list[int]:
    """``length`` as a sum of falling powers of two."""
    return [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]


class Packer:
    """Puts documents into sequences one after another; cuts them where a sequence is full."""

    def __init__(self, length: int):
        self.length = length
        self.open: list[tuple] = []  # pieces of the sequence being filled
        self.filled = 0
        self.sequences = 0

    def add(self, row, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            piece = ids[start:start + self.length - self.filled]
            self.open.append((row, start, piece, len(ids)))
            start += len(piece)
            self.filled += len(piece)
            if self.filled == self.length:
                yield from self.close([self.length])

    def close(self, sizes: list[int]) -> Iterator[tuple]:
        """The open pieces, cut into sequences of the given sizes."""
        pieces, self.open, self.filled = self.open[::-1], [], 0
        for size in sizes:
            offset = 0
            while offset < size:
                row, start, ids, total = pieces.pop()
                if len(ids) > size - offset:
                    pieces.append((row, start + size - offset, ids[size - offset:], total))
                    ids = ids[:size - offset]
                yield row, start, len(ids), ids.astype("<u4").tobytes(), total, self.sequences, offset
                offset += len(ids)
            self.sequences += 1

    def finish(self) -> Iterator[tuple]:
        """What is left fills sequences of falling powers of two, so nothing is padded."""
        yield from self.close(powers(self.filled))


def pack_documents(docs: DataFrame, path: str, text: str = "text", keep: list[str] | None = None,
                   length: int = LENGTH, end: int = END) -> DataFrame:
    """Documents as pieces of sequences of ``length`` tokens, neighbours along the curve together.

    Returns ``row`` (the document's columns), ``start`` (the document's tokens before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence).  Every document ends with the token
    ``end``, also an empty or null one.  The last sequences of each range of the curve are
    shorter powers of two; there is no padding.  Repeated rows are packed each.

    The number of ranges grows with the text.  A key that many documents share spans several
    ranges, which then share its documents.
    """
    measured = map_texts(docs, text, lambda: lambda texts: [curve_keys(texts), [len(t or b"") for t in texts]],
                         "key bigint, size bigint", keep=[]).select("key", "size").persist()
    size = measured.agg(F.sum("size")).first()[0] or 0
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = measured.agg(F.percentile_approx("key", shares, max(10_000, 10 * ranges))).first()[0] if shares else []
    bounds = np.array(bounds or [], np.int64)
    measured.unpersist()

    def make():
        words = word_tokens(path)
        last = words.written([end])

        def encode(texts):
            key = curve_keys(texts)
            low, high = np.searchsorted(bounds, key, "left"), np.searchsorted(bounds, key, "right")
            return [key, low.astype(np.int32), (high - low + 1).astype(np.int32), [words.encode((t or b"").decode()) + last for t in texts]]
        return encode

    encoded = map_texts(docs, text, make, "key bigint, low int, spread int, ids binary", keep)
    # Rows of one key are told apart by their values, so that a repeated task cuts the same documents at the same places.
    tie = F.xxhash64("ids", *[F.col(f"row.`{f.name}`") for f in encoded.schema["row"].dataType if hashable(f.dataType)])
    encoded = encoded.withColumn("tie", tie).select(
        "row", "key", (F.col("low") + F.pmod("tie", F.col("spread"))).cast("int").alias("range"), "ids", "tie")
    ordered = encoded.repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "key", "tie")
    out = StructType([encoded.schema["row"], *StructType.fromDDL(PIECES).fields])
    kind = "<u2" if vocabulary_size(path) <= 1 << 16 else "<u4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types, packer, first = to_arrow_schema(out), Packer(length), 0

        def batch(pieces: list[tuple]) -> pa.RecordBatch:
            rows, *columns = zip(*pieces)
            columns[4] = [first + n for n in columns[4]]
            return pa.RecordBatch.from_arrays(
                [pa.array(rows, types.field(0).type), *[pa.array(c, types.field(i + 1).type) for i, c in enumerate(columns)]],
                names=types.names)

        for b in batches:
            for i in range(0, b.num_rows, 500):
                some = b.slice(i, 500)
                first = first or some.column(2)[0].as_py() << 32
                pieces = [piece for row, ids in zip(some.column(0).to_pylist(), some.column(3).to_pylist())
                          for piece in packer.add(row, np.frombuffer(ids, kind))]
                if pieces:
                    yield batch(pieces)
        if packer.filled:
            yield batch(list(packer.finish()))

    return ordered.mapInArrow(pack, out)


def hashable(kind: DataType) -> bool:
    return not any(name in kind.simpleString() for name in ("map<", "variant"))


PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size()


def packed_documents(spark, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in ``folder``, packed; each piece's ids as a checksum."""
    return packing_digest(spark.read.parquet(f"{folder}/documents.parquet"), tokenizers)


def packing_digest(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(docs, path, keep=["doc_id"])
    return packed.select("row.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
