"""Writes a corpus as flat files of token ids with document offsets, and maps them back.

A folder holds one set of files per shard, in the order of the documents' ids:

* ``*.bin``: all token ids, little-endian unsigned integers of 16 or 32 bits;
* ``*.off``: where each document begins in it and where the last one ends, 64-bit integers;
* ``*.doc``: the documents' ids, an Arrow file;
* ``shards``: a Parquet table that names each shard's files and the ids before it (``base``).

Only files that ``shards`` names count.  A task that is repeated writes files of its own, so
one that was lost half-way leaves nothing that a reader could take for whole.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeflow.llm.batches import pieces
from hazeflow.llm.packing import WRITTEN
from hazeflow.session import checkpoint_dir

END = 2  # token behind each document
SHARD_BYTES = 32 << 20  # text in a shard, on average
READ_TOKENS = 1 << 20  # handed to Spark at once
# Where byte-level vocabularies split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokens:
    """Token ids of whole texts for a byte-level BPE vocabulary in the tokenizers library's format.

    The ids are that library's own, with its default for special strings inside texts; they come
    from a faster encoder wherever that one can handle a text.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        byte = {chr(WRITTEN.get(b, b)): b for b in range(256)}
        ranks = {bytes(byte[c] for c in s): i for s, i in stated["model"]["vocab"].items() if s not in special}
        merged = [bytes(byte[c] for c in "".join(m if isinstance(m, list) else m.split(" "))) for m in stated["model"]["merges"]]
        if [ranks[m] for m in merged] != sorted(ranks[m] for m in merged):
            raise ValueError("the vocabulary isn't in the order of its merges")
        self.path = path
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.kind = "<u2" if self.fast.n_vocab <= 1 << 16 else "<u4"

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of millions of spaces
            from tokenizers import Tokenizer

            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(1)
def byte_level_tokens(path: str) -> ByteLevelTokens:
    """One encoder for all tasks of a process."""
    return ByteLevelTokens(path)


def write_tokens(docs: DataFrame, folder: str, path: str, id: str = "doc_id", text: str = "text", end: int = END,
                 shard_bytes: int = SHARD_BYTES) -> None:
    """Writes the tokens of every text to ``folder``, which all executors must share.

    Documents are in ascending order of ``id``; null ids come first, and rows with equal ids are
    in an order of their texts' own.  Each document ends with the token ``end``; an empty or
    null text has no other.  An empty table writes an empty list of shards.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange(-(-size // shard_bytes) or 1, "id", "tie") \
        .sortWithinPartitions("id", "tie").select("id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next(batches, None)
        if first is None:
            return
        words, documents, tokens = byte_level_tokens(path), 0, 0
        place, (store, root) = TaskContext.get().partitionId(), fs.FileSystem.from_uri(folder)
        name = f"{place:07}-{uuid.uuid4().hex}"
        ids, offsets, names = (store.open_output_stream(f"{root}/{name}.{kind}") for kind in ("bin", "off", "doc"))
        with ids, offsets, names, pa.ipc.new_file(names, pa.schema([first.schema.field(0)])) as docs:
            offsets.write(np.zeros(1, "<i8"))
            for batch in chain([first], batches):
                for piece in pieces(batch, [len(t) for t in batch.column(1).to_pylist()]):
                    encoded = [np.append(words.encode(t), end).astype(words.kind) for t in piece.column(1).to_pylist()]
                    ends = tokens + np.cumsum([len(e) for e in encoded], dtype="<i8")
                    ids.write(np.concatenate(encoded))
                    offsets.write(ends)
                    docs.write_batch(piece.select([0]))
                    documents, tokens = documents + len(encoded), int(ends[-1])
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (place, name, words.kind, documents, tokens)],
                                         names=["place", "name", "kind", "documents", "tokens"])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    schema = "place bigint, name string, kind string, documents bigint, tokens bigint"
    shards = sorted(rows.mapInArrow(write, schema).collect())
    bases = accumulate((s["tokens"] for s in shards), initial=0)
    spark.createDataFrame([(*s, base) for s, base in zip(shards, bases)], f"{schema}, base bigint") \
        .coalesce(1).write.parquet(f"{folder}/shards")


def read_tokens(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """Every document that ``write_tokens`` wrote, from its files.

    Returns ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit numbers).  Files on a mounted folder are mapped into memory.
    """
    shards = spark.read.parquet(f"{folder}/shards").select("name", "kind", "base")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)

        def content(name: str) -> pa.Buffer:
            path = f"{root}/{name}"
            file = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
            return file.read_buffer()

        for name, kind, base in (row.values() for batch in batches for row in batch.to_pylist()):
            ids, offsets = np.frombuffer(content(f"{name}.bin"), kind), np.frombuffer(content(f"{name}.off"), "<i8")
            docs, at = pa.ipc.open_file(content(f"{name}.doc")).read_all().column(0), 0
            while at < len(docs):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_TOKENS, "right")) - 1)
                start, end = offsets[at:to], offsets[at + 1:to + 1]
                yield pa.RecordBatch.from_arrays(
                    [docs.slice(at, to - at).combine_chunks(), pa.array(base + start), pa.array(end - start),
                     pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(start, end)], pa.binary())],
                    names=["id", "start", "n_tokens", "ids"])
                at = to

    parallel = spark.sparkContext.defaultParallelism
    return shards.repartition(max(parallel, shards.count() // 4)).mapInArrow(
        read, f"id {id_type}, start bigint, n_tokens bigint, ids binary")


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in ``folder``, written as token files and read back; their ids as a checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, written, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, written).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
