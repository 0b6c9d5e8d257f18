"""Runs a function over whole texts in Arrow batches and carries the rows along.

The original row travels as one struct column, so an input may hold columns of any
name, also ones that an operator adds itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bytes of text handed to a function at once; a longer single text is handed over alone.
PIECE_BYTES = 4 << 20

Texts = list[bytes | None]


def pieces(batch: pa.RecordBatch, sizes: list[int], limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows whose ``sizes`` sum to at most ``limit``."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def map_texts(docs: DataFrame, text: str | Column, make: Callable[[], Callable[[Texts], list]],
              schema: str, keep: list[str] | None = None) -> DataFrame:
    """Rows of ``docs`` with what a function returns for each text.

    ``make`` is called once per task and returns the function; that one takes a list of
    texts as UTF-8 bytes (null: None) and returns one sequence per column of ``schema``.
    The result has the struct ``row`` (the columns in ``keep``, by default all) and the
    columns of ``schema``.  No rows are dropped and none are shuffled.
    """
    row = F.struct("*") if keep is None else F.struct(*[F.col(f"`{c}`") for c in keep] or [F.lit(0).alias("none")])
    source = docs.select(row.alias("row"), (docs[text] if isinstance(text, str) else text).cast("string").alias("text"))
    out = StructType([source.schema["row"], *StructType.fromDDL(schema).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types, function = to_arrow_schema(out), make()
        for batch in batches:
            sizes = [len(x) if x else 0 for x in batch.column(1).cast(pa.binary()).to_pylist()]
            for piece in pieces(batch, sizes):
                results = function(piece.column(1).cast(pa.binary()).to_pylist())
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, type=types.field(i + 1).type)
                          for i, x in enumerate(results)]
                yield pa.RecordBatch.from_arrays([piece.column(0), *arrays], names=types.names)

    return source.mapInArrow(run, out)
