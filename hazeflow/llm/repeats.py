"""Removes passages that occur more than once in a corpus, with run-length suffix indexes.

A window is a string of ``WINDOW`` bytes.  Its anchor is the run of ``GRAM`` bytes in it with
the least hash, so equal windows have equal anchors wherever they stand.  Neighbouring windows
with one anchor form a piece.  The different pieces around one anchor meet in one task, which
indexes them with a run-compressed Burrows-Wheeler transform: text places and common prefixes
are kept at the ends of its runs only, and give the matching statistics of every window.

Anchors prefer rare runs.  So a sentence that stands in many different texts anchors only the
windows that hold nothing rarer, and those are few once repeated pieces are counted together.
Where an anchor still has too many windows for one index, hashes of its windows are counted
over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeflow.llm.graph import stored
from hazeflow.llm.hashes import RunHashes, count_hashes, counter_of, hash_bits, in_bits

WINDOW = 200  # bytes of the shortest repeated passage
GRAM = 50  # bytes of an anchor
SEGMENT = 1 << 20  # bytes hashed at once; longer texts are cut between windows
COMMON = 4  # a run is common if its counter holds so many times the mean
BITS = 25  # of the map that tells which anchors repeat; others with the same bits are sorted out later
INDEXED = 1 << 17  # windows in one index, about; anchors with more have none


def segments(texts: list[bytes | None], window: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts in groups of about ``SEGMENT`` bytes: number of each text, place in it, and bytes.

    Every window stands in exactly one segment.
    """
    group, size = ([], [], []), 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or b"") - window + 1, SEGMENT):
            part = text[at:at + SEGMENT + window - 1]
            if size and size + len(part) > SEGMENT:
                yield group
                group, size = ([], [], []), 0
            for column, value in zip(group, (i, at, part)):
                column.append(value)
            size += len(part)
    if size:
        yield group


def grams(codes: np.ndarray, gram: int) -> np.ndarray:
    """Hash of every run of so many bytes."""
    return RunHashes(codes).of(slice(None, len(codes) - gram + 1), slice(gram, None))


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first least value among every ``width`` neighbours; values have 32 bits."""
    keyed = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    keyed[:len(values)] = values << np.uint64(32) | np.arange(len(values), dtype=np.uint64)
    blocks = keyed.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()[width - 1:len(values)]
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[:len(ahead)]
    return (np.minimum(ahead, behind) & np.uint64(0xFFFFFFFF)).astype(np.int64)


@dataclass(frozen=True)
class Pieces:
    """Per piece: its text's number, its first window there, how many windows it has, its anchor's
    hash, its own, and where its bytes begin in ``joined``."""

    number: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    piece: np.ndarray
    at: np.ndarray
    joined: bytes

    def of(self, bits: np.ndarray) -> Pieces:
        """Those whose anchor's lowest bits are in a map."""
        some = in_bits(bits, self.anchor)
        return Pieces(*[x[some] for x in (self.number, self.first, self.windows, self.anchor, self.piece, self.at)], self.joined)


class Anchors:
    """Cuts texts into pieces around anchors."""

    def __init__(self, common: np.ndarray, window: int, gram: int):
        self.common, self.window, self.gram = common, window, gram

    def pieces(self, texts: list[bytes | None]) -> Iterator[Pieces]:
        for numbers, offsets, parts in segments(texts, self.window):
            joined = b"".join(parts)
            codes = np.frombuffer(joined, np.uint8)
            hashes = RunHashes(codes)
            runs = hashes.of(slice(None, len(codes) - self.gram + 1), slice(self.gram, None))
            values = runs >> np.uint64(33) | self.common[counter_of(runs)].astype(np.uint64) << np.uint64(31)
            anchor = least_places(values, self.window - self.gram + 1)
            ends = np.cumsum([len(p) for p in parts])
            begins = ends - [len(p) for p in parts]
            cut = np.ones(len(anchor) + 1, bool)
            cut[1:-1] = anchor[1:] != anchor[:-1]
            cut[begins] = True
            cut[np.minimum(ends - self.window + 1, len(anchor))] = True
            first = np.flatnonzero(cut)
            first, end = first[:-1], first[1:]
            part = np.searchsorted(ends, first, "right")
            inside = first + self.window <= ends[part]  # else its windows would span two texts
            first, end, part = first[inside], end[inside], part[inside]
            yield Pieces(np.array(numbers)[part], np.array(offsets)[part] + first - begins[part], end - first,
                         runs[anchor[first]].view(np.int64), hashes.of(first, end + self.window - 1).view(np.int64), first, joined)


class RunIndex:
    """Run-compressed Burrows-Wheeler transform of the windows in some pieces.

    ``letters`` and ``lengths`` are its runs.  For both ends of every run ``places`` has the
    window, and ``shared`` how many bytes that one has in common with its neighbour outside.
    """

    def __init__(self, pieces: list[bytes], window: int):
        sizes = np.array([len(p) for p in pieces])
        counts, ends = sizes - window + 1, np.cumsum(sizes)
        self.pieces, self.count, self.window = np.repeat(np.arange(len(pieces)), counts), counts.sum(), window
        self.starts = np.cumsum(counts) - counts
        at = np.arange(self.count) - np.repeat(self.starts, counts) + np.repeat(ends - sizes, counts)
        stop = np.repeat(ends, counts)
        text = b"".join(pieces)
        suffixes = [text[a:b] for a, b in zip(at.tolist(), stop.tolist())]
        order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__))
        before = np.frombuffer(text, np.uint8)[at - 1].astype(np.int64)
        before[self.starts] = -1 - np.arange(len(pieces))  # nothing stands before a piece, so it ends a run
        letters = before[order]
        heads = np.flatnonzero(np.diff(letters, prepend=letters[0] + 1))
        self.letters, self.lengths = letters[heads], np.diff(heads, append=self.count)
        above, below = order[heads[1:] - 1], order[heads[1:]]
        shared = common_prefixes(text, at[above], at[below], np.minimum(stop[above] - at[above], stop[below] - at[below]))
        self.places = np.concatenate([order[:1], below]), np.concatenate([above, order[-1:]])
        self.shared = np.concatenate([[0], shared]), np.concatenate([shared, [0]])

    def matching_statistics(self) -> np.ndarray:
        """How many bytes from each window on stand elsewhere too; exact from ``window`` bytes on.

        Within a run the neighbours of the next window are those of this one, a byte later.
        """
        best = np.zeros(self.count, np.int64)
        for places, shared in zip(self.places, self.shared):
            known, values = np.zeros(self.count, np.int64), np.zeros(self.count, np.int64)
            known[places], values[places] = places, shared
            last = np.maximum.accumulate(known)
            best = np.maximum(best, values[last] - (np.arange(self.count) - last))
        return best

    def repeated(self, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows that occur elsewhere too: piece, first window and end.

        ``times`` tells how often each piece occurs; all windows of one that does twice are repeated.
        """
        long = (self.matching_statistics() >= self.window) | (times > 1)[self.pieces]
        new = np.ones(self.count, bool)
        new[1:] = (long[1:] != long[:-1]) | (self.pieces[1:] != self.pieces[:-1])
        first = np.flatnonzero(new)
        end = np.append(first[1:], self.count)
        first, end = first[long[first]], end[long[first]]
        piece = self.pieces[first]
        return piece, first - self.starts[piece], end - self.starts[piece]


def common_prefixes(text: bytes, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes from the places ``a`` and ``b`` on are the same, eight at a time."""
    words = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    out, open_, done = most.copy(), np.arange(len(a)), 0
    while len(open_):
        differ = words[a[open_] + done] ^ words[b[open_] + done]
        other = differ != 0
        lowest = differ[other] & (~differ[other] + np.uint64(1))  # the first bit that differs
        same = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64) // 8
        out[open_[other]] = np.minimum(out[open_[other]], done + same)
        done += 8
        open_ = open_[~other & (most[open_] > done)]
    return out


def blocks(batches: Iterator[pa.RecordBatch], indexed: int) -> Iterator[pa.Table]:
    """Rows sorted by their first column, in tables of about ``indexed`` windows that hold all rows of a value together."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        anchors = table.column(0).to_numpy()
        starts = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
        windows = np.cumsum(table.column(2).to_numpy())
        at = 0
        for start in starts[1:]:
            if windows[start - 1] - (windows[at - 1] if at else 0) >= indexed or start == starts[-1]:
                yield table.slice(at, start - at)
                at = start
        rest = table.slice(at)
    if rest is not None and len(rest):
        yield rest


def record(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def counted_windows(pieces: DataFrame, window: int) -> DataFrame:
    """Runs of windows that occur more than once, found by counting their hashes.

    ``pieces`` has each different piece once.  No task needs all pieces around an anchor.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                rows = batch.slice(i, 500)
                parts = rows.column(3).to_pylist()
                sizes = np.array([len(p) for p in parts])
                counts = sizes - window + 1
                number = np.repeat(np.arange(len(parts)), counts)
                at = np.arange(len(number)) - (np.cumsum(counts) - counts)[number]
                start = at + (np.cumsum(sizes) - sizes)[number]
                hashes = RunHashes(np.frombuffer(b"".join(parts), np.uint8)).of(start, start + window)
                anchor, piece, times = (rows.column(k).take(pa.array(number)) for k in range(3))
                yield record(anchor=anchor, piece=piece, times=times, at=at, hash=hashes.view(np.int64))

    windows = pieces.select("anchor", "piece", "times", "bytes").mapInArrow(
        split, "anchor bigint, piece bigint, times bigint, at bigint, hash bigint")
    repeated = windows.groupBy("anchor", "hash").agg(F.sum("times").alias("times")).where("times > 1")
    found = windows.join(repeated.select("anchor", "hash"), ["anchor", "hash"], "left_semi")
    # neighbours are as far apart as their numbers
    run = F.col("at") - F.row_number().over(Window.partitionBy("anchor", "piece").orderBy("at"))
    return found.select("anchor", "piece", "at", run.alias("run")).groupBy("anchor", "piece", "run").agg(
        F.min("at").alias("first"), (F.max("at") + 1).alias("end")).drop("run")


def text_keys(text: Column) -> list[Column]:
    """Two hashes that stand for a whole text."""
    return [F.xxhash64(text).alias("one"), F.xxhash64(F.lit("two"), text).alias("two")]


def find_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Repeated passages of each different text that has any: ``one``, ``two`` (see ``text_keys``)
    and ``parts``, runs of bytes (first byte and end) that may overlap, in no order.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(*text_keys(docs[text].cast("string")), docs[text].cast("string").alias("text"))
    counts = count_hashes(texts, "text", lambda some: (
        grams(np.frombuffer(b"".join(parts), np.uint8), gram) for _, _, parts in segments(some, window)))
    common = broadcast(counts > COMMON * (counts.mean() + 1))
    limit = INDEXED

    def pieces(columns, schema: str, bits=None) -> DataFrame:
        """``columns`` of every piece whose anchor is in the map ``bits``."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            anchors = Anchors(common.value, window, gram)
            for batch in batches:
                for i in range(0, batch.num_rows, 500):
                    rows = batch.slice(i, 500)
                    for found in anchors.pieces(rows.column(2).cast(pa.binary()).to_pylist()):
                        yield columns(rows, found if bits is None else found.of(bits.value))
        return texts.mapInArrow(run, schema)

    def with_bytes(rows: pa.RecordBatch, found: Pieces) -> pa.RecordBatch:
        _, new, times = np.unique(found.piece, return_index=True, return_counts=True)
        places = zip(found.at[new].tolist(), found.windows[new].tolist())
        return record(anchor=found.anchor[new], piece=found.piece[new], windows=found.windows[new], times=times,
                      bytes=pa.array([found.joined[a:a + n + window - 1] for a, n in places], pa.binary()))

    def with_places(rows: pa.RecordBatch, found: Pieces) -> pa.RecordBatch:
        number = pa.array(found.number)
        return record(one=rows.column(0).take(number), two=rows.column(1).take(number),
                      anchor=found.anchor, piece=found.piece, at=found.first)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, limit):
            piece, first, end = RunIndex(table.column(4).to_pylist(), window).repeated(table.column(3).to_numpy())
            rows = table.select([0, 1]).take(pa.array(piece)).combine_chunks()
            yield record(anchor=rows.column(0).combine_chunks(), piece=rows.column(1).combine_chunks(), first=first, end=end)

    several = pieces(lambda rows, found: record(anchor=found.anchor, piece=found.piece, windows=found.windows),
                     "anchor bigint, piece bigint, windows bigint")
    several = stored(several.groupBy("anchor").agg(
        F.min("piece").alias("piece"), F.max("piece").alias("other"), F.max("windows").alias("windows"),
        F.sum("windows").alias("all_windows"), F.count("*").alias("times")).where("times > 1"))
    # Anchors with one piece need no index: all windows of that piece are repeated.
    alone = several.where("piece = other").select("anchor", "piece", F.lit(0).cast("bigint").alias("first"), F.col("windows").alias("end"))

    def different(anchors: DataFrame) -> DataFrame:
        """Each different piece around the anchors, and some others, once."""
        found = pieces(with_bytes, "anchor bigint, piece bigint, windows bigint, times bigint, bytes binary",
                       broadcast(hash_bits(anchors, "anchor", BITS)))
        return found.groupBy("anchor", "piece").agg(
            F.first("windows").alias("windows"), F.sum("times").alias("times"), F.first("bytes").alias("bytes"))

    small = several.where((F.col("piece") != F.col("other")) & (F.col("all_windows") < limit))
    large = several.where((F.col("piece") != F.col("other")) & (F.col("all_windows") >= limit))
    indexed = different(small).join(small.select("anchor"), "anchor", "left_semi") \
        .select("anchor", "piece", "windows", "times", "bytes").repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(index, "anchor bigint, piece bigint, first bigint, end bigint")
    ranges = alone.unionAll(indexed)
    if not large.isEmpty():
        ranges = ranges.unionAll(counted_windows(stored(different(large)), window))
    ranges = stored(ranges)
    placed = pieces(with_places, "one bigint, two bigint, anchor bigint, piece bigint, at bigint",
                    broadcast(hash_bits(ranges, "anchor", BITS)))
    part = F.struct((F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("end") + window - 1).alias("end"))
    return placed.join(ranges, ["anchor", "piece"]).groupBy("one", "two").agg(F.collect_set(part).alias("parts"))


def disjoint(parts: list[dict] | None) -> list[dict]:
    """Runs of bytes in order; those that overlap or touch as one."""
    out: list[dict] = []
    for part in sorted(parts or [], key=lambda p: p["first"]):
        if out and part["first"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], part["end"])
        else:
            out.append(dict(part))
    return out


def remove_repeats(docs: DataFrame, text: str = "text", keep: list[str] | None = None, window: int = WINDOW,
                   gram: int = GRAM) -> DataFrame:
    """Documents without the passages of ``window`` or more bytes that also stand elsewhere.

    Returns ``row`` (the document's columns, or those in ``keep``), ``n_bytes``, ``spans`` (the
    removed runs of bytes: first byte and end) and ``kept`` (the remaining bytes, which may
    begin or end within a character).  Every occurrence of a passage goes, also the first one
    and those within one text; passages are judged on the texts as given.  Null and empty
    texts stay empty; of equal texts with at least ``window`` bytes nothing is left.
    """
    row = F.struct("*") if keep is None else F.struct(*[F.col(f"`{c}`") for c in keep])
    source = docs.select(row.alias("row"), docs[text].cast("string").alias("text"), *text_keys(docs[text].cast("string")))
    source = source.join(find_repeats(docs, text, window, gram), ["one", "two"], "left").select("row", "text", "parts")
    out = StructType([source.schema["row"], *StructType.fromDDL(
        "n_bytes bigint, spans array<struct<first: bigint, end: bigint>>, kept binary").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(out)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                rows = batch.slice(i, 500)
                texts = [t or b"" for t in rows.column(1).cast(pa.binary()).to_pylist()]
                spans = [disjoint(parts) for parts in rows.column(2).to_pylist()]
                kept = [b"".join(t[a:b] for a, b in zip([0, *[s["end"] for s in found]], [*[s["first"] for s in found], len(t)]))
                        for t, found in zip(texts, spans)]
                columns = zip(types.types[1:], ([len(t) for t in texts], spans, kept))
                yield pa.RecordBatch.from_arrays([rows.column(0), *[pa.array(c, kind) for kind, c in columns]], names=types.names)

    return source.mapInArrow(cut, out)


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """How much of every document in ``folder`` stands elsewhere too, and a digest of the rest."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    return left.select(
        "row.doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"]).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
