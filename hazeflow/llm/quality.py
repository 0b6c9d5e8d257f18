"""Scores the quality of whole texts with a small convolutional network over their bytes.

Learned filters run over every 16 bytes in steps of four; their mean within overlapping
chunks of 64 bytes feeds a hidden layer, whose largest values over all chunks of the
text make one probability.  So every byte of a text takes part, however long it is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.llm.batches import map_texts

EMBEDDING, FILTERS, HIDDEN = 8, 24, 32
STEP, WIDTH = 4, 4  # bytes per step; steps under a filter
HALF = 8  # steps in half a chunk
ACCEPTED = 0.3
PART = 1 << 20  # bytes of a long text that are scored at once, a multiple of half a chunk

# The network is fitted on at most so many labelled texts, each of at most so many bytes.
SAMPLE_ROWS, SAMPLE_BYTES = 4000, 50_000
PASSES, GROUP, RATE = 8, 32, 0.02


class ByteNetwork:
    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: draw.normal(size=shape, scale=scale).astype(np.float32)
        self.weights = {
            "bytes": normal(256, EMBEDDING, scale=0.5),
            "filters": normal(WIDTH, STEP * EMBEDDING, FILTERS, scale=0.1), "filter_bias": np.zeros(FILTERS, np.float32),
            "hidden": normal(FILTERS, HIDDEN, scale=0.4), "hidden_bias": np.zeros(HIDDEN, np.float32),
            "out": np.zeros(HIDDEN, np.float32), "out_bias": np.zeros(1, np.float32),
        }

    def forward(self, texts: list[bytes]) -> dict:
        """All layers' values for some texts; halves of chunks never hold two texts."""
        w = self.weights
        size = STEP * HALF
        halves = np.array([(len(t) + STEP * WIDTH) // size + 1 for t in texts])  # no filter reaches the next text
        padded = b"".join(t.ljust(n * size, b"\0") for t, n in zip(texts, halves.tolist())) + bytes(STEP * WIDTH)
        codes = np.frombuffer(padded, np.uint8)
        steps = np.take(w["bytes"], codes, axis=0).reshape(-1, STEP * EMBEDDING)
        n = halves.sum() * HALF
        act = sum(steps[j:n + j] @ w["filters"][j] for j in range(WIDTH)) + w["filter_bias"]
        first = np.concatenate(([0], np.cumsum(halves)))
        # steps that begin inside their text
        inside = np.arange(n) * STEP < np.repeat(first[:-1] * size + [len(t) for t in texts], halves * HALF)
        act *= inside[:, None]
        np.maximum(act, 0, out=act)
        joined = np.ones(len(act) // HALF, bool)  # the next half belongs to the same text
        joined[first[1:] - 1] = False
        pair = lambda x: x + np.where(joined.reshape(-1, *[1] * (x.ndim - 1)), np.roll(x, -1, 0), 0)
        count = np.maximum(pair(inside.reshape(-1, HALF).sum(1)), 1).astype(np.float32)[:, None]
        means = pair(np.matmul(np.ones(HALF, np.float32), act.reshape(-1, HALF, FILTERS))) / count
        hidden = np.maximum(means @ w["hidden"] + w["hidden_bias"], 0)
        hidden[~joined & (np.repeat(halves, halves) > 1)] = 0  # a text's last half is part of the chunk before
        most = np.maximum.reduceat(hidden, first[:-1])
        score = 1 / (1 + np.exp(-np.clip(most @ w["out"] + w["out_bias"], -50, 50)))
        return locals()

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, f = self.weights, self.forward(texts)
        error = ((f["score"] - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * w["out"]
        hidden = np.zeros_like(f["hidden"])
        for i, (a, b) in enumerate(zip(f["first"][:-1], f["first"][1:])):  # only the largest value has a share
            hidden[a + f["hidden"][a:b].argmax(0), np.arange(HIDDEN)] = back[i]
        hidden *= f["hidden"] > 0
        means = hidden @ w["hidden"].T / f["count"]
        means += np.where(np.roll(f["joined"], 1)[:, None], np.roll(means, 1, 0), 0)
        act = np.repeat(means, HALF, 0) * (f["act"] > 0)
        steps = np.zeros_like(f["steps"])
        for j in range(WIDTH):
            steps[j:f["n"] + j] += act @ w["filters"][j].T
        of_bytes = steps.reshape(-1, EMBEDDING)
        return {
            "bytes": np.stack([np.bincount(f["codes"], of_bytes[:, e], 256) for e in range(EMBEDDING)], 1),
            "filters": np.stack([f["steps"][j:f["n"] + j].T @ act for j in range(WIDTH)]), "filter_bias": act.sum(0),
            "hidden": f["means"].T @ hidden, "hidden_bias": hidden.sum(0),
            "out": f["most"].T @ error, "out_bias": error.sum(keepdims=True),
        }

    def fit(self, texts: list[bytes], labels: list[int], seed: int = 5) -> ByteNetwork:
        """Adam over shuffled groups of texts; without texts every score is one half."""
        order, y = np.random.default_rng(seed), np.array(labels, np.float32)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, steps = 0, PASSES * -(-len(texts) // GROUP)
        for _ in range(PASSES):
            mixed = order.permutation(len(texts))
            for at in range(0, len(texts), GROUP):
                some, step = mixed[at:at + GROUP], step + 1
                for k, g in self.gradients([texts[i] for i in some], y[some]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    change = (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
                    self.weights[k] -= (RATE * (1 - 0.9 * step / steps) * change).astype(np.float32)
        return self

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Probabilities of whole texts; those longer than ``PART`` are read in parts."""
        out = np.zeros(len(texts))
        long = [i for i, t in enumerate(texts) if t and len(t) > PART]
        short = [i for i, t in enumerate(texts) if not t or len(t) <= PART]
        for at in range(0, len(short), GROUP):
            some = short[at:at + GROUP]
            out[some] = self.forward([texts[i] or b"" for i in some])["score"]
        for i in long:
            out[i] = self.long_score(texts[i])
        return out

    def long_score(self, text: bytes) -> float:
        """The score of one text, from the largest values over the chunks of all its parts.

        Parts overlap by what the last chunk of a part reaches into the next one, so that every chunk is
        seen whole, once.
        """
        half, w = STEP * HALF, self.weights
        most, at = np.zeros(HIDDEN, np.float32), 0
        while len(text) - at > PART + 2 * half:  # the rest keeps a whole chunk
            part = self.forward([text[at:at + PART + half + STEP * WIDTH]])
            most, at = np.maximum(most, part["hidden"][:PART // half].max(0)), at + PART
        most = np.maximum(most, self.forward([text[at:]])["most"][0])
        return float(1 / (1 + np.exp(-np.clip(most @ w["out"] + w["out_bias"], -50, 50)))[0])


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """A network fitted on a bounded sample of the labelled texts that are not held out.

    The sample takes at most ``SAMPLE_ROWS`` texts of at most ``SAMPLE_BYTES`` bytes, in order
    of a hash of their ids, so it is the same at each run.
    """
    order = F.xxhash64("doc_id")
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    sample = known.select("doc_id", "quality").orderBy(order, "quality").limit(SAMPLE_ROWS)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.where(F.octet_length("text") <= SAMPLE_BYTES).join(F.broadcast(sample), "doc_id")
    rows = texts.orderBy(order, "quality", "text").limit(SAMPLE_ROWS).collect()
    return ByteNetwork().fit([bytes(r["text"]) for r in rows], [r["quality"] for r in rows])


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the document's columns) and ``score``, the probability that the text is good.

    Null and empty texts have the score of a text without bytes.  Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return map_texts(docs, text, lambda: lambda texts: [shared.value.scores(texts)], "score double", keep)


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score below ``ACCEPTED``."""
    return score_quality(docs, fit_quality(docs, labels)).where(F.col("score") >= ACCEPTED).select("row.*")


def document_quality(spark, folder: str) -> DataFrame:
    """The quality score of every document in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    network = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, network, keep=["doc_id"]).select(
        "row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
