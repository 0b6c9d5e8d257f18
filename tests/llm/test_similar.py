"""Linked documents and groups against a comparison of all pairs of sets."""

import random
import zlib

import numpy as np
import pytest

from hazeflow.llm.similar import REACH, Likeness, distinct_lists, drop_similar, link_similar, packed
from tests.llm.rows import SCHEMA, documents, prose
from tests.llm.test_vectors import smallest_reached


def own_set(text, words):
    w = ("".join(c.lower() if c.isascii() else c for c in text or "")).encode().split()
    return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def changed(text, seed, words):
    pick, out = random.Random(seed), text.split(" ")
    for _ in range(words):
        out[pick.randrange(len(out))] = f"new{pick.randrange(10**6)}"
    return " ".join(out)


def sample():
    texts = ["", None, " \n", "a", "A", "a b", "b a", prose(1, 5000)]
    shared = prose(500, 60)
    for base in range(6):
        text = prose(base, 100 + 60 * base, vocabulary=300)
        texts += [changed(text, k, k % 9) for k in range(14)] + [text]
    texts += [changed(shared, k, 3) + " " + prose(700 + k, 15) for k in range(30)]
    return [*texts, changed(texts[7], 1, 40), changed(texts[7], 2, 400)]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_groups_match_all_pairs(spark, words, percent):
    texts = sample()
    sets = [own_set(t, words) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    groups = smallest_reached(len(texts), links)
    docs, like = documents(spark, texts), Likeness(words, percent)
    rows = link_similar(docs, like=like).collect()
    assert len(rows) == len(texts) + 2
    last = groups[-1]
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, groups))] + [(0, 0, 0), (None, len(sets[-1]), last)], key=str)
    kept = drop_similar(docs, like=like)
    assert kept.columns == docs.columns
    # the row that is there twice has no words, so both stay
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted([*set(groups), 0])


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], SCHEMA)).count() == 0
    assert drop_similar(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_list_for_all_shared_ngrams(spark):
    even, odd = [0, 0, 0, 0], [-1, 0, 0, 0]  # 64 bits apart
    chance = [row for gram in range(0, 9000, 3) for row in [(gram, 1, 50, even, 0), (gram, 2, 50, odd, 0), (gram, 3, 90, even, 0)]]
    alike = [row for gram in range(1, 9001, 3) for row in [(gram, 4, 50, even, gram), (gram, 5, 52, even, gram + 1), (gram, 6, 90, odd, 0)]]
    long = [(2, 10 + i, 50 * 2 ** i, even, 0) for i in range(REACH + 2)]
    met = spark.createDataFrame(chance + alike + long, "gram bigint, class bigint, size int, parity array<bigint>, place int")
    found = distinct_lists(met, Likeness()).collect()
    assert len(found) < 200
    lists = {}
    for r in found:
        lists.setdefault(r["gram"], {})[r["class"]] = r["place"]
    assert any(x.get(4) == 1 and x.get(5) == 2 for x in lists.values())
    assert any(set(x) == {r[1] for r in long} for x in lists.values())


def test_sparse_counts_are_packed_tightly():
    counts = (np.random.default_rng(5).random(1 << 16) < 0.07).astype(np.uint8)
    assert zlib.decompress(packed(counts)) == counts.tobytes()
    assert len(packed(counts)) < 0.8 * len(zlib.compress(counts, 1))
