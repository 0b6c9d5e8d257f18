"""Linked vectors and components against all pairs computed directly."""

import math

import numpy as np
import pytest

from hazeflow.llm import vectors
from hazeflow.llm.graph import connected_components
from hazeflow.llm.vectors import link_vectors
from tests.conftest import data_dir

SCHEMA = "vec_id bigint, embedding array<float>, links int"


def smallest_reached(size, links):
    found = list(range(size))
    while True:
        before = list(found)
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
        if found == before:
            return found


def expected(rows):
    """(id, links, component) by computing every pair."""
    good = [k for k, (_, v) in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    unit = {k: (u := np.array(rows[k][1], np.float32).astype(float)) / np.linalg.norm(u) for k in good}
    pairs = [(a, b) for a in good for b in good if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95]
    reached = smallest_reached(len(rows), pairs)
    count = np.bincount([x for p in pairs for x in p], minlength=len(rows))
    smallest = {r: min((rows[k][0] for k in range(len(rows)) if reached[k] == r and rows[k][0] is not None), default=None)
                for r in set(reached)}
    return sorted(((rows[k][0], int(count[k]), smallest[reached[k]]) for k in range(len(rows))), key=str)


def near_groups(seed, groups, size, noise):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(groups, 48))
    return [(int(i), [float(x) for x in centres[i % groups] + noise * draw.normal(size=48)])
            for i in draw.permutation(groups * size)]


def found(spark, rows):
    links = link_vectors(spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA))
    return sorted((tuple(r) for r in links.collect()), key=str)


@pytest.mark.parametrize("block", [1024, 7])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rows = near_groups(1, 20, 12, 0.2) + [(i + 1000, v) for i, v in near_groups(2, 3, 60, 0.05)]
    rows += [(2000, rows[0][1]), (2001, rows[0][1]), (rows[3][0], rows[3][1]), (None, rows[5][1]), (2002, None), (2003, []),
             (2004, [0.0] * 48), (2005, [float("nan")] * 48), (2006, [None] * 48), (2007, [float("inf")] * 48),
             (2008, [1.0, 2.0]), (2009, [2.0, 4.0]), (2010, [x * 1e-30 for x in rows[7][1]])]
    assert found(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert found(spark, []) == []


def test_recall_on_sample(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in docs.collect()]
    got = sorted((tuple(r) for r in link_vectors(docs).collect()), key=str)
    assert got == expected(rows)


def test_estimates_have_no_bias_and_leave_no_link_out():
    unit = np.array([v for _, v in near_groups(4, 30, 20, 0.2)])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    comparison = vectors.Comparison(48, 9, 24)
    code, factor, small, step, _ = comparison.encode(unit)
    direction, other = comparison.directions(code), vectors.restored(small, step, 48)
    exact = unit @ unit.T
    assert abs((direction @ other.T / factor[:, None] - exact).mean()) < 0.002
    maybe = comparison.open(direction, factor, other, step, 0.95)
    assert maybe[exact >= 0.95].all() and maybe.mean() < 0.1
    assert code.shape[1] + small.shape[1] < 48 * 4 / 3  # a third of the vector in single precision


def test_components_of_chains_and_stars(spark):
    draw = np.random.default_rng(3)
    names = draw.permutation(400)
    links = [(i, i + 1) for i in range(0, 150)] + [(200, i) for i in range(201, 300)] + [(310, 311), (311, 310), (320, 320)]
    reached = smallest_reached(400, [(names[a], names[b]) for a, b in links])
    table = spark.createDataFrame([(int(names[a]), int(names[b])) for a, b in links], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(table).collect()}
    assert all(got.get(i, i) == r for i, r in enumerate(reached))
