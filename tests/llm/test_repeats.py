"""Removed passages against counting every window of bytes."""

import random
from collections import Counter

import pytest

from hazeflow.llm import repeats
from hazeflow.llm.repeats import find_repeats, remove_repeats
from tests.llm.rows import SCHEMA, documents, prose


def repeated_spans(texts, window):
    texts = [(t or "").encode() for t in texts]
    counts = Counter(hash(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
    for t in texts:
        spans = []
        for i in range(len(t) - window + 1):
            if counts[hash(t[i:i + window])] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + window
                else:
                    spans.append([i, i + window])
        yield t, spans


def sample(window):
    pick = random.Random(4)
    passage = prose(1, 200)[:3 * window]
    texts = ["", None, "a" * (window + 1), "a" * window, "ab" * 2 * window, prose(2, 60)[:window], "é" * 3 * window]
    texts += [prose(3, 40) + passage[k:k + window - 1 + k % 3] + prose(4 + k, 40) for k in range(20)]  # just too short or long enough
    near = prose(50, 400)
    for k in range(30):  # near copies
        at = pick.randrange(len(near))
        texts.append(near[:at] + str(k) + near[at + pick.randrange(5):])
    return [*texts, near, near, passage + passage, prose(60, 2000)]


@pytest.mark.parametrize("window, gram", [(200, 50), (40, 12)])
def test_spans_match_counted_windows(spark, window, gram):
    texts = sample(window)
    docs = documents(spark, texts)
    rows = remove_repeats(docs, window=window, gram=gram).collect()
    everything = [*texts, texts[0], texts[-1]]  # rows that ``documents`` adds
    expected = Counter()
    for t, spans in repeated_spans(everything, window):
        kept = b"".join(t[a:b] for a, b in zip([0, *[e for _, e in spans]], [*[s for s, _ in spans], len(t)]))
        expected[len(t), tuple(map(tuple, spans)), kept] += 1
    assert Counter((r["n_bytes"], tuple((s["first"], s["end"]) for s in r["spans"]), bytes(r["kept"])) for r in rows) == expected
    assert rows[0]["row"].asDict().keys() == set(docs.columns)


def test_one_passage_in_many_surroundings(spark, monkeypatch):
    """No index holds all windows around a passage that stands in many different texts."""
    limit, index = 2000, repeats.RunIndex

    class SmallIndex(index):
        def __init__(self, pieces, window):
            assert sum(len(p) - window + 1 for p in pieces) <= 2 * limit
            index.__init__(self, pieces, window)

    monkeypatch.setattr(repeats, "INDEXED", limit)
    monkeypatch.setattr(repeats, "COMMON", 1 << 40)  # as in a corpus so large that the passage is not common
    monkeypatch.setattr(repeats, "RunIndex", SmallIndex)
    passage = prose(1, 100)[:250]
    texts = [prose(100 + k, 40, 5000) + passage + prose(900 + k, 40, 5000) for k in range(200)]
    texts += [texts[0][20:], texts[1], prose(7, 80)]
    rows = remove_repeats(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert Counter((r["n_bytes"], tuple((s["first"], s["end"]) for s in r["spans"])) for r in rows) == Counter(
        (len(t), tuple(map(tuple, spans))) for t, spans in repeated_spans(texts, 200))


def test_long_text_is_one_text(spark):
    """A passage that lies across the place where long texts are cut."""
    long = prose(8, 200_000, vocabulary=5000)
    assert len(long.encode()) > 1 << 20
    passage = long.encode()[(1 << 20) - 150:(1 << 20) + 250].decode(errors="ignore")
    texts = [long, "other words " + passage]
    rows = remove_repeats(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    expected = {len(t): spans for t, spans in repeated_spans(texts, 200)}
    assert {r["n_bytes"]: [[s["first"], s["end"]] for s in r["spans"]] for r in rows} == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(docs).count() == 0
    assert find_repeats(docs).count() == 0
