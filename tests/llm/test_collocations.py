"""Phrases and their scores match a plain count over all texts; filters lose nothing."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hazeflow.llm import collocations as C
from hazeflow.llm.collocations import collocations, document_collocations, packed, scrambled, summed, unpacked
from tests.llm.rows import SCHEMA


def plain(rows, least, percent, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang or "und"] += len(words)
            for k in (1, 2, 3):
                f[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in f.items():
        some = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        dropped = {p[i:i + 2] for p, a in some.items() if len(p) == 3 for i in (0, 1) if 100 * a >= percent * found[p[i:i + 2]]}
        scored = []
        for p, a in some.items():
            if p not in dropped:
                s, _, l, r = min((10 ** 6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-s, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def texts(seed, rows):
    pick = random.Random(seed)
    words = ["a", "B", "c", "Éa", "ñ", "x\x1fy", "d'e", "\x85", "of", "the", *(f"w{k}" for k in range(30))]
    out = [(None, None), ("en", ""), ("en", "..,, \t ."), ("en", "a a a a a a a a"), ("fr", "of the w1" * 20)]
    for _ in range(rows):
        size = pick.choice([1, 3, 40])
        out.append((pick.choice(["en", "en", "en", "und", None, "fr"]),
                    "".join(pick.choice(words[:pick.choice([4, 40])]) + pick.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(size))))
    return out


@pytest.mark.parametrize("keys, page, least, top", [(4 << 20, 4 << 20, 10, 2000), (50, 300, 2, 30)])
def test_phrases_match_a_plain_count(spark, monkeypatch, keys, page, least, top):
    monkeypatch.setattr(C, "KEYS", keys)
    monkeypatch.setattr(C, "PAGE_BYTES", page)
    rows = texts(1, 400)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, id int").repartition(5)
    found = collocations(docs, least=least, top=top)
    assert sorted(map(tuple, found.collect())) == plain(rows, least, 50, top)


@pytest.mark.parametrize("bits", [1, 7, 21, 32])
def test_filters_give_back_every_key(bits):
    pick = np.random.default_rng(bits)
    keys = [pick.integers(0, 1 << bits, 5000, np.uint64) for _ in range(3)]
    assert all((a == b).all() for a, b in zip(scrambled(*scrambled(*keys, bits), bits, back=True), keys))
    slots = 1 << min(bits, 10)
    slot, rest = keys[0] % np.uint64(slots), keys[1] << np.uint64(bits) | keys[2]
    sums = summed(slot, rest, pick.choice([1, 2, 254, 255, 1 << 40], 5000))
    assert all((a == b).all() for a, b in zip(unpacked(*packed(*sums, slots, bits), bits), sums))
    plain = Counter(zip(slot.tolist(), rest.tolist()))
    assert dict(zip(zip(*(x.tolist() for x in summed(slot, rest)[:2])), summed(slot, rest)[2].tolist())) == plain


def test_products_past_64_bits(spark):
    a = 9 * 10 ** 12
    row = spark.createDataFrame([(a, a + 1, a + 3)], "a bigint, l bigint, r bigint").select(C.score("a", "l", "r", 1).alias("x")).first()[0]
    assert row["score"] == 10 ** 6 * a * a // ((a + 1) * (a + 3))


def test_empty_tables(spark):
    assert collocations(spark.createDataFrame([], f"{SCHEMA}, lang string")).count() == 0
    assert collocations(spark.createDataFrame([("en", None), (None, "one")], "lang string, text string")).count() == 0


def test_columns_of_a_folder(spark, tmp):
    spark.createDataFrame([(i, "en", "new york, new york") for i in range(5)], "doc_id int, lang string, text string") \
        .write.parquet(f"{tmp}/documents.parquet")
    found = document_collocations(spark, tmp)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert [tuple(r) for r in found.collect()] == [("en", 1, "new york", 10, 10, 10, 20, 1_000_000)]
