"""Passages found by the search, against a comparison of every window with every word."""

import random
import re

from hazeflow.llm import decontaminate
from hazeflow.llm.decontaminate import WuManber, drop_contaminated, find_benchmark_passages, hit_words, is_contaminated
from tests.llm.rows import SCHEMA, documents, prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        for i in range(max(1, len(own) - 12) if own else 0):
            window = own[i:i + 13]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def sample():
    items = [(i, prose(100 + i, 30)) for i in range(12)]
    items += [(50, "Been Cojo"), (51, "an"), (52, ""), (53, None), (7, items[0][1]), (9, items[3][1].upper())]
    texts = ["", None, "...", items[0][1], prose(1, 40) + items[1][1] + prose(2, 50), prose(3, 3000) + items[2][1],
             " ".join(WORD.findall(items[4][1])[:13]), " ".join(WORD.findall(items[5][1])[5:17]), "an", "AN! an",
             items[6][1].replace(" ", " - ") * 3, prose(4, 600)]
    return items, texts


def check(spark, items, texts):
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = find_benchmark_passages(documents(spark, texts), benchmark)
    rows = found.select("row.text", "n_words", hit_words().alias("hit"), "items", "row.row").collect()
    assert len(rows) == len(texts) + 2
    assert {r["row"] for r in rows} == {"own row", None}
    for r in rows:
        assert (r["n_words"], r["hit"], r["items"]) == expected(r["text"], items)


def test_hits_match_direct_comparison(spark):
    check(spark, *sample())


def test_several_passes_over_a_large_benchmark_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 1500)
    check(spark, *sample())


def test_empty_tables(spark):
    items, texts = sample()
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    found = find_benchmark_passages(documents(spark, texts), nothing)
    assert found.where("size(spans) > 0").count() == 0
    assert drop_contaminated(spark.createDataFrame([], SCHEMA), nothing).count() == 0


def test_only_contaminated_documents_go(spark):
    items, texts = sample()
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items[:12], "item_id bigint, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    left = {r["text"] for r in kept.collect()}
    for t in texts:
        n, hit, _ = expected(t, items[:12])
        assert (t in left) == (hit == 0 or 20 * hit < n)
    assert find_benchmark_passages(docs, benchmark).where(is_contaminated()).count() > 0


def test_search_finds_every_occurrence():
    pick = random.Random(5)
    text = bytes(pick.choice(b"ab ") for _ in range(20_000))
    for least in (1, 3, 7, 12):
        strings = list({text[i:i + least + i % 3] for i in range(0, 5000, 97)})
        found = WuManber(strings, least).find(text)
        assert sorted(found) == sorted((i, s) for s in strings for i in range(len(text)) if text.startswith(s, i))
