"""Packed sequences hold every token of every document once, as the tokenizer gives them."""

import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazeflow.llm import packing
from hazeflow.llm.packing import WordTokens, curve_keys, hilbert, pack_documents
from tests.llm.rows import SCHEMA, documents, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = WordTokens(PATH)


def own(text):
    return WORDS.tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("abSéÉß 's.,|<>\n\x1c\x85İΣσ1½é"), max_size=30) | st.text(max_size=30)
       | st.sampled_from(["<|endoftext|>", "a<|startoftext|>b c", "don't we'll.", "ÀÖØ öøÿ, AÑo!?"]))
def test_any_text_encodes_as_in_the_library(text):
    text = text.encode(errors="ignore").decode()
    assert np.frombuffer(WORDS.encode(text), WORDS.kind).tolist() == own(text)


def test_every_token_is_packed_once(spark, monkeypatch):
    texts = ["", None, "one", prose(1, 9000), *[prose(k, 30 * k % 700) for k in range(60)], *["same copy of a text"] * 40]
    docs = documents(spark, texts)
    packed = pack_documents(docs, PATH, length=256).select(
        "row.doc_id", "row.text", "start", "length", "ids", "doc_tokens", "sequence_id", "offset").collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in packed:
        assert len(p["ids"]) == 4 * p["length"]
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    assert by_doc.keys() == {*range(len(texts)), None}
    for doc_id, pieces in by_doc.items():
        ids = own(pieces[0]["text"] or "") + [2]
        times = 2 if doc_id == 0 else 1  # the first row is there twice
        assert sum(p["length"] for p in pieces) == times * len(ids)
        for p in pieces:
            assert p["doc_tokens"] == len(ids)
            assert np.frombuffer(p["ids"], "<u4").tolist() == ids[p["start"]:p["start"] + p["length"]]
        if times == 1:
            places = sorted((p["start"], p["length"]) for p in pieces)
            assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
    for pieces in by_sequence.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        size = sum(n for _, n in pieces)
        assert size <= 256 and size & (size - 1) == 0


def test_ranges_grow_with_the_text_and_order_does_not_matter(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANGE_BYTES", 2000)
    docs = documents(spark, [*[prose(k, 60) for k in range(60)], *["same copy of a text"] * 40]).withColumn("more", F.create_map("doc_id", "text")) \
        .where("doc_id is not null")
    pieces = lambda rows: sorted(tuple(r) for r in pack_documents(rows, PATH, length=64).select(
        "row.doc_id", "start", "length", "sequence_id", "offset").collect())
    found = pieces(docs)
    assert found == pieces(docs.repartition(3).sortWithinPartitions(F.desc("doc_id")))
    assert len({sequence >> 32 for _, _, _, sequence, _ in found}) > 8


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), PATH).count() == 0


def test_the_curve_visits_each_cell_by_single_steps():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_like_texts_have_like_keys():
    english, other = [b"the cat and the dog of the house " * k for k in (5, 6, 7)], [b"ein Hund und eine Katze im Haus " * k for k in (5, 6, 7)]
    keys = curve_keys(english + other)
    assert np.ptp(keys[:3]) < abs(keys[:3].mean() - keys[3:].mean()) > np.ptp(keys[3:])


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 3)
    text = prose(9, 300)
    assert np.frombuffer(WordTokens(PATH).encode(text), "<u2").tolist() == own(text)
