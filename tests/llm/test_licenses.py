"""Licence phrases against a comparison at every word, and covered templates."""

import random
from importlib.resources import files

import pytest

from hazeflow.llm import licenses
from hazeflow.llm.licenses import PHRASES, TEMPLATES, TEXTS, LicenseScanner, document_licenses, find_licenses
from tests.llm.rows import SCHEMA, documents, prose
from tests.llm.test_decontaminate import words_of


def places(text):
    words = words_of(text)
    return sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split())


def test_phrases_and_templates(spark):
    mit = TEMPLATES["mit"].title().replace(" ", ",\n", 3)
    texts = ["", None, "CC-BY 4.0", "cc cc by by cc by", "All rights reserved. all RIGHTS reserved all rights",
             "GNU General Public License, general public licenses", prose(1, 9000) + " cc by " + prose(2, 10),
             prose(3, 30) + mit + ". " + prose(4, 30), TEMPLATES["gpl-notice"], "the software is free of charge"]
    rows = find_licenses(documents(spark, texts)).select("row.text", "n_words", "places", "spans").collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert r["n_words"] == len(words_of(r["text"]))
        assert sorted((p["first"], p["label"]) for p in r["places"]) == places(r["text"])
        whole = {s["label"] for s in r["spans"] if s["covered"] >= 0.6}
        assert whole == {"mit"} if r["text"] == texts[7] else whole == {"gpl-notice"} if r["text"] == texts[8] else not whole
    span = next(s for r in rows if r["text"] == texts[7] for s in r["spans"] if s["label"] == "mit")
    first = len(words_of(prose(3, 30)))
    assert (span["first"], span["end"]) == (first, first + len(TEMPLATES["mit"].split()))


def test_matching_statistics_are_the_longest_runs(monkeypatch):
    """Small alphabets make repeated and shared runs, for which states are split."""
    monkeypatch.setattr(licenses, "RUN", 1)
    texts = {"1": "a b a b b a", "2": "b b a a b", "3": "a a a", "4": "b a b b"}
    scanner = LicenseScanner({}, texts)
    joined = [f" {t} " for t in texts.values()]
    words = "a b b a a b a b b a x a a a a b b b a b a".split()
    found = {i: (length, state) for i, state, length in scanner.statistics([scanner.words.get(w.encode()) for w in words])}
    for i in range(len(words)):
        runs = [" " + " ".join(words[j:i + 1]) + " " for j in range(i + 1)]
        longest = max((r for r in runs if any(r in t for t in joined)), key=len, default="")
        length, state = found.get(i, (0, 0))
        assert length == len(longest.split())
        if length:
            ends = {k: [e for e in range(1, len(t) // 2 + 1) if t[:2 * e + 1].endswith(longest)] for k, t in enumerate(joined)}
            assert scanner.automaton.places[state] == {k: e for k, e in ends.items() if e}


@pytest.fixture(scope="module")
def labels(spark, tmp_path_factory):
    """Labels and scores of texts."""
    def label(texts):
        folder = str(tmp_path_factory.mktemp("licences"))
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").write.parquet(f"{folder}/documents.parquet")
        rows = document_licenses(spark, folder).orderBy("doc_id").collect()
        return [(set(filter(None, r["labels"].split(","))), r["score"], r["n_base"]) for r in rows]
    return label


def test_short_statements(labels):
    lines = {"Released under the MIT License.": "mit", "Licensed under the Apache License, Version 2.0.": "apache-2.0",
             "SPDX-License-Identifier: ISC": "isc", "Mozilla Public License, version 2.0": "mpl-2.0", "by mit and apache": None}
    found = labels([prose(7, 50) + line + " " + prose(8, 50) for line in lines])
    assert [f[0] for f in found] == [{label} if label else set() for label in lines.values()]
    assert [f[1] == 1 for f in found] == [label is not None for label in lines.values()]
    assert all(f[2] == 0 for f in found)


def test_later_parts_of_every_text(labels):
    """Licences that begin after a third of their text."""
    names = [name for name in TEXTS if name not in ("gpl", "lgpl", "gfdl")]  # these name other licences
    texts = [files("hazeflow.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8") for name in names]
    for name, text, found in zip(names, texts, labels([t[len(t) // 3:] for t in texts])):
        assert name in found[0], name


def test_repeated_template_words_count_once():
    scanner = LicenseScanner({}, {"x": "a b c d e f g h i j"})
    assert [s["covered"] for s in scanner.scan(b"a b c d " * 5)["spans"]] == [0.4] * 5
    assert [s["covered"] for s in scanner.scan(b"e f g h a b c d")["spans"]] == [0.4, 0.4]  # not in the template's order
    assert scanner.scan(b"z a b c d y y g h i j")["spans"] == [{"label": "x", "first": 1, "end": 11, "covered": 0.8}]
    assert [s["covered"] for s in scanner.scan(b"a b c d e f g h i j " * 2)["spans"]] == [1.0, 1.0]


def test_spans_never_cover_more_than_their_template():
    pick = random.Random(4)
    for _ in range(300):
        template = [pick.choice("abcd") for _ in range(12)]
        text = [pick.choice("abcdz") if pick.random() < 0.3 else template[i % 12] for i in range(pick.randrange(40))]
        for s in LicenseScanner({}, {"x": " ".join(template)}).scan(" ".join(text).encode())["spans"]:
            words, matched = text[s["first"]:s["end"]], round(12 * s["covered"])
            # a common subsequence of this length exists
            table = [[0] * 13 for _ in range(len(words) + 1)]
            for i, w in enumerate(words):
                for j, t in enumerate(template):
                    table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + (w == t))
            assert 4 <= matched <= table[-1][-1]


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
