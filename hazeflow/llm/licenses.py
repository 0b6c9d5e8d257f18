"""Finds licence texts in documents with a generalised suffix automaton.

The automaton holds every run of words of all templates.  Streaming a document's words
through it gives, for each word, the longest run ending there that some template contains
(matching statistics).  Long runs of one template are chained into covered spans; runs that
end with a whole phrase or statement are its places.

Whole licence texts are cut into sections, each a template of its own, so any longer part of
a licence is found without its opening.
"""

from __future__ import annotations

from collections import defaultdict
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.llm.batches import map_texts
from hazeflow.llm.words import folded_words

# Phrases whose every place counts, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Opening words of common licence notices, and their labels.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction",
    "apache-2.0": "licensed under the apache license version 2 0 the license you may not use this file except in "
                  "compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation",
    "cc-notice": "this work is licensed under a creative commons attribution",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

# Short statements that name a licence, and their labels.  Where two begin at one word, the longer counts.
STATEMENTS = {
    "mit license": "mit", "license mit": "mit", "license identifier mit": "mit", "mit licensed": "mit",
    "apache license version 2 0": "apache-2.0", "apache license v2 0": "apache-2.0", "apache license 2 0": "apache-2.0",
    "apache 2 0 license": "apache-2.0", "license apache 2 0": "apache-2.0", "license identifier apache 2 0": "apache-2.0",
    "bsd license": "bsd", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "2 clause bsd": "bsd", "3 clause bsd": "bsd",
    "gnu general public license version 2": "gpl-2.0", "gnu general public license v2": "gpl-2.0", "gplv2": "gpl-2.0",
    "gpl 2 0": "gpl-2.0", "gnu general public license version 3": "gpl-3.0", "gnu general public license v3": "gpl-3.0",
    "gplv3": "gpl-3.0", "gpl 3 0": "gpl-3.0", "lesser general public license": "lgpl", "lgpl 2 1": "lgpl",
    "lgpl 3 0": "lgpl", "lgplv3": "lgpl", "affero general public license": "agpl", "agpl 3 0": "agpl", "agplv3": "agpl",
    "mozilla public license": "mpl", "mozilla public license version 2 0": "mpl-2.0",
    "mozilla public license v 2 0": "mpl-2.0", "mozilla public license 2 0": "mpl-2.0", "mpl 2 0": "mpl-2.0",
    "mozilla public license version 1 1": "mpl-1.1", "eclipse public license": "epl", "artistic license": "artistic-1.0",
    "artistic license 2 0": "artistic-2.0", "isc license": "isc", "license isc": "isc", "license identifier isc": "isc",
    "zlib license": "zlib", "license zlib": "zlib", "license identifier zlib": "zlib", "boost software license": "bsl-1.0",
    "bsl 1 0": "bsl-1.0", "the unlicense": "unlicense", "unlicense org": "unlicense", "license unlicense": "unlicense",
    "license identifier unlicense": "unlicense", "gnu free documentation license": "gfdl", "cc0": "cc0-1.0",
    "cc by nc": "cc-by-nc", "cc by nc sa": "cc-by-nc-sa", "cc by nc nd": "cc-by-nc-nd", "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd", "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc", "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
}

# Whole texts in the folder license_texts, named by label.
TEXTS = ("mit", "bsd", "apache-2.0", "gpl", "lgpl", "mpl-2.0", "mpl-1.1", "isc", "zlib", "bsl-1.0", "unlicense",
         "artistic-1.0", "cc0-1.0", "gfdl")
SHARED = "license-text"  # the label of sections that several licences have, such as disclaimers
SECTION = 30  # words of a section, about
SHORT = 15  # a paragraph with fewer words belongs to the next one

RUN = 4  # words of a template that must stand together
GAP = 3  # foreign words allowed between two runs of one template
COVERED = 0.6  # share of a template's words that makes its label


class SuffixAutomaton:
    """All runs of words of several texts."""

    def __init__(self, texts: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[dict[int, list[int]]] = [{}]  # where each state's runs end in each text
        for words in texts:
            last = 0
            for word in words:
                last = self.extend(last, word)
        for k, words in enumerate(texts):
            state = 0
            for end, word in enumerate(words, 1):  # the runs of a prefix's state and of its suffixes end here
                state = up = self.next[state][word]
                while self.length[up] >= RUN:
                    self.places[up].setdefault(k, []).append(end)
                    up = self.link[up]

    def add(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.places.append({})
        return len(self.next) - 1

    def split(self, state: int, word: int, to: int) -> int:
        """A state of its own for the runs that end through ``state``."""
        copy = self.add(self.length[state] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def extend(self, last: int, word: int) -> int:
        if (to := self.next[last].get(word)) is not None:  # another text has this run already
            return to if self.length[to] == self.length[last] + 1 else self.split(last, word, to)
        new, state = self.add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            to = self.next[state][word]
            self.link[new] = to if self.length[to] == self.length[state] + 1 else self.split(state, word, to)
        return new


def cut_sections(text: str) -> list[list[str]]:
    """The words of a text in sections that end with paragraphs where they can."""
    out, words = [], []
    for paragraph in text.split("\n\n"):
        words += [w.decode() for w in folded_words(paragraph.encode())]
        if len(words) >= SHORT:
            parts = max(1, round(len(words) / SECTION))
            out += [words[len(words) * i // parts:len(words) * (i + 1) // parts] for i in range(parts)]
            words = []
    return [*out[:-1], out[-1] + words] if out else [words]


def license_sections() -> list[tuple[str, str]]:
    """Label and words of each section of the whole texts that no template has already."""
    def runs(words: list[str]) -> list[tuple[str, ...]]:
        return [tuple(words[i:i + RUN]) for i in range(len(words) - RUN + 1)]

    def within(words: list[str], known: set[tuple[str, ...]]) -> bool:
        return len({i + k for i, run in enumerate(runs(words)) if run in known for k in range(RUN)}) >= COVERED * len(words)

    folder = files("hazeflow.llm").joinpath("license_texts")
    sections = {label: cut_sections(folder.joinpath(f"{label}.txt").read_text("utf-8")) for label in TEXTS}
    own = {label: {run for words in found for run in runs(words)} for label, found in sections.items()}
    notices = {run for template in TEMPLATES.values() for run in runs(template.split())}
    return [(SHARED if any(within(words, own[other]) for other in TEXTS if other != label) else label, " ".join(words))
            for label, found in sections.items() for words in found if not within(words, notices)]


class LicenseScanner:
    def __init__(self, phrases: dict[str, str], templates: dict[str, str], statements: dict[str, str] | None = None,
                 sections: list[tuple[str, str]] | None = None):
        statements, sections = statements or {}, sections or []
        texts = [t.encode().split() for t in [*phrases, *statements, *templates.values(), *[t for _, t in sections]]]
        self.words = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
        self.labels = [*phrases.values(), *statements.values(), *templates, *[label for label, _ in sections]]
        self.sizes = [len(t) for t in texts]
        self.phrases, self.whole = len(phrases), len(phrases) + len(statements)  # these count only as a whole
        self.automaton = SuffixAutomaton([[self.words[w] for w in t] for t in texts])
        # the phrases and statements that end with each state's runs: (length, number)
        self.ending: list[list[tuple[int, int]]] = [[] for _ in self.automaton.next]
        for k, text in enumerate(texts[:self.whole]):
            state = 0
            for w in text:
                state = self.automaton.next[state][self.words[w]]
            self.ending[state].append((len(text), k))
        for state in sorted(range(1, len(self.ending)), key=self.automaton.length.__getitem__):
            self.ending[state] = self.ending[state] + self.ending[self.automaton.link[state]]

    def statistics(self, ids: list[int | None]):
        """(word number, state, length of the longest run) wherever a run ends."""
        edges, links, lengths = self.automaton.next, self.automaton.link, self.automaton.length
        state = length = 0
        for i, word in enumerate(ids):
            if word is None:
                state = length = 0
                continue
            while word not in edges[state]:  # every known word starts at the root
                state = links[state]
                length = lengths[state]
            state, length = edges[state][word], length + 1
            yield i, state, length

    def scan(self, text: bytes | None) -> dict:
        """Words, places of phrases, and spans of statements and templates in one text."""
        words = folded_words(text)
        places, stated, chains = [], {}, defaultdict(list)
        for i, state, length in self.statistics(list(map(self.words.get, words))):
            for size, k in self.ending[state]:
                if size <= length and k < self.phrases:
                    places.append((i + 1 - size, k))
                elif size <= length:
                    stated[i + 1 - size] = i + 1, k
            if length >= RUN:
                for k, ends in self.automaton.places[state].items():
                    if k >= self.whole:
                        chain(chains[k], i + 1, length, ends)
        spans = [{"label": self.labels[k], "first": first, "end": end, "covered": covered / self.sizes[k]}
                 for k, own in chains.items() for first, end, _, covered in own]
        spans += [{"label": self.labels[k], "first": first, "end": end, "covered": 1.0} for first, (end, k) in stated.items()]
        return {"n_words": len(words), "places": [{"label": self.labels[k], "first": p} for p, k in sorted(places)],
                "spans": sorted(spans, key=lambda s: (s["first"], s["label"]))}


def chain(spans: list[list[int]], end: int, length: int, places: list[int]) -> None:
    """Adds a run to a template's spans: first word, end, end in the template, template words covered.

    The run ends at word ``end`` of the document and at each of ``places`` in the template.  It
    continues the last span if few words lie between them and if it follows in the template too,
    so no template word counts twice.
    """
    if spans:
        last = spans[-1]
        new = min(length, end - last[1])
        place = next((p for p in places if p - new >= last[2]), None)
        if end - new - last[1] <= GAP and place is not None:
            last[1:] = end, place, last[3] + new
            return
    spans.append([end - length, end, places[0], length])


def find_licenses(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                  phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None) -> DataFrame:
    """Licence phrases, statements and texts in each document.

    Returns ``row`` (the document's columns), ``n_words``, ``places`` (label and first word of
    every phrase) and ``spans`` (label, first word, end and covered share of every statement and
    every stretch of a template, long or short).  A null or wordless text has none.  Overlapping
    phrases all count; repeated rows are judged each.  Given ``templates`` stand in for the
    statements and whole licence texts too.
    """
    own = (templates,) if templates else (TEMPLATES, STATEMENTS, license_sections())
    scanner = docs.sparkSession.sparkContext.broadcast(LicenseScanner(phrases or PHRASES, *own))

    def make():
        def scan(texts):
            found = [scanner.value.scan(t) for t in texts]
            return [[f[name] for f in found] for name in ("n_words", "places", "spans")]
        return scan

    return map_texts(docs, text, make, "n_words bigint, places array<struct<label: string, first: bigint>>, spans "
                     "array<struct<label: string, first: bigint, end: bigint, covered: double>>", keep)


def document_licenses(spark, folder: str) -> DataFrame:
    """Licence labels of every document in ``folder``.

    The score is 1 with a phrase or statement, else the largest covered share of a template.
    """
    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    base = F.array_distinct("places.label")
    whole = F.filter("spans", lambda s: s["covered"] >= COVERED)
    score = F.when(F.size("places") > 0, 1.0).otherwise(
        F.least(F.lit(1.0), F.coalesce(F.array_max("spans.covered"), F.lit(0.0))))
    return found.select(
        "row.doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.first").alias("first_word"), F.array_max("places.first").alias("last_word"),
        F.concat_ws(",", F.array_sort(base)).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(base, whole["label"]))).alias("labels"), score.alias("score"),
        "spans")
