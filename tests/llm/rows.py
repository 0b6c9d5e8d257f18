"""Small awkward tables, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, row string, spans string, n_words int"


def documents(spark, texts: list[str | None]):
    """Documents with columns whose names operators use themselves; null ids and repeated rows included."""
    rows = [(i, t, "own row", None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[-1], None, None, None)], SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up prose with punctuation, capitals and some letters beyond ASCII."""
    pick = random.Random(seed)
    syllables = ["an", "Be", "co", "dü", "ÉL", "fo", "gi", "ha", "ñi", "jo"]
    names = ["".join(random.Random(k).choices(syllables, k=1 + k % 3)) for k in range(vocabulary)]
    return "".join(pick.choice(names) + pick.choice([" ", " ", " ", ", ", ".\n", "  "]) for _ in range(words))
