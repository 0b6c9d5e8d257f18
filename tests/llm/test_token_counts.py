"""Token counts against the library's own encoding of whole texts."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from hazeflow.llm import token_counts
from hazeflow.llm.token_counts import WordCounts, count_tokens
from tests.llm.rows import SCHEMA, documents, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
COUNTS = WordCounts(PATH)


def test_counts_match_the_library(spark):
    texts = ["", None, " ", "   ", "a", " a  b ", "<s> </s> <unk>", "\tTabs\n\nand lines ", "▁mark ▁▁ x", "汉字 😀 é",
             prose(1, 20_000), "x" * 30_000, "1234567890 " * 50]
    rows = count_tokens(documents(spark, texts), PATH).select("row.text", "n_bytes", "n_tokens").collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = r["text"] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(COUNTS.model.encode(text)))


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab e.,\n\t▁'é汉0<s>/ "), max_size=40) | st.text(max_size=30))
def test_any_text_counts_as_in_the_library(text):
    text = text.encode(errors="ignore").decode()
    assert COUNTS.count(text) == len(COUNTS.model.encode(text))


def test_forgotten_words_are_counted_again(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 5)
    counts = WordCounts(PATH)
    text = prose(3, 500)
    assert counts.count(text) == len(counts.model.encode(text))
    assert len(counts) <= 6 + len(counts.proved)


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], SCHEMA), PATH).count() == 0
