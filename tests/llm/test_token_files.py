"""Token files hold every document's ids once, as the tokenizers library gives them."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazeflow.llm import token_files
from hazeflow.llm.token_files import ByteLevelTokens, document_token_files, read_tokens, write_tokens
from tests.llm.rows import SCHEMA, documents, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
WORDS = ByteLevelTokens(PATH)


def own(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("abSéÉß 's.,|<>\n\t\x1c\x85İΣ1½é "), max_size=30) | st.text(max_size=30)
       | st.sampled_from(["<|endoftext|>", "a<|endoftext|> b<|endoftext", "don't we'LL.", "a   b \n\n c  "]))
def test_any_text_encodes_as_in_the_library(text):
    text = text.encode(errors="ignore").decode()
    assert WORDS.encode(text).tolist() == own(text)


def test_a_run_of_spaces_too_long_for_the_fast_encoder():
    text = " " * 2_000_000 + "x"
    assert WORDS.encode(text).tolist() == own(text)


@pytest.mark.parametrize("shard_bytes, read_tokens_", [(2000, 100), (1 << 25, 1 << 20)])
def test_files_give_back_every_document_in_order(spark, tmp, monkeypatch, shard_bytes, read_tokens_):
    monkeypatch.setattr(token_files, "READ_TOKENS", read_tokens_)
    texts = ["", None, "one", "a <|endoftext|> b", prose(1, 3000), *[prose(k, 20 * k % 300) for k in range(40)], *["copy"] * 30]
    docs = documents(spark, texts)
    write_tokens(docs, f"{tmp}/out", PATH, shard_bytes=shard_bytes)
    found = sorted(read_tokens(spark, f"{tmp}/out").collect(), key=lambda r: r["start"])
    ids = [r["id"] for r in found]
    assert ids == [None, 0, *range(len(texts))]  # the first row is there twice
    start = 0
    for row, text in zip(found, [texts[-1], texts[0], *texts]):
        expected = [*own(text), 2]
        assert (row["start"], row["n_tokens"]) == (start, len(expected))
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected
        start += len(expected)
    flat = sum(os.path.getsize(f"{tmp}/out/{f}") for f in os.listdir(f"{tmp}/out") if f.endswith(".bin"))
    assert flat == 2 * start


def test_equal_ids_keep_all_their_rows(spark, tmp):
    docs = spark.createDataFrame([(5, f"text {k}") for k in range(300)], "doc_id bigint, text string")
    write_tokens(docs, f"{tmp}/out", PATH, shard_bytes=500)
    found = read_tokens(spark, f"{tmp}/out").collect()
    assert sorted(r["ids"] for r in found) == sorted(np.array([*own(f"text {k}"), 2], "<u4").tobytes() for k in range(300))


def test_empty_table(spark, tmp):
    write_tokens(spark.createDataFrame([], SCHEMA), f"{tmp}/out", PATH)
    assert read_tokens(spark, f"{tmp}/out").count() == 0


def test_checksums_of_a_folder(spark, tmp):
    texts = {3: "three", 1: None, 2: "Ünï 2"}
    spark.createDataFrame(texts.items(), "doc_id bigint, text string").write.parquet(f"{tmp}/documents.parquet")
    start, expected = 0, []
    for key in sorted(texts):
        ids = np.array([*own(texts[key]), 2], "<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = document_token_files(spark, tmp).orderBy("doc_id")
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert [tuple(r) for r in found.collect()] == expected
