"""Counts the tokens of whole texts with a SentencePiece BPE vocabulary.

No vocabulary string has a word mark behind another character, so no merge crosses the
start of a word and every word (with the spaces before it) can be counted by itself.  Which
vocabulary strings encode alone as one token is proved once, before the first text; such
words are counted directly, and only the others are merged.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.llm.batches import map_texts

MARK = "▁"  # stands for a space in the vocabulary
RUN = re.compile(" +[^ ]*")
# Merged words remembered by a task (about 150 bytes each).
REMEMBERED = 500_000
TOKEN_LIMIT = 4096


def one_token_words(model) -> dict[str, int]:
    """The vocabulary's words that the model encodes as exactly one token."""
    strings = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(MARK in s.lstrip(MARK) for s in strings):
        raise ValueError("a vocabulary string crosses the start of a word, so words can't be counted one by one")
    words = [s[1:] for s in strings if s[:1] == MARK and s[1:] and MARK not in s[1:]]
    alone = {"": 1}  # a space with no word behind it
    return alone | {w: 1 for w, ids in zip(words, model.encode(words, num_threads=1)) if len(ids) == 1}


class WordCounts(dict):
    """Tokens of a word that has one space before it; merges words it has not met."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.proved = one_token_words(self.model)
        super().__init__(self.proved)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED + len(self.proved):
            self.clear()
            self.update(self.proved)
        self[word] = count = len(self.model.encode(word, num_threads=1))
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text; the model puts one space before it."""
        if not text:
            return 0
        if MARK in text:  # the text's own mark reads as a space
            text = text.replace(MARK, " ")
        words = text.split(" ")
        if "" in words:  # several spaces together belong to the word behind them
            words = [run[1:] for run in RUN.findall(" " + text)]
        return sum(map(self.__getitem__, words))


def count_tokens(docs: DataFrame, path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the document's columns), ``n_bytes`` and ``n_tokens`` of each text.

    Begin and end tokens are not counted.  A null text counts as empty: no bytes, no tokens.
    Each row is counted by itself, so repeated rows and clashing column names don't matter.
    """
    def make():
        counts = WordCounts(path)
        return lambda texts: [[len(t or b"") for t in texts], [counts.count((t or b"").decode()) for t in texts]]

    return map_texts(docs, text, make, "n_bytes bigint, n_tokens bigint", keep)


def document_token_counts(spark, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document in ``folder``, and whether it exceeds a context of 4096."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, keep=["doc_id"])
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
