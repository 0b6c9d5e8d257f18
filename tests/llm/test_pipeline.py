"""The pipeline on documents made up for the test: what each stage keeps, and what comes out."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.rows import prose
from tests.llm.test_packing import own

CLEAN = [prose(k, 120) for k in range(12)]
PASSAGE = prose(50, 40)
NEAR = CLEAN[1] + " one word"
MAIL = prose(60, 80) + " write to ann@mail.example.org "


@pytest.fixture()
def folder(spark, tmp):
    texts = [*CLEAN, CLEAN[0], NEAR, prose(51, 60) + " " + PASSAGE, MAIL, "", None]
    docs = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars int") \
        .write.parquet(f"{tmp}/documents.parquet")
    spark.createDataFrame([("b1", PASSAGE), ("b2", None)], "item_id string, text string").write.parquet(f"{tmp}/benchmark.parquet")
    # without labels that may be learned from, the first stage keeps every document
    spark.createDataFrame([(0, None, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp}/labels.parquet")
    return tmp


def test_stages_decide_and_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").persist()
    left = [set(range(18))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).persist()
        assert kept.schema.simpleString() == docs.schema.simpleString()
        left.append({r["doc_id"] for r in kept.select("doc_id").collect()})
        docs = kept
    gone = [before - after for before, after in zip(left, left[1:])]
    assert gone[0] == set() == gone[3] and gone[2] == {14}
    assert len(gone[1] & {0, 12}) == 1 == len(gone[1] & {1, 13}) and gone[1] <= {0, 1, 12, 13, 16, 17}
    masked = docs.where("doc_id = 15").first()
    assert masked["text"] == MAIL.replace("ann@mail.example.org", "[EMAIL]") and masked["n_chars"] == len(masked["text"])


def test_whole_run_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
    assert {*range(2, 12), 15} <= ids.keys() and 14 not in ids
    assert all(ids[k] == [*own(CLEAN[k]), 2] for k in range(2, 12))
    sizes = Counter()
    for p in pieces:
        sizes[p["sequence_id"]] += p["length"]
    assert all(n <= 4096 and n & (n - 1) == 0 for n in sizes.values())
