"""The byte network: its gradients, and accuracy on texts held out from its fit."""

import numpy as np
import pytest

from hazeflow.llm import quality
from hazeflow.llm.quality import ByteNetwork, drop_poor, fit_quality, is_held_out, score_quality
from tests.conftest import data_dir
from tests.llm.rows import SCHEMA, documents, prose


@pytest.fixture(scope="module")
def samples(spark):
    folder = data_dir("sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="module")
def network(samples):
    return fit_quality(*samples)


def test_held_out_labels_are_predicted(samples, network):
    docs, labels = samples
    rows = score_quality(docs, network, keep=["doc_id"]).select("row.doc_id", "score").join(labels, "doc_id") \
        .where(is_held_out(labels["doc_id"])).select("score", "quality").collect()
    good, poor = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert len(poor) > 50
    assert np.mean([[g > p for p in poor] for g in good]) > 0.98
    assert np.mean([g >= quality.ACCEPTED for g in good]) > 0.99
    assert np.mean([p < quality.ACCEPTED for p in poor]) > 0.9


def test_awkward_rows_have_scores(spark, network):
    docs = documents(spark, ["", None, "a", prose(1, 40_000), "| # | " * 3000])
    rows = {r["doc_id"]: r["score"] for r in score_quality(docs, network).select("row.doc_id", "score").collect()}
    assert all(0 <= s <= 1 for s in rows.values()) and rows[0] == rows[1]
    assert score_quality(spark.createDataFrame([], SCHEMA), network).count() == 0


def test_without_labels_every_document_stays(spark):
    docs = documents(spark, ["", None, "a"])
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id bigint, quality int")
    kept = drop_poor(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 5


def test_a_score_depends_on_the_text_alone():
    texts = [prose(k, 10 + 90 * k).encode() for k in range(9)] + [b"", b"x" * 128]
    net = ByteNetwork()
    net.weights["out"][:] = 0.5
    together = net.forward(texts)["score"]
    assert np.allclose(together, [net.forward([t])["score"][0] for t in texts], atol=1e-5)


@pytest.mark.parametrize("length", [1, 257, 320, 321, 352, 384, 385, 1000, 5000, 5119])
def test_long_texts_score_the_same_in_parts(monkeypatch, length):
    net = ByteNetwork()
    net.weights["out"][:] = np.random.default_rng(1).normal(size=quality.HIDDEN)
    texts = [prose(length + k, 3000).encode()[:length] for k in range(5)]
    whole = net.forward(texts)["score"]
    monkeypatch.setattr(quality, "PART", 256)
    assert np.allclose(net.scores(texts), whole, atol=1e-5)


def test_gradients_match_differences():
    net, texts, labels = ByteNetwork(), [prose(k, 60 * k + 1).encode() for k in range(6)], np.array([1, 0, 1, 0, 1, 1])
    net.weights["out"][:] = 0.3
    found = net.gradients(texts, labels)

    def loss():
        score = net.forward(texts)["score"].astype(float)
        return -np.mean(np.log(np.where(labels > 0, score, 1 - score)))

    for name, at in (("filters", (1, 5, 3)), ("filter_bias", (4,)), ("out", (3,)), ("hidden", (2, 3))):
        net.weights[name][at] += 0.002
        up = loss()
        net.weights[name][at] -= 0.004
        difference = (up - loss()) / 0.004
        net.weights[name][at] += 0.002
        assert found[name][at] == pytest.approx(difference, rel=0.1, abs=2e-4)
