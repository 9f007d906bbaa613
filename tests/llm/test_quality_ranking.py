import numpy as np
import pytest
from llm.llm_rows import prose

from quadframe.llm.quality_ranking import PASS, learn_preferences, rate_quality


def corpus(spark, rows):
    return spark.createDataFrame([(i, t, "n") for i, t, _ in rows], "doc_id LONG, text STRING, score STRING"), \
        spark.createDataFrame([(i, q, 1) for i, _, q in rows], "doc_id LONG, quality INT, text INT")


def spoiled(seed):
    words = prose(seed, 120).split()
    return [" ".join(f"{w}@@" for w in words), " ".join(words).upper() + "!!", " ".join(w for w in words for _ in range(4))][seed % 3]


def test_texts_not_learned_from_are_told_apart(spark):
    rows = [(i, spoiled(i) if i % 5 == 0 else prose(i, 60 + i), int(i % 5 > 0)) for i in range(400)]
    docs, labels = corpus(spark, rows)
    rated = {r["doc_id"]: r["score"] for r in rate_quality(docs, labels.filter("doc_id < 250")).collect()}
    assert len(rated) == 400 and all(0 <= s <= 1 for s in rated.values())
    right = [(rated[i] >= PASS) == bool(q) for i, _, q in rows if i >= 250]
    assert np.mean(right) > 0.97


@pytest.mark.parametrize("marks", [[], [1, 1, 1], [0], [None, 7]])
def test_without_good_and_poor_examples_every_text_passes(spark, marks):
    docs, labels = corpus(spark, [(i, t, None) for i, t in enumerate(["a text", "", None, " ", "a text"])])
    labels = spark.createDataFrame([(i, m) for i, m in enumerate(marks)], "doc_id LONG, quality INT")
    assert [r["score"] for r in rate_quality(docs, labels).collect()] == pytest.approx([PASS] * 5)


def test_odd_rows_and_repeated_ids(spark):
    rows = [(i, spoiled(i) if i % 2 else prose(i, 80), (i + 1) % 2) for i in range(60)]
    rows += [(None, "no id", 1), (3, "id again", None), (70, None, 0), (71, "", 0), (72, "x" * 300_000, 1)]
    docs, labels = corpus(spark, rows)
    rated = rate_quality(docs, labels).collect()
    assert len(rated) == len(rows) and all(0 <= r["score"] <= 1 for r in rated)


def test_an_empty_table(spark):
    docs, labels = corpus(spark, [])
    assert rate_quality(docs, labels).collect() == []


def test_preferences_give_the_strengths_that_made_them():
    random = np.random.default_rng(2)
    true = np.array([2.0, -1.0, 0.5])
    a, b = random.normal(size=(2, 40_000, 3))
    first = random.random(40_000) < 1 / (1 + np.exp(-(a - b) @ true))
    found = learn_preferences(np.where(first[:, None], a, b), np.where(first[:, None], b, a), penalty=0)
    assert np.allclose(found, true, atol=0.1)
