import random

import numpy as np
from llm.llm_rows import prose
from pyspark.sql import functions as F

from quadframe.llm.periodic_runs import periodic_runs, runs


def every_run(words):
    """By trying each period on every stretch."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(6, 4 * period) and not any(
                    s <= at and at + length <= s + long for (s, long, _) in found):
                found[at, length, period] = True
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_random_words_are_those_found_by_trying_every_period():
    draw = random.Random(5)
    for _ in range(1500):
        words = []
        while len(words) < draw.randrange(1, 80):
            unit = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(1, 9))]
            words += unit * draw.randrange(1, 9)
        assert [tuple(r) for r in runs(np.array(words)).tolist()] == every_run(words), words


def test_whole_texts_with_odd_rows(spark):
    texts = ["a b " * 7 + "a c", "", None, " \n\t", "x " * 6, "x " * 5, "one two three " * 3, "one two three " * 4 + "one",
             prose(1, 700), " ".join([prose(2, 90)] * 5), "é\xa0é \x1c \x1c \x1c \x1c \x1c \x1c", "y\n" * 50_000, "a b " * 7 + "a c"]
    docs = spark.createDataFrame([(i, t, 3.5) for i, t in enumerate(texts)], "doc_id LONG, text STRING, runs DOUBLE").repartition(2)
    found = {r["doc_id"]: r["found"] for r in docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        wanted = [(0, 50_000, 1)] if i == 11 else every_run(words)
        assert [tuple(r) for r in found[i]["runs"]] == wanted
        assert found[i]["collapsed"] == collapse(words, wanted)
    assert found[0]["runs"] and found[9]["runs"][0]["period"] == 90 and not found[5]["runs"]


def test_no_texts(spark):
    docs = spark.createDataFrame([], "text STRING")
    assert docs.select(periodic_runs(F.col("text")).alias("found")).collect() == []
