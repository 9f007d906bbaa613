"""Document quality learned from preferences.

A Bradley-Terry model gives each document a strength; the chance that one is
preferred to another is the logistic function of the difference. The strength is a
linear function of how a whole text is written: shares of the trigrams of its
character classes, and how often words and lines repeat. It is learned by logistic
loss on the feature differences of pairs, each a text marked as good and one marked as poor.

A document passes where its strength reaches a quantile of all labelled strengths.
The quantile is the one that divides the labelled documents with the fewest
mistakes. A score is the chance of being preferred to a document just at the limit,
moved so that the limit itself scores ``PASS``.

At most ``per_class`` texts of each label, spread evenly over all rows, are learned
from; the quantiles cover every labelled document. Null, empty and blank texts have
no features and score like any other text. Where good or poor examples are missing,
every text scores ``PASS``. Labels other than 0 and 1 and labels without a document are ignored.
Repeated rows count like any others. Columns besides those named are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.plans.workspace import job_dir

PASS = 0.3
PER_CLASS = 2000
QUANTILES = 1000
_BUCKETS = 512
_MARKS = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))
_CLASS = bytes(
    1 if b in b"abcdefghijklmnopqrstuvwxyz" or b > 127 else 2 if b in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" else
    3 if b in b"0123456789" else 4 if b == 10 else 5 if b <= 32 or b == 127 else 6 + _MARKS.index(b) for b in range(256))


def _repeats(parts: list[bytes]) -> list[float]:
    """Shares of parts that equal the one before, the one before that, and any earlier one of the last hundred."""
    if len(parts) < 2:
        return [0.0, 0.0, 0.0]
    ids = np.fromiter(map(hash, parts), np.int64, len(parts))
    near = sum(len(set(parts[i:i + 100])) for i in range(0, len(parts), 100))
    return [float((ids[1:] == ids[:-1]).mean()), float((ids[2:] == ids[:-2]).mean()) if len(ids) > 2 else 0.0,
            1 - near / len(parts)]


def features(text: str | None) -> np.ndarray:
    """What a whole text looks like, whatever its language and length."""
    raw = (text or "").encode()
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    kinds = np.frombuffer(raw.translate(_CLASS), np.uint8).astype(np.uint32)
    grams = (kinds[:-2] * np.uint32(0x9E3779B1)) ^ (kinds[1:-1] * np.uint32(0x85EBCA6B)) ^ (kinds[2:] * np.uint32(0xC2B2AE35))
    shares = np.bincount((grams ^ grams >> np.uint32(15)) % np.uint32(_BUCKETS), minlength=_BUCKETS)
    shape = [min(len(words), 50) / 50, min(sum(map(len, words)) / max(len(words), 1), 20) / 20]
    return np.r_[np.sqrt(shares / max(shares.sum(), 1)), _repeats(words), _repeats(lines), shape].astype(np.float32)


def learn_preferences(better: np.ndarray, worse: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> np.ndarray:
    """Weights that prefer each row of ``better`` to that of ``worse``, by accelerated gradient descent."""
    apart = better - worse
    w = ahead = np.zeros(apart.shape[1])
    # The logistic loss curves by a quarter of the squared length of a difference at most.
    rate = 1 / (0.25 * max((apart ** 2).sum(axis=1).max(initial=0), 1e-9) + penalty)
    for i in range(steps):
        doubt = 1 / (1 + np.exp(np.clip(apart @ ahead, -50, 50)))
        new = ahead - rate * (penalty * ahead - doubt @ apart / len(apart))
        ahead = new + i / (i + 3) * (new - w)
        w = new
    return w


@dataclass
class QualityModel:
    weights: np.ndarray
    limit: float = 0.0

    def strength(self, text: Column) -> Column:
        weights = self.weights

        @F.pandas_udf("double")
        def rate(texts: pd.Series) -> pd.Series:
            return pd.Series([float(features(t) @ weights) for t in texts], dtype="float64")

        return rate(text)

    def score(self, strength: Column) -> Column:
        """0 to 1; ``PASS`` just at the limit."""
        return 1 / (1 + F.exp(self.limit - strength) * (1 - PASS) / PASS)


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> QualityModel:
    """Learns from the texts of up to ``per_class`` documents of each label; ``doc_id`` only picks them."""
    known = labels.filter("quality IN (0, 1)").select("doc_id", "quality").join(docs.select("doc_id"), "doc_id", "left_semi")
    draw = F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample"))
    picked = [known.filter(F.col("quality") == q).orderBy(draw, "doc_id").limit(per_class) for q in (0, 1)]

    def measure(batches):
        for pdf in batches:
            yield pd.DataFrame({"quality": pdf["quality"], "x": [features(t).tobytes() for t in pdf["text"]]})

    # The picked ids are at most twice per_class rows, so every task can hold them.
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
              .select("text", F.col("quality").cast("int").alias("quality"))
              .mapInPandas(measure, "quality INT, x BINARY").limit(3 * per_class).toPandas().sort_values(["quality", "x"]))
    if sample["quality"].nunique() < 2:
        return QualityModel(np.zeros(len(features(""))))
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(len(sample), -1).astype(float)
    good, poor = x[sample["quality"] == 1], x[sample["quality"] == 0]
    random = np.random.default_rng(1)
    pairs = 2 * max(len(good), len(poor))
    meet = lambda side: side[np.concatenate([random.permutation(len(side)) for _ in range(-(-pairs // len(side)))])[:pairs]]
    return QualityModel(learn_preferences(meet(good), meet(poor)))


def _limit(labelled: DataFrame, quantiles: int = QUANTILES) -> float:
    """The quantile of ``strength`` that parts good from poor with the fewest mistakes."""
    cuts = labelled.agg(F.percentile_approx("strength", [i / quantiles for i in range(quantiles + 1)], 20 * quantiles)).first()[0]
    if not cuts:
        return 0.0
    cuts = sorted(set(cuts))
    place = F.aggregate(F.transform(F.array(*map(F.lit, cuts)), lambda c: (c <= F.col("strength")).cast("int")), F.lit(0), lambda a, b: a + b)
    counts = np.zeros((len(cuts) + 1, 2))
    for r in labelled.groupBy(place.alias("place"), "quality").count().collect():
        counts[r["place"], int(r["quality"])] = r["count"]
    # A limit at cut i rejects the places up to i.
    lost, passed = counts[:, 1].cumsum()[:-1], counts[:, 0][::-1].cumsum()[::-1][1:]
    wrong = lost + passed
    best = np.flatnonzero(wrong == wrong.min())
    cut = cuts[int(best[len(best) // 2])]
    below = labelled.filter(F.col("strength") < cut).agg(F.max("strength")).first()[0]
    return cut if below is None else (below + cut) / 2  # half-way between the last rejected and the first accepted


def rate_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """doc_id, strength and score of every document, learned from ``labels`` (doc_id, quality)."""
    spark = docs.sparkSession
    docs, labels = docs.select("doc_id", "text"), labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    model = train(docs, labels, per_class)
    path = f"{job_dir(spark, 'quality')}/strengths"
    docs.select("doc_id", model.strength(F.col("text")).alias("strength")).write.parquet(path)
    rated = spark.read.parquet(path)
    if model.weights.any():
        model.limit = _limit(rated.join(labels, "doc_id"))
    return rated.withColumn("score", model.score(F.col("strength")))
