"""Hierarchical language identification.

The first step tells the language family, the second the language within it.
Both steps are linear support vector machines, one for each pair of classes,
over the letter trigrams of the whole text; the class that wins most pairs is
taken, the larger margins deciding ties.

A model learns from at most ``per_language`` labelled rows of each language, and ``SAMPLE`` in all,
which take 8 KB each on the driver. Rows without a text, a label or a letter are not learned from.
Prediction looks at the text alone: null, empty and letterless texts are ``und`` with score 0, and so is
every text where there was nothing to learn from. Letters are those of the Unicode categories L.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
UNKNOWN = "und"
SAMPLE = 20_000

# Two-letter codes by family; any other label is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa ur",
    "semitic": "am ar he mt",
    "celtic": "br cy ga gd",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_FOLD = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def family(language: str) -> str:
    return _FAMILY.get(re.split("[-_]", language.lower())[0], language)


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed letter trigrams; their squares sum to 1."""
    b = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(_FOLD).split()) + b" ", np.uint8)
    b = b.astype(np.uint32)
    grams = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA6B)) ^ (b[2:] * np.uint32(0xC2B2AE35))
    counts = np.bincount((grams ^ grams >> np.uint32(15)) % np.uint32(BUCKETS), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def _separate(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights and intercept of a linear SVM with squared hinge loss, by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.2 * (penalty * ahead - 2 * (share * y * slack) @ x)
        ahead = new + i / (i + 3) * (new - w)
        w = new
    return w


@dataclass
class Duel:
    """The machines of every pair of ``classes``."""
    classes: list[str]
    weights: np.ndarray

    @classmethod
    def learn(cls, x: np.ndarray, labels: np.ndarray) -> Duel:
        classes = sorted(set(labels))
        pairs = [np.isin(labels, pair) for pair in combinations(classes, 2)]
        weights = [_separate(x[rows], np.where(labels[rows] == a, 1, -1).astype(np.float32))
                   for rows, (a, _) in zip(pairs, combinations(classes, 2))]
        return cls(classes, np.array(weights, np.float32).reshape(len(weights), x.shape[1] + 1))

    def decide(self, x: np.ndarray) -> tuple[str, float]:
        """The winner, and how sure its closest pair is (0 to 1)."""
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        votes, least = np.zeros(len(self.classes)), np.full(len(self.classes), np.inf)
        for m, (a, b) in zip(margins, combinations(range(len(self.classes)), 2)):
            votes[a if m > 0 else b] += 1
            least[a], least[b] = min(least[a], m), min(least[b], -m)
        best = max(range(len(self.classes)), key=lambda i: (votes[i], least[i]))
        return self.classes[best], float(1 / (1 + np.exp(-4 * least[best])))


@dataclass
class LanguageModel:
    families: Duel
    languages: dict[str, Duel]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        x = features(text)
        kin, sure = self.families.decide(x)
        language, closer = self.languages[kin].decide(x)
        return language, min(sure, closer)


def train(labelled: DataFrame, per_language: int = 250) -> LanguageModel:
    """Learns from ``text`` and ``lang``; ``doc_id`` only picks the sample, evenly over all rows."""
    labelled = labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(Duel([], np.empty((0, 0))), {})
    per_language = min(per_language, max(SAMPLE // len(counts), 2))
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 30)) / float(1 << 30)

    def measure(batches):
        for pdf in batches:
            pdf = pdf[[has_letter(t) for t in pdf["text"]]]
            yield pd.DataFrame({"lang": pdf["lang"], "x": [features(t).astype(np.float16).tobytes() for t in pdf["text"]]})

    sample = (labelled.filter(draw < share[F.col("lang")]).select("text", "lang")
              .mapInPandas(measure, "lang STRING, x BINARY")
              .limit(2 * per_language * len(counts)).toPandas().sort_values(["lang", "x"]))
    if sample.empty:
        return LanguageModel(Duel([], np.empty((0, 0))), {})
    x = np.frombuffer(b"".join(sample["x"]), np.float16).reshape(len(sample), BUCKETS).astype(np.float32)
    languages = sample["lang"].to_numpy(object)
    families = np.array([family(lang) for lang in languages], object)
    return LanguageModel(Duel.learn(x, families),
                         {f: Duel.learn(x[families == f], languages[families == f]) for f in set(families)})


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang and score for each whole text."""
    @F.pandas_udf("lang STRING, score DOUBLE")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
