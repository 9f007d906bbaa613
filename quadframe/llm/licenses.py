"""Licences that documents name, found by ordered signature rules.

Three phrases count wherever their words stand in a row. On top, a few hundred
signatures run over the texts that hold their keyword. Of detections that lie
inside one another the longer stays, of equal ones that of the earlier rule.

Null and empty texts have no words and no labels. Repeated rows and null ids
are scanned like any others; columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.llm.license_rules import signatures

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
_WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Texts without any of these words hold neither a phrase nor a signature.
_HINTS = ("licen copyright spdx creative domain gpl cc0 warranty permission redistribution wtfpl openrail cecill "
          "unencumbered perl reserved confidential unauthori clause commons mozilla apache bsd attribution gnu nasa "
          "advertising neither dedication").split()


def _places(words: Column, phrase: str) -> Column:
    parts = phrase.split()
    stands = lambda i: F.get(words, i) == parts[0]

    def match(i: Column) -> Column:
        found = stands(i)
        for k, part in enumerate(parts[1:], 1):
            found = found & F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return found

    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), match)


def _detections(plain: str) -> Column:
    """rank, label, sure, first and last character of every signature's matches."""
    rules = F.array(*[F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"), F.lit(sure / 100).alias("sure"),
                               F.lit(keyword).alias("keyword"), F.lit(f" {expression}(?= )").alias("expression"))
                      for rank, (label, sure, keyword, expression) in enumerate(signatures())])
    text = F.col(plain)
    kind = "struct<upto: int, found: array<struct<rank: int, label: string, sure: double, start: int, stop: int>>>"

    def matches(rule: Column) -> Column:
        found = F.regexp_extract_all(text, rule["expression"], F.lit(0))
        gaps = F.split(text, rule["expression"], -1)
        pairs = F.arrays_zip(found.alias("match"), F.slice(gaps, 1, F.size(found)).alias("gap"))
        begin = F.struct(F.lit(0).alias("upto"), F.array().alias("found")).cast(kind)

        def add(a: Column, p: Column) -> Column:
            start = a["upto"] + F.length(p["gap"])
            stop = start + F.length(p["match"])
            return F.struct(stop.alias("upto"), F.concat(a["found"], F.array(F.struct(
                rule["rank"].alias("rank"), rule["label"].alias("label"), rule["sure"].alias("sure"),
                start.alias("start"), stop.alias("stop")))).alias("found")).cast(kind)

        return F.aggregate(pairs, begin, add, lambda a: a["found"])

    return F.flatten(F.transform(F.filter(rules, lambda r: F.contains(text, r["keyword"])), matches))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, places (first word and label of each phrase), detections and score for each row."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    low = F.lower("text")
    hint = F.lit(False)
    for h in _HINTS:
        hint = hint | F.contains(low, F.lit(h))
    hint = hint | (F.contains(low, F.lit("cc")) & low.rlike(r"cc[\x00-/:-`{-\x7F]+by"))
    fold = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(fold, _GAPS, " ")), F.lit(" "))
    rows = rows.select("doc_id", F.regexp_count("text", F.lit(_WORDS)).cast("long").alias("n_words"),
                       F.when(hint, plain).alias("plain"))
    rows = rows.withColumn("words", F.when(F.length("plain") > 2, F.split(F.trim("plain"), " ")))
    places = F.array_sort(F.concat(*[
        F.transform(_places(F.col("words"), phrase), lambda i: F.struct(i.alias("word"), F.lit(label).alias("label")))
        for phrase, label in PHRASES.items()]))
    rows = rows.select("doc_id", "n_words", places.alias("places"),
                       F.when(F.col("words").isNotNull(), _detections("plain")).alias("found"))
    inside = lambda a, b: (b["start"] <= a["start"]) & (b["stop"] >= a["stop"]) & (
        (b["stop"] - b["start"] > a["stop"] - a["start"]) | (b["rank"] < a["rank"]))
    kept = F.filter("found", lambda a: ~F.exists("found", lambda b: inside(a, b)))
    none = lambda c, kind: F.coalesce(c, F.array().cast(kind))
    rows = rows.select(
        "doc_id", "n_words", none("places", "array<struct<word: int, label: string>>").alias("places"),
        none(kept, "array<struct<rank: int, label: string, sure: double, start: int, stop: int>>").alias("detections"))
    sure = F.coalesce(F.array_max(F.transform("detections", lambda d: d["sure"])), F.lit(0.0))
    return rows.withColumn("score", F.greatest(sure, F.when(F.size("places") > 0, 0.8).otherwise(0.0)))
