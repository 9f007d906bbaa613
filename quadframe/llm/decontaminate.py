"""Benchmark passages in documents, found by winnowing.

Both sides are cut into runs of five words. Of every six neighbouring runs the
smallest hash is the fingerprint, so a span of ten words has the same
fingerprint wherever it stands and no shared span is missed. Documents keep the
spans whose fingerprint may occur in the benchmark, join them with the
benchmark's on the fingerprint, and each hit is extended to its ten words by
comparing the hash of the whole span. A benchmark item of fewer words is one
span of its own length.

The test for "may occur" is a bit table of fixed size, however large the
benchmark is: too full a table lets more spans through to the join and changes
nothing else.

A null or wordless document has no words and no hits; a null or wordless item
never occurs. Repeated documents each get their row, repeated items count once,
and an item without an id marks words but is not listed. Columns besides the id
and the text are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.llm.shingles import run_hashes, word_hashes
from quadframe.plans.workspace import job_dir

SPAN_WORDS = 10
RUN_WORDS = 5
FILTER_BITS = 1 << 25

# Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
              for b in range(256))
_SPAN = "size INT, mark LONG, span LONG"


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode().translate(_FOLD).split())


def _spans(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and whole hash of every span of ``size`` words."""
    run = min(RUN_WORDS, size)
    runs, n = run_hashes(words, run), max(len(words) - size + 1, 0)
    marks = runs[:n]
    for i in range(1, size - run + 1):
        marks = np.minimum(marks, runs[i:i + n])
    return marks, run_hashes(words, size)


def item_spans(items: DataFrame) -> DataFrame:
    """item_id and each distinct span of the benchmark, with its fingerprint."""
    def cut(batches):
        for pdf in batches:
            for item, text in zip(pdf["item_id"], pdf["text"]):
                words = _words(text)
                if len(words):
                    size = min(SPAN_WORDS, len(words))
                    marks, spans = _spans(words, size)
                    yield pd.DataFrame({"item_id": item, "size": np.int32(size),
                                        "mark": marks.view(np.int64), "span": spans.view(np.int64)})

    return (items.select(F.col("item_id").cast("string"), "text")
            .mapInPandas(cut, "item_id STRING, " + _SPAN).distinct())


def _filter(spans: DataFrame, bits: int) -> tuple[np.ndarray, list[int]]:
    """A bit for each fingerprint of the benchmark, and the span lengths in use."""
    slot = F.pmod(F.col("mark"), F.lit(bits))  # bits divides 2**64: signed or not, the same slot
    rows = (spans.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("word")).toPandas())
    table = np.zeros(bits // 64, np.int64)
    table[rows["at"].to_numpy(np.int64)] = rows["word"].to_numpy(np.int64)
    return table.view(np.uint64), sorted(r[0] for r in spans.select("size").distinct().collect())


def find_benchmark(docs: DataFrame, items: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """doc_id, n_words, n_hit (words inside an occurrence) and item_ids (sorted) for each document."""
    spark = docs.sparkSession
    out = job_dir(spark, "benchmark-spans")
    item_spans(items).write.parquet(f"{out}/items")
    spans = spark.read.parquet(f"{out}/items")
    bits, sizes = _filter(spans, filter_bits)
    known = spark.sparkContext.broadcast(bits)

    def scan(batches):
        table = known.value
        for pdf in batches:
            rows = []
            for text in pdf["text"]:
                words, found = _words(text), []
                for size in sizes:
                    marks, whole = _spans(words, size)
                    slots = marks % np.uint64(filter_bits)
                    at = np.flatnonzero(table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))
                    found += zip(at.tolist(), [size] * len(at), marks[at].view(np.int64).tolist(),
                                 whole[at].view(np.int64).tolist())
                rows.append((len(words), [dict(zip(("at", "size", "mark", "span"), f)) for f in found]))
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "n_words": [r[0] for r in rows],
                                "spans": [r[1] for r in rows]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text")
     .mapInPandas(scan, f"doc_id {kind}, n_words LONG, spans ARRAY<STRUCT<at: INT, {_SPAN.replace(' ', ': ')}>>"
                  .replace(",: ", ", "))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{out}/documents"))
    seen = spark.read.parquet(f"{out}/documents")

    hits = (seen.filter(F.size("spans") > 0).select("row", F.inline("spans"))
            .join(spans, ["size", "mark", "span"])
            .groupBy("row")
            .agg(F.sort_array(F.collect_set(F.struct("at", "size"))).alias("hits"),
                 F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("upto"))
    covered = F.aggregate("hits", start, lambda a, h: F.struct(
        (a.covered + F.greatest(F.lit(0), h["at"] + h["size"] - F.greatest(h["at"], a.upto))).alias("covered"),
        F.greatest(a.upto, h["at"] + h["size"]).alias("upto")), lambda a: a.covered.cast("long"))
    found = hits.select("row", covered.alias("n_hit"), "item_ids")
    none = F.array().cast("array<string>")
    clean = seen.filter(F.size("spans") == 0).select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                                                     none.alias("item_ids"))
    return clean.unionByName(
        seen.filter(F.size("spans") > 0).join(found, "row", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                F.coalesce("item_ids", none).alias("item_ids")))
