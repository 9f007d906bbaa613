"""Documents linked by the Jaccard similarity of their word shingles.

Equal shingle sets are one node. Nodes that share a key go to a common group, in
which the exact join runs over a signature tree: documents are leaves, inner
nodes hold the OR of the bitmaps below them and the range of their set sizes,
and the tree is walked against itself. A pair of nodes whose bitmaps and sizes
can't hold enough common shingles is dropped with everything below it; leaves
that remain are compared shingle by shingle.

Keys are the minima of a few hash functions. With 50 keys of five minima each, a
pair of similarity 0.8 shares no key once in 400 million cases, a more similar
pair less often still.

With ``exact`` no link can be lost, for two to three times the disk: keys are
then the rarest shingles of a set. Of two sets that link, each has at least 80 %
of its shingles in the other, so in any order that all sets follow, the first
fifth of one (and one shingle more) meets that of the other. Rare shingles stand
first, so a passage that many documents share seldom brings them together. How
rare they are is counted over all documents, in ``BUCKETS`` sums.

A group heavier than ``GROUP_SHINGLES`` is cut into blocks and every two blocks
meet in a task of their own, so no task holds a whole group and no pair is lost.

Documents without words have an empty set and link with nothing. Fewer than
five words are one shingle. Rows that share a ``doc_id`` count as one document;
a row without one takes the component of equal texts, null if there are none.
Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quadframe.operators.components import components
from quadframe.llm.shingles import run_hashes, word_hashes
from quadframe.plans.workspace import job_dir

SHINGLE_WORDS = 5
PERCENT = 80
KEYS, MINIMA = 50, 5
BUCKETS = 1 << 18
GROUP_SHINGLES = 2_000_000
_FAN = 8
_PAIRS = 1 << 16
_ODD = np.random.default_rng(7).integers(1 << 31, size=KEYS * MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; ASCII letters are lower-cased, ASCII white space divides words."""
    words = word_hashes((text or "").encode().lower().split())
    return np.unique(run_hashes(words, max(1, min(SHINGLE_WORDS, len(words)))))


def keys(found: np.ndarray) -> np.ndarray:
    """KEYS hashes, each of the minima of MINIMA hash functions over the set."""
    short = found.astype(np.uint32)
    least = np.full(len(_ODD), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 256):
        least = np.minimum(least, (short[i:i + 256, None] * _ODD).min(axis=0))
    bands = least.reshape(KEYS, MINIMA).astype(np.uint64)
    return run_hashes(np.column_stack([bands, np.arange(KEYS, dtype=np.uint64)]).ravel(), MINIMA + 1)[::MINIMA + 1]


def _buckets(found: np.ndarray) -> np.ndarray:
    return (found % np.uint64(BUCKETS)).astype(np.int64)


def usage(texts: DataFrame) -> np.ndarray:
    """For each bucket of shingles, how often documents hold one of them."""
    def count(batches):
        n = np.zeros(BUCKETS, np.int64)
        for pdf in batches:
            for text in pdf["text"]:
                np.add.at(n, _buckets(shingles(text)), 1)
        yield pd.DataFrame({"bucket": np.flatnonzero(n), "n": n[n > 0]})

    found = texts.select("text").mapInPandas(count, "bucket INT, n LONG").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"]] = found["n"]
    return total


def rarest(found: np.ndarray, used: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The shingles of a set of which every set that links with it has one among its own rarest."""
    order = np.lexsort((found, used[_buckets(found)]))
    return found[order[:len(found) + 1 + -percent * len(found) // 100]]


def tree_join(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the position of the first set of its component."""
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][0]))
    leaves = [sets[i] for i in order]
    size = np.array([len(s) for s in leaves])
    bits = 64 * max(1, round(8 * size.mean() / 64))
    grid = np.zeros((len(leaves), bits), bool)
    grid[np.repeat(np.arange(len(leaves)), size), np.concatenate(leaves) % np.uint64(bits)] = True
    maps = np.packbits(grid, axis=1).view(np.uint64)
    levels = [(maps, size, size, size - grid.sum(1))]
    while len(levels[-1][0]) > 1:
        maps, low, high, over = levels[-1]
        at = np.arange(0, len(maps), _FAN)
        levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at),
                       np.maximum.reduceat(high, at), np.maximum.reduceat(over, at)))

    root = np.arange(len(leaves))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if len(a) > _PAIRS:
            todo += [(level, a[i:i + _PAIRS], b[i:i + _PAIRS]) for i in range(0, len(a), _PAIRS)]
            continue
        maps, low, high, over = levels[level]
        # Shingles in common: at most one for each common bit, and those that share a bit with another.
        most = np.minimum(np.bitwise_count(maps[a] & maps[b]).sum(1, dtype=np.int64) + np.minimum(over[a], over[b]),
                          np.minimum(high[a], high[b]))
        fit = (100 + percent) * most >= percent * (low[a] + low[b])
        a, b, most = a[fit], b[fit], most[fit]
        if level:
            step = np.arange(_FAN)
            a = np.repeat(a * _FAN, _FAN * _FAN) + np.tile(np.repeat(step, _FAN), len(a))
            b = np.repeat(b * _FAN, _FAN * _FAN) + np.tile(np.tile(step, _FAN), len(b))
            n = len(levels[level - 1][0])
            fit = (a < n) & (b < n) & ((a < b) | ((a == b) & (level > 1)))
            todo.append((level - 1, a[fit], b[fit]))
            continue
        for i, j in zip(a.tolist(), b.tolist()):
            x, y = find(i), find(j)
            if x != y:
                both = np.concatenate([leaves[i], leaves[j]])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= percent * (len(both) - common):
                    root[max(x, y)] = min(x, y)
    first: dict[int, int] = {}
    found = np.empty(len(sets), np.int64)
    tops = [find(i) for i in range(len(leaves))]
    for top, i in sorted(zip(tops, order), key=lambda p: p[1]):
        found[i] = first.setdefault(top, i)
    return found


def similar_documents(docs: DataFrame, group_shingles: int = GROUP_SHINGLES, exact: bool = False) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) for each row."""
    spark = docs.sparkSession
    out = job_dir(spark, "similar-documents")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    def sketch(batches):
        for pdf in batches:
            sets = [shingles(t) for t in pdf["text"]]
            yield pd.DataFrame({"doc_id": pdf["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                                "digest": [xxh3_128_digest(s.tobytes()) for s in sets],
                                "keys": [keys_of(s).view(np.int64) if len(s) else [] for s in sets]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    used = usage(texts) if exact else None
    keys_of = (lambda found: rarest(found, used)) if exact else keys
    seen = stored(texts.mapInPandas(sketch, "doc_id LONG, n_shingles LONG, digest BINARY, keys ARRAY<LONG>"), "sketches")
    filled = seen.filter("n_shingles > 0")
    nodes = stored(filled.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("node"))
                   .filter("node IS NOT NULL"), "nodes")

    # A key that two nodes share sends both to one group, named after a small node met over shared keys.
    shared = filled.join(nodes.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"], "left_semi") \
        .select(F.col("doc_id").alias("node"), "n_shingles", F.explode("keys").alias("key"))
    if exact:  # Sizes of sets that link lie in the same band or in neighbouring ones.
        band = F.floor(F.log(1.01 * 100 / PERCENT, "n_shingles"))
        shared = shared.withColumn("key", F.explode(F.array(F.xxhash64("key", band), F.xxhash64("key", band + 1))))
    shared = shared.drop("n_shingles")
    leaders = stored(shared.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
                     .filter("leader < last").drop("last"), "leaders")
    shared = stored(shared.join(leaders, "key"), "shared")
    near = stored(shared.groupBy("node").agg(F.min("leader").alias("near")), "near")
    groups = stored(shared.join(near, "node").groupBy("key").agg(F.min("near").alias("group")), "groups")
    routes = stored(shared.select("node", "key").join(groups, "key").select("node", "group").distinct()
                    .join(nodes.groupBy("node").agg(F.max("n_shingles").alias("n")), "node"), "routes")

    # Every two blocks of a group meet in one cell; a group of one block is one cell.
    blocks = stored(routes.groupBy("group").agg(F.ceil(F.sum("n") / group_shingles).cast("int").alias("blocks")), "blocks")
    own = F.pmod(F.hash("node"), F.col("blocks"))
    other = F.explode(F.expr("filter(sequence(0, blocks - 1), i -> blocks = 1 OR i <> own)"))
    cells = (routes.join(blocks, "group").withColumn("own", own).withColumn("other", other)
             .groupBy("node").agg(F.collect_list(F.struct("group", F.least("own", "other").alias("i"),
                                                          F.greatest("own", "other").alias("j"))).alias("cells")))

    def cut(batches):
        for pdf in batches:
            yield pd.DataFrame({"node": pdf["doc_id"], "cells": pdf["cells"],
                                "found": [shingles(t).tobytes() for t in pdf["text"]]})

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("node", ignore_index=True)
        first = tree_join([np.frombuffer(s, np.uint64) for s in pdf["found"]])
        linked = pd.DataFrame({"a": pdf["node"], "b": pdf["node"].to_numpy()[first]})
        return linked[linked["a"] != linked["b"]]

    members = (texts.join(cells.withColumnRenamed("node", "doc_id"), "doc_id")
               .mapInPandas(cut, "node LONG, cells ARRAY<STRUCT<group: LONG, i: INT, j: INT>>, found BINARY")
               .filter("length(found) > 0").select("node", "found", F.inline("cells")))
    links = members.groupBy("group", "i", "j").applyInPandas(join, "a LONG, b LONG")

    linked = components(links)
    classes = stored(nodes.join(linked, "node", "left")
                     .groupBy("digest").agg(F.min(F.coalesce("component", "node")).alias("component_id")), "classes")
    return (filled.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").drop("digest")
            .unionByName(seen.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))
