"""Periodic runs of words: stretches in which a text repeats itself over and over.

A run has a smallest period: words that far apart are identical. It spans at least
four periods and six words, and no neighbouring word would prolong it.

The words get the dictionary of their basic factors: for each power of two, every
stretch of so many words that stands more than once in its text has a name, made
from the names of its two halves. Where a factor stands again so soon that both
places lie within twice its length, the places that follow each other at equal
distances form a progression and propose that distance as a period. Neighbouring
places with one distance extend each other to the whole run. The period is then the
smallest one, since the next place of a factor is never nearer than that. Each
period is taken at the one factor length that is less than twice as long, so no run
is proposed twice.

Texts are cut at ASCII white space. Many texts are named together, each with words
of its own, and a text is never cut. Null, empty and blank texts have no words and
no runs. Repeated rows are searched like any others.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 6, 4
WORDS_AT_ONCE = 400_000
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def runs(words: np.ndarray) -> np.ndarray:
    """Start, length and period of every run in a sequence of numbers, by start, then period."""
    found = [np.empty((0, 3), np.int64)]
    at, key, size = np.arange(len(words)), words, 1
    while len(at):
        order = np.argsort(key, kind="stable")
        place, sorted_key = at[order], key[order]
        again = sorted_key[1:] == sorted_key[:-1]
        gap = np.diff(place)
        near = again & (gap <= size) & (2 * gap > size)
        begin, period = place[:-1][near], gap[near]
        if len(begin):
            by_place = np.argsort(begin)
            begin, period = begin[by_place], period[by_place]
            new = np.flatnonzero(np.r_[True, (np.diff(begin) != 1) | (np.diff(period) != 0)])
            last = np.r_[new[1:], len(begin)] - 1
            length = begin[last] - begin[new] + size + period[new]
            long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period[new])
            found.append(np.column_stack([begin[new], length, period[new]])[long])
        # Only factors that stand more than once can be halves of others that do.
        repeated = np.r_[again, False] | np.r_[False, again]
        name = np.full(len(words) + size, -1)
        name[place[repeated]] = np.cumsum(np.r_[True, ~again])[repeated]
        at = np.flatnonzero(name[:len(words)] >= 0)
        at = at[name[at + size] >= 0]
        key = name[at] * (len(words) + 1) + name[at + size]
        size *= 2
    every = np.concatenate(found)
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _groups(texts: pa.Array) -> list[list[list[bytes]]]:
    """The words of each text, in groups of texts to be searched together."""
    groups, held = [[]], 0
    for text in texts:
        words = (text.as_py() or "").encode().split()
        if held and held + len(words) > WORDS_AT_ONCE:
            groups.append([])
            held = 0
        groups[-1].append(words)
        held += len(words)
    return groups


def _search(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Runs of all texts, the number of runs of each text, and the texts without repetitions."""
    ids: dict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(words) for words in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    numbers = np.fromiter((ids[w] for words in texts for w in words), np.int64, int(sizes.sum()))
    found = runs(numbers + np.repeat(np.arange(len(texts)) * len(ids), sizes))
    owner = np.searchsorted(starts, found[:, 0], "right") - 1
    depth = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(depth, found[:, 0] + found[:, 2], 1)
    np.add.at(depth, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(depth)[:-1] == 0
    found[:, 0] -= starts[owner]
    per_text = np.bincount(owner, minlength=len(texts))
    collapsed = [b" ".join(words if not n else [w for w, k in zip(words, kept[a:a + len(words)].tolist()) if k]).decode()
                 for words, n, a in zip(texts, per_text.tolist(), starts.tolist())]
    return found, per_text, collapsed


def periodic_runs(text: Column) -> Column:
    """A struct for each whole text: ``runs`` (start, length, period; places count words from 0) and
    ``collapsed``, the words joined by spaces with only the first period of every run left."""
    @F.arrow_udf("runs ARRAY<STRUCT<start: LONG, length: LONG, period: LONG>>, collapsed STRING")
    def search(texts: pa.Array) -> pa.Array:
        found, sizes, collapsed = zip(*map(_search, _groups(texts)))
        every = np.concatenate(found)
        ends = pa.array(np.r_[0, np.cumsum(np.concatenate(sizes))].astype(np.int32))
        rows = pa.StructArray.from_arrays([pa.array(c) for c in every.T], fields=list(_RUN))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, rows), pa.array([t for part in collapsed for t in part], pa.string())],
            ["runs", "collapsed"])

    return search(text)
