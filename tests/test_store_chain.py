"""Long chains of mutations keep a small plan and the right contents."""

import os
import re
import time

from conftest import as_set, quads
from quadframe import QuadStore
from quadframe.sources.folder import StoreFolder


def test_chained_adds_stay_small_and_exact(spark):
    store = QuadStore.empty(spark)
    want = set()
    start = time.perf_counter()
    for i in range(12):
        rows = [(1 + j % 2, "ex:g", f"ex:s{i}", "ex:p", f"ex:o{j}") for j in range(5)]
        rows.append((1, "ex:g", "ex:s0", "ex:p", "ex:o0"))  # present after the first add
        store = store.add(quads(spark, rows))
        want |= set(rows)
    assert as_set(store.df) == want
    assert time.perf_counter() - start < 120
    store = store.remove(quads(spark, [(1, "ex:g", "ex:s0", "ex:p", "ex:o0")]))
    assert as_set(store.df) == want - {(1, "ex:g", "ex:s0", "ex:p", "ex:o0")}


def test_a_small_add_does_not_shuffle_the_saved_store(spark, tmp_folder):
    folder = StoreFolder(spark, os.path.join(tmp_folder, "store"))
    held = [(1, "ex:g", f"ex:s{i}", "ex:p", "ex:o") for i in range(300)]
    folder.save(quads(spark, held))
    new = [held[7], (2, *held[7][1:]), (1, "ex:g", "ex:new", "ex:p", "ex:o"), (1, "ex:g", "ex:new", "ex:p", "ex:o"), (1, None, "a", "b", "c")]
    grown = folder.open().add(quads(spark, new)).df
    assert sorted(map(tuple, grown.collect())) == sorted({*held, *new[1:3]})
    plan = grown._jdf.queryExecution().sparkPlan().toString()
    # One scan of the store goes straight to the result; the other passes the marks before any comparison.
    assert plan.count("FileScan parquet") == 2
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line]
    assert re.search("Union", lines[scans[0] - 1]) or re.search("Union", lines[scans[0] - 2])
    assert any("LeftSemi" in line and "_slot" in line for line in lines[scans[0]:scans[1]])
    for end in (0, 1):
        assert not any("Exchange" in line for line in lines[scans[end] - 1:scans[end]])


def test_adds_removals_and_patterns_in_turn(spark):
    a, b, c, d = [(1, "ex:g", f"ex:s{i}", f"ex:p{i % 2}", "ex:o") for i in range(4)]
    store = QuadStore(quads(spark, [a, b])).add(quads(spark, [b, c])).remove(quads(spark, [a, c])).add(quads(spark, [c, d, d]))
    assert sorted(map(tuple, store.df.collect())) == [b, c, d]
    assert as_set(store.select(p="ex:p1")) == {b, d}
    store = store.remove_matching(p="ex:p1").add(quads(spark, [a, b]))
    assert sorted(map(tuple, store.df.collect())) == [a, b, c] and store.match(p="ex:p1").count() == 1
    assert store.clear().add(quads(spark, [a])).count() == 1
