"""Streams kept in a saved store: progress in a checkpoint, restart after a
stop, replayed batches without effect, and a final store equal to the batch
result whatever the arrival order."""

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import as_set, quads
from quadframe.operators import changes as ch
from quadframe.schema import CHANGES, RAW_QUADS
from quadframe.sources.folder import StoreFolder
from quadframe.streaming import store_streams as st

T0 = dt.datetime(2026, 1, 1)


def change(seq, op, q, late=0):
    return (seq, op, *q, T0 + dt.timedelta(seconds=seq), T0 + dt.timedelta(seconds=seq + late))


A = (1, "ex:g", "ex:a", "ex:p", "ex:o")
B = (2, "ex:g", "ex:b", "ex:p", "b")
C = (1, "ex:g", "ex:c", "ex:p", "ex:o")
D = (2, "ex:g", "ex:d", "ex:p", "d")

# Made-up calls: B is added then removed, C removed then re-added, a late
# add of D (seq 5) arrives after its remove (seq 6), A is redelivered, and
# seq 8 holds an add and a remove of one quad (the remove wins).
CALLS = [change(1, "add", A), change(2, "add", B), change(3, "remove", B), change(4, "remove", C),
         change(6, "remove", D), change(7, "add", C), change(1, "add", A, late=50),
         change(5, "add", D, late=100), change(8, "add", (1, "ex:g", "ex:e", "ex:p", "ex:o")),
         change(8, "remove", (1, "ex:g", "ex:e", "ex:p", "ex:o"))]


def write_files(spark, rows, schema, folder, n):
    """One Parquet file per slice of ``rows``, in order."""
    for i in range(n):
        part = rows[i::n]
        if part:
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_change_stream_equals_batch_result_across_restart_and_replay(spark, tmp_folder):
    src, ck = os.path.join(tmp_folder, "in"), os.path.join(tmp_folder, "ck")
    log = st.DecisionLog(spark, os.path.join(tmp_folder, "log"))
    base = quads(spark, [C, (1, "ex:g", "ex:z", "ex:p", "ex:o")])
    by_arrival = sorted(CALLS, key=lambda r: r[-1])
    write_files(spark, by_arrival[:5], CHANGES, src, 3)
    st.start_change_stream(stream_of(spark, src, CHANGES), log, ck).awaitTermination()
    write_files(spark, by_arrival[5:], CHANGES, src, 3)
    st.start_change_stream(stream_of(spark, src, CHANGES), log, ck).awaitTermination()
    want = ch.apply_changes(base, spark.createDataFrame(CALLS, CHANGES))
    got = as_set(st.store_with_changes(base, log))
    assert got == as_set(want) == {A, C, (1, "ex:g", "ex:z", "ex:p", "ex:o")}
    # a replayed micro-batch has no effect
    log.write_batch(spark.createDataFrame(by_arrival[:5], CHANGES))
    assert as_set(st.store_with_changes(base, log)) == got
    # a second stream with a checkpoint of its own counts, before and after a snapshot
    for n, call in enumerate([change(9, "add", B), change(99, "remove", A)]):
        other = os.path.join(tmp_folder, f"other{n}")
        write_files(spark, [call], CHANGES, other, 1)
        st.start_change_stream(stream_of(spark, other, CHANGES), log, f"{ck}-{n}").awaitTermination()
        got = got | {B} if n == 0 else got - {A}
        assert as_set(st.store_with_changes(base, log)) == got
        # compacting again with nothing new changes nothing
        assert log.compact() == n + 1 and log.compact() == n + 1
        assert as_set(st.store_with_changes(base, log)) == got


def test_add_stream_restart_and_replay_add_nothing_twice(spark, tmp_folder):
    src, ck = os.path.join(tmp_folder, "in"), os.path.join(tmp_folder, "ck")
    folder = StoreFolder(spark, os.path.join(tmp_folder, "store"))
    folder.save(quads(spark, [A]))
    adds = [change(i, "add", q) for i, q in enumerate([A, B, C, B, D, A])]
    write_files(spark, adds[:3], CHANGES, src, 2)
    cols = ["flavor", "context", "subject", "predicate", "object"]
    st.start_add_stream(stream_of(spark, src, CHANGES).select(*cols), folder, ck).awaitTermination()
    write_files(spark, adds[3:], CHANGES, src, 2)
    st.start_add_stream(stream_of(spark, src, CHANGES).select(*cols), folder, ck).awaitTermination()
    assert as_set(folder.scan()) == {A, B, C, D} and folder.scan().count() == 4
    folder.append(quads(spark, [B, D]))
    assert folder.scan().count() == 4


def test_ingest_stream_quarantines_once(spark, tmp_folder):
    src, ck = os.path.join(tmp_folder, "in"), os.path.join(tmp_folder, "ck")
    folder = StoreFolder(spark, os.path.join(tmp_folder, "store"))
    quarantine = os.path.join(tmp_folder, "quarantine")
    rows = [(1, "d", 1, None, "ex:s", "ex:p", "ex:o", T0), (2, "d", 3, "ex:g", "ex:s", "ex:p", "ex:o", T0),
            (3, "d", 1, None, "ex:s", "ex:p", "ex:o", T0), (4, "d", 2, "ex:g", "ex:s", "ex:p", "x", T0),
            (5, "d", 1, "ex:g", "ex:s", "ex:p", "bad object", T0)]
    write_files(spark, rows, RAW_QUADS, src, 3)
    st.start_ingest_stream(stream_of(spark, src, RAW_QUADS), folder, quarantine, ck).awaitTermination()
    # replaying a batch by hand changes nothing
    st.ingest_batch(spark.createDataFrame(rows, RAW_QUADS), folder, quarantine)
    assert as_set(folder.scan()) == {(1, "urn:graph:default", "ex:s", "ex:p", "ex:o"),
                                     (2, "ex:g", "ex:s", "ex:p", "x")}
    q = st.quarantined(spark, quarantine)
    assert sorted(tuple(r) for r in q.collect()) == [(2, "bad_flavor"), (5, "bad_resource")]
    assert q.where(F.col("rec_id") == 2).count() == 1
