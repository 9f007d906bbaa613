"""Change logs as key-value writes: which quads become upserts and deletes,
how they are cut into transactions, and that applying them gives the
entities of the store with the log applied."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import as_set, quads
from quadframe.operators import changes as ch
from quadframe.operators import entities as ent
from quadframe.plans import layout_jobs, store_jobs

CHANGES_DDL = ("seq BIGINT, op STRING, flavor INT, context STRING, subject STRING, "
               "predicate STRING, object STRING")


def _duck(base):
    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{base}/{f}'")
    return con


def test_only_real_changes_become_actions(spark):
    stored = quads(spark, [(1, "ex:g", "ex:a", "ex:p", "ex:b"), (2, "ex:g", "ex:a", "ex:p", "ex:b"),
                           (1, "ex:g", "ex:c", "ex:p", "ex:d")])
    log = spark.createDataFrame([
        (1, "add", 1, "ex:g", "ex:a", "ex:p", "ex:b"),      # already stored: no write
        (2, "remove", 2, "ex:g", "ex:a", "ex:p", "ex:b"),   # stored: delete
        (3, "remove", 1, "ex:g", "ex:x", "ex:p", "ex:y"),   # never stored: no write
        (4, "add", 1, "ex:g", "ex:n", "ex:p", "ex:m"),      # new: upsert
        (5, "add", 1, "ex:g", "ex:c", "ex:p", "ex:d"),      # tie at seq 5: the remove wins
        (5, "remove", 1, "ex:g", "ex:c", "ex:p", "ex:d"),
        (6, "touch", 1, "ex:g", "ex:z", "ex:p", "ex:z"),    # unknown op: ignored
    ], CHANGES_DDL)
    acts = ent.change_actions(stored, ch.decide(log))
    got = {(r["s"], r["f"], r["action"]) for r in acts.collect()}
    assert got == {("ex:a", 2, "delete"), ("ex:n", 1, "upsert"), ("ex:c", 1, "delete")}


def test_batches_never_mix_actions(spark):
    rows = [(i, "add" if i % 3 else "remove", 1, "ex:g", f"ex:s{i}", "ex:p", "ex:o")
            for i in range(1, 451)]
    stored = quads(spark, [r[2:] for r in rows if r[1] == "remove"])
    acts = ent.change_actions(stored, ch.decide(spark.createDataFrame(rows, CHANGES_DDL)))
    b = ent.number_batches(acts, buckets=7, by=("partition_key", "action"))
    per_batch = b.groupBy("partition_key", "action", "batch_no").count()
    assert per_batch.agg(F.max("count")).first()[0] <= 100
    k = {r["action"]: r["k"] for r in
         b.groupBy("action").agg(F.countDistinct("batch_no").alias("k")).collect()}
    assert k == {"upsert": 3, "delete": 2}
    assert b.count() == 450


def test_job_matches_sql_and_round_trips(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = layout_jobs.entity_change_batches(spark, base).cache()
    want = _duck(base).execute(layout_jobs.ENTITY_CHANGE_ACTIONS_SQL).fetchall()
    assert sorted(map(tuple, got.select("partition_key", "row_key", "action").collect())) == \
        sorted(map(tuple, want))
    assert got.select("row_key").distinct().count() == got.count()
    sizes = got.groupBy("partition_key", "action", "batch_no").count()
    assert sizes.agg(F.max("count")).first()[0] <= 100
    n = {r["action"]: r["n"] for r in got.groupBy("action").count()
         .withColumnRenamed("count", "n").collect()}
    k = {r["action"]: r["k"] for r in
         got.groupBy("action").agg(F.countDistinct("batch_no").alias("k")).collect()}
    assert all(k[a] == -(-n[a] // 100) for a in n)

    # The store's entities with the actions applied are the entities of the
    # store with the change log applied.
    s = store_jobs.store_from_dump(spark, base)
    before = ent.to_entities(s).select("row_key")
    deletes = got.where("action = 'delete'").select("row_key")
    upserts = got.where("action = 'upsert'").select("row_key")
    after = before.join(deletes, "row_key", "left_anti").unionByName(upserts)
    applied = ch.apply_changes(s, store_jobs.change_log(spark, base))
    assert as_set(after) == as_set(ent.to_entities(applied).select("row_key"))
    got.unpersist()


def test_upsert_onto_another_quads_row_key_fails(spark, monkeypatch):
    # A deliberately weak id (the subject's hash) makes two different quads
    # share a row key, standing in for a 64-bit collision.
    monkeypatch.setattr(ent, "quad_id", lambda: F.xxhash64("subject"))
    stored = quads(spark, [(1, "ex:g", "ex:a", "ex:p", "ex:b")])
    log = spark.createDataFrame([(1, "add", 1, "ex:g", "ex:a", "ex:q", "ex:c"),
                                 (2, "add", 1, "ex:g", "ex:z", "ex:q", "ex:c")], CHANGES_DDL)
    with pytest.raises(Exception, match="collision"):
        ent.change_actions(stored, ch.decide(log)).collect()
    # a quad whose key no stored quad holds is upserted as usual
    clean = spark.createDataFrame([(2, "add", 1, "ex:g", "ex:z", "ex:q", "ex:c")], CHANGES_DDL)
    assert [r["action"] for r in ent.change_actions(stored, ch.decide(clean)).collect()] == ["upsert"]
