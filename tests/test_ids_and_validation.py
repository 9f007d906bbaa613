"""Term and quad ids, the record rules, and the decisions the store makes at
its edges (nulls, flavors, empty strings, collisions)."""

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import QUAD_DDL, as_set, quads
from quadframe import QuadStore
from quadframe.functions.ids import id64, id64_py, quad_id, quad_id_py
from quadframe.operators import encode as enc
from quadframe.operators import ingest as ing
from quadframe.plans import oracle_sql as q
from quadframe.schema import RAW_QUADS


def test_id64_known_values_and_python_twin(spark):
    texts = ["", "ex:subj200", "café", "a b", "x" * 3000, "😀"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = dict(df.select("t", id64("t").alias("id")).collect())
    assert got[""] == -3162216497309240828
    assert got["ex:subj200"] == 7807522055979887644
    for t in texts:
        assert got[t] == id64_py(t)


def test_id64_matches_duckdb_formula(spark):
    texts = ["", "ex:a", "http://x/y#z", "lit@fr", "12^^ex:int"]
    con = duckdb.connect()
    for t in texts:
        assert con.execute(f"SELECT {q.id64('?')}", [t]).fetchone()[0] == id64_py(t)


def test_quad_id_includes_flavor(spark):
    df = quads(spark, [(1, "c", "s", "p", "o"), (2, "c", "s", "p", "o")])
    ids = [r[0] for r in df.select(quad_id().alias("id")).collect()]
    assert len(set(ids)) == 2
    assert sorted(ids) == sorted([quad_id_py(1, "c", "s", "p", "o"), quad_id_py(2, "c", "s", "p", "o")])


def test_encode_fails_on_a_quad_id_collision(spark, monkeypatch):
    # Every quad forced onto one id stands in for a real 64-bit collision.
    df = quads(spark, [(1, "c", "s", "p", "o1"), (1, "c", "s", "p", "o2"), (1, "c", "s", "p", "o1")])
    assert enc.with_quad_ids(df).count() == 2
    monkeypatch.setattr(enc, "quad_id", lambda: F.lit(7).cast("bigint"))
    with pytest.raises(Exception, match="collision"):
        enc.encode(df).collect()
    # Repeats of one quad on one id are not a collision.
    assert enc.encode(df.where(F.col("object") == "o1")).count() == 1


def raw(spark, rows):
    return spark.createDataFrame(
        [(i, "dump.nq", *r, None) for i, r in enumerate(rows)], RAW_QUADS)


def test_reject_reasons_in_order(spark):
    rows = [
        (1, "ex:g", "ex:s", "ex:p", "ex:o"),       # valid
        (2, None, "ex:s", "ex:p", "two words"),    # valid literal, default context
        (None, "ex:g", "ex:s", "ex:p", "ex:o"),    # null flavor
        (1, "ex:g", None, "ex:p", "ex:o"),         # null subject
        (3, "ex:g", "ex:s", "ex:p", "ex:o"),       # bad flavor
        (0, "ex:g", "ex:s", "ex:p", "ex:o"),       # bad flavor
        (1, "ex:g", "ex:s ", "ex:p", "ex:o"),      # trailing space
        (1, "ex:g", "ex:s", "ex:p", ""),           # empty resource object
        (2, "ex:g", "ex:s", "ex:p", ""),           # empty literal is fine
        (1, "", "ex:s", "ex:p", "ex:o"),           # empty context
        (1, "ex:g", "ex:s", "ex:p\t", "ex:o"),     # tab in predicate
    ]
    got = dict(ing.with_reason(raw(spark, rows)).select("rec_id", "reason").collect())
    assert [got[i] for i in range(len(rows))] == [
        None, None, "null_term", "null_term", "bad_flavor", "bad_flavor", "bad_resource",
        "bad_resource", None, "bad_resource", "bad_resource"]
    store = as_set(ing.ingest(raw(spark, rows)))
    assert (2, "urn:graph:default", "ex:s", "ex:p", "two words") in store
    assert len(store) == 3


def test_length_cap_counts_code_points(spark):
    rows = [(2, "ex:g", "ex:s", "ex:p", "é" * 1000), (2, "ex:g", "ex:s", "ex:p", "é" * 1001)]
    got = dict(ing.with_reason(raw(spark, rows), max_len=1000).select("rec_id", "reason").collect())
    assert got == {0: None, 1: "too_long"}


def test_resource_and_literal_with_equal_text_are_two_quads(spark):
    df = quads(spark, [(1, "c", "s", "p", "x"), (2, "c", "s", "p", "x")])
    store = QuadStore.empty(spark).add(df)
    assert store.count() == 2
    assert store.select(o="x").count() == 1 and store.select(l="x").count() == 1
    up = store.upsert(quads(spark, [(1, "c", "s", "p", "x")]))
    assert as_set(up.df) == {(1, "c", "s", "p", "x")}


def test_empty_string_is_a_bound_term(spark):
    df = quads(spark, [(2, "c", "s", "p", ""), (2, "c", "s", "p", "y")])
    store = QuadStore.empty(spark).add(df)
    assert as_set(store.select(l="")) == {(2, "c", "s", "p", "")}
    assert store.remove_matching(l="").count() == 1


def test_null_terms_are_not_added(spark):
    df = spark.createDataFrame([(1, "c", None, "p", "o"), (1, "c", "s", "p", "o")], QUAD_DDL)
    assert as_set(QuadStore.empty(spark).add(df).df) == {(1, "c", "s", "p", "o")}
    assert not QuadStore.empty(spark).add(df).contains(1, "c", None, "p", "o")
