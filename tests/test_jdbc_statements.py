"""The statements the relational connector sends, run on a local SQLite file
(standard SQL with ``?`` parameters), and the check of stored ids."""

import os
import sqlite3

from pyspark.sql import Row

from quadframe.functions.ids import id64_py, quad_id_py
from quadframe.operators.pattern import Pattern
from quadframe.sources import jdbc
from quadframe.sources import raw as rd

QUADS = [(1, "ex:g", "ex:a", "ex:p", "ex:b"), (2, "ex:g", "ex:a", "ex:p", "ex:b"),
         (2, "ex:h", "ex:a", "ex:q", "it's"), (1, "ex:h", "ex:c", "ex:p", "ex:a")]


def stored(q):
    f, c, s, p, o = q
    return (quad_id_py(f, c, s, p, o), f, c, id64_py(c), s, id64_py(s), p, id64_py(p), o, id64_py(o))


def db(tmp_folder):
    con = sqlite3.connect(os.path.join(tmp_folder, "t.sqlite"))
    for sql in jdbc.create_table_sql("quads"):
        con.execute(sql)
    con.execute("CREATE TABLE stage (quad_id, flavor, context, context_id, subject, subject_id, "
                "predicate, predicate_id, object, object_id)")
    return con


def rows(con):
    return {tuple(r) for r in con.execute(
        'SELECT "flavor", "context", "subject", "predicate", "object" FROM "quads"')}


def test_insert_only_absent_quads_twice(tmp_folder):
    con = db(tmp_folder)
    con.executemany("INSERT INTO stage VALUES (?,?,?,?,?,?,?,?,?,?)", [stored(q) for q in QUADS])
    assert con.execute(jdbc.collision_count_sql("quads", "stage")).fetchone()[0] == 0
    assert con.execute(jdbc.insert_absent_sql("quads", "stage")).rowcount == 4
    assert con.execute(jdbc.insert_absent_sql("quads", "stage")).rowcount == 0
    assert rows(con) == set(QUADS)
    indexes = [r[1] for r in con.execute('PRAGMA index_list("quads")') if r[1].startswith("quads_")]
    assert len(indexes) == 7


def test_collision_is_counted(tmp_folder):
    con = db(tmp_folder)
    con.execute("INSERT INTO stage VALUES (?,?,?,?,?,?,?,?,?,?)", stored(QUADS[0]))
    con.execute(jdbc.insert_absent_sql("quads", "stage"))
    con.execute("DELETE FROM stage")
    other = list(stored(QUADS[3]))
    other[0] = stored(QUADS[0])[0]
    con.execute("INSERT INTO stage VALUES (?,?,?,?,?,?,?,?,?,?)", other)
    assert con.execute(jdbc.collision_count_sql("quads", "stage")).fetchone()[0] == 1


def test_delete_by_pattern_in_one_statement(tmp_folder):
    con = db(tmp_folder)
    con.executemany('INSERT INTO "quads" VALUES (?,?,?,?,?,?,?,?,?,?)', [stored(q) for q in QUADS])
    sql, params = jdbc.delete_matching_sql("quads", Pattern(s="ex:a", o="ex:b"))
    assert sql.count("DELETE") == 1 and "ex:a" not in sql
    con.execute(sql, params)
    assert rows(con) == set(QUADS) - {QUADS[0]}
    sql, params = jdbc.delete_matching_sql("quads", Pattern(l="it's"))
    con.execute(sql, params)
    con.execute(sql, params)
    assert rows(con) == {QUADS[1], QUADS[3]}
    sql, params = jdbc.delete_matching_sql("quads", Pattern())
    assert params == [] and "WHERE" not in sql
    con.execute(sql, params)
    assert rows(con) == set()


def test_delete_staged_ids(tmp_folder):
    con = db(tmp_folder)
    con.executemany('INSERT INTO "quads" VALUES (?,?,?,?,?,?,?,?,?,?)', [stored(q) for q in QUADS])
    con.execute("INSERT INTO stage VALUES (?,?,?,?,?,?,?,?,?,?)", stored(QUADS[2]))
    con.execute(jdbc.delete_ids_sql("quads", "stage"))
    assert rows(con) == set(QUADS) - {QUADS[2]}


def test_foreign_ids_are_recognised():
    names = ["quad_id", "flavor", "context", "context_id", "subject", "subject_id", "predicate",
             "predicate_id", "object", "object_id"]
    ours = [Row(**dict(zip(names, stored(q)))) for q in QUADS]
    assert jdbc.ids_are_ours(ours)
    foreign = dict(zip(names, stored(QUADS[0])))
    foreign["quad_id"] = 12345
    assert not jdbc.ids_are_ours(ours + [Row(**foreign)])


def test_id_check_runs_in_spark_on_external_column_names(spark):
    external = ["QuadrupleID", "TripleFlavor", "Context", "ContextID", "Subject", "SubjectID",
                "Predicate", "PredicateID", "Object", "ObjectID"]
    rows = [stored(q) for q in QUADS]
    df = rd.map_stored_columns(spark.createDataFrame(rows, external))
    assert df.where(~jdbc.ids_match()).isEmpty()
    bad = list(rows[1])
    bad[5] = 42  # a subject id from another hash
    df = rd.map_stored_columns(spark.createDataFrame(rows + [tuple(bad)], external))
    assert df.where(~jdbc.ids_match()).count() == 1
