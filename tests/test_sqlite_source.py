"""Single-file quad databases: parallel export published whole, parallel
import of files however split, names matched ignoring case, pushdown."""

import os
import sqlite3

import pytest
from pyarrow.fs import FileSelector, LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from conftest import as_set, quads
from quadframe.operators import encode as enc
from quadframe.plans.sqlite_jobs import export_store, import_shards
from quadframe.schema import STORED_COLUMNS
from quadframe.sources import sqlite as sq

ROWS = [(f % 2 + 1, f"ex:g{f % 3}", f"ex:s{f}", "ex:p", f"o{f}") for f in range(300)]
ODD = [(2, "ex:g", "ex:s", "ex:p", "multi\nline \"quoted\" 😀 é"), (2, "ex:g", "ex:s", "ex:p", ""),
       (1, "ex:g", "ex:s", "ex:p", "ex:o"), (2, "ex:g", "ex:s", "ex:p", "ex:o")]


def test_export_then_import_round_trips(spark, tmp_folder):
    out = os.path.join(tmp_folder, "export")
    export_store(quads(spark, ROWS + ODD + ROWS[:10]), out, shards=3)
    files = sorted(n for n in os.listdir(out) if n.endswith(".sqlite"))
    assert len(files) == 3
    assert not [n for n in os.listdir(out) if n.startswith("_staging")]
    back = sq.read_shards(spark, [out], bytes_per_split=4096)
    assert back.rdd.getNumPartitions() >= 3
    assert as_set(back.select("flavor", "context", "subject", "predicate", "object")) == set(ROWS + ODD)
    assert back.count() == len(set(ROWS + ODD))
    # each file holds the ten stored columns and its seven access-path indexes
    con = sqlite3.connect(os.path.join(out, files[0]))
    cols = [r[1] for r in con.execute('PRAGMA table_info("Quadruples")')]
    idx = [r[1] for r in con.execute('PRAGMA index_list("Quadruples")') if r[1].startswith("idx_")]
    con.close()
    assert cols[0] == "QuadrupleID" and len(cols) == 10 and len(idx) == 7


def test_import_matches_names_ignoring_case_and_collapses_repeats(spark, tmp_folder):
    a, b = os.path.join(tmp_folder, "a"), os.path.join(tmp_folder, "b")
    stored = enc.encode(quads(spark, ROWS))
    sq.write_shards(stored, a, shards=2, external_names=True)
    sq.write_shards(stored.where(F.col("subject") < "ex:s2"), b, shards=2, external_names=False)
    # a hand-made file with lower-case names and no id columns
    own = os.path.join(tmp_folder, "c")
    os.makedirs(own)
    con = sqlite3.connect(os.path.join(own, "x.sqlite"))
    con.execute("CREATE TABLE quadruples (tripleflavor INTEGER, context TEXT, subject TEXT, "
                "predicate TEXT, object TEXT)")
    con.execute("INSERT INTO quadruples VALUES (2, 'ex:g9', 'ex:s9', 'ex:p', 'new')")
    con.commit()
    con.close()
    got = as_set(import_shards(spark, [a, b, own]))
    assert got == set(ROWS) | {(2, "ex:g9", "ex:s9", "ex:p", "new")}


def test_shard_with_two_rows_on_one_id_fails(spark, tmp_folder):
    stored = enc.encode(quads(spark, ROWS[:5])).withColumn("quad_id", F.lit(1).cast("bigint"))
    out = os.path.join(tmp_folder, "bad")
    with pytest.raises(Exception, match="collision"):
        sq.write_shards(stored, out, shards=1)
    assert not [n for n in os.listdir(out) if n.endswith(".sqlite")]


def test_equality_filters_are_answered_in_the_database(spark, tmp_folder):
    out = os.path.join(tmp_folder, "push")
    export_store(quads(spark, ROWS), out, shards=2)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        df = sq.read_shards(spark, [out]).where((F.col("context") == "ex:g1") & (F.col("flavor") == 2))
        want = {r for r in ROWS if r[1] == "ex:g1" and r[0] == 2}
        assert as_set(df.select("flavor", "context", "subject", "predicate", "object")) == want
    finally:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "false")


def test_paths_with_a_scheme_round_trip(spark, tmp_folder):
    out = f"file://{tmp_folder}/with a space"
    export_store(quads(spark, ROWS), out.replace(" ", "%20"), shards=2)
    assert as_set(import_shards(spark, [out.replace(" ", "%20")])) == set(ROWS)
    assert sq._place("/a/b")[1] == sq._place("file:/a/b")[1] == sq._place("file:///a/b")[1] == "/a/b"


def test_stores_without_ordinary_files_get_whole_copies(spark, tmp_folder):
    # A file system that is not the local one, though it keeps its files there.
    system = SubTreeFileSystem(tmp_folder, LocalFileSystem())
    system.create_dir("out")
    writer = sq._Writer(system, "out", "Quadruples", True)
    stored = enc.encode(quads(spark, ROWS)).select(*STORED_COLUMNS).toArrow()
    done = writer.write(stored.to_batches())
    assert [f for f in os.listdir(f"{tmp_folder}/out") if f.endswith(".sqlite")] == []
    writer.commit([done, None])
    files = system.get_file_info(FileSelector("out"))
    assert len(files) == 1
    reader = sq._Reader([(system, f.path, f.size) for f in files], None, 1000)
    batches = [b for split in reader.partitions() for b in reader.read(split)]
    assert sorted(r["subject"] for b in batches for r in b.to_pylist()) == sorted(r[2] for r in ROWS)


def test_more_splits_than_rows_and_empty_files_read_exactly(spark, tmp_folder):
    out = os.path.join(tmp_folder, "tiny")
    export_store(quads(spark, ROWS[:7] + ODD), out, shards=2)
    # an empty shard: the table exists but holds no row
    con = sqlite3.connect(os.path.join(out, "empty.sqlite"))
    con.execute("CREATE TABLE Quadruples (QuadrupleID INTEGER, TripleFlavor INTEGER, Context TEXT, "
                "Subject TEXT, Predicate TEXT, Object TEXT)")
    con.commit()
    con.close()
    # about twenty splits per file: more splits than rows, many of them empty
    largest = max(os.path.getsize(os.path.join(out, n)) for n in os.listdir(out))
    back = sq.read_shards(spark, [out], bytes_per_split=largest // 20)
    assert back.rdd.getNumPartitions() > len(ROWS[:7] + ODD)
    assert back.count() == len(set(ROWS[:7] + ODD))
    assert as_set(back.select("flavor", "context", "subject", "predicate", "object")) == set(ROWS[:7] + ODD)
