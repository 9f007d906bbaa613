"""Saved stores: versions that land whole or not at all, retry-safe appends,
compaction, clustering, and plans whose filters reach the Parquet scan."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import as_set, quads
from quadframe import QuadStore
from quadframe.schema import KEY
from quadframe.sources.folder import StoreFolder

ROWS = [(f % 2 + 1, f"ex:g{f % 3}", f"ex:s{f}", f"ex:p{f % 5}", f"ex:o{f % 7}") for f in range(200)]


@pytest.fixture()
def folder(spark, tmp_folder):
    return StoreFolder(spark, os.path.join(tmp_folder, "store"))


def test_new_folder_opens_empty_with_schema(spark, folder):
    assert folder.current() is None
    assert folder.open().count() == 0
    assert folder.scan().columns == ["flavor", "context", "subject", "predicate", "object"]


def test_failed_save_keeps_previous_version(spark, folder):
    folder.save(quads(spark, ROWS))
    first = folder.current()
    bad = quads(spark, ROWS).withColumn(
        "object", F.when(F.col("subject") == "ex:s150", F.raise_error(F.lit("disk gone")))
        .otherwise(F.col("object")))
    with pytest.raises(Exception):
        folder.save(bad)
    assert folder.current() == first
    assert as_set(folder.scan()) == set(ROWS)
    # the next save still works and becomes current
    folder.save(quads(spark, ROWS[:10]))
    assert folder.current() > first and folder.open().count() == 10


def test_append_is_safe_to_retry(spark, folder):
    folder.save(quads(spark, ROWS[:100]))
    more = quads(spark, ROWS[50:150])
    folder.append(more)
    folder.append(more)
    assert as_set(folder.scan()) == set(ROWS[:150])
    assert folder.scan().count() == 150


def test_compact_rewrites_into_fewer_files(spark, folder):
    folder.save(quads(spark, ROWS[:40]).repartition(5))
    for i in range(40, 200, 40):
        folder.append(quads(spark, ROWS[i:i + 40]))
    before = len(folder.version_files())
    folder.compact(files=1)
    assert len(folder.version_files()) == 1 < before
    assert as_set(folder.scan()) == set(ROWS)


def test_cluster_gives_files_disjoint_subject_ranges(spark, folder):
    folder.save(quads(spark, ROWS))
    folder.cluster("s", files=4)
    path = folder._version_path(folder.current())
    ranges = []
    for name in folder.version_files():
        df = spark.read.parquet(os.path.join(path, name))
        lo, hi = df.agg(F.min("subject"), F.max("subject")).first()
        ranges.append((lo, hi))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert as_set(folder.scan()) == set(ROWS)
    with pytest.raises(ValueError):
        folder.cluster("x")


def test_analyze_reports_every_term_column(spark, folder):
    folder.save(quads(spark, ROWS))
    stats = {r["column"]: r for r in folder.analyze().collect()}
    assert set(stats) == {"context", "subject", "predicate", "object"}
    assert stats["subject"]["n_distinct"] == 200 and stats["context"]["n_distinct"] == 3


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pattern_filters_reach_the_scan(spark, folder):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    folder.save(quads(spark, ROWS))
    plan = _plan(folder.open().select(c="ex:g1", p="ex:p2"))
    assert "PushedFilters" in plan
    assert "EqualTo(context,ex:g1)" in plan and "EqualTo(predicate_id" in plan
    # only the columns the query needs are read
    scan = _plan(folder.open().match(c="ex:g1").count_frame())
    assert "ReadSchema: struct<context:string,context_id:bigint>" in scan


def test_core_operators_run_without_python(spark, folder):
    s = QuadStore(quads(spark, ROWS))
    other = quads(spark, ROWS[:20])
    for df in (s.add(other).df, s.remove(other).df, s.upsert(other).df,
               s.remove_matching(c="ex:g1").df, s.contains_all(other.withColumn("probe_id", F.lit(1)))):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def _bloom_columns(spark, file):
    """Columns of the first row group of a Parquet file that carry a Bloom filter."""
    jvm = spark._jvm
    inp = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        jvm.org.apache.hadoop.fs.Path(file), spark._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(inp)
    try:
        cols = reader.getFooter().getBlocks().get(0).getColumns()
        return {c.getPath().toDotString() for c in cols if reader.readBloomFilter(c) is not None}
    finally:
        reader.close()


def test_high_cardinality_ids_get_bloom_filters(spark, folder):
    # 200,000 distinct subjects and objects: too many for a dictionary, so the
    # id columns fall back to plain encoding and carry Bloom filters; the few
    # contexts and predicates stay dictionary-encoded (pruned by dictionary).
    many = spark.range(200_000).select(
        F.lit(1).alias("flavor"), F.lit("ex:g").alias("context"),
        F.concat(F.lit("ex:s"), F.col("id").cast("string")).alias("subject"),
        F.lit("ex:p").alias("predicate"),
        F.concat(F.lit("ex:o"), F.col("id").cast("string")).alias("object"))
    folder.save(many, files=1)
    folder.compact(files=1)
    name = [f for f in folder.version_files() if f.endswith(".parquet")][0]
    path = os.path.join(folder.path, f"v{folder.current():08d}", name)
    assert {"quad_id", "subject_id", "object_id"} <= _bloom_columns(spark, path)
    hit = folder.open().select(s="ex:s123456")
    assert hit.collect()[0]["object"] == "ex:o123456"
    assert folder.open().select(s="ex:s-missing").count() == 0
    # a small addition stays small
    folder.add_delta(many.limit(10))
    deltas = os.path.join(folder.path, "deltas")
    assert sum(e.stat().st_size for d in os.listdir(deltas) for e in os.scandir(os.path.join(deltas, d))) < 20_000


def test_a_delta_written_during_a_compaction_stays(spark, folder):
    folder.save(quads(spark, ROWS[:100]))
    folder.add_delta(quads(spark, ROWS[100:110]))
    arrange = folder._rewrite

    def slow(layout):
        def late(stored):
            # The rows to compact are chosen; now the store changes.
            folder.add_delta(quads(spark, ROWS[110:120]))
            folder.remove(quads(spark, ROWS[:1] + ROWS[105:106]))
            return layout(stored)
        return arrange(late)

    folder._rewrite = slow
    folder.compact(files=1)
    del folder._rewrite
    want = set(ROWS[1:120]) - {ROWS[105]}
    assert as_set(folder.scan()) == want and folder.scan().count() == len(want)
    folder.compact(files=1)
    assert as_set(folder.scan()) == want and as_set(folder._saved(folder.current()).select(*KEY)) == want


def test_a_failed_compaction_changes_nothing(spark, folder):
    folder.save(quads(spark, ROWS[:50]))
    folder.remove(quads(spark, ROWS[:5]))
    with pytest.raises(Exception):
        folder._rewrite(lambda stored: stored.withColumn("object", F.raise_error(F.lit("disk gone")).cast("string")))
    assert as_set(folder.scan()) == set(ROWS[5:50])
    folder.compact()
    assert as_set(folder.scan()) == set(ROWS[5:50])


def test_the_plan_does_not_grow_with_the_deltas(spark, folder):
    folder.save(quads(spark, ROWS[:10]))
    sizes = []
    for n in (2, 20):
        while len(folder._deltas()) < n:
            folder.add_delta(quads(spark, ROWS[n:n + 1]))
        sizes.append(_plan(folder.scan()).count("\n"))
    assert sizes[0] == sizes[1]


def replay(spark, old, calls):
    """The quads of a version after the calls of a diff."""
    rows = [tuple(r) for r in calls.collect()]
    assert len(rows) == len(set(rows))
    removed, added = ({r[1:] for r in rows if r[0] == op} for op in ("remove", "add"))
    assert removed <= old and not added & old
    return old - removed | added


def test_a_diff_turns_one_version_into_another(spark, folder):
    kept = ROWS[:60] + [(2, *ROWS[0][1:])]
    first = folder.save(quads(spark, kept))
    other = folder.save(quads(spark, ROWS[20:90]))
    assert replay(spark, set(kept), folder.diff(first, other)) == set(ROWS[20:90])
    assert replay(spark, set(ROWS[20:90]), folder.diff(other, first)) == set(kept)
    assert folder.diff(first, first).count() == folder.diff(other, other).count() == 0
    # A rewritten version differs by its deltas alone.
    folder.add_delta(quads(spark, ROWS[85:95] + ROWS[85:86]))
    folder.remove(quads(spark, ROWS[20:22] + ROWS[:3] + ROWS[94:95]))
    folder.compact()
    last = folder.cluster("s", files=2)
    want = set(ROWS[22:94])
    assert as_set(folder.scan()) == want
    assert replay(spark, set(ROWS[20:90]), folder.diff(other, last)) == want
    assert replay(spark, want, folder.diff(last, other)) == set(ROWS[20:90])
    assert replay(spark, set(kept), folder.diff(first, last)) == want


def test_history_lists_the_deltas_that_touched_a_quad(spark, folder):
    a, b, c, d = ROWS[:4]
    saved = folder.save(quads(spark, [a, b]))
    folder.remove(quads(spark, [a, c]))
    folder.add_delta(quads(spark, [a, b, c, c]))
    folder.remove(quads(spark, [c, d]))
    folder.append(quads(spark, [a, b]))
    folder.append(quads(spark, [d]))
    want = {(*a, 1, "remove"), (*a, 2, "add"), (*c, 2, "add"), (*c, 3, "remove"), (*d, 5, "add")}
    assert as_set(folder.history()) == want
    folder.compact()
    assert as_set(folder.history()) == set() and as_set(folder.history(saved)) == want
