"""Jobs on saved stores: open, scan, save, append, compact, cluster and
analyze. Each writes under a fresh job folder and returns the reopened store
(or its statistics); ``<NAME>_SQL`` gives the expected rows in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.errors import QuadStoreError
from quadframe.functions.ids import quad_id
from quadframe.operators import counts as cnt
from quadframe.operators import ingest as ing
from quadframe.plans import oracle_sql as q
from quadframe.plans.store_jobs import CONTAINS_QUADS_SQL, CORE, HUB3, entity_quads, raw_quads, store_from_dump
from quadframe.plans.workspace import job_dir, table
from quadframe.schema import KEY, QUAD, STORED
from quadframe.sources import fs
from quadframe.sources import raw as rd
from quadframe.sources.folder import StoreFolder

S_SQL = q.with_store("SELECT * FROM s")


def _folder(spark: SparkSession, name: str) -> StoreFolder:
    return StoreFolder(spark, fs.join(job_dir(spark, name), "store"))


STORE_OPEN_SQL = S_SQL


def store_open(spark: SparkSession, base: str) -> DataFrame:
    """Open a new folder (an empty store with the fixed schema), save the
    store there, and open it again."""
    folder = _folder(spark, "open")
    empty = folder.read_stored()
    if empty.schema != STORED or not empty.isEmpty():
        raise QuadStoreError("a new store folder must open as an empty store")
    folder.save(store_from_dump(spark, base))
    return folder.scan()


SCAN_ALL_SQL = S_SQL


def scan_all(spark: SparkSession, base: str) -> DataFrame:
    """Every quad of the saved store, reading only the five quad columns."""
    folder = _folder(spark, "scan")
    folder.save(store_from_dump(spark, base))
    return folder.scan()


STORE_SAVE_SQL = q.with_store(f"SELECT * FROM s WHERE NOT ({q.match(c=CORE)})")


def store_save(spark: SparkSession, base: str) -> DataFrame:
    """Save the store, remove the core graph, save again and reopen; each
    save is a new version that counts only once complete."""
    folder = _folder(spark, "save")
    folder.save(store_from_dump(spark, base))
    folder.save(folder.open().remove_matching(c=CORE).df)
    return folder.scan()


STORE_APPEND_SQL = q.with_store("""
SELECT * FROM s UNION SELECT flavor, context, subject, predicate, object FROM stored_quads
""")


def store_append(spark: SparkSession, base: str) -> DataFrame:
    """Append the relational export's quads (foreign ids ignored) to the
    saved store, writing only those not yet stored."""
    folder = _folder(spark, "append")
    folder.save(store_from_dump(spark, base))
    folder.append(rd.stored_to_quads(spark.read.parquet(table(base, "stored_quads"))))
    return folder.scan()


SAVED_CONTAINS_QUADS_SQL = CONTAINS_QUADS_SQL


def saved_contains_quads(spark: SparkSession, base: str) -> DataFrame:
    """Test every probe quad against the saved store: its stored quad ids find
    the candidates, the terms and the flavor decide."""
    folder = _folder(spark, "contains")
    folder.save(store_from_dump(spark, base))
    probes = spark.read.parquet(table(base, "quad_probes")).select("probe_id", *KEY, quad_id().alias("quad_id"))
    match = ["quad_id", *KEY]
    hits = (folder.read_stored().select(*match).join(probes.select(*match).distinct(), match, "left_semi")
            .withColumn("found", F.lit(True)))
    return probes.join(hits, match, "left").select("probe_id", F.coalesce("found", F.lit(False)).alias("found"))


SAVED_REMOVE_QUADS_SQL = q.with_store("""
SELECT * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM quad_probes p WHERE p.flavor = s.flavor AND p.context = s.context AND p.subject = s.subject
  AND p.predicate = s.predicate AND p.object = s.object)
UNION SELECT flavor, context, subject, predicate, object FROM stored_quads
""")


def saved_remove_quads(spark: SparkSession, base: str) -> DataFrame:
    """Remove the probe quads from the saved store, writing only the removals,
    then append the relational export's quads."""
    folder = _folder(spark, "remove")
    folder.save(store_from_dump(spark, base))
    folder.remove(spark.read.parquet(table(base, "quad_probes")))
    folder.append(rd.stored_to_quads(spark.read.parquet(table(base, "stored_quads"))))
    return folder.scan()


APPEND_QUAD_DUMP_SQL = q.with_store("""
SELECT * FROM s UNION SELECT f, c, s, p, o FROM table_entities
""")


def append_quad_dump(spark: SparkSession, base: str) -> DataFrame:
    """A store saved from the key-value export, then the raw dump appended:
    only valid quads not yet stored are written."""
    folder = _folder(spark, "append-dump")
    folder.save(entity_quads(spark, base).distinct())
    folder.append(ing.valid_quads(raw_quads(spark, base)))
    return folder.scan()


OPTIMIZE_COMPACT_SQL = S_SQL


def load_monthly(spark: SparkSession, base: str, folder: StoreFolder) -> None:
    """Load the raw dump into ``folder`` one load month at a time, as an
    incremental loader does; every month's append adds its own files.
    The dump is read once and split by month."""
    split = fs.join(job_dir(spark, "months"), "quads")
    raw = raw_quads(spark, base)
    ing.valid_quads(raw, keep={"month": F.date_format("loaded_at", "yyyy-MM")}).write.partitionBy("month").parquet(split)
    for month in sorted(fs.list_dirs(spark, split)):
        folder.append(spark.read.schema(QUAD).parquet(fs.join(split, month)))


def optimize_compact(spark: SparkSession, base: str) -> DataFrame:
    """Compact a store written by repeated appends into fewer files, as a
    new version; the older versions stay."""
    folder = _folder(spark, "compact")
    load_monthly(spark, base, folder)
    folder.compact()
    return folder.scan()


OPTIMIZE_CLUSTER_SQL = S_SQL


def optimize_cluster(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite the saved store clustered for the subject-predicate access path."""
    folder = _folder(spark, "cluster")
    folder.save(store_from_dump(spark, base))
    folder.cluster("sp", files=max(2, folder.target_files(32 * 1024 * 1024)))
    return folder.scan()


SELECT_SAVED_STORE_SQL = q.with_store(f"SELECT * FROM s WHERE {q.match(s=HUB3)}")


def select_saved_store(spark: SparkSession, base: str) -> DataFrame:
    """Quads about the hub/3 subject, read from a saved version clustered for
    the subject-predicate access path.

    The pattern compares the stored subject id as well as the text. The id is
    a folded constant, so Parquet skips files whose subject-id range cannot
    hold it, then row groups by their statistics and Bloom filters; the text
    comparison still decides the match.
    """
    folder = _folder(spark, "saved-select")
    folder.save(store_from_dump(spark, base))
    folder.cluster("sp", files=max(2, folder.target_files(32 * 1024 * 1024)))
    return folder.open().select(s=HUB3)


OPTIMIZE_ANALYZE_SQL = q.with_store("""
, t AS (SELECT 'context' AS col, context AS value FROM s UNION ALL
        SELECT 'subject', subject FROM s UNION ALL
        SELECT 'predicate', predicate FROM s UNION ALL
        SELECT 'object', object FROM s)
SELECT col AS "column", count(*) AS n_rows, count(DISTINCT value) AS n_distinct,
       max(length(value))::INTEGER AS max_len
FROM t GROUP BY col
""")


def optimize_analyze(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct values and longest value of each term column."""
    return cnt.analyze(store_from_dump(spark, base))
