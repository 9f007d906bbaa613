"""Jobs over the quad store loaded from a raw dump.

Every job takes ``(spark, base)``, where ``base`` is the folder holding the
input tables, reads what it needs with the declared schemas and returns a
DataFrame. The store ``S`` is the set of distinct valid quads of
``quad_rows`` (see :func:`store_from_dump`); queries on it stay lazy, so
Catalyst pushes pattern filters below the deduplication into the Parquet
scan. Next to each job is ``<NAME>_SQL``, the same result in plain SQL over
the input tables, used by the tests as a reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.operators import changes as ch
from quadframe.operators import counts as cnt
from quadframe.operators import encode as enc
from quadframe.operators import ingest as ing
from quadframe.operators import setops as so
from quadframe.operators.pattern import Pattern
from quadframe.plans import oracle_sql as q
from quadframe.plans.workspace import job_dir, table
from quadframe.schema import KEY
from quadframe.sources import fs
from quadframe.sources import raw as rd
from quadframe.sources.folder import StoreFolder
from quadframe.store import QuadStore

# Terms of the example vocabulary that the standard jobs look up.
NS = "http://data.lumen.invalid/"
CORE = NS + "graph/core"
TYPE = NS + "ont/type"
PERSON = NS + "ont/Person"
NAME = NS + "ont/name"
KNOWS = NS + "ont/knows"
HUB3 = NS + "id/hub/3"
ACTIVE = "active"


def raw_quads(spark: SparkSession, base: str) -> DataFrame:
    return rd.read_raw_quads(spark, table(base, "quad_rows"))


def store_from_dump(spark: SparkSession, base: str) -> DataFrame:
    """S: one row per distinct valid quad of ``quad_rows`` (lazy)."""
    return ing.ingest(raw_quads(spark, base))


def entity_quads(spark: SparkSession, base: str) -> DataFrame:
    """The quads of the key-value export, flavor trusted."""
    e = rd.read_entities(spark, table(base, "table_entities"))
    return e.select(F.col("f").alias("flavor"), F.col("c").alias("context"),
                    F.col("s").alias("subject"), F.col("p").alias("predicate"),
                    F.col("o").alias("object"))


# -- loading -----------------------------------------------------------------

INGEST_QUAD_DUMP_SQL = q.STORE_FROM_DUMP


def ingest_quad_dump(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw dump into a new store version.

    Invalid records go, with their reason, to a quarantine table; the valid
    quads are deduplicated and saved as a new version that becomes visible
    only when complete. Returns the reopened version.
    """
    out = job_dir(spark, "ingest")
    raw = raw_quads(spark, base)
    ing.rejected(raw).write.mode("errorifexists").parquet(fs.join(out, "quarantine"))
    folder = StoreFolder(spark, fs.join(out, "store"))
    folder.save(ing.ingest(raw))
    return folder.scan()


QUARANTINE_QUAD_DUMP_SQL = f"""
SELECT rec_id, reason FROM (SELECT rec_id, {q.reason()} AS reason FROM quad_rows)
WHERE reason IS NOT NULL
"""


def quarantine_quad_dump(spark: SparkSession, base: str) -> DataFrame:
    """Raw records the load rejects, each with the first rule it breaks."""
    return ing.rejected(raw_quads(spark, base)).select("rec_id", "reason")


REJECTED_ROWS_REPORT_SQL = f"""
SELECT reason, count(*) AS n FROM (SELECT {q.reason()} AS reason FROM quad_rows)
WHERE reason IS NOT NULL GROUP BY reason
"""


def rejected_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records per reason, for the load's data-quality report."""
    return ing.rejection_counts(raw_quads(spark, base))


VALIDATE_QUADS_SQL = f"SELECT rec_id, {q.reason(1000)} AS reason FROM quad_rows"


def validate_quads(spark: SparkSession, base: str) -> DataFrame:
    """Every record with its first broken rule, terms capped at 1,000 code points."""
    return ing.with_reason(raw_quads(spark, base), max_len=1000).select("rec_id", "reason")


DISTINCT_QUADS_SQL = "SELECT DISTINCT flavor, context, subject, predicate, object FROM quad_rows"


def distinct_quads(spark: SparkSession, base: str) -> DataFrame:
    """Raw records collapsed to distinct quads, nothing validated."""
    return so.distinct_quads(raw_quads(spark, base))


# -- selection -----------------------------------------------------------------

def _select_sql(**pat) -> str:
    return q.with_store(f"SELECT * FROM s WHERE {q.match(**pat)}")


SELECT_CONTEXT_SQL = _select_sql(c=CORE)
SELECT_PREDICATE_SQL = _select_sql(p=NAME)
SELECT_OBJECT_SQL = _select_sql(o=HUB3)
SELECT_LITERAL_SQL = _select_sql(l=ACTIVE)
SELECT_PATTERN_SQL = _select_sql(c=CORE, p=TYPE, o=PERSON)
SUBSTORE_SQL = _select_sql(c=CORE, p=NAME)
SELECT_SUBJECT_SQL = q.with_store(f"""
SELECT * FROM s WHERE subject = (
  SELECT arg_min(subject, rec_id) FROM quad_rows WHERE ({q.reason()}) IS NULL)
""")


def _store(spark, base) -> QuadStore:
    return QuadStore(store_from_dump(spark, base))


def select_context(spark: SparkSession, base: str) -> DataFrame:
    """All quads of the core named graph."""
    return _store(spark, base).select(c=CORE)


def select_predicate(spark: SparkSession, base: str) -> DataFrame:
    """All quads with the name predicate, in every context."""
    return _store(spark, base).select(p=NAME)


def select_object(spark: SparkSession, base: str) -> DataFrame:
    """All quads whose object is the resource hub/3 (literals with that text excluded)."""
    return _store(spark, base).select(o=HUB3)


def select_literal(spark: SparkSession, base: str) -> DataFrame:
    """All quads whose object is the literal ``active``, matched exactly."""
    return _store(spark, base).select(l=ACTIVE)


def select_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Quads of the core graph typed as persons (shape cpo)."""
    pat = Pattern(c=CORE, p=TYPE, o=PERSON)
    return store_from_dump(spark, base).where(pat.condition())


def select_subject(spark: SparkSession, base: str) -> DataFrame:
    """All quads about the subject of the first valid raw record (by rec_id).

    The subject is found by a global ``min_by`` aggregate, a single row, and
    meets the store in a broadcast semi join: no value travels to the driver.
    """
    raw = raw_quads(spark, base)
    ok = raw.where(ing.reject_reason().isNull())
    first = ok.agg(F.min_by("subject", "rec_id").alias("subject"))
    return store_from_dump(spark, base).join(F.broadcast(first), "subject", "left_semi").select(*KEY)


def substore(spark: SparkSession, base: str) -> DataFrame:
    """Narrow to the core graph, then to the name predicate, as chained stores."""
    return _store(spark, base).match(c=CORE).match(p=NAME).df


# -- counting ------------------------------------------------------------------

COUNT_QUADS_SQL = q.with_store("SELECT count(*) AS n FROM s")
COUNT_PATTERN_SQL = q.with_store(f"SELECT count(*) AS n FROM s WHERE {q.match(c=CORE, l=ACTIVE)}")
CONTEXT_COUNTS_SQL = q.with_store("SELECT context, count(*) AS n FROM s GROUP BY context")
COUNT_PATTERNS_BATCH_SQL = q.with_store("""
SELECT pt.pattern_id,
  CASE WHEN pt.o IS NOT NULL AND pt.l IS NOT NULL THEN NULL ELSE (
    SELECT count(*) FROM s
    WHERE (pt.c IS NULL OR s.context = pt.c) AND (pt.s IS NULL OR s.subject = pt.s)
      AND (pt.p IS NULL OR s.predicate = pt.p)
      AND (pt.o IS NULL OR (s.flavor = 1 AND s.object = pt.o))
      AND (pt.l IS NULL OR (s.flavor = 2 AND s.object = pt.l))) END AS n
FROM quad_patterns pt
""")


def count_quads(spark: SparkSession, base: str) -> DataFrame:
    """Number of quads in the store."""
    return cnt.count_quads(store_from_dump(spark, base))


def count_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Number of quads in the core graph whose object is the literal ``active``."""
    return cnt.count_pattern(store_from_dump(spark, base), Pattern(c=CORE, l=ACTIVE))


def count_patterns_batch(spark: SparkSession, base: str) -> DataFrame:
    """Match counts for every requested pattern, in one pass over the store."""
    patterns = rd.read_patterns(spark, table(base, "quad_patterns"))
    return cnt.count_patterns(store_from_dump(spark, base), patterns)


def context_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of quads per named graph."""
    return cnt.context_counts(store_from_dump(spark, base))


# -- membership ----------------------------------------------------------------

CONTAINS_QUAD_SQL = q.with_store("""
SELECT EXISTS (
  SELECT 1 FROM s JOIN (SELECT * FROM quad_probes ORDER BY probe_id LIMIT 1) pr
    ON s.flavor = pr.flavor AND s.context = pr.context AND s.subject = pr.subject
   AND s.predicate = pr.predicate AND s.object = pr.object) AS found
""")
CONTAINS_QUADS_SQL = q.with_store("""
SELECT pr.probe_id, EXISTS (
  SELECT 1 FROM s WHERE s.flavor = pr.flavor AND s.context = pr.context
    AND s.subject = pr.subject AND s.predicate = pr.predicate AND s.object = pr.object) AS found
FROM quad_probes pr
""")


def probes(spark: SparkSession, base: str) -> DataFrame:
    return rd.read_probes(spark, table(base, "quad_probes"))


def contains_quad(spark: SparkSession, base: str) -> DataFrame:
    """Whether the first probe quad (smallest probe_id) is in the store."""
    pr = probes(spark, base)
    first = pr.agg(F.min_by(F.struct(*KEY), "probe_id").alias("q")).select("q.*")
    return so.contains_quad_frame(store_from_dump(spark, base), first)


def contains_quads(spark: SparkSession, base: str) -> DataFrame:
    """Exact membership of every probe quad."""
    return so.contains_quads(store_from_dump(spark, base), probes(spark, base))


# -- mutation ------------------------------------------------------------------

ADD_QUADS_SQL = q.with_store("""
SELECT * FROM s UNION
SELECT f, c, s, p, o FROM table_entities
""")
REMOVE_QUADS_SQL = q.with_store("""
SELECT * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM quad_probes pr WHERE s.flavor = pr.flavor AND s.context = pr.context
    AND s.subject = pr.subject AND s.predicate = pr.predicate AND s.object = pr.object)
""")
REMOVE_PATTERN_SQL = q.with_store(f"SELECT * FROM s WHERE NOT ({q.match(c=CORE, p=NAME)})")
UPSERT_QUADS_SQL = q.with_store("""
, inc AS (SELECT max(f) AS flavor, c AS context, s AS subject, p AS predicate, o AS object
          FROM table_entities GROUP BY c, s, p, o)
SELECT * FROM inc
UNION ALL
SELECT max(flavor), context, subject, predicate, object FROM s
WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.context = s.context AND inc.subject = s.subject
                  AND inc.predicate = s.predicate AND inc.object = s.object)
GROUP BY context, subject, predicate, object
""")


def add_quads(spark: SparkSession, base: str) -> DataFrame:
    """The store plus the quads of the key-value export."""
    return _store(spark, base).add(entity_quads(spark, base)).df


def upsert_quads(spark: SparkSession, base: str) -> DataFrame:
    """The export's quads upserted on the four-term key (higher flavor wins)."""
    return _store(spark, base).upsert(entity_quads(spark, base)).df


def remove_quads(spark: SparkSession, base: str) -> DataFrame:
    """The store without the probe quads."""
    return _store(spark, base).remove(probes(spark, base)).df


def remove_pattern(spark: SparkSession, base: str) -> DataFrame:
    """The store without the name quads of the core graph."""
    return _store(spark, base).remove_matching(c=CORE, p=NAME).df


CLEAR_STORE_SQL = q.with_store("SELECT 0::BIGINT AS n_after_clear, count(*) AS n_after_refill FROM s")


def clear_store(spark: SparkSession, base: str) -> DataFrame:
    """Save the store, clear it, save, reopen and count; then refill it, save,
    reopen and count again."""
    folder = StoreFolder(spark, fs.join(job_dir(spark, "clear"), "store"))
    s = store_from_dump(spark, base)
    folder.save(s)
    folder.clear()
    cleared = folder.open().df.select(F.lit(False).alias("refill"))
    folder.save(folder.open().add(s).df)
    refilled = folder.open().df.select(F.lit(True).alias("refill"))
    return cleared.unionByName(refilled).agg(
        F.count_if(~F.col("refill")).cast("bigint").alias("n_after_clear"),
        F.count_if(F.col("refill")).cast("bigint").alias("n_after_refill"))


# -- graphs and change logs ----------------------------------------------------

TRIPLES_TO_QUADS_SQL = """
SELECT triple_id, flavor, coalesce(graph, 'urn:graph:default') AS context,
       subject, predicate, object FROM triple_batches
"""
MERGE_GRAPH_SQL = """
SELECT DISTINCT flavor, coalesce(graph, 'urn:graph:default') AS context, subject, predicate, object
FROM triple_batches
WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL
"""
MERGE_GRAPH_BATCHES_SQL = q.with_store(f"""
SELECT * FROM s UNION
SELECT flavor, coalesce(graph, 'urn:graph:default'), subject, predicate, object
FROM triple_batches WHERE ({q.reason(context=None)}) IS NULL
""")


def triple_batches(spark: SparkSession, base: str) -> DataFrame:
    return rd.read_triple_batches(spark, table(base, "triple_batches"))


def triples_to_quads(spark: SparkSession, base: str) -> DataFrame:
    """Each submitted triple stamped with its graph's context or the default."""
    quads = so.triples_to_quads(triple_batches(spark, base))
    return quads.select("triple_id", *KEY)


def merge_graph(spark: SparkSession, base: str) -> DataFrame:
    """Submitted triples merged into an empty store (triples with a null term skipped)."""
    t = triple_batches(spark, base)
    t = t.where(F.col("subject").isNotNull() & F.col("predicate").isNotNull()
                & F.col("object").isNotNull())
    return QuadStore.empty(spark).merge_graph(t.select("graph", "flavor", "subject", "predicate",
                                                       "object")).df


def merge_graph_batches(spark: SparkSession, base: str) -> DataFrame:
    """Merge the submitted graphs into the store and save it as a new version.

    Invalid triples are skipped and written, with their reason, to a report.
    """
    out = job_dir(spark, "merge-batches")
    good, skipped = ing.split_triples(triple_batches(spark, base))
    skipped.write.mode("errorifexists").parquet(fs.join(out, "skipped"))
    folder = StoreFolder(spark, fs.join(out, "store"))
    folder.save(_store(spark, base).add(good).df)
    return folder.scan()


APPLY_CHANGES_SQL = """
SELECT flavor, context, subject, predicate, object FROM (
  SELECT flavor, context, subject, predicate, object,
         arg_max(op, (seq, CASE WHEN op = 'remove' THEN 1 ELSE 0 END)) AS op
  FROM quad_changes WHERE op IN ('add', 'remove')
  GROUP BY flavor, context, subject, predicate, object)
WHERE op = 'add'
"""
APPLY_CHANGE_LOG_SQL = q.with_store("""
, d AS (
  SELECT flavor, context, subject, predicate, object,
         arg_max(op, (seq, CASE WHEN op = 'remove' THEN 1 ELSE 0 END)) AS op
  FROM quad_changes WHERE op IN ('add', 'remove')
  GROUP BY flavor, context, subject, predicate, object)
SELECT * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM d WHERE d.flavor = s.flavor AND d.context = s.context AND d.subject = s.subject
    AND d.predicate = s.predicate AND d.object = s.object)
UNION ALL
SELECT flavor, context, subject, predicate, object FROM d WHERE op = 'add'
""")
CHANGE_LOG_REDELIVERIES_SQL = """
SELECT seq, op, flavor, context, subject, predicate, object, emitted_at,
       min(arrived_at) AS arrived_at
FROM quad_changes
GROUP BY seq, op, flavor, context, subject, predicate, object, emitted_at
"""


def change_log(spark: SparkSession, base: str) -> DataFrame:
    return rd.read_changes(spark, table(base, "quad_changes"))


def apply_changes(spark: SparkSession, base: str) -> DataFrame:
    """The change log replayed onto an empty store."""
    return ch.changes_to_quads(change_log(spark, base))


def apply_change_log(spark: SparkSession, base: str) -> DataFrame:
    """The change log applied to the store, saved as a new version."""
    folder = StoreFolder(spark, fs.join(job_dir(spark, "change-log"), "store"))
    folder.save(_store(spark, base).apply_changes(change_log(spark, base)).df)
    return folder.scan()


def change_log_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """One row per change call, redeliveries collapsed to the first arrival."""
    return ch.collapse_redeliveries(change_log(spark, base))


# -- ids and the relational layout ---------------------------------------------

TERM_IDS_SQL = q.with_store(f"""
SELECT term, {q.id64('term')} AS id FROM (
  SELECT context AS term FROM s UNION SELECT subject FROM s
  UNION SELECT predicate FROM s UNION SELECT object FROM s)
""")
QUAD_IDS_SQL = q.with_store(f"SELECT *, {q.quad_id()} AS quad_id FROM s")
ENCODE_QUADS_SQL = q.with_store(f"""
SELECT {q.quad_id()} AS quad_id, flavor, context, {q.id64('context')} AS context_id,
       subject, {q.id64('subject')} AS subject_id, predicate, {q.id64('predicate')} AS predicate_id,
       object, {q.id64('object')} AS object_id
FROM s
""")
DECODE_QUADS_SQL = """
SELECT quad_id, context, subject, predicate,
       CASE WHEN flavor = 1 THEN object END AS resource,
       CASE WHEN flavor = 2 THEN object END AS literal
FROM stored_quads
"""
SINK_LENGTH_CHECK_SQL = q.with_store("""
SELECT * FROM (
  SELECT *, greatest(length(context), length(subject), length(predicate), length(object))
            AS longest FROM s)
WHERE longest > 1000
""")
IMPORT_STORED_QUADS_SQL = """
SELECT DISTINCT flavor, context, subject, predicate, object FROM stored_quads
"""
IMPORT_ENTITIES_SQL = "SELECT DISTINCT f AS flavor, c AS context, s AS subject, p AS predicate, o AS object FROM table_entities"


def term_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct term of the store with its dictionary-free 64-bit id."""
    return enc.term_ids(store_from_dump(spark, base))


def quad_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every quad of the store with its 64-bit id; fails on a shared id."""
    return enc.with_quad_ids(valid(spark, base)).select(*KEY, "quad_id")


def encode_quads(spark: SparkSession, base: str) -> DataFrame:
    """The store in the ten-column stored layout; fails on a shared quad id."""
    return enc.encode(valid(spark, base))


def valid(spark: SparkSession, base: str) -> DataFrame:
    """Valid quads of the dump with repeats: jobs that group by quad id
    deduplicate in that same shuffle."""
    return ing.valid_quads(raw_quads(spark, base))


def decode_quads(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows read back as resource or literal objects, as the flavor says."""
    return enc.decode(rd.read_stored_export(spark, table(base, "stored_quads")))


def sink_length_check(spark: SparkSession, base: str) -> DataFrame:
    """Quads with a term too long for a 1,000-character database column."""
    return enc.too_long(store_from_dump(spark, base), 1000)


def import_stored_quads(spark: SparkSession, base: str) -> DataFrame:
    """A relational export read as plain quads, its foreign ids ignored."""
    return rd.stored_to_quads(spark.read.parquet(table(base, "stored_quads")))


def import_entities(spark: SparkSession, base: str) -> DataFrame:
    """A key-value export read back as quads, the stored flavor trusted."""
    return entity_quads(spark, base).distinct()
