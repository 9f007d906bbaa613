"""Jobs on how a store changes: periods of presence, daily feeds, differences
between saved versions, the history of a saved store, and graphs replaced whole.

Each takes ``(spark, base)``, the folder of input tables, and returns a DataFrame;
``<NAME>_SQL`` gives the expected rows in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.operators import changes as ch
from quadframe.operators import history as hist
from quadframe.operators import ingest as ing
from quadframe.operators import setops as so
from quadframe.plans import oracle_sql as q
from quadframe.plans.store_jobs import (
    APPLY_CHANGE_LOG_SQL,
    change_log,
    entity_quads,
    probes,
    store_from_dump,
    triple_batches,
)
from quadframe.plans.workspace import job_dir, table
from quadframe.sources import fs
from quadframe.sources import raw as rd
from quadframe.sources.folder import StoreFolder

_QUAD = "flavor, context, subject, predicate, object"

QUAD_HISTORY_SQL = f"""
WITH calls AS (
  SELECT {_QUAD}, seq, max(op) AS op,
         CASE WHEN max(op) = 'remove' THEN min(emitted_at) FILTER (op = 'remove')
              ELSE min(emitted_at) FILTER (op = 'add') END AS time
  FROM quad_changes WHERE op IN ('add', 'remove') GROUP BY ALL),
turns AS (
  SELECT * FROM (SELECT *, lag(op, 1, 'remove') OVER (PARTITION BY {_QUAD} ORDER BY seq) AS before FROM calls)
  WHERE op <> before)
SELECT {_QUAD}, seq AS from_seq, time AS from_time, to_seq, to_time FROM (
  SELECT *, lead(seq) OVER w AS to_seq, lead(time) OVER w AS to_time FROM turns
  WINDOW w AS (PARTITION BY {_QUAD} ORDER BY seq))
WHERE op = 'add'
"""


def quad_history(spark: SparkSession, base: str) -> DataFrame:
    """The periods in which each quad of the change log was in the store, for audits and for looking back."""
    return hist.presence(change_log(spark, base))


DAILY_CHANGE_FEED_SQL = q.with_store(f"""
, quads AS (SELECT DISTINCT {_QUAD} FROM quad_changes WHERE op IN ('add', 'remove')),
days AS (
  SELECT {_QUAD}, arrived_at::DATE AS day, max((seq, op = 'remove')) AS call
  FROM quad_changes WHERE op IN ('add', 'remove') GROUP BY ALL),
states AS (
  SELECT {_QUAD}, day, NOT (max(call) OVER (PARTITION BY {_QUAD} ORDER BY day))[2] AS now FROM days),
steps AS (
  SELECT t.*, lag(now) OVER (PARTITION BY {_QUAD} ORDER BY day) AS earlier,
         ({_QUAD}) IN (SELECT ({_QUAD}) FROM s) AS held FROM states t)
SELECT day, CASE WHEN now THEN 'add' ELSE 'remove' END AS op, {_QUAD}
FROM steps WHERE now <> coalesce(earlier, held)
""")


def daily_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Day by day, the quads that entered or left the store as calls arrived, so that replicas can follow it."""
    return hist.daily_feed(store_from_dump(spark, base), change_log(spark, base))


STORE_DIFF_SQL = f"""
WITH old AS ({q.STORE_FROM_DUMP}), new AS ({APPLY_CHANGE_LOG_SQL})
SELECT 'add' AS op, * FROM (SELECT {_QUAD} FROM new EXCEPT SELECT {_QUAD} FROM old)
UNION ALL SELECT 'remove', * FROM (SELECT {_QUAD} FROM old EXCEPT SELECT {_QUAD} FROM new)
"""


def store_diff(spark: SparkSession, base: str) -> DataFrame:
    """What the change log did to the saved store: the calls that turn its first version into its second."""
    folder = StoreFolder(spark, fs.join(job_dir(spark, "diff"), "store"))
    old = folder.save(store_from_dump(spark, base))
    new = folder.save(ch.apply_changes(folder.scan(), change_log(spark, base)))
    return folder.diff(old, new)


SAVED_STORE_HISTORY_SQL = q.with_store(f"""
, writes AS (
  SELECT {_QUAD}, unnest([1, 4]) AS delta, unnest(['add', 'remove']) AS op FROM stored_quads
  UNION SELECT {_QUAD}, 2, 'remove' FROM quad_probes
  UNION SELECT f, c, s, p, o, unnest([3, 5]), 'add' FROM table_entities),
steps AS (
  SELECT w.*, coalesce(lag(op) OVER (PARTITION BY {_QUAD} ORDER BY delta),
                       CASE WHEN ({_QUAD}) IN (SELECT ({_QUAD}) FROM s) THEN 'add' ELSE 'remove' END) AS before
  FROM writes w WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _QUAD.split(", "))})
SELECT {_QUAD}, delta, op FROM steps WHERE op <> before
""")


def saved_store_history(spark: SparkSession, base: str) -> DataFrame:
    """Writes five deltas to the saved store, then finds those that added or removed each quad,
    from the store's own files."""
    folder = StoreFolder(spark, fs.join(job_dir(spark, "history"), "store"))
    folder.save(store_from_dump(spark, base))
    relational = rd.stored_to_quads(spark.read.parquet(table(base, "stored_quads")))
    folder.append(relational)
    folder.remove(probes(spark, base))
    folder.append(entity_quads(spark, base))
    folder.remove(relational)
    folder.append(entity_quads(spark, base))
    return folder.history()


REPLACE_GRAPHS_SQL = q.with_store(f"""
, sent AS (SELECT *, coalesce(graph, 'urn:graph:default') AS context FROM triple_batches),
latest AS (SELECT * FROM sent QUALIFY rank() OVER (PARTITION BY context ORDER BY submitted_at DESC, batch_id DESC) = 1)
SELECT {_QUAD} FROM s WHERE context NOT IN (SELECT context FROM sent)
UNION SELECT {_QUAD} FROM latest WHERE ({q.reason(context=None)}) IS NULL
""")


def replace_graphs(spark: SparkSession, base: str) -> DataFrame:
    """Replaces every submitted graph in the saved store by its latest submission.

    All graphs change in one new version, so no reader sees half of one. Invalid triples are
    skipped and written, with their reason, to a report; a graph without a valid one ends empty.
    """
    out = job_dir(spark, "replace-graphs")
    folder = StoreFolder(spark, fs.join(out, "store"))
    folder.save(store_from_dump(spark, base))
    sent = triple_batches(spark, base)
    good, skipped = ing.split_triples(ing.latest_submissions(sent))
    skipped.write.mode("errorifexists").parquet(fs.join(out, "skipped"))
    folder.save(so.replace_contexts(folder.scan(), good, so.triples_to_quads(sent).select(F.col("context"))))
    return folder.scan()
