"""Jobs that move quads between the store and its property-graph and
key-value entity layouts, and that read exported layouts back.

Each job takes ``(spark, base)`` (the folder of input tables) and returns a
DataFrame; ``<NAME>_SQL`` next to a job computes the same rows in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.operators import changes as ch
from quadframe.operators import counts as cnt
from quadframe.operators import entities as ent
from quadframe.operators import graph as gr
from quadframe.operators import ingest as ing
from quadframe.operators import setops as so
from quadframe.operators.pattern import Pattern
from quadframe.plans import oracle_sql as q
from quadframe.plans.store_jobs import (
    CORE,
    KNOWS,
    NAME,
    change_log,
    entity_quads,
    probes,
    store_from_dump,
    triple_batches,
)
from quadframe.plans.workspace import job_dir, table
from quadframe.sources import fs
from quadframe.sources import raw as rd


def exported_graph(spark: SparkSession, base: str):
    return (rd.read_graph_nodes(spark, table(base, "graph_nodes")),
            rd.read_graph_edges(spark, table(base, "graph_edges")))


def _one_row_counts(**frames: DataFrame) -> DataFrame:
    """One row with the row count of each frame, from a single aggregate over
    their tagged union (no join between them)."""
    tagged = None
    for name, df in frames.items():
        t = df.select(F.lit(name).alias("_which"))
        tagged = t if tagged is None else tagged.unionByName(t)
    return tagged.agg(*[F.count_if(F.col("_which") == name).cast("bigint").alias(name)
                        for name in frames])


# -- store to graph ------------------------------------------------------------

_NODES_OF_S = """
n AS (SELECT 'Resource' AS label, subject AS value FROM s
      UNION SELECT CASE WHEN flavor = 1 THEN 'Resource' ELSE 'Literal' END, object FROM s)
"""
EXPORT_GRAPH_NODES_SQL = q.with_store(f", {_NODES_OF_S} SELECT md5(label || ' ' || value) AS node_id, label, value FROM n")
EXPORT_GRAPH_EDGES_SQL = q.with_store("""
SELECT md5('Resource ' || subject) AS src,
       md5(CASE WHEN flavor = 1 THEN 'Resource ' ELSE 'Literal ' END || object) AS dst,
       predicate, context FROM s
""")


def export_graph_nodes(spark: SparkSession, base: str) -> DataFrame:
    """The node table of the store's property graph."""
    return gr.nodes_of(store_from_dump(spark, base))


def export_graph_edges(spark: SparkSession, base: str) -> DataFrame:
    """The edge table of the store's property graph."""
    return gr.edges_of(store_from_dump(spark, base))


GRAPH_ADD_SQL = q.with_store("""
SELECT DISTINCT 'Resource' AS src_label, subject AS src_value,
       CASE WHEN flavor = 1 THEN 'Resource' ELSE 'Literal' END AS dst_label, object AS dst_value,
       predicate, context
FROM (SELECT * FROM s UNION SELECT f, c, s, p, o FROM table_entities)
""")


def graph_add(spark: SparkSession, base: str) -> DataFrame:
    """The store's graph with the key-value export's quads added; edges shown
    with their endpoint terms."""
    layout = gr.GraphLayout.of(store_from_dump(spark, base)).add(entity_quads(spark, base))
    return layout.edges_with_terms()


GRAPH_MERGE_BATCHES_SQL = q.with_store(f"""
SELECT DISTINCT 'Resource' AS src_label, subject AS src_value,
       CASE WHEN flavor = 1 THEN 'Resource' ELSE 'Literal' END AS dst_label, object AS dst_value,
       predicate, context
FROM (SELECT * FROM s UNION
      SELECT flavor, coalesce(graph, 'urn:graph:default'), subject, predicate, object
      FROM triple_batches WHERE ({q.reason(context=None)}) IS NULL)
""")


def graph_merge_batches(spark: SparkSession, base: str) -> DataFrame:
    """Merge the submitted graphs into the store's property graph: each valid
    triple under its graph's context (or the default), creating only the
    nodes and edges that are missing. Skipped triples are written, with their
    reason, to a report. Edges are shown with their endpoint terms."""
    good, skipped = ing.split_triples(triple_batches(spark, base))
    skipped.write.mode("errorifexists").parquet(fs.join(job_dir(spark, "graph-merge"), "skipped"))
    layout = gr.GraphLayout.of(store_from_dump(spark, base)).add(good)
    return layout.edges_with_terms()


GRAPH_REMOVE_SQL = q.with_store(f"""
, {_NODES_OF_S}
SELECT (SELECT count(*) FROM n) AS n_nodes,
       (SELECT count(*) FROM s WHERE NOT ({q.match(p=KNOWS)})) AS n_edges
""")


def graph_remove(spark: SparkSession, base: str) -> DataFrame:
    """Node and edge counts after removing the ``knows`` edges (nodes stay)."""
    layout = gr.GraphLayout.of(store_from_dump(spark, base)).remove(Pattern(p=KNOWS))
    return _one_row_counts(n_nodes=layout.nodes, n_edges=layout.edges)


GRAPH_CLEAR_SQL = q.with_store("""
SELECT 0::BIGINT AS n_nodes_cleared, 0::BIGINT AS n_edges_cleared, count(*) AS n_edges_refilled FROM s
""")


def graph_clear(spark: SparkSession, base: str) -> DataFrame:
    """Clear the graph with the empty pattern, then add the store again."""
    s = store_from_dump(spark, base)
    cleared = gr.GraphLayout.of(s).remove(Pattern())
    refilled = cleared.add(s)
    return _one_row_counts(n_nodes_cleared=cleared.nodes, n_edges_cleared=cleared.edges,
                           n_edges_refilled=refilled.edges)


# -- exported graph to quads ---------------------------------------------------

_GRAPH_QUADS = """
SELECT DISTINCT CASE d.label WHEN 'Resource' THEN 1 WHEN 'Literal' THEN 2 END AS flavor,
       e.context, sn.value AS subject, e.predicate, d.value AS object
FROM graph_edges e JOIN graph_nodes sn ON e.src = sn.node_id JOIN graph_nodes d ON e.dst = d.node_id
"""
IMPORT_GRAPH_LAYOUT_SQL = _GRAPH_QUADS
GRAPH_MATCH_SQL = f"SELECT * FROM ({_GRAPH_QUADS}) s WHERE {q.match(c=CORE, p=KNOWS)}"
DANGLING_EDGES_SQL = """
SELECT edge_id, CASE WHEN NOT hs AND NOT hd THEN 'both' WHEN NOT hs THEN 'src' ELSE 'dst' END AS missing
FROM (SELECT edge_id,
             EXISTS (SELECT 1 FROM graph_nodes n WHERE n.node_id = e.src) AS hs,
             EXISTS (SELECT 1 FROM graph_nodes n WHERE n.node_id = e.dst) AS hd
      FROM graph_edges e)
WHERE NOT hs OR NOT hd
"""
DUPLICATE_GRAPH_NODES_SQL = """
SELECT label, value, count(*) AS n_nodes FROM graph_nodes GROUP BY label, value HAVING count(*) >= 2
"""


def import_graph_layout(spark: SparkSession, base: str) -> DataFrame:
    """Quads of the exported property graph; edges with a missing endpoint
    are reported to a table and give no quad."""
    nodes, edges = exported_graph(spark, base)
    out = job_dir(spark, "graph-import")
    gr.dangling_edges(nodes, edges).write.mode("errorifexists").parquet(fs.join(out, "dangling"))
    return gr.import_graph(nodes, edges)


def dangling_edges(spark: SparkSession, base: str) -> DataFrame:
    """Exported edges whose source, target or both nodes are missing."""
    return gr.dangling_edges(*exported_graph(spark, base))


def duplicate_graph_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Node terms the exported graph holds more than once."""
    nodes, _ = exported_graph(spark, base)
    return gr.duplicate_nodes(nodes)


def graph_match(spark: SparkSession, base: str) -> DataFrame:
    """``knows`` quads of the core graph, by a one-hop node-edge-node match on
    the exported graph (object unbound, so both node labels match)."""
    return gr.import_graph(*exported_graph(spark, base)).where(
        Pattern(c=CORE, p=KNOWS).condition())


GRAPH_COUNT_PATTERN_SQL = f"SELECT count(*) AS n FROM ({_GRAPH_QUADS}) s WHERE {q.match(c=CORE, p=KNOWS)}"


def graph_count_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct quads the one-hop match of :func:`graph_match`
    finds on the exported graph: the graph store's count of a pattern."""
    return cnt.count_quads(graph_match(spark, base))


_PROBE_FOUND = """
SELECT pr.probe_id, EXISTS (
  SELECT 1 FROM {quads} g WHERE g.flavor = pr.flavor AND g.context = pr.context
    AND g.subject = pr.subject AND g.predicate = pr.predicate AND g.object = pr.object) AS found
FROM quad_probes pr
"""
GRAPH_CONTAINS_QUADS_SQL = _PROBE_FOUND.format(quads=f"({_GRAPH_QUADS})")


def graph_contains_quads(spark: SparkSession, base: str) -> DataFrame:
    """Exact membership of every probe quad in the exported property graph.

    A probe is found when a one-hop node-edge-node path gives its quad. The
    nodes are narrowed to the probes' subjects and objects before the edges
    are joined, so the work follows the probes, not the whole graph twice.
    """
    nodes, edges = exported_graph(spark, base)
    pr = probes(spark, base)
    return so.contains_quads(gr.import_graph_among(nodes, edges, pr), pr)


# -- entities ------------------------------------------------------------------

EXPORT_ENTITIES_SQL = q.with_store(f"""
SELECT 'QUADS' AS partition_key, CAST({q.quad_id()} AS VARCHAR) AS row_key,
       context AS c, subject AS s, predicate AS p, object AS o, flavor AS f FROM s
""")
ENTITY_SELECT_SQL = f"""
SELECT DISTINCT f AS flavor, c AS context, s AS subject, p AS predicate, o AS object
FROM table_entities WHERE c = '{CORE}' AND p = '{NAME}'
"""
ENTITY_REMOVE_PATTERN_SQL = f"""
SELECT row_key, c, s, p, o, f FROM table_entities WHERE NOT (c = '{CORE}' AND p = '{NAME}')
"""
MIGRATE_GRAPH_TO_ENTITIES_SQL = f"""
SELECT 'QUADS' AS partition_key, CAST({q.quad_id()} AS VARCHAR) AS row_key,
       context AS c, subject AS s, predicate AS p, object AS o, flavor AS f
FROM ({_GRAPH_QUADS})
"""


def export_entities(spark: SparkSession, base: str) -> DataFrame:
    """The store as key-value entities under one partition key; fails on a
    shared row key."""
    return ent.to_entities(store_from_dump(spark, base))


def entity_batches(spark: SparkSession, base: str) -> DataFrame:
    """The store's entity upserts cut into batches of at most 100 per partition key."""
    return ent.number_batches(ent.to_entities(store_from_dump(spark, base))).select(
        "partition_key", "row_key", "batch_no")


# The actions of entity_change_batches without their batch numbers, which
# are open: any cut into batches of at most 100 per partition key and action.
ENTITY_CHANGE_ACTIONS_SQL = q.with_store(f"""
, d AS (
  SELECT flavor, context, subject, predicate, object,
         arg_max(op, (seq, CASE WHEN op = 'remove' THEN 1 ELSE 0 END)) AS op
  FROM quad_changes WHERE op IN ('add', 'remove')
  GROUP BY flavor, context, subject, predicate, object)
, a AS (
  SELECT d.*, CASE
      WHEN op = 'add' AND NOT EXISTS (SELECT 1 FROM s WHERE {q.same_quad('s', 'd')}) THEN 'upsert'
      WHEN op = 'remove' AND EXISTS (SELECT 1 FROM s WHERE {q.same_quad('s', 'd')}) THEN 'delete'
    END AS action
  FROM d)
SELECT 'QUADS' AS partition_key, CAST({q.quad_id()} AS VARCHAR) AS row_key, action
FROM a WHERE action IS NOT NULL
""")


def entity_change_batches(spark: SparkSession, base: str) -> DataFrame:
    """The change log as key-value writes on the store's entities.

    Each quad's deciding call (highest ``seq``, a remove winning a tie)
    becomes an upsert when it adds a quad not yet stored and a delete when it
    removes a stored one. The actions are cut into transactions of at most
    100 that never mix partition keys or actions, as a key-value service
    requires. Applying them to the entities of the store gives the entities
    of the store with the log applied.
    """
    acts = ent.change_actions(store_from_dump(spark, base), ch.decide(change_log(spark, base)))
    return (ent.number_batches(acts, by=("partition_key", "action"))
            .select("partition_key", "row_key", "action", "batch_no"))


def entities_export(spark: SparkSession, base: str) -> DataFrame:
    return rd.read_entities(spark, table(base, "table_entities"))


def entity_select(spark: SparkSession, base: str) -> DataFrame:
    """Name quads of the core graph, selected directly on the key-value export."""
    e = entities_export(spark, base)
    return ent.from_entities(e.where(ent.entity_condition(Pattern(c=CORE, p=NAME)))).distinct()


def entity_remove_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Remove the core graph's name quads from the key-value export.

    The delete actions are cut into batches of at most 100 per partition key
    and written out; the entities left are returned.
    """
    left, deletes = ent.remove_matching(entities_export(spark, base), Pattern(c=CORE, p=NAME))
    deletes.write.mode("errorifexists").parquet(fs.join(job_dir(spark, "entity-remove"), "deletes"))
    return left.select("row_key", "c", "s", "p", "o", "f")


ENTITY_COUNT_SQL = "SELECT partition_key, count(*) AS n FROM table_entities GROUP BY partition_key"


def entity_count(spark: SparkSession, base: str) -> DataFrame:
    """Entities per partition key of the key-value export, reading only the
    partition key column: the key-value store's count of its quads."""
    return ent.count_entities(entities_export(spark, base))


ENTITY_CONTAINS_QUADS_SQL = _PROBE_FOUND.format(quads="""(
  SELECT f AS flavor, c AS context, s AS subject, p AS predicate, o AS object FROM table_entities)""")


def entity_contains_quads(spark: SparkSession, base: str) -> DataFrame:
    """Exact membership of every probe quad in the key-value export.

    The export's row keys come from another store's hash and cannot be
    recomputed, so probes are matched on the five quad fields, the stored
    flavor trusted.
    """
    return so.contains_quads(entity_quads(spark, base), probes(spark, base))


def migrate_graph_to_entities(spark: SparkSession, base: str) -> DataFrame:
    """Move the exported property graph into the entity layout.

    Dangling edges are reported; the entities are written with their batch
    numbers (at most 100 per partition key) and read back.
    """
    nodes, edges = exported_graph(spark, base)
    out = job_dir(spark, "graph-to-entities")
    gr.dangling_edges(nodes, edges).write.mode("errorifexists").parquet(fs.join(out, "dangling"))
    entities = ent.number_batches(ent.to_entities(gr.import_graph(nodes, edges)))
    target = fs.join(out, "entities")
    entities.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("partition_key", "row_key", "c", "s", "p", "o", "f")
