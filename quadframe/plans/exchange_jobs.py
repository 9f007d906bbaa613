"""Jobs that hand the store to other people and tools: plain tables, schema
reports, typed values, N-Quads files, merged names, and repaired or compared exports.

Each takes ``(spark, base)``, the folder of input tables, and returns a DataFrame;
``<NAME>_SQL`` gives the expected rows in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.functions import literals as lit
from quadframe.operators import graph as gr
from quadframe.operators import resources as res
from quadframe.operators import setops as so
from quadframe.plans import oracle_sql as q
from quadframe.plans.layout_jobs import IMPORT_GRAPH_LAYOUT_SQL, exported_graph
from quadframe.plans.store_jobs import NAME, NS, TYPE, entity_quads, store_from_dump
from quadframe.plans.workspace import job_dir, table
from quadframe.schema import LITERAL, RESOURCE
from quadframe.sources import fs
from quadframe.sources import raw as rd

MEMBER_OF = NS + "ont/memberOf"
LABEL = NS + "ont/label"
SAME_AS = NS + "ont/sameAs"
INTEGER, DECIMAL, DATE = (f"{NS}dt/{name}" for name in ("integer", "decimal", "date"))

_QUAD = "flavor, context, subject, predicate, object"


def _sql_list(flavor: int, predicate: str) -> str:
    return (f"coalesce(list_sort(list(DISTINCT object) FILTER (flavor = {flavor} AND predicate = '{predicate}')), "
            "CAST([] AS VARCHAR[]))")


RESOURCE_TABLE_SQL = q.with_store(f"""
SELECT subject, {_sql_list(1, TYPE)} AS types, {_sql_list(1, MEMBER_OF)} AS member_of,
       {_sql_list(2, NAME)} AS names, {_sql_list(2, LABEL)} AS labels, count(*) AS n_quads
FROM s GROUP BY subject
""")


def resource_table(spark: SparkSession, base: str) -> DataFrame:
    """The store as a plain table with a row for each resource: its types, memberships, names and labels."""
    return res.resource_table(store_from_dump(spark, base), {
        "types": (RESOURCE, TYPE), "member_of": (RESOURCE, MEMBER_OF), "names": (LITERAL, NAME), "labels": (LITERAL, LABEL)})


SCHEMA_PROFILE_SQL = q.with_store(f"""
, said AS (SELECT DISTINCT flavor, subject, predicate, object FROM s),
typed AS (SELECT subject, object AS class FROM said WHERE flavor = 1 AND predicate = '{TYPE}'),
members AS (SELECT DISTINCT subject, coalesce(class, '') AS class FROM said LEFT JOIN typed USING (subject)),
sizes AS (SELECT class, count(*) AS n_subjects FROM members GROUP BY class),
uses AS (SELECT class, predicate, subject, count(*) FILTER (flavor = 1) AS r, count(*) FILTER (flavor = 2) AS l
         FROM said JOIN members USING (subject) GROUP BY ALL)
SELECT class, predicate, any_value(n_subjects) AS n_subjects, count(*) AS n_with, sum(r)::BIGINT AS n_resources,
       sum(l)::BIGINT AS n_literals, max(r + l) AS max_values
FROM uses JOIN sizes USING (class) GROUP BY class, predicate
""")


def schema_profile(spark: SparkSession, base: str) -> DataFrame:
    """Which properties each class of the store has, how complete they are and what they hold."""
    return res.schema_profile(store_from_dump(spark, base), TYPE)


_TAGGED = r"(?s)\A(.*)@([A-Za-z]+(?:-[A-Za-z0-9]+)*)\z"
_PARTS_SQL = f"""
, found AS (SELECT *, regexp_extract(object, '{lit.TYPED}', 2) AS iri, regexp_matches(object, '{_TAGGED}') AS tagged
            FROM s WHERE flavor = 2),
ends AS (SELECT *, iri <> '' AND NOT contains(iri, '^^') AS typed FROM found),
parts AS (SELECT context, subject, predicate, object,
  CASE WHEN typed THEN regexp_extract(object, '{lit.TYPED}', 1)
       WHEN tagged THEN regexp_extract(object, '{_TAGGED}', 1) ELSE object END AS value,
  CASE WHEN typed THEN iri END AS datatype,
  CASE WHEN tagged AND NOT typed THEN regexp_extract(object, '{_TAGGED}', 2) END AS language FROM ends)
"""
TYPED_LITERALS_SQL = q.with_store(f"""{_PARTS_SQL}
SELECT *,
  CASE WHEN datatype = '{INTEGER}' AND regexp_matches(value, '{lit.INTEGER}')
         OR datatype = '{DECIMAL}' AND regexp_matches(value, '{lit.DECIMAL}') THEN TRY_CAST(value AS DOUBLE) END AS number,
  CASE WHEN datatype = '{DATE}' AND regexp_matches(value, '{lit.DAY}') AND value NOT LIKE '0000%'
       THEN TRY_CAST(value AS DATE) END AS date
FROM parts
""")


def typed_literals(spark: SparkSession, base: str) -> DataFrame:
    """Every literal of the store with its value, datatype and language, and numbers and dates as such."""
    value, datatype, language = lit.literal_parts(F.col("object"))
    return (store_from_dump(spark, base).where(F.col("flavor") == LITERAL)
            .select("context", "subject", "predicate", "object", value.alias("value"), datatype.alias("datatype"),
                    language.alias("language"))
            .withColumns({"number": lit.number_of(F.col("value"), F.col("datatype"), INTEGER, DECIMAL),
                          "date": lit.date_of(F.col("value"), F.col("datatype"), DATE)}))


def _sql_iri(x: str) -> str:
    """A resource whose forbidden characters are those that the tables hold."""
    for c, code in (("\\", "5C"), ('"', "22"), ("<", "3C"), (">", "3E"), ("{", "7B"), ("}", "7D"), ("|", "7C"), ("^", "5E"), ("`", "60")):
        x = f"replace({x}, '{c}', '\\u00{code}')"
    return f"'<' || {x} || '>'"


def _sql_resource(x: str) -> str:
    return f"CASE WHEN {x} LIKE '\\_:%' ESCAPE '\\' THEN {x} ELSE {_sql_iri(x)} END"


NQUADS_EXPORT_SQL = q.with_store(f"""{_PARTS_SQL}
, objects AS (
  SELECT context, subject, predicate, {_sql_resource('object')} AS o FROM s WHERE flavor = 1 UNION ALL
  SELECT context, subject, predicate,
         '"' || replace(replace(replace(replace(value, '\\', '\\\\'), '"', '\\"'), chr(10), '\\n'), chr(13), '\\r') || '"'
         || CASE WHEN datatype IS NOT NULL THEN '^^' || {_sql_iri('datatype')}
                 WHEN language IS NOT NULL THEN '@' || language ELSE '' END FROM parts)
SELECT concat_ws(' ', {_sql_resource('subject')}, {_sql_resource('predicate')}, o,
                 CASE WHEN context <> 'urn:graph:default' THEN {_sql_resource('context')} END, '.') AS line
FROM objects
""")


def nquads_export(spark: SparkSession, base: str) -> DataFrame:
    """Writes the store as N-Quads text files, for loading into any other RDF tool, and returns their lines."""
    path = fs.join(job_dir(spark, "nquads"), "files")
    store_from_dump(spark, base).select(lit.nquads_line().alias("line")).write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


MERGE_SAME_RESOURCES_SQL = q.with_store(f"""
, links AS (SELECT subject AS a, object AS b FROM s WHERE flavor = 1 AND predicate = '{SAME_AS}'),
pairs AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (WITH RECURSIVE r(a, b) AS (SELECT a, a FROM pairs UNION SELECT r.a, pairs.b FROM r JOIN pairs ON r.b = pairs.a)
          SELECT a, min(b) AS name FROM r GROUP BY a)
SELECT DISTINCT flavor, context, coalesce(x.name, subject) AS subject, predicate,
       CASE WHEN flavor = 1 THEN coalesce(y.name, object) ELSE object END AS object
FROM s LEFT JOIN reach x ON x.a = subject LEFT JOIN reach y ON y.a = object
WHERE NOT (flavor = 1 AND predicate = '{SAME_AS}')
""")


def merge_same_resources(spark: SparkSession, base: str) -> DataFrame:
    """Merges resources that sameAs links declare equal, each group under its lowest name.

    The table of replaced names is written first, and the store is rewritten from it.
    """
    path = fs.join(job_dir(spark, "same-resources"), "names")
    store = store_from_dump(spark, base)
    res.names_of_same(store, SAME_AS).write.parquet(path)
    return res.merge_same(store, spark.read.parquet(path), SAME_AS)


RECONCILE_EXPORTS_SQL = f"""
WITH copies AS (
  SELECT {_QUAD}, 1 AS copy FROM stored_quads UNION ALL
  SELECT {_QUAD}, 2 FROM ({IMPORT_GRAPH_LAYOUT_SQL}) UNION ALL
  SELECT f, c, s, p, o, 3 FROM table_entities)
SELECT {_QUAD}, bool_or(copy = 1) AS in_relational, bool_or(copy = 2) AS in_graph, bool_or(copy = 3) AS in_entities
FROM copies GROUP BY {_QUAD} HAVING count(DISTINCT copy) < 3
"""


def reconcile_exports(spark: SparkSession, base: str) -> DataFrame:
    """The quads on which the relational, property-graph and key-value copies of a store disagree."""
    return so.compare_copies({
        "in_relational": rd.stored_to_quads(spark.read.parquet(table(base, "stored_quads"))),
        "in_graph": gr.import_graph(*exported_graph(spark, base)),
        "in_entities": entity_quads(spark, base)})


GRAPH_REPAIR_SQL = """
WITH ids AS (SELECT node_id, min(node_id) OVER (PARTITION BY label, value) AS kept FROM graph_nodes)
SELECT min(edge_id) AS edge_id, a.kept AS src, b.kept AS dst, predicate, context
FROM graph_edges e JOIN ids a ON a.node_id = e.src JOIN ids b ON b.node_id = e.dst
GROUP BY a.kept, b.kept, predicate, context
"""


def graph_repair(spark: SparkSession, base: str) -> DataFrame:
    """Repairs the exported property graph: duplicate nodes merged, their edges redirected, repeated and dangling
    edges dropped. The repaired nodes and a report of the dangling edges are written; the edges are returned."""
    out = job_dir(spark, "graph-repair")
    nodes, edges = exported_graph(spark, base)
    gr.dangling_edges(nodes, edges).write.parquet(fs.join(out, "dangling"))
    new_nodes, new_edges = gr.repair(nodes, edges)
    new_nodes.write.parquet(fs.join(out, "nodes"))
    return new_edges
