"""Property-graph and key-value layouts: node and edge sets, removes that keep
nodes, clears that drop them, entity batches, and exported layouts read back."""

from pyspark.sql import functions as F

from conftest import as_set, quads
from quadframe.operators import entities as ent
from quadframe.operators import graph as gr
from quadframe.operators import setops as so
from quadframe.operators.graph import GraphLayout
from quadframe.operators.pattern import Pattern

ROWS = [(1, "ex:g", "ex:a", "ex:knows", "ex:b"), (2, "ex:g", "ex:a", "ex:name", "ex:b"),
        (1, "ex:h", "ex:b", "ex:knows", "ex:a"), (2, "ex:h", "ex:b", "ex:name", "Bob")]


def test_one_node_per_label_and_value(spark):
    g = GraphLayout.of(quads(spark, ROWS + ROWS[:2]))
    nodes = {(r["label"], r["value"]) for r in g.nodes.collect()}
    assert nodes == {("Resource", "ex:a"), ("Resource", "ex:b"), ("Literal", "ex:b"), ("Literal", "Bob")}
    assert g.edges.count() == 4
    ids = {r["node_id"] for r in g.nodes.collect()}
    assert gr.node_id_py("Literal", "ex:b") in ids


def test_add_creates_only_missing_parts(spark):
    g = GraphLayout.of(quads(spark, ROWS[:2])).add(quads(spark, ROWS))
    assert g.nodes.count() == 4 and g.edges.count() == 4
    assert as_set(g.to_quads()) == set(ROWS)


def test_remove_keeps_nodes_and_empty_pattern_clears(spark):
    g = GraphLayout.of(quads(spark, ROWS))
    r = g.remove(Pattern(p="ex:name"))
    assert r.edges.count() == 2 and r.nodes.count() == 4
    assert as_set(r.to_quads()) == {q for q in ROWS if q[3] != "ex:name"}
    assert r.remove(Pattern(l="Bob")).edges.count() == 2
    cleared = g.remove(Pattern())
    assert cleared.nodes.count() == 0 and cleared.edges.count() == 0


def test_entities_keep_the_stored_flavor(spark):
    # a literal that looks exactly like an IRI stays a literal
    e = ent.to_entities(quads(spark, ROWS))
    assert e.select("partition_key").distinct().count() == 1
    assert e.select("row_key").distinct().count() == 4
    back = as_set(ent.from_entities(e))
    assert (2, "ex:g", "ex:a", "ex:name", "ex:b") in back and back == set(ROWS)
    sel = ent.from_entities(e.where(ent.entity_condition(Pattern(o="ex:b"))))
    assert as_set(sel) == {ROWS[0]}


def test_entity_batches_hold_at_most_100_per_partition_key(spark):
    many = [(1, "ex:g", f"ex:s{i}", "ex:p", "ex:o") for i in range(1234)]
    e = ent.to_entities(quads(spark, many), partitions=3)
    b = ent.number_batches(e, buckets=5)
    sizes = b.groupBy("partition_key", "batch_no").count()
    assert sizes.agg(F.max("count")).first()[0] <= 100
    per_key = {r["partition_key"]: r["n"] for r in e.groupBy("partition_key").agg(F.count("*").alias("n")).collect()}
    batches = {r["partition_key"]: r["k"] for r in
               b.groupBy("partition_key").agg(F.countDistinct("batch_no").alias("k")).collect()}
    assert all(batches[k] == -(-n // 100) for k, n in per_key.items())
    assert b.count() == 1234


def test_exported_graph_with_dangling_and_repeated_nodes(spark):
    nodes = spark.createDataFrame([(1, "Resource", "ex:a"), (2, "Resource", "ex:b"),
                                   (3, "Resource", "ex:b"), (4, "Literal", "x")],
                                  "node_id BIGINT, label STRING, value STRING")
    edges = spark.createDataFrame([(10, 1, 2, "ex:p", "ex:g"), (11, 1, 3, "ex:p", "ex:g"),
                                   (12, 1, 4, "ex:q", "ex:g"), (13, 1, 99, "ex:q", "ex:g")],
                                  "edge_id BIGINT, src BIGINT, dst BIGINT, predicate STRING, context STRING")
    assert as_set(gr.import_graph(nodes, edges)) == {(1, "ex:g", "ex:a", "ex:p", "ex:b"),
                                                     (2, "ex:g", "ex:a", "ex:q", "x")}
    assert [r["edge_id"] for r in gr.dangling_edges(nodes, edges).collect()] == [13]
    dup = gr.duplicate_nodes(nodes).collect()
    assert len(dup) == 1 and dup[0]["value"] == "ex:b"


def test_graph_import_among_probes_equals_full_import_then_filter(spark):
    # Duplicate nodes, a dangling edge, a repeated edge, and equal text as a
    # resource and as a literal.
    nodes = spark.createDataFrame([(1, "Resource", "ex:a"), (2, "Resource", "ex:b"),
                                   (3, "Resource", "ex:b"), (4, "Literal", "ex:b"),
                                   (5, "Literal", "")],
                                  "node_id BIGINT, label STRING, value STRING")
    edges = spark.createDataFrame([(10, 1, 2, "ex:p", "ex:g"), (11, 1, 3, "ex:p", "ex:g"),
                                   (12, 1, 4, "ex:p", "ex:g"), (13, 1, 99, "ex:q", "ex:g"),
                                   (14, 2, 5, "ex:q", "ex:h"), (15, 2, 5, "ex:q", "ex:h")],
                                  "edge_id BIGINT, src BIGINT, dst BIGINT, predicate STRING, context STRING")
    probes = spark.createDataFrame(
        [(1, 1, "ex:g", "ex:a", "ex:p", "ex:b"), (2, 2, "ex:g", "ex:a", "ex:p", "ex:b"),
         (3, 1, "ex:g", "ex:a", "ex:q", "ex:b"), (4, 2, "ex:h", "ex:b", "ex:q", ""),
         (5, 2, "ex:h", None, "ex:q", ""), (6, 1, "ex:g", "ex:b", "ex:p", "ex:a")],
        "probe_id BIGINT, flavor INT, context STRING, subject STRING, predicate STRING, object STRING")
    narrowed = as_set(gr.import_graph_among(nodes, edges, probes))
    full = as_set(gr.import_graph(nodes, edges))
    wanted = {tuple(r)[1:] for r in probes.collect()}
    assert narrowed <= full
    assert narrowed & wanted == full & wanted
    found = {r["probe_id"]: r["found"] for r in so.contains_quads(
        gr.import_graph_among(nodes, edges, probes), probes).collect()}
    assert found == {1: True, 2: True, 3: False, 4: True, 5: False, 6: False}


def test_entity_count_per_partition_key(spark):
    e = ent.to_entities(quads(spark, ROWS + ROWS[:1]), partitions=2)
    counts = {r["partition_key"]: r["n"] for r in ent.count_entities(e).collect()}
    assert sum(counts.values()) == 4 and len(counts) <= 2


def test_chained_graph_adds_stay_small_and_exact(spark):
    g = GraphLayout.of(quads(spark, ROWS[:1]))
    want = {ROWS[0]}
    for i in range(9):
        rows = [(1, "ex:g", f"ex:s{i}", "ex:knows", f"ex:s{i + 1}"), (2, "ex:g", f"ex:s{i}", "ex:name", f"S{i}")]
        g = g.add(quads(spark, rows + ROWS[:1]))
        want |= set(rows)
    assert as_set(g.to_quads()) == want
    assert g.edges.count() == len(want)
