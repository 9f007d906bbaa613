"""Property-graph layout: one node per distinct (label, value) and one
directed edge per quad.

Subjects and resource objects are ``Resource`` nodes, literal objects are
``Literal`` nodes; contexts and predicates travel on the edge. A node id is
``md5(label || ' ' || value)``, a pure function of the node's term, so an
edge's endpoints are computed from the quad without any join, and a pattern
on subject or object becomes a test on the edge's node ids.

Turning edges back into quads needs the node values, so it joins edges to
nodes twice. A hub subject can own a large share of the edges; adaptive
execution's skew-join handling splits such a partition on the edge side.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.operators.pattern import Pattern
from quadframe.operators.setops import Growing
from quadframe.schema import (
    KEY,
    LITERAL,
    NODE_LABEL_LITERAL,
    NODE_LABEL_RESOURCE,
    RESOURCE,
)


def node_id(label, value) -> Column:
    lab = F.col(label) if isinstance(label, str) else label
    val = F.col(value) if isinstance(value, str) else value
    return F.md5(F.concat_ws(" ", lab, val))


def node_id_py(label: str, value: str) -> str:
    return hashlib.md5(f"{label} {value}".encode("utf-8")).hexdigest()


def object_label(flavor="flavor") -> Column:
    return (F.when(F.col(flavor) == RESOURCE, F.lit(NODE_LABEL_RESOURCE))
            .when(F.col(flavor) == LITERAL, F.lit(NODE_LABEL_LITERAL)))


def nodes_of(quads: DataFrame) -> DataFrame:
    """One node per distinct (label, value) among subjects and objects."""
    ends = quads.select(F.explode(F.array(
        F.struct(F.lit(NODE_LABEL_RESOURCE).alias("label"), F.col("subject").alias("value")),
        F.struct(object_label().alias("label"), F.col("object").alias("value")),
    )).alias("_n")).select("_n.*").distinct()
    return ends.select(node_id("label", "value").alias("node_id"), "label", "value")


def edges_of(quads: DataFrame) -> DataFrame:
    """One edge per quad: subject node to object node, with predicate and context."""
    return quads.select(
        node_id(F.lit(NODE_LABEL_RESOURCE), "subject").alias("src"),
        node_id(object_label(), "object").alias("dst"),
        "predicate", "context")


def edge_condition(pat: Pattern) -> Column:
    """A pattern as a test on edges alone: bound subjects and objects become
    node-id constants, so no join is needed to find matching edges."""
    conds = [F.lit(True)]
    if pat.c is not None:
        conds.append(F.col("context") == F.lit(pat.c))
    if pat.p is not None:
        conds.append(F.col("predicate") == F.lit(pat.p))
    if pat.s is not None:
        conds.append(F.col("src") == F.lit(node_id_py(NODE_LABEL_RESOURCE, pat.s)))
    if pat.o is not None:
        conds.append(F.col("dst") == F.lit(node_id_py(NODE_LABEL_RESOURCE, pat.o)))
    if pat.l is not None:
        conds.append(F.col("dst") == F.lit(node_id_py(NODE_LABEL_LITERAL, pat.l)))
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


class GraphLayout:
    """Nodes (node_id, label, value) and edges (src, dst, predicate, context), each a set."""

    def __init__(self, nodes: DataFrame | Growing, edges: DataFrame | Growing):
        self._nodes = nodes if isinstance(nodes, Growing) else Growing(nodes)
        self._edges = edges if isinstance(edges, Growing) else Growing(edges)

    @property
    def nodes(self) -> DataFrame:
        return self._nodes.rows

    @property
    def edges(self) -> DataFrame:
        return self._edges.rows

    def checkpoint(self) -> "GraphLayout":
        """The same layout with its lineage cut: both tables computed once and
        written to the session's checkpoint folder (shared storage on a
        cluster), so later work restarts from the written files."""
        from quadframe.plans.workspace import work_dir

        nodes, edges = self.nodes, self.edges
        work_dir(nodes.sparkSession)
        return GraphLayout(nodes.checkpoint(eager=True), edges.checkpoint(eager=True))

    @classmethod
    def of(cls, quads: DataFrame) -> "GraphLayout":
        q = quads.select(*KEY)
        return cls(nodes_of(q), edges_of(q).distinct())

    def add(self, quads: DataFrame) -> "GraphLayout":
        """Add quads, creating only the nodes and edges that are missing."""
        q = quads.select(*KEY)
        return GraphLayout(self._nodes.add(nodes_of(q)), self._edges.add(edges_of(q)))

    def remove(self, pat: Pattern) -> "GraphLayout":
        """Delete matching edges and keep every node; the empty pattern
        clears the layout, nodes included."""
        if pat.is_empty:
            return self.clear()
        keep = ~F.coalesce(edge_condition(pat), F.lit(False))
        return GraphLayout(self._nodes, self._edges.each(lambda edges: edges.where(keep)))

    def clear(self) -> "GraphLayout":
        return GraphLayout(self.nodes.limit(0), self.edges.limit(0))

    def edges_with_terms(self) -> DataFrame:
        """Edges with each endpoint shown by its node's label and value."""
        src = self.nodes.select(F.col("node_id").alias("src"), F.col("label").alias("src_label"),
                                F.col("value").alias("src_value"))
        dst = self.nodes.select(F.col("node_id").alias("dst"), F.col("label").alias("dst_label"),
                                F.col("value").alias("dst_value"))
        return (self.edges.join(src, "src").join(dst, "dst")
                .select("src_label", "src_value", "dst_label", "dst_value", "predicate", "context"))

    def to_quads(self) -> DataFrame:
        return quads_from_endpoints(self.edges_with_terms())


def quads_from_endpoints(e: DataFrame) -> DataFrame:
    """Edges with endpoint terms to quads: the target's label gives the flavor."""
    flavor = (F.when(F.col("dst_label") == NODE_LABEL_RESOURCE, F.lit(RESOURCE))
              .when(F.col("dst_label") == NODE_LABEL_LITERAL, F.lit(LITERAL)))
    return (e.select(flavor.alias("flavor"), "context", F.col("src_value").alias("subject"),
                     "predicate", F.col("dst_value").alias("object"))
            .where(F.col("flavor").isNotNull()))


def import_graph(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Quads of an exported property graph (nodes with their own ids).

    Edges whose source or target node is missing give nothing (see
    :func:`dangling_edges`); repeated edges and duplicate nodes with equal
    label and value collapse to one quad.
    """
    return _one_hop(nodes, nodes, edges)


def _one_hop(src_nodes: DataFrame, dst_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    src = src_nodes.select(F.col("node_id").alias("src"), F.col("value").alias("src_value"))
    dst = dst_nodes.select(F.col("node_id").alias("dst"), F.col("label").alias("dst_label"),
                           F.col("value").alias("dst_value"))
    joined = edges.select("src", "dst", "predicate", "context").join(src, "src").join(dst, "dst")
    return quads_from_endpoints(joined).distinct()


def import_graph_among(nodes: DataFrame, edges: DataFrame, quads: DataFrame) -> DataFrame:
    """The quads of an exported graph that could equal one of ``quads``.

    Only nodes whose value is the subject (for sources) or the object (for
    targets) of some quad in ``quads`` can take part, so each node side is
    first narrowed by a semi join with those terms. The edges then meet two
    node tables no larger than ``quads``, which adaptive execution can
    broadcast, instead of two shuffle joins with every node of the graph.
    """
    terms = quads.select("subject", "object")
    src_nodes = nodes.join(terms.select(F.col("subject").alias("value")).distinct(),
                           "value", "left_semi")
    dst_nodes = nodes.join(terms.select(F.col("object").alias("value")).distinct(),
                           "value", "left_semi")
    return _one_hop(src_nodes, dst_nodes, edges)


def dangling_edges(nodes: DataFrame, edges: DataFrame, id_col: str = "edge_id") -> DataFrame:
    """Edges whose ``src``, ``dst`` or ``both`` endpoints are not nodes."""
    # Nodes are not made distinct first: an anti join needs no such step, and
    # without it Spark can split the edges of a hub over several tasks.
    ends = [edges.select(id_col, F.col(end).alias("node_id"), F.lit(end).alias("missing"))
            .join(nodes.select("node_id"), "node_id", "left_anti") for end in ("src", "dst")]
    both = F.countDistinct("missing") == 2
    return (ends[0].unionByName(ends[1]).groupBy(id_col)
            .agg(F.when(both, F.lit("both")).otherwise(F.min("missing")).alias("missing")))


def duplicate_nodes(nodes: DataFrame) -> DataFrame:
    """(label, value) pairs held by two or more nodes, with ``n_nodes``."""
    return (nodes.groupBy("label", "value").agg(F.count(F.lit(1)).alias("n_nodes"))
            .where(F.col("n_nodes") >= 2))


def repair(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes and edges of an exported graph without duplicates and dangling edges.

    Of nodes with one label and value, and of edges that then agree in all but their id, the lowest id
    stays. Edges with a missing endpoint are dropped. The graph's quads stay the same.
    """
    kept = nodes.groupBy("label", "value").agg(F.min("node_id").alias("kept"))
    ids = nodes.join(kept, ["label", "value"]).select("node_id", "kept")
    end = lambda name: ids.select(F.col("node_id").alias(name), F.col("kept").alias(f"new_{name}"))
    moved = edges.join(end("src"), "src").join(end("dst"), "dst")
    repaired = (moved.groupBy(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"), "predicate", "context")
                .agg(F.min("edge_id").alias("edge_id")).select("edge_id", "src", "dst", "predicate", "context"))
    return kept.select(F.col("kept").alias("node_id"), "label", "value"), repaired
