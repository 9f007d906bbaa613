"""Schemas of the quad store and of the tables it reads and writes.

A quad is (flavor, context, subject, predicate, object). Flavor 1 means the
object is a resource (an IRI or blank node), flavor 2 that it is a literal.
The five columns together are a quad's identity; the store is a set of them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The context given to triples of an unnamed graph and to raw records
# whose context is null.
DEFAULT_CONTEXT = "urn:graph:default"

RESOURCE = 1
LITERAL = 2

# The five columns that identify a quad.
KEY = ["flavor", "context", "subject", "predicate", "object"]
# The four term columns, in the order used by ids and statistics.
TERMS = ["context", "subject", "predicate", "object"]


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


S, I, L, TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()

QUAD = T.StructType([_f("flavor", I), _f("context", S), _f("subject", S),
                     _f("predicate", S), _f("object", S)])

# Relational layout: quad id, flavor, and each term next to its 64-bit id.
STORED = T.StructType([
    _f("quad_id", L), _f("flavor", I),
    _f("context", S), _f("context_id", L),
    _f("subject", S), _f("subject_id", L),
    _f("predicate", S), _f("predicate_id", L),
    _f("object", S), _f("object_id", L),
])
STORED_COLUMNS = [f.name for f in STORED.fields]

# Raw quad dump records, as loaders receive them.
RAW_QUADS = T.StructType([
    _f("rec_id", L), _f("source", S), _f("flavor", I), _f("context", S),
    _f("subject", S), _f("predicate", S), _f("object", S), _f("loaded_at", TS),
])

# Graphs submitted for merging: one row per triple, graph null when unnamed.
TRIPLE_BATCHES = T.StructType([
    _f("triple_id", L), _f("batch_id", L), _f("graph", S), _f("flavor", I),
    _f("subject", S), _f("predicate", S), _f("object", S), _f("submitted_at", TS),
])

# Ordered add and remove calls.
CHANGES = T.StructType([
    _f("seq", L), _f("op", S), _f("flavor", I), _f("context", S),
    _f("subject", S), _f("predicate", S), _f("object", S),
    _f("emitted_at", TS), _f("arrived_at", TS),
])

# Property-graph export: nodes and directed edges (one edge per quad).
GRAPH_NODES = T.StructType([_f("node_id", L), _f("label", S), _f("value", S)])
GRAPH_EDGES = T.StructType([_f("edge_id", L), _f("src", L), _f("dst", L),
                            _f("predicate", S), _f("context", S)])

# Layout of nodes and edges that this engine derives from a store.
NODES = T.StructType([_f("node_id", S), _f("label", S), _f("value", S)])
EDGES = T.StructType([_f("src", S), _f("dst", S), _f("predicate", S), _f("context", S)])

# Key-value entity layout.
ENTITY = T.StructType([
    _f("partition_key", S), _f("row_key", S), _f("c", S), _f("s", S),
    _f("p", S), _f("o", S), _f("f", I),
])
ENTITY_EXPORT = T.StructType([
    _f("row_key", S), _f("partition_key", S), _f("c", S), _f("s", S),
    _f("p", S), _f("o", S), _f("f", I), _f("written_at", TS),
])

# Membership probes and pattern requests.
PROBES = T.StructType([_f("probe_id", L), _f("flavor", I), _f("context", S),
                       _f("subject", S), _f("predicate", S), _f("object", S)])
PATTERNS = T.StructType([_f("pattern_id", L), _f("c", S), _f("s", S), _f("p", S),
                         _f("o", S), _f("l", S)])

NODE_LABEL_RESOURCE = "Resource"
NODE_LABEL_LITERAL = "Literal"
