"""quadframe: an RDF quad store on Spark DataFrames.

A store is a set of quads (flavor, context, subject, predicate, object). It
merges graphs with set semantics; selects, counts and removes quads by
pattern; tests membership in bulk; applies change logs and streams; saves,
compacts and clusters the data as versioned Parquet; converts between the
quad, property-graph and key-value layouts; and exchanges data with SQL
databases and single-file quad databases.
"""

from quadframe.errors import QuadStoreError
from quadframe.operators.pattern import Pattern
from quadframe.schema import DEFAULT_CONTEXT, KEY, QUAD, STORED
from quadframe.store import QuadStore

__all__ = ["DEFAULT_CONTEXT", "KEY", "QUAD", "STORED", "Pattern", "QuadStore", "QuadStoreError"]
