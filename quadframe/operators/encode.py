"""Relational layout: quads with 64-bit term and quad ids, and back.

A quad id is a hash, so two different quads can share one. Sinks keyed by
quad id must then fail rather than drop a row. :func:`with_quad_ids` checks
this while it collapses repeats: it groups on the 64-bit id (a cheap shuffle
key) and keeps the smallest and largest quad seen for each id; if they
differ, two quads share the id and the job raises. One shuffle does both the
deduplication and the check, and repeats are merged in each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.functions.ids import id64, quad_id, term_id_columns
from quadframe.functions.terms import longest_term
from quadframe.schema import KEY, LITERAL, RESOURCE, STORED_COLUMNS, TERMS

COLLISION_MESSAGE = "quad id collision: two different quads share one 64-bit id"


def with_quad_ids(quads: DataFrame, id_name: str = "quad_id") -> DataFrame:
    """One row per distinct quad with its ``quad_id``; raises on an id shared
    by two different quads. Repeated input rows are fine."""
    keyed = quads.select(*KEY).withColumn(id_name, quad_id())
    grouped = keyed.groupBy(id_name).agg(F.min(F.struct(*KEY)).alias("_lo"),
                                         F.max(F.struct(*KEY)).alias("_hi"))
    return (grouped.where(unless(F.col("_lo") != F.col("_hi"), COLLISION_MESSAGE))
            .select(*[F.col("_lo")[c].alias(c) for c in KEY], id_name))


def unless(broken: Column, message: str) -> Column:
    """A condition that holds for every row and fails the job on a ``broken``
    one. As a filter it stays in the plan whatever columns are read later."""
    return F.when(broken, F.raise_error(F.lit(message)).cast("boolean")).otherwise(F.lit(True))


def encode(quads: DataFrame) -> DataFrame:
    """Quads to the ten-column stored layout (quad id, flavor, each term with
    its id), one row per distinct quad, failing on a quad id collision."""
    return with_quad_ids(quads).select(*_stored_projection())


def encode_unchecked(quads: DataFrame) -> DataFrame:
    """Stored layout of a table that is already a set of quads, without the
    collision check (used where rows are keyed on the terms, not the id)."""
    return quads.select(*KEY, quad_id().alias("quad_id")).select(*_stored_projection())


def _stored_projection():
    ids = {f"{t}_id": c for t, c in zip(TERMS, term_id_columns())}
    out = []
    for name in STORED_COLUMNS:
        out.append(ids[name] if name in ids else F.col(name))
    return out


def decode(stored: DataFrame) -> DataFrame:
    """Stored rows back to quads whose object is a ``resource`` or a
    ``literal`` as the flavor says; the flavor is trusted, never the text."""
    return stored.select(
        "quad_id", "context", "subject", "predicate",
        F.when(F.col("flavor") == RESOURCE, F.col("object")).alias("resource"),
        F.when(F.col("flavor") == LITERAL, F.col("object")).alias("literal"),
    )


def term_ids(quads: DataFrame) -> DataFrame:
    """One row per distinct text used as a context, subject, predicate or
    object: ``term`` and its ``id``. The same text in two positions (or as a
    resource and a literal) is one term."""
    terms = quads.select(F.explode(F.array(*[F.col(t) for t in TERMS])).alias("term"))
    return terms.where(F.col("term").isNotNull()).distinct().select("term", id64("term").alias("id"))


def too_long(quads: DataFrame, max_len: int = 1000) -> DataFrame:
    """Quads with a term longer than ``max_len`` code points, never truncated,
    with ``longest``, the length of their longest term."""
    return (quads.select(*KEY, longest_term().alias("longest"))
            .where(F.col("longest") > F.lit(int(max_len))))
