"""Loading raw quad records: validate, default the context, collapse repeats.

A record is valid when its flavor is 1 or 2, subject, predicate and object
are present, and subject, predicate, a non-null context and a resource object
are non-empty and hold no ASCII white space. A null context becomes the
default context. The store keeps one row per distinct quad; a resource and a
literal with the same text are two quads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.functions.terms import reject_reason
from quadframe.operators.setops import triples_to_quads
from quadframe.schema import DEFAULT_CONTEXT, KEY


def with_reason(raw: DataFrame, max_len: int | None = None) -> DataFrame:
    """The records with ``reason``: the first rule each breaks, or null."""
    return raw.withColumn("reason", reject_reason(max_len))


def rejected(raw: DataFrame, max_len: int | None = None) -> DataFrame:
    """Invalid records, each with the first rule it breaks in ``reason``."""
    return with_reason(raw, max_len).where(F.col("reason").isNotNull())


def valid_quads(raw: DataFrame, max_len: int | None = None, keep: dict[str, Column] | None = None) -> DataFrame:
    """The quads of valid records, context defaulted, repeats kept; ``keep`` adds columns made from the records."""
    ok = raw.where(reject_reason(max_len).isNull())
    return ok.select("flavor", F.coalesce("context", F.lit(DEFAULT_CONTEXT)).alias("context"),
                     "subject", "predicate", "object", *[c.alias(name) for name, c in (keep or {}).items()])


def ingest(raw: DataFrame, max_len: int | None = None) -> DataFrame:
    """The store loaded from raw records: one row per distinct valid quad."""
    return valid_quads(raw, max_len).distinct()


def rejection_counts(raw: DataFrame, max_len: int | None = None) -> DataFrame:
    """Data-quality report: one row per reason that occurs, with ``n`` records."""
    return rejected(raw, max_len).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def triple_reason(triples: DataFrame):
    """Why a submitted triple is skipped: the rules of a raw record applied to
    the triple's own terms (its graph name is taken as given)."""
    return reject_reason(None, context=F.lit(None).cast("string"))


def split_triples(triples: DataFrame, context=None):
    """Submitted triples as (good quads, skipped triples with ``reason``)."""
    tagged = triples.withColumn("reason", triple_reason(triples))
    good = triples_to_quads(tagged.where(F.col("reason").isNull()), context).select(*KEY)
    return good, tagged.where(F.col("reason").isNotNull())


def latest_submissions(triples: DataFrame) -> DataFrame:
    """The triples of the latest submission of each graph: the one with the highest ``submitted_at``
    and, among equals, the highest ``batch_id``. Unnamed graphs are one graph."""
    context = F.coalesce("graph", F.lit(DEFAULT_CONTEXT))
    when = F.struct("submitted_at", "batch_id")
    last = triples.groupBy(context.alias("context")).agg(F.max(when).alias("last"))
    return (triples.withColumns({"context": context, "when": when}).join(last, "context")
            .where(F.col("when").eqNullSafe(F.col("last"))).select(*triples.columns))
