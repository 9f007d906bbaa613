"""Ordered logs of add and remove calls.

For each quad the call with the highest ``seq`` decides; at an equal ``seq`` a
remove beats an add. The decision compares the highest ``seq`` of all calls with
that of the removes, an ordinary partial aggregate, so redeliveries, arrival order and row order
cannot change the result and a hot quad never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.schema import KEY

ADD = "add"
REMOVE = "remove"


def collapse_redeliveries(changes: DataFrame) -> DataFrame:
    """One row per call: rows agreeing in seq, op, the quad and emitted_at are
    one call, kept with its earliest ``arrived_at``. Different calls sharing a
    seq stay separate."""
    call = ["seq", "op", *KEY, "emitted_at"]
    return changes.groupBy(*call).agg(F.min("arrived_at").alias("arrived_at"))


def decide(changes: DataFrame) -> DataFrame:
    """Per quad: the deciding ``seq`` and ``op`` (rows with another op are ignored)."""
    calls = changes.where(F.col("op").isin(ADD, REMOVE))
    return (calls.groupBy(*KEY)
            .agg(F.max("seq").alias("seq"),
                 F.max(F.when(F.col("op") == REMOVE, F.col("seq"))).alias("_removed"))
            .select(*KEY, "seq", F.when(F.col("_removed").eqNullSafe(F.col("seq")), F.lit(REMOVE))
                    .otherwise(F.lit(ADD)).alias("op")))


def apply_decisions(store: DataFrame, decided: DataFrame) -> DataFrame:
    """Quads the log does not mention keep their state; a decided add puts the
    quad in, a decided remove takes it out."""
    untouched = store.select(*KEY).join(decided.select(*KEY), KEY, "left_anti")
    return untouched.unionByName(decided.where(F.col("op") == ADD).select(*KEY))


def apply_changes(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply an ordered change log to a store (use an empty store to replay a log)."""
    return apply_decisions(store, decide(changes))


def changes_to_quads(changes: DataFrame) -> DataFrame:
    """The quads a log ends up adding when applied to an empty store."""
    return decide(changes).where(F.col("op") == ADD).select(*KEY)
