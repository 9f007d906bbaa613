"""What a log of add and remove calls did to a store over time.

A quad may have any number of calls, so no step gathers all calls of one quad in a
task: calls are taken in blocks of consecutive ``seq``, and each block is handed only
the last (or first) call of its neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadframe.operators.changes import ADD, REMOVE
from quadframe.schema import KEY

BLOCK_CALLS = 1_000_000


def _beside(rows: DataFrame, value: Column, ahead: bool) -> DataFrame:
    """``rows`` with ``beside``: ``value`` of the same quad's next (``ahead``) or previous row.

    Rows have a quad, a block and a ``seq``, null in none. The row at the edge of each
    block is passed on to the next block that has the quad, and stands there before (or after) all others.
    """
    rows = rows.withColumn("value", value)
    near, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    edges = rows.groupBy(*KEY, "block").agg(edge("value", "seq").alias("value"))
    passed = (edges.withColumn("value", near("value").over(Window.partitionBy(*KEY).orderBy("block")))
              .where(F.col("value").isNotNull()))
    order = F.col("seq").asc_nulls_last() if ahead else F.col("seq").asc_nulls_first()
    return (rows.unionByName(passed, allowMissingColumns=True)
            .withColumn("beside", near("value").over(Window.partitionBy(*KEY, "block").orderBy(order)))
            .where(F.col("seq").isNotNull()).drop("value"))


def presence(changes: DataFrame, block_calls: int = BLOCK_CALLS) -> DataFrame:
    """The periods in which each quad was present when the log is applied to an empty store.

    ``from_seq`` and ``from_time`` are those of the add that put the quad in, ``to_seq`` and
    ``to_time`` those of the remove that took it out, null while it is still there. Calls on one
    quad with one seq are one call, a remove if any of them is, made when the first of that kind was.
    Other ops, redeliveries and repeated adds or removes change nothing. A block holds about ``block_calls`` calls.
    """
    calls = changes.where(F.col("op").isin(ADD, REMOVE) & F.col("seq").isNotNull())
    low, high, n = calls.agg(F.min("seq"), F.max("seq"), F.count("*")).first()
    width = max(1, (high - low + 1) * block_calls // n) if n else 1
    times = {op: F.min(F.when(F.col("op") == op, F.col("emitted_at"))) for op in (ADD, REMOVE)}
    calls = (calls.groupBy(*KEY, "seq").agg(F.max("op").alias("op"), times[ADD].alias("added"), times[REMOVE].alias("removed"))
             .select(*KEY, "seq", "op", F.when(F.col("op") == REMOVE, F.col("removed")).otherwise(F.col("added")).alias("time"),
                     F.floor((F.col("seq") - F.lit(low or 0)) / width).alias("block")))
    turns = _beside(calls, F.col("op"), ahead=False).where(F.col("op") != F.coalesce("beside", F.lit(REMOVE))).drop("beside")
    return (_beside(turns, F.struct("seq", "time"), ahead=True).where(F.col("op") == ADD)
            .select(*KEY, F.col("seq").alias("from_seq"), F.col("time").alias("from_time"),
                    F.col("beside.seq").alias("to_seq"), F.col("beside.time").alias("to_time")))


def daily_feed(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Which quads entered (``add``) or left (``remove``) the store on each day that calls arrived.

    A day's store is ``store`` with every call applied that arrived by then. A late call counts on the
    day it arrives, and not at all once one with a higher seq has arrived. Applying the rows day by
    day to ``store`` gives each day's store. A quad has at most one row a day, so its days fit in a task.
    """
    calls = changes.where(F.col("op").isin(ADD, REMOVE))
    days = (calls.groupBy(*KEY, F.to_date("arrived_at").alias("day"))
            .agg(F.max(F.struct("seq", (F.col("op") == REMOVE).alias("gone"))).alias("call")))
    held = (store.select(*KEY).join(calls.select(*KEY).distinct(), KEY, "left_semi").withColumn("held", F.lit(True)))
    by_day = Window.partitionBy(*KEY).orderBy("day")
    return (days.withColumn("now", ~F.max("call").over(by_day)["gone"])
            .join(held, KEY, "left")
            .withColumn("before", F.coalesce(F.lag("now").over(by_day), "held", F.lit(False)))
            .where("now <> before")
            .select("day", F.when(F.col("now"), ADD).otherwise(REMOVE).alias("op"), *KEY))
