"""Set operations on tables of quads: the store is a set keyed on all five
quad columns, so add is a union, remove a difference and contains a semi join.

Every join here is an equi-join on the quad key. The side that may repeat a
quad is collapsed first with a partial (map-side) aggregate, so a quad
repeated in a third of all rows still reaches one task as a handful of rows,
and the join then reuses the aggregate's hash partitioning instead of
shuffling again. Broadcasting is left to adaptive execution, which measures
the actual size of each side at run time.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.schema import DEFAULT_CONTEXT, KEY, TERMS

SLOTS = 1 << 20


def quads_only(df: DataFrame) -> DataFrame:
    """The five quad columns, in order."""
    return df.select(*KEY)


def no_null_terms(df: DataFrame) -> Column:
    return reduce(and_, [F.col(c).isNotNull() for c in KEY])


def distinct_quads(df: DataFrame) -> DataFrame:
    """One row per distinct quad; nulls compare equal to nulls, nothing is
    validated, defaulted or trimmed."""
    return df.select(*KEY).distinct()


class Growing:
    """A set of rows, and what was added to it since, kept apart until they are read.

    However many tables are added one after another, the plan names the set itself twice: once
    to keep its rows and once to find those that an added row equals. Finding them needs
    no shuffle of the set. The added rows mark some of ``SLOTS`` numbers, a table small enough
    for every task whatever was added, and only rows of the set with a marked number go on to the exact comparison.
    """

    def __init__(self, held: DataFrame, added: DataFrame | None = None):
        self._held, self._added = held, added

    def add(self, rows: DataFrame) -> "Growing":
        return Growing(self._held, rows if self._added is None else self._added.unionByName(rows))

    def each(self, change) -> "Growing":
        """The set after ``change``, a function of a table that looks at one row at a time."""
        return Growing(change(self._held), None if self._added is None else change(self._added))

    @property
    def rows(self) -> DataFrame:
        if self._added is None:
            return self._held
        held = self._held.select(*self._added.columns)
        return held.unionByName(absent_from(self._added.distinct(), held))


def absent_from(incoming: DataFrame, held: DataFrame) -> DataFrame:
    """The rows of ``incoming`` (a set) that the set ``held`` does not contain; nulls equal nulls."""
    slot = F.pmod(F.xxhash64(*incoming.columns), F.lit(SLOTS)).cast("int").alias("_slot")
    marked = incoming.select(slot).distinct()  # at most SLOTS rows of one number
    near = held.withColumn("_slot", slot).join(F.broadcast(marked), "_slot", "left_semi").select(*incoming.columns)
    same = reduce(and_, [F.col(f"_new.{c}").eqNullSafe(F.col(f"_held.{c}")) for c in incoming.columns])
    return incoming.alias("_new").join(near.alias("_held"), same, "left_anti")


def add_quads(store: DataFrame, new: DataFrame) -> DataFrame:
    """Set union: the store (a set of quads) plus every incoming quad it does not hold yet.

    Quads with a null term are not quads and are ignored. Adding a present
    quad changes nothing, and adding the same table twice gives the same store.
    """
    return Growing(store.select(*KEY)).add(new.select(*KEY).where(no_null_terms(new))).rows


def remove_quads(store: DataFrame, quads: DataFrame) -> DataFrame:
    """Set difference: the store without the quads equal, in all five columns,
    to a row of ``quads``. Absent quads and rows with a null term remove
    nothing."""
    gone = quads.select(*KEY).distinct()
    return store.select(*KEY).join(gone, KEY, "left_anti")


def upsert_quads(store: DataFrame, new: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Replace-or-insert on ``key`` (default: the four terms, without flavor).

    Every incoming quad is kept, plus each stored quad whose key no incoming
    quad has. Among rows sharing a key the higher flavor wins, on both sides,
    so the result has one row per key. With the five-column key this equals
    :func:`add_quads`.
    """
    key = list(key or TERMS)
    rest = [c for c in KEY if c not in key]

    def best(df):
        if not rest:
            return df.select(*KEY).distinct()
        if rest == ["flavor"]:
            return df.groupBy(*key).agg(F.max("flavor").alias("flavor")).select(*KEY)
        # max over a struct led by flavor picks the higher flavor per key.
        return (df.groupBy(*key)
                .agg(F.max(F.struct(*rest)).alias("_best"))
                .select(*key, "_best.*")
                .select(*KEY))

    incoming = best(new.where(no_null_terms(new)))
    kept = best(store.join(incoming.select(*key), key, "left_anti"))
    return kept.unionByName(incoming)


def contains_quads(store: DataFrame, probes: DataFrame, id_col: str = "probe_id") -> DataFrame:
    """One row per probe: ``id_col`` and ``found``, true when the store holds a
    quad equal to the probe in all five columns.

    The store is first semi-joined with the distinct probe quads, so when the
    probes are small the store streams past a broadcast hash table without a
    shuffle; the few hits are then joined back to the probes.
    """
    wanted = probes.select(*KEY).distinct()
    # The hits are at most the distinct probes; collapsing them keeps one
    # row per probe even when the store side repeats a quad.
    hits = (store.select(*KEY).join(wanted, KEY, "left_semi").distinct()
            .withColumn("_hit", F.lit(True)))
    return (probes.join(hits, KEY, "left")
            .select(id_col, F.coalesce(F.col("_hit"), F.lit(False)).alias("found")))


def contains_quad_frame(store: DataFrame, probe: DataFrame) -> DataFrame:
    """One row, ``found``: whether the one-row ``probe`` frame is in the store.

    ``probe`` holds exactly one quad (for example from a global aggregate), so
    broadcasting it is safe whatever the size of the store.
    """
    return (store.select(*KEY).join(F.broadcast(probe.select(*KEY)), KEY, "left_semi")
            .agg((F.count(F.lit(1)) > 0).alias("found")))


def triples_to_quads(triples: DataFrame, context: str | Column | None = None,
                     graph_col: str = "graph") -> DataFrame:
    """Stamp each triple with a context: the given one, else its graph column
    (when it has one), else the default context for unnamed graphs. Nothing
    is validated."""
    if context is None and graph_col not in triples.columns:
        ctx = F.lit(DEFAULT_CONTEXT)
    elif context is None:
        ctx = F.coalesce(F.col(graph_col), F.lit(DEFAULT_CONTEXT))
    elif isinstance(context, str):
        ctx = F.lit(context)
    else:
        ctx = F.coalesce(context, F.lit(DEFAULT_CONTEXT))
    rest = [c for c in triples.columns if c not in (graph_col, "context")]
    cols = []
    for c in rest:
        cols.append(F.col(c))
        if c == "flavor":
            cols.append(ctx.alias("context"))
    if "flavor" not in rest:
        cols.insert(0, ctx.alias("context"))
    return triples.select(*cols)


def replace_contexts(store: DataFrame, quads: DataFrame, contexts: DataFrame) -> DataFrame:
    """The store with the ``contexts`` named in a table emptied and filled with ``quads``; others keep theirs."""
    return (store.select(*KEY).join(contexts.select("context").distinct(), "context", "left_anti").select(*KEY)
            .unionByName(distinct_quads(quads)))


def compare_copies(copies: dict[str, DataFrame]) -> DataFrame:
    """The quads that some of several copies of a store hold and some lack, with a column for each copy
    that says whether it holds the quad. All copies meet in one grouping; repeats don't matter."""
    held = None
    for name, quads in copies.items():
        one = quads.select(*KEY, *[F.lit(other == name).alias(other) for other in copies])
        held = one if held is None else held.unionByName(one)
    seen = held.groupBy(*KEY).agg(*[F.bool_or(name).alias(name) for name in copies])
    return seen.where(~reduce(and_, [F.col(name) for name in copies]))
