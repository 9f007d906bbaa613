"""``QuadStore``: an immutable set of quads around one DataFrame.

Every mutator returns a new store, so calls chain; nothing runs until a
result is read. Results are plain DataFrames, so callers keep all of Spark
(joins, grouping, windows) for further work.

    store = QuadStore.empty(spark).add(quads)
    store.select(c="ex:g/crm", p="ex:segment", l="BUILDING").show()
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.operators import changes as _changes
from quadframe.operators import counts as _counts
from quadframe.operators import setops as _set
from quadframe.operators.pattern import Pattern
from quadframe.schema import KEY, QUAD


class QuadStore:
    def __init__(self, df: DataFrame | _set.Growing, ids: bool = False):
        """A store of the distinct quads ``df``. ``ids`` is true when the frame carries stored term
        ids (``<term>_id``) that patterns may also compare, to skip data in a saved store."""
        self._quads = df if isinstance(df, _set.Growing) else _set.Growing(df)
        self._ids = ids

    @property
    def _df(self) -> DataFrame:
        return self._quads.rows

    def checkpoint(self) -> "QuadStore":
        """The same store with its lineage cut: computed once and written to
        the session's checkpoint folder (``spark.checkpoint.dir``, shared
        storage on a cluster), so losing an executor later loses nothing and
        the plan restarts from the written files."""
        from quadframe.plans.workspace import work_dir

        df = self._df
        work_dir(df.sparkSession)
        return QuadStore(df.checkpoint(eager=True), self._ids)

    # -- construction -------------------------------------------------------
    @classmethod
    def empty(cls, spark: SparkSession) -> "QuadStore":
        return cls(spark.createDataFrame([], QUAD))

    @classmethod
    def of(cls, quads: DataFrame) -> "QuadStore":
        """A store holding the distinct quads of ``quads``."""
        return cls(_set.distinct_quads(quads))

    # -- reading ------------------------------------------------------------
    @property
    def df(self) -> DataFrame:
        """The quads, five columns."""
        return self._df.select(*KEY)

    def select(self, c=None, s=None, p=None, o=None, l=None) -> DataFrame:
        """Quads matching the pattern; binding both ``o`` and ``l`` raises
        ``QuadStoreError`` before any data is read."""
        return self.match(c, s, p, o, l).df

    def match(self, c=None, s=None, p=None, o=None, l=None) -> "QuadStore":
        """The matches as a store of their own, so calls chain and count."""
        cond = Pattern(c, s, p, o, l).condition(with_ids=self._ids)
        return QuadStore(self._quads.each(lambda df: df.where(cond)), self._ids)

    def count(self) -> int:
        return self._df.count()

    def count_frame(self) -> DataFrame:
        return _counts.count_quads(self._df)

    def contains(self, flavor, context, subject, predicate, obj) -> bool:
        """Exact membership of one quad; ``None`` anywhere is never found."""
        if None in (flavor, context, subject, predicate, obj):
            return False
        cond = ((F.col("flavor") == F.lit(int(flavor))) & (F.col("context") == F.lit(context))
                & (F.col("subject") == F.lit(subject)) & (F.col("predicate") == F.lit(predicate))
                & (F.col("object") == F.lit(obj)))
        return not self._df.where(cond).isEmpty()

    def contains_all(self, probes: DataFrame, id_col: str = "probe_id") -> DataFrame:
        return _set.contains_quads(self._df, probes, id_col)

    # -- mutation (each returns a new store) --------------------------------
    def add(self, quads: DataFrame | None) -> "QuadStore":
        if quads is None:
            return self
        new = quads.select(*KEY).where(_set.no_null_terms(quads))
        return QuadStore(self._plain().add(new))

    def _plain(self) -> _set.Growing:
        """The quads without stored ids, so that others can join them."""
        return self._quads.each(lambda df: df.select(*KEY)) if self._ids else self._quads

    def merge_graph(self, triples: DataFrame | None, context: str | None = None) -> "QuadStore":
        """Union a graph's triples in under ``context`` (or their graph column,
        or the default context); terms are copied unchanged."""
        if triples is None:
            return self
        return self.add(_set.triples_to_quads(triples, context).select(*KEY))

    def upsert(self, quads: DataFrame, key: list[str] | None = None) -> "QuadStore":
        return QuadStore(_set.upsert_quads(self._df, quads, key))

    def remove(self, quads: DataFrame | None) -> "QuadStore":
        if quads is None:
            return self
        return QuadStore(self._quads.each(lambda df: _set.remove_quads(df, quads)))

    def remove_matching(self, c=None, s=None, p=None, o=None, l=None) -> "QuadStore":
        """Remove every quad matching the pattern; the empty pattern empties
        the store."""
        pat = Pattern(c, s, p, o, l)
        if pat.is_empty:
            return self.clear()
        keep = ~F.coalesce(pat.condition(with_ids=self._ids), F.lit(False))
        return QuadStore(self._quads.each(lambda df: df.where(keep)), self._ids)

    def clear(self) -> "QuadStore":
        """An empty store with the same schema."""
        return QuadStore(self._df.limit(0), self._ids)

    def apply_changes(self, changes: DataFrame) -> "QuadStore":
        return QuadStore(_changes.apply_changes(self._df, changes))
