"""Counting: whole store, one pattern, many patterns at once, per context, and
column statistics. All are partial-then-final aggregates, so hot values
(a context holding a tenth of the rows, a hub subject) are pre-aggregated in
every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.operators.pattern import Pattern
from quadframe.schema import KEY, LITERAL, RESOURCE, TERMS


def count_quads(store: DataFrame) -> DataFrame:
    """One row: ``n``, the number of quads. Errors raise; no sentinel value."""
    return store.agg(F.count(F.lit(1)).alias("n"))


def count_pattern(store: DataFrame, pat: Pattern) -> DataFrame:
    """One row: ``n``, the number of quads matching ``pat``."""
    return store.where(pat.condition()).agg(F.count(F.lit(1)).alias("n"))


def context_counts(store: DataFrame) -> DataFrame:
    """One row per context: ``context`` and ``n``."""
    return store.groupBy("context").agg(F.count(F.lit(1)).alias("n"))


# Positions of a pattern in grouping order; the object position carries the
# flavor, so the o and l shapes share one grouping and differ in the key.
_POSITIONS = ("context", "subject", "predicate", "obj")
_BITS = {"context": 8, "subject": 4, "predicate": 2, "obj": 1}


def _pattern_keys(patterns: DataFrame) -> DataFrame:
    """Normalise pattern rows to (pattern_id, shape, lookup key, valid)."""
    o, l = F.col("o"), F.col("l")
    valid = ~(o.isNotNull() & l.isNotNull())
    shape = ((F.col("c").isNotNull().cast("int") * 8) + (F.col("s").isNotNull().cast("int") * 4)
             + (F.col("p").isNotNull().cast("int") * 2)
             + ((o.isNotNull() | l.isNotNull()).cast("int")))
    return patterns.select(
        "pattern_id",
        valid.alias("valid"),
        shape.alias("shape"),
        F.col("c").alias("k_context"),
        F.col("s").alias("k_subject"),
        F.col("p").alias("k_predicate"),
        F.when(o.isNotNull(), F.lit(RESOURCE)).when(l.isNotNull(), F.lit(LITERAL))
        .alias("k_flavor"),
        F.coalesce(o, l).alias("k_object"),
    )


_LOOKUP = ["shape", "k_context", "k_subject", "k_predicate", "k_flavor", "k_object"]


def _expand(store: DataFrame, shapes: list[int]) -> DataFrame:
    """Each quad once per requested shape, with the unbound positions nulled."""
    variants = []
    for shape in shapes:
        def pick(col, bit):
            return F.col(col) if shape & bit else F.lit(None).cast(store.schema[col].dataType)
        variants.append(F.struct(
            F.lit(shape).alias("shape"),
            pick("context", 8).alias("k_context"),
            pick("subject", 4).alias("k_subject"),
            pick("predicate", 2).alias("k_predicate"),
            pick("flavor", 1).alias("k_flavor"),
            pick("object", 1).alias("k_object"),
        ))
    return store.select(F.explode(F.array(*variants)).alias("_v")).select("_v.*")


def count_patterns(store: DataFrame, patterns: DataFrame) -> DataFrame:
    """One row per pattern: ``pattern_id`` and ``n``, the number of matching
    quads, in one pass over the store.

    Each quad is expanded once per pattern shape in use (at most 16: the o
    and l shapes share one), and the matches are counted per (shape, bound
    terms) before they meet the patterns, so the join never sees more rows
    than there are distinct lookups. Quads that no pattern wants are dropped by
    a semi join first; where the patterns are few, Spark broadcasts them and the
    quads stay in their tasks. A pattern binding
    both o and l gets a null ``n``; a pattern without a match gets 0.
    """
    keyed = _pattern_keys(patterns)
    # At most 16 shapes come back. Without a valid pattern any one will do: nothing matches it.
    shapes = sorted(r["shape"] for r in keyed.where("valid").select("shape").distinct().collect()) or [0]
    lookups = keyed.where("valid").select(*_LOOKUP).distinct()
    expanded = _expand(store.select(*KEY), shapes)
    expanded = expanded.join(lookups, _null_safe(expanded, lookups), "left_semi")
    counts = expanded.groupBy(*_LOOKUP).agg(F.count(F.lit(1)).alias("n"))
    joined = keyed.join(counts, _null_safe(keyed, counts), "left")
    return joined.select(
        keyed["pattern_id"],
        F.when(keyed["valid"], F.coalesce(counts["n"], F.lit(0)).cast("bigint"))
        .alias("n"))


def _null_safe(left: DataFrame, right: DataFrame):
    return [left[c].eqNullSafe(right[c]) for c in _LOOKUP]


def analyze(store: DataFrame) -> DataFrame:
    """Column statistics per term column: ``column``, ``n_rows``,
    ``n_distinct`` and ``max_len`` (longest value in Unicode code points).

    The four term columns are unpivoted into (column, value) rows and
    grouped twice: once per distinct value (partially aggregated in each
    task, so hot values collapse early), then per column.
    """
    long = store.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in TERMS
    ])).alias("_t")).select("_t.*")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("k"))
    found = (per_value.groupBy("column")
             .agg(F.sum("k").cast("bigint").alias("n_rows"),
                  F.count("value").cast("bigint").alias("n_distinct"),
                  F.max(F.length("value")).cast("int").alias("max_len")))
    # An empty store has its four rows too.
    names = store.sparkSession.createDataFrame([(c,) for c in TERMS], "column STRING")
    return names.join(found, "column", "left").fillna(0, ["n_rows", "n_distinct"])
