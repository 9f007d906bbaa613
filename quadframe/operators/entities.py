"""Key-value entity layout: one entity per quad, keyed by partition key and
row key, with fields c, s, p, o and f.

The row key is the decimal text of the quad id (flavor included), so an
entity can be addressed without a lookup; a quad id shared by two quads is an
error. Writes to a key-value service go in transactions of at most 100
entities that share a partition key: :func:`number_batches` cuts them
without ever gathering a partition key's entities in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadframe.functions.ids import quad_id
from quadframe.operators.encode import COLLISION_MESSAGE, unless, with_quad_ids
from quadframe.operators.pattern import Pattern
from quadframe.schema import KEY

# Partition key shared by all entities of a single-partition table.
PARTITION_KEY = "QUADS"
BATCH_SIZE = 100

# Write actions sent to a key-value service.
UPSERT = "upsert"
DELETE = "delete"


def to_entities(quads: DataFrame, partitions: int = 1) -> DataFrame:
    """Quads (repeats allowed) to entities, one per distinct quad.

    With ``partitions == 1`` every entity shares one constant partition key;
    otherwise the key is spread over ``partitions`` values by quad id.
    Raises on a quad id shared by two different quads.
    """
    return with_quad_ids(quads).select(*_entity_columns(partitions))


def _entity_columns(partitions: int, extra: tuple[str, ...] = ()):
    """Entity columns of rows holding the quad columns and ``quad_id``."""
    if partitions == 1:
        pk = F.lit(PARTITION_KEY)
    else:
        pk = F.concat(F.lit(PARTITION_KEY + "-"), F.pmod(F.col("quad_id"), F.lit(int(partitions)))
                      .cast("string"))
    return [pk.alias("partition_key"), F.col("quad_id").cast("string").alias("row_key"), *extra,
            F.col("context").alias("c"), F.col("subject").alias("s"),
            F.col("predicate").alias("p"), F.col("object").alias("o"), F.col("flavor").alias("f")]


def change_actions(store: DataFrame, decided: DataFrame, partitions: int = 1) -> DataFrame:
    """Write actions that bring the entity layout of ``store`` (as made by
    :func:`to_entities`) to the store with ``decided`` applied.

    ``decided`` holds one row per quad with ``op`` add or remove, the deciding
    call of a change log. A decided add of a quad not yet stored becomes an
    ``upsert``, a decided remove of a stored quad a ``delete``; other
    decisions need no write, so a delete never targets a missing entity.
    Only the stored quads the log mentions are looked up: a semi join keeps
    them (the decisions are broadcast when small) before they meet the log.
    An upsert whose row key (quad id) a different stored quad already holds
    fails the job instead of overwriting that entity.
    Columns: partition_key, row_key, action, c, s, p, o, f.
    """
    d = decided.select(*KEY, "op")
    stored = (store.select(*KEY).join(d.select(*KEY), KEY, "left_semi").distinct()
              .withColumn("_stored", F.lit(True)))
    flagged = d.join(stored, KEY, "left")
    action = (F.when((F.col("op") == "add") & F.col("_stored").isNull(), F.lit(UPSERT))
              .when((F.col("op") == "remove") & F.col("_stored").isNotNull(), F.lit(DELETE)))
    acts = (flagged.select(*KEY, action.alias("action")).where(F.col("action").isNotNull())
            .withColumn("quad_id", quad_id()))
    # An upserted quad is not stored, so a stored quad with its id is another
    # quad: writing it would replace that entity. Such a collision fails the
    # job, as it does when the store itself is exported.
    # The same goes for two upserted quads with one id.
    upserts = acts.where(F.col("action") == UPSERT).select("quad_id")
    twice = upserts.groupBy("quad_id").count().where("count > 1").select("quad_id")
    taken = (store.select(quad_id().alias("quad_id")).join(upserts, "quad_id", "left_semi")
             .unionByName(twice).distinct().withColumn("_taken", F.lit(True)))
    clash = F.coalesce(F.col("_taken"), F.lit(False)) & (F.col("action") == UPSERT)
    checked = acts.join(taken, "quad_id", "left").where(unless(clash, COLLISION_MESSAGE))
    return checked.select(*_entity_columns(partitions, ("action",)))


def from_entities(entities: DataFrame) -> DataFrame:
    """Entities read as quads; the stored flavor is trusted whatever the text
    looks like."""
    return entities.select(F.col("f").alias("flavor"), F.col("c").alias("context"),
                           F.col("s").alias("subject"), F.col("p").alias("predicate"),
                           F.col("o").alias("object"))


def entity_condition(pat: Pattern):
    return pat.condition(flavor="f", context="c", subject="s", predicate="p", obj="o")


def number_batches(entities: DataFrame, size: int = BATCH_SIZE, buckets: int | None = None,
                   by: tuple[str, ...] = ("partition_key",)) -> DataFrame:
    """Add ``batch_no``: batches never mix values of ``by`` (the partition
    key, and for example the action), hold at most ``size`` entities, and a
    group of n entities gets exactly ceil(n / size) batches.

    Entities are spread over ``buckets`` hash buckets of their row key; each
    (group, bucket) is ranked in its own task, and a small table of bucket
    sizes gives each bucket its offset within the group, so a single
    partition key holding every entity still spreads over all tasks.
    """
    spark = entities.sparkSession
    nb = int(buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    group = list(by)
    bucketed = entities.withColumn("_bucket", F.pmod(F.xxhash64("row_key"), F.lit(nb)))
    ranked = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy("row_key")))
    sizes = bucketed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*group).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*group, "_bucket",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_offset") + F.col("_rn") - 1
    return (ranked.join(offsets, [*group, "_bucket"])
            .withColumn("batch_no", F.floor(position / F.lit(int(size))).cast("bigint"))
            .drop("_bucket", "_rn", "_offset"))


def count_entities(entities: DataFrame) -> DataFrame:
    """One row per partition key: ``partition_key`` and ``n``, its number of
    entities. Only the partition key column is read, and each task counts its
    own rows before the few per-key totals are shuffled."""
    return entities.groupBy("partition_key").agg(F.count(F.lit(1)).alias("n"))


def remove_matching(entities: DataFrame, pat: Pattern, size: int = BATCH_SIZE):
    """Split entities by a pattern: (entities left, delete actions in batches).

    The delete actions carry partition key, row key and ``batch_no``; the
    empty pattern deletes everything.
    """
    cond = F.coalesce(entity_condition(pat), F.lit(False))
    deletes = number_batches(entities.where(cond).select("partition_key", "row_key"), size)
    return entities.where(~cond), deletes


def entity_quads_distinct(entities: DataFrame) -> DataFrame:
    return from_entities(entities).select(*KEY).distinct()
