"""Jobs that exchange the store with folders of single-file quad databases.

``sqlite_export`` writes the store as many database files at once (one per
shard, in parallel, published together), and reads them back to show that
every quad landed in exactly one file. ``import_shards`` reads any number of
such files, however their rows are split or repeated, as one set of quads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadframe.operators import encode as enc
from quadframe.plans import oracle_sql as q
from quadframe.plans.store_jobs import store_from_dump
from quadframe.plans.workspace import job_dir
from quadframe.schema import KEY
from quadframe.sources import fs
from quadframe.sources import raw as rd
from quadframe.sources import sqlite as sq

SQLITE_EXPORT_SQL = q.with_store("SELECT * FROM s")


def export_store(quads: DataFrame, path: str, shards: int | None = None) -> None:
    """Export a set of quads as database files under ``path``: encoded with
    this engine's ids, one file per shard, failing on a quad id collision."""
    sq.write_shards(enc.encode(quads), path, shards)


def import_shards(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Quads of the database files under ``paths``: one row per distinct quad,
    columns matched by name ignoring case, stored ids ignored."""
    return rd.stored_to_quads(sq.read_shards(spark, paths))


def sqlite_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the store as sharded database files, then read all files back."""
    out = fs.join(job_dir(spark, "sqlite-export"), "files")
    export_store(store_from_dump(spark, base), out)
    return sq.read_shards(spark, [out]).select(*KEY)
