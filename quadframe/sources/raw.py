"""Reading the tables a quad store receives, always with their declared
schema (never inferred), and mapping foreign column names onto ours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadframe import schema as Sch


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_raw_quads(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, Sch.RAW_QUADS)


def read_triple_batches(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, Sch.TRIPLE_BATCHES)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, Sch.CHANGES)


def read_graph_nodes(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, Sch.GRAPH_NODES)


def read_graph_edges(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, Sch.GRAPH_EDGES)


def read_entities(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, Sch.ENTITY_EXPORT)


def read_probes(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, Sch.PROBES)


def read_patterns(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, Sch.PATTERNS)


def read_stored_export(spark: SparkSession, path: str) -> DataFrame:
    """An export of a relational quad table. Its column names may differ in
    case or use the external names, so it is read as it is and mapped."""
    return map_stored_columns(spark.read.parquet(path))


# External column names of relational quad tables, lower-cased, and ours.
EXTERNAL_NAMES = {
    "quadrupleid": "quad_id",
    "tripleflavor": "flavor",
    "contextid": "context_id",
    "subjectid": "subject_id",
    "predicateid": "predicate_id",
    "objectid": "object_id",
}


def map_stored_columns(df: DataFrame, wanted: T.StructType = Sch.STORED) -> DataFrame:
    """Select the stored-layout columns of ``df`` by name, ignoring case and
    accepting the external names; types are cast to ours. Missing id columns
    are not an error: ids are foreign and never used to match."""
    by_lower = {}
    for name in df.columns:
        low = name.lower()
        by_lower[EXTERNAL_NAMES.get(low, low)] = name
    cols = []
    for field in wanted.fields:
        src = by_lower.get(field.name)
        if src is None:
            if field.name.endswith("_id"):
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            raise ValueError(f"column {field.name!r} not found among {df.columns}")
        cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def stored_to_quads(stored: DataFrame) -> DataFrame:
    """Quads of a stored-layout table, foreign ids ignored, one row per quad."""
    return map_stored_columns(stored).select(*Sch.KEY).distinct()
