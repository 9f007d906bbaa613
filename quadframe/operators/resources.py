"""Views of a store by resource: plain tables, schema discovery and merged names.

Terms compare exactly. Lists and lowest names go by Unicode code point, which is the
order of UTF-8 bytes and so Spark's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.operators.components import components
from quadframe.schema import KEY, LITERAL, RESOURCE


def resource_table(store: DataFrame, columns: dict[str, tuple[int, str]]) -> DataFrame:
    """One row per subject: a sorted list of distinct objects for each of ``columns`` (name to flavor and
    predicate), empty where there is none, and ``n_quads``, all its quads.

    Lists are gathered where the quads lie first, so of a subject that holds a third of
    the store each task passes on its distinct objects only.
    """
    def listed(flavor: int, predicate: str) -> Column:
        wanted = (F.col("flavor") == flavor) & (F.col("predicate") == predicate)
        return F.sort_array(F.collect_set(F.when(wanted, F.col("object"))))

    return store.groupBy("subject").agg(*[listed(*of).alias(name) for name, of in columns.items()],
                                        F.count("*").alias("n_quads"))


def schema_profile(store: DataFrame, type_predicate: str) -> DataFrame:
    """For each class and predicate: how many subjects have it and what it holds, whatever the context.

    A subject without a class counts in the class ``''``, one with several in each. Objects are
    counted for each subject before classes are joined, so a hub meets them as one row per predicate.
    """
    said = store.select("flavor", "subject", "predicate", "object").distinct()
    uses = said.groupBy("subject", "predicate").agg(
        F.count_if(F.col("flavor") == RESOURCE).alias("resources"), F.count_if(F.col("flavor") == LITERAL).alias("literals"))
    typed = said.where((F.col("flavor") == RESOURCE) & (F.col("predicate") == type_predicate)) \
        .select("subject", F.col("object").alias("class"))
    members = said.select("subject").distinct().join(typed, "subject", "left").select("subject", F.coalesce("class", F.lit("")).alias("class"))
    per_class = members.groupBy("class").agg(F.count("*").alias("n_subjects"))
    return (uses.join(members, "subject").groupBy("class", "predicate")
            .agg(F.count("*").alias("n_with"), F.sum("resources").alias("n_resources"), F.sum("literals").alias("n_literals"),
                 F.max(F.col("resources") + F.col("literals")).alias("max_values"))
            .join(per_class, "class")
            .select("class", "predicate", "n_subjects", "n_with", "n_resources", "n_literals", "max_values"))


def names_of_same(store: DataFrame, link_predicate: str) -> DataFrame:
    """``name`` and ``stands_for``: every resource that links declare equal to a lower one, and the lowest of its group."""
    links = store.where((F.col("flavor") == RESOURCE) & (F.col("predicate") == link_predicate))
    found = components(links.select(F.col("subject").alias("a"), F.col("object").alias("b")))
    return found.where("node <> component").select(F.col("node").alias("name"), F.col("component").alias("stands_for"))


def merge_same(store: DataFrame, names: DataFrame, link_predicate: str) -> DataFrame:
    """The store without its links, each replaced name swapped for the one that stands for it, in subjects and
    resource objects."""
    new = lambda end: names.select(F.col("name").alias(end), F.col("stands_for").alias(f"new_{end}"))
    resources = store.where(~((F.col("flavor") == RESOURCE) & (F.col("predicate") == link_predicate))) \
        .join(new("subject"), "subject", "left").withColumn("object_name", F.when(F.col("flavor") == RESOURCE, F.col("object")))
    merged = resources.join(new("object_name"), "object_name", "left")
    return merged.select("flavor", "context", F.coalesce("new_subject", "subject").alias("subject"), "predicate",
                         F.coalesce("new_object_name", "object").alias("object")).select(*KEY).distinct()
