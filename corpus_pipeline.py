"""Turns raw documents into a training corpus.

Each stage takes the documents that the one before kept. All but the last
return the columns of ``documents``; the last returns the encoded corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.llm import decontaminate, jaccard_join, language_id, queries, surrogates
from quadframe.plans.workspace import job_dir, table


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """The documents with a number for each row, stored so that it stays; the same as ``doc_id`` and ``text``
    for an operator; and the number's name. Documents may lack an id or share one."""
    number = "row number"
    while number in docs.columns:
        number += "_"
    path = f"{job_dir(docs.sparkSession, 'numbered')}/documents"
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    return rows, rows.select(F.col(f"`{number}`").alias("doc_id"), "text"), number


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter; any other text counts as the nearest of the labelled languages.
    Without labelled texts all documents with a letter stay."""
    model = language_id.train(docs.filter(F.coalesce(~queries.held_out(), F.lit(True))))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(language_id.language(F.col("text"), model)["lang"] != language_id.UNKNOWN)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones: that with the smallest id, one without an id only where none has any."""
    rows, texts, number = _numbered(docs)
    groups = jaccard_join.similar_documents(texts).select(F.col("doc_id").alias(number), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", f"`{number}`")
    first = (rows.select("doc_id", f"`{number}`").join(groups, number)
             .groupBy("component_id").agg(F.min(order)[number].alias(number)))
    return rows.join(first, number, "left_semi").select(*[f"`{c}`" for c in docs.columns])


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    rows, texts, number = _numbered(docs)
    found = decontaminate.find_benchmark(texts, spark.read.parquet(table(sf_dir, "benchmark")))
    hit = found.filter("n_hit > 0").select(F.col("doc_id").alias(number))
    return rows.join(hit, number, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by surrogates."""
    return surrogates.replace_personal_data(docs, queries.surrogate_key(spark), "n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with digests of them and of the text they decode to."""
    return queries.round_trip(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("one of similar", keep_one_of_similar),
    ("no benchmark passages", drop_benchmark),
    ("no personal data", replace_personal_data),
    ("encoded", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents, each stage's result written before the next."""
    folder = job_dir(spark, "corpus")
    docs = spark.read.parquet(table(sf_dir, "documents"))
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
