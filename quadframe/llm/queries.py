"""The operators of this package over the tables of a corpus folder.

Each query takes ``(spark, base)``, where ``base`` holds the Parquet tables, and
returns its operator's result for every row. The tokenizer file is read from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.llm import (
    bpe,
    decontaminate,
    jaccard_join,
    language_id,
    licenses,
    line_frequency,
    quality_ranking,
    surrogates,
    token_counts,
    token_files,
    warc,
    whitening,
)
from quadframe.plans.workspace import job_dir, table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def surrogate_key(spark: SparkSession) -> str:
    """The secret of the session, ``spark.quadframe.surrogateKey``; set it for real data."""
    return spark.conf.get("spark.quadframe.surrogateKey", "not a secret")


def held_out() -> Column:
    """A quarter of all documents, never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, by a model of the documents not held out."""
    docs = spark.read.parquet(table(base, "documents")).select("doc_id", "text", "lang")
    model = language_id.train(docs.filter(F.coalesce(~held_out(), F.lit(True))))
    found = language_id.language(F.col("text"), model)
    return (docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def replace_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Every document, personal data replaced by surrogates."""
    docs = spark.read.parquet(table(base, "documents"))
    return surrogates.replace_personal_data(docs, surrogate_key(spark), "n_chars")


def rate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Word and line counts of every document, and whether the quality rules keep it."""
    rated = line_frequency.rate_documents(spark.read.parquet(table(base, "documents")))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "n_removed_words")


def count_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return token_counts.count_tokens(spark.read.parquet(table(base, "documents")), tokenizer_file())


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of documents that each document belongs to by shared word shingles."""
    return jaccard_join.similar_documents(spark.read.parquet(table(base, "documents")))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Writes every page to WARC files and lists what the files hold."""
    folder = job_dir(spark, "page-archive")
    warc.write_pages(spark.read.parquet(table(base, "pages")), folder)
    return warc.read_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def store_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Writes every document's token ids to ORC files and lists where each stands in them."""
    folder = job_dir(spark, "token-files")
    token_files.write_tokens(spark.read.parquet(table(base, "documents")), tokenizer_file(), f"{folder}/orc")
    return token_files.token_index(spark, f"{folder}/orc")


def scan_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The licences that every document names."""
    found = licenses.scan_licenses(spark.read.parquet(table(base, "documents")))
    named = F.transform("places", lambda p: p["label"])
    labels = F.concat(named, F.transform("detections", lambda d: d["label"]))
    at = F.transform("places", lambda p: p["word"].cast("long"))
    joined = lambda c: F.array_join(F.sort_array(F.array_distinct(c)), ",")
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
                        joined(named).alias("base_labels"), joined(labels).alias("labels"), "score")


def find_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The benchmark passages that every document holds."""
    found = decontaminate.find_benchmark(spark.read.parquet(table(base, "documents")),
                                         spark.read.parquet(table(base, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def round_trip(docs: DataFrame) -> DataFrame:
    """Each document's token ids, their number and digest, and the digest of the text they decode to."""
    return bpe.round_trip(docs, tokenizer_file()).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_and_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return round_trip(spark.read.parquet(table(base, "documents"))).drop("ids")


def whiten_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The leading whitened components of every embedding, a row for each."""
    vectors = spark.read.parquet(table(base, "embeddings"))
    fit = whitening.fit_whitening(vectors)
    n, explained, error = (fit.n, fit.explained, fit.identity_error) if fit else (0, [], 0.0)
    share = F.array(*map(F.lit, explained)).cast("array<double>")
    return (whitening.whiten(vectors, fit)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(share, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def rate_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    rated = quality_ranking.rate_quality(spark.read.parquet(table(base, "documents")),
                                         spark.read.parquet(table(base, "labels")).filter(~held_out))
    return rated.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= quality_ranking.PASS).cast("int").alias("predicted"))
