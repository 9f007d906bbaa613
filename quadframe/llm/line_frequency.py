"""Quality rules for documents, with lines that recur across documents of one host.

Besides simple counts of words, symbols, repeated lines and repeated passages,
every line is normalised (lower case, anything but letters as one space) and
hashed; of a line without letters only the white space is folded. A line is
boilerplate if it stands in more than ``max_share`` of its host's documents, and
in more than ``max_documents`` of them, so that a few documents alone never make
a rule. A document that keeps fewer than ``min_words`` words without such lines,
or less than ``min_share`` of its own, is depleted and not kept.

Null and empty texts have no words and fail. Rows without a host form a host of
their own. Repeated rows each count as a document. Columns besides ``doc_id``,
``text`` and the host are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.plans.workspace import job_dir

RUN_WORDS = 5
_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"


def _text_counts(docs: DataFrame, host: str) -> DataFrame:
    """Counts of each text, and the hash and words of its distinct lines."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    rows = docs.select("doc_id", F.col(host).alias("host"), text.alias("text")) \
        .withColumn("words", F.when(F.col("text").rlike(_WORD), F.split(trimmed, _SPACE + "+")).otherwise(F.array())) \
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(_WORD)))

    def plain(x):
        letters = F.trim(F.regexp_replace(F.lower(x), r"[\x00-@\[-`{-\x7F]+", " "))
        return F.when(x.rlike(r"[A-Za-z]|[^\x00-\x7F]"), letters).otherwise(F.trim(F.regexp_replace(x, _SPACE + "+", " ")))

    last = F.size("words") - RUN_WORDS
    runs = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(RUN_WORDS)]))).otherwise(F.array().cast("array<bigint>"))
    rows = rows.select(
        "doc_id", "host", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", lambda x: F.struct(
            F.xxhash64(plain(x)).alias("line"),
            F.regexp_count(x, F.lit(_WORD + "+")).alias("words"))).alias("lines"),
        runs.alias("runs"))

    # Sorted by hash, equal runs stand side by side; their words are then counted in text order.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    rows = rows.withColumn("runs", F.when(repeats, F.sort_array(F.transform(
        "runs", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    same = lambda x, i: F.get("runs", i)["h"] == x["h"]
    starts = F.sort_array(F.transform(F.filter(
        "runs", lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False))),
        lambda x: x["at"]))
    begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    covered = F.aggregate(starts, begin, lambda a, i: F.struct(
        (a.n + i + RUN_WORDS - F.greatest(i, a.upto)).alias("n"), (i + RUN_WORDS).alias("upto")), lambda a: a.n.cast("long"))
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("runs")


def rate_documents(docs: DataFrame, host: str = "source", max_documents: int = 5, min_words: int = 10,
                   min_share: float = 0.5, max_repeat_percent: int = 20, max_share: float = 0.05) -> DataFrame:
    """The counts of each document, base_failed, n_removed_words (in boilerplate lines) and kept."""
    spark = docs.sparkSession
    out = job_dir(spark, "line-frequency")
    _text_counts(docs, host).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{out}/counts")
    rows = spark.read.parquet(f"{out}/counts")
    lines = rows.select("row", F.coalesce("host", F.lit("")).alias("host"), F.inline("lines"))

    sizes = rows.groupBy(F.coalesce("host", F.lit("")).alias("host")).agg(F.count("*").alias("documents"))
    (rows.select(F.coalesce("host", F.lit("")).alias("host"), F.explode(F.array_distinct("lines.line")).alias("line"))
     .groupBy("host", "line").count().filter(F.col("count") > max_documents)
     .join(sizes, "host").filter(F.col("count") > max_share * F.col("documents")).select("host", "line")
     .write.parquet(f"{out}/boilerplate"))
    removed = (lines.join(spark.read.parquet(f"{out}/boilerplate"), ["host", "line"], "left_semi")
               .groupBy("row").agg(F.sum("words").cast("long").alias("n_removed_words")))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.col("n_removed_words")
    return (rows.drop("lines", "host").join(removed, "row", "left").drop("row").fillna(0, ["n_removed_words"])
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= min_words) & (left >= min_share * F.col("n_words"))))
