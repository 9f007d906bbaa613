"""Token counts of whole texts, huge ones by overlapping chunks.

A text longer than a chunk is cut into chunks that overlap. The chunks are
dealt out to all tasks and encoded with the place of every token. Two neighbours are
spliced after a token that both have at the same place in their overlap. Where it ends in a visible
character, splitting into words goes on alike from there, and inside a word any row of
tokens whose neighbours encode to themselves is the word's encoding; so the earlier
chunk's tokens up to there and the later one's after it are those of the whole text. Where an overlap has no
such token, that text is taken again with chunks and overlaps twice as long. The chunks of a text halve
in number each time, so even a text that never agrees costs a few passes over it.

Null and empty texts count 0 bytes and 0 tokens. Repeated rows and null ids
are counted like any others. Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadframe.llm.bpe import ByteBpe, load
from quadframe.plans.workspace import job_dir
from quadframe.sources import fs

CHUNK_CHARS, OVERLAP_CHARS = 65_536, 1_024


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512,
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for each row."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        bpe = load(tokenizer)
        return pd.Series([len(bpe.ids(t)) for t in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    huge = F.length("text") > chunk_chars
    short = rows.filter(~huge).select("doc_id", "n_bytes", count("text").alias("n_tokens"))
    long = rows.filter(huge).withColumn("digest", F.sha2("text", 256))
    counts = _count_huge(long.select("digest", "text").dropDuplicates(["digest"]),
                         tokenizer, chunk_chars, overlap_chars)
    return (short.unionByName(long.drop("text").join(counts, "digest").drop("digest"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def _count_huge(texts: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """digest, n_tokens of the texts, in rounds of longer chunks."""
    spark = texts.sparkSession
    out = job_dir(spark, "token-counts")
    done = []
    while True:
        path = fs.join(out, f"chunk-{chunk}")
        _splice(texts, tokenizer, chunk, overlap).write.parquet(path)
        counts = spark.read.parquet(path)
        done.append(counts.filter("n_tokens IS NOT NULL"))
        failed = counts.filter("n_tokens IS NULL").select("digest")
        if failed.isEmpty():
            break
        texts, chunk, overlap = texts.join(failed, "digest", "left_semi"), chunk * 2, overlap * 2
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def _splice(texts: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """digest, n_tokens; null where two neighbours share no token."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch["digest"], batch["text"]):
                digest, text = digest.as_py(), text.as_py()
                # What the overlap of the chunk before holds anyway is no chunk.
                for i, at in enumerate(range(0, max(len(text) - overlap, 1), chunk)):
                    yield pa.RecordBatch.from_pydict({"digest": [digest], "chunk": pa.array([i], pa.int32()),
                                                      "part": [text[at:at + chunk + overlap]]})

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(tokenizer)
        for pdf in batches:
            found = [_places(bpe, part, chunk, overlap) for part in pdf["part"]]
            yield pd.DataFrame({"digest": pdf["digest"], "chunk": pdf["chunk"], "n": [n for n, _, _ in found],
                                "head": [head for _, head, _ in found], "tail": [tail for _, _, tail in found]})

    parts = texts.select("digest", "text").mapInArrow(cut, "digest STRING, chunk INT, part STRING").repartition("digest", "chunk")
    found = parts.mapInPandas(measure, "digest STRING, chunk INT, n LONG, head ARRAY<LONG>, tail ARRAY<LONG>")
    following = F.lead("head").over(Window.partitionBy("digest").orderBy("chunk"))
    shared = F.get(F.array_intersect("tail", "next"), F.lit(0))
    # The last chunk counts to its end, each other one up to the shared token; the next one loses its tokens until then.
    kept = F.when(F.col("next").isNull(), F.col("n")).otherwise(
        F.col("n") - F.size("tail") + F.array_position("tail", F.col("shared")) - F.array_position("next", F.col("shared")))
    return (found.withColumn("next", following).withColumn("shared", shared).select("digest", kept.alias("kept"))
            .groupBy("digest").agg(F.when(F.count("kept") == F.count("*"), F.sum("kept")).alias("n_tokens")))


def _places(bpe: ByteBpe, part: str, chunk: int, overlap: int) -> tuple[int, list[int], list[int]]:
    """Number of tokens of a chunk, and the tokens in the overlaps with the chunks before and after it.

    A token is its place and length in bytes, counted from where the overlap begins. One that can't be
    spliced at, for it ends in white space or an apostrophe (which may begin a word of its own), is a negative number
    that no other chunk has.
    """
    lengths = np.fromiter(map(len, map(bpe.token_bytes.__getitem__, bpe.ids(part).tolist())), np.int64)
    ends = np.cumsum(lengths)

    def tokens(begin: int, own: int) -> list[int]:
        text = part[begin:begin + overlap]
        first, size = len(part[:begin].encode()), len(text.encode())
        a, b = np.searchsorted(ends - lengths, first), np.searchsorted(ends, first + size, "right")
        if a >= b:
            return []
        firm = np.repeat([not (c.isspace() or c == "'") for c in text], [len(c.encode()) for c in text])
        codes = (ends - lengths - first)[a:b] << 20 | lengths[a:b]
        return np.where(firm[ends[a:b] - first - 1], codes, -2 * np.arange(1, b - a + 1) - own).tolist()

    tail = tokens(chunk, 1) if len(part) > chunk else []
    return len(lengths), tokens(0, 0), tail
