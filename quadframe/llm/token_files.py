"""Token ids of documents in ORC files.

Rows stand in ascending ``doc_id`` order over all files. ORC packs the ids by
run-length encoding, and keeps a row index and a Bloom filter on ``doc_id``, so
a lookup reads the few row groups that may hold its documents and a full read
goes stripe by stripe in parallel.

Null and empty texts have the end id alone. Rows without an id come first; rows
that share one stand next to each other. Columns besides ``doc_id`` and
``text`` are not stored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadframe.llm.bpe import load, small

ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "1000", "orc.stripe.size": str(32 << 20)}


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Writes each document's ids, ``end_id`` after them, to a new folder.

    ``shard`` numbers the files in order; ``skipped`` counts the ids before a
    document in its own shard.
    """
    def encode(batches):
        bpe, shard, skipped = load(tokenizer), TaskContext.get().partitionId(), 0
        for batch in small(batches):
            ids = bpe.id_lists(batch["text"])
            ends = ids.offsets.to_numpy().astype(np.int64)
            values = np.insert(ids.values.to_numpy(), ends[1:], end_id)
            ends += np.arange(len(ends))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(batch.num_rows, shard, np.int32)), batch["doc_id"], pa.array(skipped + ends[:-1]),
                 pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                ["shard", "doc_id", "skipped", "n_tokens", "ids"])
            skipped += int(ends[-1])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "shard INT, doc_id LONG, skipped LONG, n_tokens LONG, ids ARRAY<INT>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id and ids of all documents, or of some, found by the files' own indexes."""
    rows = spark.read.orc(path).select("doc_id", "ids")
    return rows if doc_ids is None else rows.filter(F.col("doc_id").isin(doc_ids))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and the CRC-32 of its ids."""
    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    rows = spark.read.orc(path).select("shard", "doc_id", "skipped", "n_tokens", checksum("ids").alias("ids_crc32"))
    shards = spark.read.orc(path).groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row for each file
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(shards.select("shard", F.coalesce(before, F.lit(0)).alias("before")), "shard")
            .select("doc_id", (F.col("before") + F.col("skipped")).alias("start"), "n_tokens", "ids_crc32"))
