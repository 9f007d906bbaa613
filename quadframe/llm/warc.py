"""Web pages as dictionary-compressed WARC files.

Each file begins with a Zstandard dictionary, built from the file's own first
records, in a skippable frame; every record is a frame of its own after it.
Pages whose payload another page already has are revisit records that name it.

Files are written by the tasks that hold the pages and listed in a table that
only finished tasks add to, so what a lost executor leaves behind is never read.

A null page is an empty payload. Equal payloads under a minimum size are stored
each time. Rows that share the smallest id of a payload are all responses. A row
without an id is stored with an empty one. Columns besides ``page_id``, ``url``
and ``html`` are not stored.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.sources import fs

DICTIONARY_MAGIC = 0x184D2A5D  # the skippable frame that holds a WARC file's dictionary
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
FILE_BYTES = 256 << 20
LEAST_REVISIT = 100
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _open(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system and name of a path as Spark writes it; Spark's names for object stores are translated."""
    return arrow_fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", path)))


def _record(page_id: str, url: str, payload: bytes, digest: str, refers_to: str, date: str) -> bytes:
    block = b"" if refers_to else _HTTP + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": quote(url, safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>",
        "Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """Trained on the records; empty where they are too few or too alike to train on."""
    try:
        size = min(DICTIONARY_BYTES, sum(map(len, records)) // 10)
        return zstandard.train_dictionary(size, records, k=256, d=8, steps=1).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_files(folder: str, records: Iterator[bytes]) -> Iterator[tuple[str, int]]:
    """Writes records to files of bounded size; gives each file's name and number of records."""
    system, root = _open(folder)
    more = True
    while more:
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        words = _dictionary(sample)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        name, n, size, more = f"{uuid.uuid4().hex}.warc.zst", 0, 0, False
        with system.open_output_stream(f"{root}/{name}") as out:
            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words)
            for part in (sample, records):
                for record in part:
                    frame = packer.compress(record)
                    out.write(frame)
                    n, size = n + 1, size + len(frame)
                    if part is records and size >= FILE_BYTES:
                        more = True
                        break
        yield name, n


def _read_file(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a file."""
    system, name = _open(path)
    with system.open_input_stream(name) as source:
        _, size = struct.unpack("<II", source.read(8))
        words = source.read(size)
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        left = b""
        while left := left or source.read(1 << 20):
            frame, parts = unpacker.decompressobj(), []
            while True:
                parts.append(frame.decompress(left))
                left = frame.unused_data
                if frame.eof:
                    break
                left = source.read(1 << 20)
                if not left:
                    raise ValueError(f"{path} ends inside a record")
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, rest[:int(fields["Content-Length"])]


def write_pages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archives pages in a new folder; ``files`` in it lists the archives."""
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    repeated = (rows.filter(F.length("payload") >= LEAST_REVISIT).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    repeated.write.parquet(f"{folder}/repeated")
    rows = rows.join(spark.read.parquet(f"{folder}/repeated"), "digest", "left")
    fs.mkdirs(spark, f"{folder}/archives")

    def write(batches):
        def records():
            for pdf in batches:
                for page, url, body, digest, refers in zip(*(pdf[c] for c in ("page_id", "url", "payload", "digest", "refers"))):
                    yield _record(page, url, bytes(body), digest, refers, date)

        for name, n in _write_files(f"{folder}/archives", records()):
            yield pd.DataFrame({"file": [name], "records": [n]})

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    refers = F.when(F.col("page_id").eqNullSafe(F.col("first")), "").otherwise(text("first"))
    (rows.select(text("page_id").alias("page_id"), text("url").alias("url"), "payload", "digest", refers.alias("refers"))
     .mapInPandas(write, "file STRING, records LONG").write.parquet(f"{folder}/files"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, record_type, refers_to, payload_bytes, payload_digest and html (null for revisits)."""
    def read(batches):
        page = lambda value: int(value[10:-1]) if value and value[10:-1] else None
        for pdf in batches:
            for name in pdf["file"]:
                rows, size = [], 0
                for f, block in _read_file(f"{folder}/archives/{name}"):
                    body = None if f["WARC-Type"] == "revisit" else block.partition(b"\r\n\r\n")[2]
                    digest = f["WARC-Payload-Digest"].removeprefix("sha256:")
                    if body is not None and hashlib.sha256(body).hexdigest() != digest:
                        raise ValueError(f"a payload in {name} doesn't match its digest")
                    rows.append((page(f["WARC-Record-ID"]), f.get("WARC-Target-URI"), f["WARC-Type"],
                                 page(f.get("WARC-Refers-To")), int(f["Payload-Length"]), digest,
                                 None if body is None else body.decode()))
                    size += len(block)
                    if size > 8 << 20:
                        yield frame(rows)
                        rows, size = [], 0
                yield frame(rows)

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "html"]
    frame = lambda rows: pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
    files = spark.read.parquet(f"{folder}/files")
    return (files.repartition(spark.sparkContext.defaultParallelism * 4, "file")
            .mapInPandas(read, "page_id LONG, url STRING, record_type STRING, refers_to LONG, "
                               "payload_bytes LONG, payload_digest STRING, html STRING"))
