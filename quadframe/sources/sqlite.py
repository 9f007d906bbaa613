"""Single-file quad databases (SQLite) as a Spark data source.

A folder of ``.sqlite`` files, each holding one quad table in the ten-column
stored layout, is read and written in parallel:

* **Write**: every task builds a database file of the rows of its partition on its own disk
  and copies it out to a staging folder of the job. Only when all tasks succeed does
  the driver move the files into the target folder (``commit``), so readers
  never see a half-written export. A failed job removes its staging folder.
  The quad id is the table's primary key, so a shard that receives two rows
  with one id fails instead of dropping a row.
* **Read**: one input partition per file and range of row ids, so large files
  are split across tasks. Columns are matched by name ignoring case, with the
  usual external names (``QuadrupleID``, ``TripleFlavor``, ...) accepted.
  Equality filters on the quad columns are answered by the database itself
  when ``spark.sql.python.filterPushdown.enabled`` is on.

Folders may be on a shared mount or on any store that ``pyarrow.fs`` opens (``hdfs://``, ``s3a://``,
``gs://``, ...). A task that reads from such a store copies its file to its own disk first, as SQLite
works on ordinary files; those files are not split.

    register(spark)
    write_shards(stored_df, "/mnt/shared/export", shards=64)
    read_shards(spark, ["/mnt/shared/export"])
"""

from __future__ import annotations

import os
import re
import shutil
import sqlite3
import sys
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    InputPartition,
    WriterCommitMessage,
)

from quadframe.schema import STORED, STORED_COLUMNS

FORMAT = "quadsqlite"
SUFFIX = ".sqlite"
DEFAULT_TABLE = "Quadruples"

# Column names of the quad table in external stores, in the stored layout's
# order (our name -> external name).
EXTERNAL_COLUMNS = {
    "quad_id": "QuadrupleID",
    "flavor": "TripleFlavor",
    "context": "Context",
    "context_id": "ContextID",
    "subject": "Subject",
    "subject_id": "SubjectID",
    "predicate": "Predicate",
    "predicate_id": "PredicateID",
    "object": "Object",
    "object_id": "ObjectID",
}

# The seven access paths a quad table is indexed for.
INDEXED_PATHS = {
    "c": ["context_id"],
    "s": ["subject_id"],
    "p": ["predicate_id"],
    "o": ["object_id", "flavor"],
    "sp": ["subject_id", "predicate_id"],
    "so": ["subject_id", "object_id", "flavor"],
    "po": ["predicate_id", "object_id", "flavor"],
}

_TEXT = {"context", "subject", "predicate", "object"}
_PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"


def _place(path: str) -> tuple[FileSystem, str]:
    """The file system and name of a path as Spark writes it."""
    if not re.match("[a-z0-9]+:", path):
        return LocalFileSystem(), os.path.abspath(path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", path)))


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


# -- reading -------------------------------------------------------------------

class _Split(InputPartition):
    """Part ``part`` of ``parts`` equal row-id ranges of one file."""

    def __init__(self, system: FileSystem | None, file: str, part: int, parts: int):
        super().__init__((file, part, parts))
        self.system, self.file, self.part, self.parts = system, file, part, parts


@contextmanager
def _own_file():
    """A name for a file on this machine that is gone afterwards."""
    folder = tempfile.mkdtemp(prefix="quad-database-")
    file = os.path.join(folder, f"quads{SUFFIX}")
    try:
        yield file
    finally:
        if os.path.exists(file):
            os.remove(file)
        os.rmdir(folder)


@contextmanager
def _open_ro(system: FileSystem, file: str) -> Iterator[sqlite3.Connection]:
    if isinstance(system, LocalFileSystem):
        con = sqlite3.connect(f"file:{file}?mode=ro", uri=True)
        try:
            yield con
        finally:
            con.close()
        return
    with _own_file() as copy:
        with system.open_input_stream(file) as source, open(copy, "wb") as out:
            shutil.copyfileobj(source, out, 1 << 20)
        with _open_ro(LocalFileSystem(), copy) as con:
            yield con


def _quad_table(con: sqlite3.Connection, wanted: str | None) -> tuple[str, dict]:
    """The quad table of a file and its columns: our name -> the file's name."""
    names = [r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type = 'table'")]
    want = (wanted or DEFAULT_TABLE).lower()
    matches = [n for n in names if n.lower() == want]
    if not matches:
        raise ValueError(f"no table {wanted or DEFAULT_TABLE!r} (any case) among {names}")
    table = matches[0]
    external = {v.lower(): k for k, v in EXTERNAL_COLUMNS.items()}
    cols = {}
    for row in con.execute(f"PRAGMA table_info({_quote(table)})"):
        low = row[1].lower()
        ours = external.get(low, low)
        if ours in STORED_COLUMNS:
            cols[ours] = row[1]
    missing = [c for c in STORED_COLUMNS if c not in cols and not c.endswith("_id")]
    if missing:
        raise ValueError(f"table {table!r} lacks columns {missing}")
    return table, cols


class _Reader(DataSourceReader):
    def __init__(self, files: list[tuple[FileSystem, str, int]], table: str | None, bytes_per_split: int):
        self.files, self.table, self.bytes_per_split = files, table, bytes_per_split
        self.pushed: list[tuple[str, object]] = []

    def partitions(self) -> Sequence[InputPartition]:
        """About ``bytes_per_split`` of each file per task, planned from file
        sizes alone: no file is opened on the driver, so planning stays cheap
        with many thousands of files. Each task opens its own file and takes
        its share of the file's row-id range, cut into equal widths. Row ids
        are either dense (1..n) or, when the quad id is the row id, uniform
        hashes, so equal widths hold about equal numbers of rows either way."""
        out = []
        for system, file, size in self.files:
            k = max(1, -(-size // self.bytes_per_split)) if isinstance(system, LocalFileSystem) else 1
            out += [_Split(system, file, i, k) for i in range(k)]
        return out or [_Split(None, "", 0, 1)]

    def read(self, split: _Split) -> Iterator:
        import pyarrow as pa

        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(STORED)
        if not split.file:
            return
        with _open_ro(split.system, split.file) as con:
            table, columns = _quad_table(con, self.table)
            lo, hi = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(table)}").fetchone()
            if lo is None:
                return
            # Every task of a file computes the same cut from the same range.
            k = min(split.parts, hi - lo + 1)
            if split.part >= k:
                return
            first = lo + (hi - lo + 1) * split.part // k
            last = lo + (hi - lo + 1) * (split.part + 1) // k - 1
            select = ", ".join(_quote(columns[c]) if c in columns else "NULL"
                               for c in STORED_COLUMNS)
            where = ["rowid BETWEEN ? AND ?"]
            params: list = [first, last]
            for col, value in self.pushed:
                if col not in columns:
                    # A foreign table without that id column holds no match.
                    return
                where.append(f"{_quote(columns[col])} = ?")
                params.append(value)
            sql = f"SELECT {select} FROM {_quote(table)} WHERE {' AND '.join(where)}"
            cur = con.execute(sql, params)
            while True:
                rows = cur.fetchmany(8192)
                if not rows:
                    break
                cols = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(v), type=schema.field(i).type) for i, v in enumerate(cols)],
                    schema=schema)


class _PushdownReader(_Reader):
    """The reader used when Python data source filter pushdown is on: exact
    equality on a quad column is answered inside the database."""

    def pushFilters(self, filters):
        for f in filters:
            if (isinstance(f, EqualTo) and len(f.attribute) == 1 and f.attribute[0] in STORED_COLUMNS
                    and isinstance(f.value, (str, int)) and not isinstance(f.value, bool)
                    and (f.attribute[0] in _TEXT) == isinstance(f.value, str)):
                self.pushed.append((f.attribute[0], f.value))
            else:
                yield f


# -- writing -------------------------------------------------------------------

class _Shard(WriterCommitMessage):
    def __init__(self, staged: str, final: str, rows: int):
        self.staged, self.final, self.rows = staged, final, rows


class _Writer(DataSourceArrowWriter):
    def __init__(self, system: FileSystem, target: str, table: str, external_names: bool):
        self.system, self.target, self.table, self.external = system, target, table, external_names
        self.job = uuid.uuid4().hex[:12]
        self.staging = f"{target}/_staging-{self.job}"

    def _names(self) -> list[str]:
        return [EXTERNAL_COLUMNS[c] if self.external else c for c in STORED_COLUMNS]

    def write(self, batches) -> _Shard:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        self.system.create_dir(self.staging)
        final = f"part-{part:05d}-{self.job}{SUFFIX}"
        staged = f"{self.staging}/{final}.attempt-{attempt}"
        with _own_file() as file:
            rows = self._build(file, batches)
            with open(file, "rb") as source, self.system.open_output_stream(staged) as out:
                shutil.copyfileobj(source, out, 1 << 20)
        return _Shard(staged, final, rows)

    def _build(self, file: str, batches) -> int:
        """Write a database of the rows; gives their number."""
        names = self._names()
        types = ["INTEGER" if c.endswith("_id") or c == "flavor" else "TEXT" for c in STORED_COLUMNS]
        cols = ", ".join(f"{_quote(n)} {t} NOT NULL" for n, t in zip(names, types))
        con = sqlite3.connect(file)
        rows = 0
        try:
            # The file is private to this task until the job commits, so no
            # journal is needed; durability comes from publishing whole files.
            con.execute("PRAGMA journal_mode = OFF")
            con.execute("PRAGMA synchronous = OFF")
            con.execute(f"CREATE TABLE {_quote(self.table)} ({cols}, PRIMARY KEY ({_quote(names[0])}))")
            insert = (f"INSERT INTO {_quote(self.table)} VALUES "
                      f"({', '.join('?' * len(names))})")
            for batch in batches:
                if batch.num_rows:
                    con.executemany(insert, zip(*[batch.column(i).to_pylist()
                                                  for i in range(batch.num_columns)]))
                    rows += batch.num_rows
            by = dict(zip(STORED_COLUMNS, names))
            for path, cs in INDEXED_PATHS.items():
                con.execute(f"CREATE INDEX {_quote('idx_' + path)} ON {_quote(self.table)} "
                            f"({', '.join(_quote(by[c]) for c in cs)})")
            con.commit()
        except sqlite3.IntegrityError as e:
            raise ValueError("quad id collision: two rows of one shard share a quad id") from e
        finally:
            con.close()
        return rows

    def commit(self, messages) -> None:
        for m in messages:
            if m is not None:
                self.system.move(m.staged, f"{self.target}/{m.final}")
        self._drop_staging()

    def abort(self, messages) -> None:
        self._drop_staging()

    def _drop_staging(self) -> None:
        # Only this job's own staging folder is removed, with files it wrote.
        if self.system.get_file_info(self.staging).type == FileType.Directory:
            self.system.delete_dir(self.staging)


# -- the data source -----------------------------------------------------------

class QuadSqliteSource(DataSource):
    """``spark.read.format("quadsqlite")`` / ``df.write.format("quadsqlite")``.

    Options: ``path`` (read: comma-separated folders or files; write: the
    target folder), ``table`` (default ``Quadruples``), ``bytesPerSplit``
    (read, default 128 MiB of file per task), ``externalNames`` (write, default true: use the
    external column names), ``pushdown`` (read; set by :func:`read_shards`).
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return STORED

    def _files(self) -> list[tuple[FileSystem, str, int]]:
        """File system, name and size of each database file."""
        files = []
        for path in filter(None, map(str.strip, self.options.get("path", "").split(","))):
            system, name = _place(path)
            found = system.get_file_info(name)
            if found.type == FileType.Directory:
                inside = sorted(system.get_file_info(FileSelector(name)), key=lambda f: f.base_name)
                files += [(system, f.path, f.size) for f in inside
                          if f.base_name.endswith(SUFFIX) and not f.base_name.startswith(("_", "."))]
            elif found.type == FileType.File:
                files.append((system, name, found.size))
            else:
                raise FileNotFoundError(path)
        return files

    def reader(self, schema) -> DataSourceReader:
        cls = _PushdownReader if self.options.get("pushdown", "false") == "true" else _Reader
        return cls(self._files(), self.options.get("table"),
                   int(self.options.get("bytesPerSplit", 128 * 1024 * 1024)))

    def writer(self, schema, overwrite: bool) -> _Writer:
        if overwrite:
            raise ValueError("quad database exports never overwrite; write to a new folder")
        system, target = _place(self.options["path"])
        system.create_dir(target)
        external = self.options.get("externalNames", "true").lower() == "true"
        return _Writer(system, target, self.options.get("table", DEFAULT_TABLE), external)


def register(spark: SparkSession) -> None:
    """Register the source with the session. Its classes travel to the Python
    workers by value, so executors need not have this package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(QuadSqliteSource)


def write_shards(stored: DataFrame, path: str, shards: int | None = None,
                 external_names: bool = True) -> None:
    """Write a stored-layout frame as one database file per shard.

    Rows are hash-partitioned on the quad id, so every id lands in exactly one
    file (and a collision fails that file's primary key). ``shards`` defaults
    to the session's shuffle partition count.
    """
    register(stored.sparkSession)
    n = shards or int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (stored.select(*STORED_COLUMNS).repartition(int(n), F.col("quad_id"))
     .write.format(FORMAT).mode("append")
     .option("path", path).option("externalNames", str(bool(external_names)).lower())
     .save())


def read_shards(spark: SparkSession, paths: list[str],
                bytes_per_split: int = 128 * 1024 * 1024) -> DataFrame:
    """All rows of the quad tables in the database files under ``paths``."""
    register(spark)
    push = str(spark.conf.get(_PUSHDOWN_CONF, "false")).lower() == "true"
    return (spark.read.format(FORMAT).option("path", ",".join(paths))
            .option("bytesPerSplit", str(int(bytes_per_split)))
            .option("pushdown", "true" if push else "false").load())
