"""A saved quad store: Parquet files in numbered version folders, with deltas beside them.

Layout: ``<path>/v00000001/``, ``<path>/v00000002/``, ... Each version holds
the ten-column stored layout (quad id, flavor, terms and term ids) and never
changes once it is complete. It counts only once Spark's job commit has written its
``_SUCCESS`` marker, so a save that fails midway leaves the previous version as the one
that opens. Nothing is ever deleted: older versions stay until their owner
removes them (see :meth:`older_versions`).

Adds and removals write only the quads they are given, as a numbered delta,
``<path>/deltas/d00000001-<tag>/``. Beside each version, ``v00000002.manifest``
names the version that it was rewritten from and every delta that it holds already.
Readers apply all other deltas in one scan, the last one that names a quad deciding. So a
delta written while a compaction runs, which its manifest can't name, stays in force.

Deltas may be written at any time, by streams too. Of the jobs that write versions
(``save``, ``clear``, ``compact``, ``cluster``) one runs at a time. Where two writers name one quad
at the same moment, a removal wins.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadframe.operators import counts as _counts
from quadframe.operators.changes import ADD, REMOVE, decide
from quadframe.operators.encode import encode_unchecked
from quadframe.operators.setops import absent_from, no_null_terms
from quadframe.schema import KEY, STORED
from quadframe.sources import fs
from quadframe.store import QuadStore

_VERSION = re.compile(r"^v(\d{8})$")
_DELTA = re.compile(r"^d(\d{8})-[0-9a-f]+$")
_DELTA_ROWS = "flavor INT, context STRING, subject STRING, predicate STRING, object STRING, delta INT, op STRING"

# The seven access paths of a quad table, each with the columns that serve it.
ACCESS_PATHS = {
    "c": ["context"],
    "s": ["subject"],
    "p": ["predicate"],
    "o": ["object", "flavor"],
    "sp": ["subject", "predicate"],
    "so": ["subject", "object", "flavor"],
    "po": ["predicate", "object", "flavor"],
}

# Default layout of a saved version: rows sorted within each file by
# predicate and subject, the leading terms of most patterns.
DEFAULT_ORDER = ["predicate", "subject"]

# Size of the files that compaction and clustering aim for.
TARGET_FILE_BYTES = 256 * 1024 * 1024

# Id columns that get a Parquet Bloom filter in every row group. A file is
# sorted and clustered on at most a few terms, so min/max statistics skip
# row groups only for those; for a lookup on any other bound term, the
# pattern's folded id constant is tested against the row group's Bloom filter
# and row groups that cannot hold it are not read.
BLOOM_COLUMNS = ["quad_id", "context_id", "subject_id", "predicate_id", "object_id"]

_WRITE_OPTIONS = {
    # Spark's committer writes _SUCCESS last; a version without it is ignored.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "compression": "zstd",
}
# Filters take megabytes whatever the rows, so only full rewrites carry them.
_BLOOM_OPTIONS = {f"parquet.bloom.filter.enabled#{c}": "true" for c in BLOOM_COLUMNS}


class StoreFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # -- versions -----------------------------------------------------------
    def _version_path(self, n: int) -> str:
        return fs.join(self.path, f"v{n:08d}")

    def versions(self) -> list[tuple[int, bool]]:
        """(number, complete) for every version folder, oldest first."""
        whole = set(fs.complete_dirs(self.spark, self.path))
        return sorted((int(m[1]), m[0] in whole) for m in map(_VERSION.match, fs.list_dirs(self.spark, self.path)) if m)

    def current(self) -> int | None:
        """The newest complete version, or None when nothing is saved yet."""
        return max((n for n, complete in self.versions() if complete), default=None)

    def older_versions(self) -> list[str]:
        """Paths of complete versions older than the current one, for their
        owner to delete when they are no longer wanted."""
        cur = self.current()
        return [self._version_path(n) for n, ok in self.versions() if ok and cur and n < cur]

    def version_files(self, n: int | None = None) -> list[str]:
        n = self.current() if n is None else n
        return [] if n is None else fs.list_files(self.spark, self._version_path(n))

    def _manifest(self, n: int) -> tuple[int | None, set[str]]:
        """The version that a version was rewritten from, if any, and the deltas that it holds."""
        origin, *deltas = fs.read_lines(self.spark, f"{self._version_path(n)}.manifest")
        return int(origin) if origin else None, set(deltas)

    def _new_version(self, stored: DataFrame, deltas: set[str], origin: int | None = None, indexed: bool = False) -> int:
        """Write a version that holds ``deltas``; the manifest comes first and takes the number."""
        n = max((n for n, _ in self.versions()), default=0) + 1
        while not fs.write_lines(self.spark, f"{self._version_path(n)}.manifest", [str(origin or ""), *sorted(deltas)]):
            n += 1
        self._write(stored, self._version_path(n), indexed)
        return n

    # -- reading ------------------------------------------------------------
    def _saved(self, n: int | None) -> DataFrame:
        if n is None:
            return self.spark.createDataFrame([], STORED)
        return self.spark.read.schema(STORED).parquet(self._version_path(n))

    def _deltas(self) -> set[str]:
        """Names of all complete deltas."""
        return {d for d in fs.complete_dirs(self.spark, fs.join(self.path, "deltas")) if _DELTA.match(d)}

    def _delta_rows(self, names: set[str]) -> DataFrame:
        """The quads of deltas with the number of each and what it does, in one scan."""
        if not names:
            return self.spark.createDataFrame([], _DELTA_ROWS)
        return self.spark.read.schema(_DELTA_ROWS).parquet(*(fs.join(self.path, "deltas", d) for d in sorted(names)))

    def _with_deltas(self, n: int | None, names: set[str]) -> DataFrame:
        stored = self._saved(n)
        if not names:
            return stored
        decided = decide(self._delta_rows(names).withColumnRenamed("delta", "seq"))
        added = encode_unchecked(decided.where(F.col("op") == ADD))
        return stored.join(decided.select(*KEY), KEY, "left_anti").select(*stored.columns).unionByName(added)

    def _now(self) -> tuple[int | None, set[str]]:
        """The current version and the deltas to apply to it. The version is looked up first: what it
        holds was complete before it, so a delta is never missed."""
        cur = self.current()
        return cur, self._deltas() - (self._manifest(cur)[1] if cur else set())

    def read_stored(self, version: int | None = None) -> DataFrame:
        """The stored rows: those of now, or those of a version as it was saved. An empty
        frame with the fixed schema when nothing is saved yet."""
        return self._with_deltas(*self._now()) if version is None else self._saved(version)

    def open(self, version: int | None = None) -> QuadStore:
        """The saved store; patterns on it also compare the stored term ids."""
        return QuadStore(self.read_stored(version), ids=True)

    def scan(self) -> DataFrame:
        """Every quad of the store, five columns, no ids."""
        return self.read_stored().select(*KEY)

    # -- what changed ---------------------------------------------------------
    def diff(self, old: int, new: int) -> DataFrame:
        """op and quad of each difference between two versions: the calls that turn ``old`` into ``new``.

        Where the newer version was rewritten from the older one, what they share is skipped: only the
        deltas folded in between are read and looked up in the older one. Otherwise the versions meet by
        two 64-bit numbers for each quad, and terms are read only for the quads that differ.
        """
        origin = new
        while origin is not None and origin > old:
            origin = self._manifest(origin)[0]
        if origin == old:
            decided = decide(self._delta_rows(self._manifest(new)[1] - self._manifest(old)[1]).withColumnRenamed("delta", "seq"))
            held = self._saved(old).select(*KEY).join(decided.select(*KEY), KEY, "left_semi").withColumn("held", F.lit(True))
            return (decided.join(held, KEY, "left")
                    .where((F.col("op") == ADD) == F.col("held").isNull()).select("op", *KEY))
        # The second number guards against two quads with one id.
        check = F.xxhash64("flavor", "context_id", "subject_id", "predicate_id", "object_id").alias("check")
        sides = {op: self._saved(n).select("quad_id", check, *KEY) for op, n in ((REMOVE, old), (ADD, new))}
        ids = [side.select("quad_id", "check", F.lit(op).alias("op")) for op, side in sides.items()]
        changed = (ids[0].unionByName(ids[1]).groupBy("quad_id", "check")
                   .agg(F.min("op").alias("op"), F.max("op").alias("last")).where("op = last").drop("last"))
        found = [side.join(changed.where(F.col("op") == op), ["quad_id", "check"], "left_semi")
                 .select(F.lit(op).alias("op"), *KEY).distinct() for op, side in sides.items()]
        return found[0].unionByName(found[1])

    def history(self, since: int | None = None) -> DataFrame:
        """The quad, delta and op of each change that a delta made to the store.

        A delta touches a quad when the store holds it before and not after, or the reverse. Deltas
        that ``since`` (default: the current version) holds are left out; a save in between, which
        replaces the whole store, is not a delta. A quad has at most one row for each delta.
        """
        since = self.current() if since is None else since
        rows = self._delta_rows(self._deltas() - (self._manifest(since)[1] if since else set()))
        calls = rows.groupBy(*KEY, "delta").agg(F.max("op").alias("op"))  # a removal wins
        held = self._saved(since).select(*KEY).join(rows.select(*KEY), KEY, "left_semi").distinct().withColumn("held", F.lit(ADD))
        before = F.coalesce(F.lag("op").over(Window.partitionBy(*KEY).orderBy("delta")), "held", F.lit(REMOVE))
        return (calls.join(held, KEY, "left").withColumn("before", before)
                .where("op <> before").select(*KEY, "delta", "op"))

    # -- writing ------------------------------------------------------------
    def _write(self, rows: DataFrame, target: str, indexed: bool = False) -> None:
        w = rows.write.mode("errorifexists")
        for k, v in (_WRITE_OPTIONS | (_BLOOM_OPTIONS if indexed else {})).items():
            w = w.option(k, v)
        w.parquet(target)

    def save(self, quads: DataFrame, files: int | None = None,
             order: list[str] | None = None) -> int:
        """Write ``quads`` (a set of quads) as a new version; returns its number.

        The write lands in a folder no reader uses until Spark's job commit
        marks it complete, so it lands whole or not at all. It replaces what the
        store holds when it begins; deltas written since then stay. With ``files``
        the rows are hash-partitioned on the quad id into that many files,
        which leaves the work that produces ``quads`` at full parallelism
        and gives a retried task the same rows.
        """
        stored = encode_unchecked(quads.select(*KEY))
        if files is not None:
            stored = stored.repartition(int(files), "quad_id")
        return self._new_version(stored.sortWithinPartitions(*(order or DEFAULT_ORDER)), self._deltas())

    def append(self, quads: DataFrame) -> None:
        """Add the quads not yet stored (or save a first version). Safe to retry: quads already there are skipped."""
        incoming = quads.select(*KEY).where(no_null_terms(quads)).distinct()
        if self.current() is None:
            self.save(incoming)
        else:
            self._write_delta(absent_from(incoming, self.scan()), ADD)

    def _write_delta(self, quads: DataFrame, op: str) -> None:
        if self.current() is None:
            self.clear()
        taken = map(_DELTA.match, fs.list_dirs(self.spark, fs.join(self.path, "deltas")))
        n = max((int(m[1]) for m in taken if m), default=0) + 1
        rows = quads.select(*KEY, F.lit(n).alias("delta"), F.lit(op).alias("op"))
        self._write(rows, fs.join(self.path, "deltas", f"d{n:08d}-{uuid.uuid4().hex[:12]}"))

    def add_delta(self, quads: DataFrame) -> None:
        """Add quads without reading the store; repeats are collapsed on reading."""
        self._write_delta(quads.where(no_null_terms(quads)), ADD)

    def remove(self, quads: DataFrame) -> None:
        """Remove exact quads without rewriting the store. Absent quads and rows
        with a null term remove nothing; a failed removal changes nothing."""
        self._write_delta(quads.where(no_null_terms(quads)).select(*KEY).distinct(), REMOVE)

    def clear(self) -> int:
        """Save an empty version: the store stays usable with its schema."""
        return self.save(self.spark.createDataFrame([], STORED).select(*KEY))

    # -- maintenance --------------------------------------------------------
    def target_files(self, file_bytes: int = TARGET_FILE_BYTES) -> int:
        """Number of files of about ``file_bytes`` that hold the current version and its deltas."""
        cur, deltas = self._now()
        paths = [self._version_path(cur)] if cur else []
        size = sum(fs.total_bytes(self.spark, p) for p in [*paths, *(fs.join(self.path, "deltas", d) for d in deltas)])
        return max(1, -(-size // int(file_bytes)))

    def _rewrite(self, arrange) -> int:
        """A new version of the same contents, as ``arrange`` lays them out."""
        cur, deltas = self._now()
        held = self._manifest(cur)[1] if cur else set()
        return self._new_version(arrange(self._with_deltas(cur, deltas)), held | deltas, cur, indexed=True)

    def compact(self, files: int | None = None) -> int:
        """Rewrite the store into at most ``files`` files (default:
        files of about 256 MB) as a new version; contents unchanged, older
        versions kept. Partitions are merged without a shuffle. Adds and removals may go on meanwhile."""
        files = int(files or self.target_files())
        return self._rewrite(lambda stored: stored.coalesce(files).sortWithinPartitions(*DEFAULT_ORDER))

    def cluster(self, by: str, files: int | None = None) -> int:
        """Rewrite the current version clustered for one access path (one of
        ``ACCESS_PATHS``) as a new version.

        Rows are range-partitioned on the path's columns followed by the
        rest of the quad key, then sorted within each file, so files hold
        disjoint ranges of the clustering terms and a bound pattern on them
        reads few files. The trailing key columns split a hot term (one
        context holding a third of the rows) across several files instead of
        one oversized task.
        """
        if by not in ACCESS_PATHS:
            raise ValueError(f"unknown access path {by!r}; use one of {sorted(ACCESS_PATHS)}")
        files = files or self.target_files()
        lead = ACCESS_PATHS[by]
        order = lead + [c for c in KEY if c not in lead]
        return self._rewrite(lambda stored: stored.repartitionByRange(int(files), *[F.col(c) for c in order])
                             .sortWithinPartitions(*order))

    def analyze(self) -> DataFrame:
        """Column statistics of the current version (see ``counts.analyze``)."""
        return _counts.analyze(self.scan())
