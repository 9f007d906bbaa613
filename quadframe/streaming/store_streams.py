"""Structured Streaming jobs that keep a saved store up to date.

All three run ``foreachBatch`` with a checkpoint, so a stopped query restarts
where it left off, and each is written so that a micro-batch Spark replays
after a failure has no further effect:

* :func:`start_add_stream` writes each batch's quads as a delta of a store
  folder, at the cost of the batch alone; the store collapses repeats when it
  is read and folds the deltas in when it is compacted.
* :func:`start_ingest_stream` does the same for raw records, after validating
  them; rejected records go to a quarantine folder, which
  :func:`quarantined` reads as one row per record however often it came.
* :func:`start_change_stream` applies ordered add and remove calls that may
  arrive late or twice. Each batch's per-quad decision (the call with the
  highest ``seq``, a remove winning a tie) is written to a decision log. Taking the maximum is associative, commutative and
  idempotent, so the store, :func:`store_with_changes`, equals the batch
  result whatever the arrival order, batch boundaries or replays, and a late
  call with a lower ``seq`` never overrides a higher one. The log grows with
  the stream, not with the store; :func:`compact_decisions` folds it into a
  snapshot so reads stay bounded.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadframe.operators import changes as ch
from quadframe.operators import ingest as ing
from quadframe.schema import KEY
from quadframe.sources import fs
from quadframe.sources.folder import StoreFolder

_BATCH = re.compile(r"^b-[0-9a-f]+$")
_SNAP = re.compile(r"^snap(\d{12})-[0-9a-f]+$")

DECISIONS = "flavor INT, context STRING, subject STRING, predicate STRING, object STRING, " \
            "seq BIGINT, op STRING"
QUARANTINE = "rec_id BIGINT, reason STRING"


def _start(stream: DataFrame, fn, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.queryName(f"{name}-{uuid.uuid4().hex[:8]}").start()


# -- adds ----------------------------------------------------------------------

def start_add_stream(quads: DataFrame, folder: StoreFolder, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of quads (five quad columns) to ``folder``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    processes what is available now and stops.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        folder.add_delta(df)

    return _start(quads, batch, checkpoint, trigger, "add-quads")


# -- raw records -----------------------------------------------------------------

def quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Every rejected record once, with the first rule it breaks."""
    if not fs.list_files(spark, path):
        return spark.createDataFrame([], QUARANTINE)
    return spark.read.schema(QUARANTINE).parquet(path).distinct()


def ingest_batch(raw: DataFrame, folder: StoreFolder, quarantine: str) -> None:
    """Load one batch of raw records: valid quads into the store, rejected
    records into quarantine. Loading a batch again changes nothing."""
    tagged = ing.with_reason(raw).persist()
    try:
        (tagged.where(F.col("reason").isNotNull()).select("rec_id", "reason")
         .write.mode("append").parquet(quarantine))
        folder.add_delta(ing.valid_quads(tagged.drop("reason")))
    finally:
        tagged.unpersist()


def start_ingest_stream(raw: DataFrame, folder: StoreFolder, quarantine: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Ingest a stream of raw quad records into ``folder``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        ingest_batch(df, folder, quarantine)

    return _start(raw, batch, checkpoint, trigger, "ingest-quads")


# -- change calls ----------------------------------------------------------------

class DecisionLog:
    """Decisions of one or more change streams, a folder for each micro-batch:
    ``<path>/b-<tag>/``. Snapshots, ``<path>/snap<number>-<tag>/``, fold folders
    together and list them in ``<path>/covers<number>-<tag>/``, written first. A
    folder counts once it has ``_SUCCESS``. Every micro-batch is recorded, also
    a replayed one: the highest call decides, so a repeat changes nothing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        fs.mkdirs(spark, self.path)

    def write_batch(self, changes: DataFrame) -> None:
        """Record one micro-batch's decisions."""
        target = fs.join(self.path, f"b-{uuid.uuid4().hex}")
        ch.decide(changes).select(*KEY, "seq", "op").write.mode("errorifexists").parquet(target)

    def _complete(self, name: str) -> bool:
        return fs.exists(self.spark, fs.join(self.path, name, "_SUCCESS"))

    def _parts(self) -> tuple[int, str | None, list[str]]:
        """Number and name of the newest snapshot, and the batches it does not cover."""
        names = fs.list_dirs(self.spark, self.path)
        snaps = sorted((n for n in names if _SNAP.match(n) and self._complete(n)), reverse=True)
        covered: set[str] = set()
        if snaps:
            listed = self.spark.read.text(fs.join(self.path, snaps[0].replace("snap", "covers", 1)))
            covered = {r[0] for r in listed.collect()}  # names of folders, not of quads
        later = [n for n in names if _BATCH.match(n) and n not in covered and self._complete(n)]
        return (int(_SNAP.match(snaps[0])[1]), snaps[0], later) if snaps else (0, None, later)

    def decisions(self) -> DataFrame:
        """Per quad: the deciding ``seq`` and ``op`` over every recorded call."""
        return self._decisions(*self._parts()[1:])

    def _decisions(self, snap: str | None, later: list[str]) -> DataFrame:
        paths = [fs.join(self.path, n) for n in [*([snap] if snap else []), *later]]
        if not paths:
            return self.spark.createDataFrame([], DECISIONS)
        return ch.decide(self.spark.read.schema(DECISIONS).parquet(*paths))

    def compact(self) -> int:
        """Fold the newest snapshot and the batches since into a new snapshot;
        returns its number, or that of the newest one when nothing is new.
        Older folders stay for their owner to delete."""
        number, snap, later = self._parts()
        if not later:
            return number
        tag = f"{number + 1:012d}-{uuid.uuid4().hex[:12]}"
        folded = [n for n in fs.list_dirs(self.spark, self.path) if _BATCH.match(n)] if snap else later
        if snap:
            old = self.spark.read.text(fs.join(self.path, snap.replace("snap", "covers", 1)))
            folded = sorted({r[0] for r in old.collect()} & set(folded) | set(later))
        self.spark.createDataFrame([(n,) for n in folded], "value STRING").coalesce(1) \
            .write.text(fs.join(self.path, f"covers{tag}"))
        self._decisions(snap, later).write.mode("errorifexists").parquet(fs.join(self.path, f"snap{tag}"))
        return number + 1


def start_change_stream(changes: DataFrame, log: DecisionLog, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Record a stream of add and remove calls in ``log``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        log.write_batch(df)

    return _start(changes, batch, checkpoint, trigger, "change-log")


def store_with_changes(base: DataFrame, log: DecisionLog) -> DataFrame:
    """The store ``base`` with every call recorded so far applied."""
    return ch.apply_decisions(base, log.decisions())


def compact_decisions(log: DecisionLog) -> int:
    return log.compact()


class LiveStore:
    """A saved store that streams of change calls keep up to date, and that can be compacted meanwhile.

    The calls' decisions are recorded beside the saved versions and applied on reading. A compaction folds
    those of the moment into a new version, but keeps them: a decision applied twice changes nothing, and
    a late call must still meet the higher one that it can't override. So calls may be recorded before,
    during and after a compaction, and a failed compaction leaves all as it was.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = StoreFolder(spark, fs.join(path, "store"))
        self.log = DecisionLog(spark, fs.join(path, "calls"))

    def start(self, changes: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Apply a stream of add and remove calls."""
        return start_change_stream(changes, self.log, checkpoint, trigger)

    def scan(self) -> DataFrame:
        """Every quad after all calls recorded so far. The saved version is looked up before the
        decisions, so it never holds one that is missing among them."""
        saved = self.folder.scan()
        return store_with_changes(saved, self.log)

    def compact(self, files: int | None = None) -> int:
        """Write a new version, of about 256 MB a file unless ``files`` is given, and fold the recorded decisions into one table."""
        self.log.compact()
        return self.folder.save(self.scan(), files or self.folder.target_files())
