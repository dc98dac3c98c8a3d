"""Stream sources, sinks and run helpers.

Streams of staged files keep a record of the files they have loaded beside
their output (:class:`FileLoads`), so neither a restart nor a lost checkpoint
loads a file twice or skips one.

Streams with state write each micro-batch into its own ``batch_id=N``
partition of a change log. Spark replays a batch with the same id after a
failure, so a replay rewrites exactly its own partition. A change log belongs
to one checkpoint: without the state in it, the log could not be continued, so
a new checkpoint starts a new log.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuflow.sources.store import TableStore, checkpoint_root, read_or_empty

BATCH_ID = "batch_id"


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Streams the Parquet files of raw table ``name`` under ``data_dir``.

    The glob names exactly ``<name>.parquet``, whether that is one file or a
    folder of files that keeps growing.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch as partition ``batch_id`` of the table at ``path``."""
    (
        df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(path)
    )


class FileLoads:
    """The staged files that a stream has loaded, and the rows they gave.

    Every load writes its rows under a ``load_id`` of its own and then, in a
    single file, the names of the files it took. Only that makes its rows count:
    what an interrupted load left behind is never read, and its files are
    loaded again.
    """

    def __init__(self, spark: SparkSession, paths: "StreamPaths"):
        self.spark = spark
        self.paths = paths

    def files(self) -> DataFrame:
        """Loaded files: path and load_id."""
        return read_or_empty(self.spark, self.paths.table("loaded_files"), "path string, load_id string")

    def rows(self, name: str, schema: str) -> DataFrame:
        """Rows of an output table that completed loads wrote."""
        written = read_or_empty(self.spark, self.paths.table(name), f"{schema}, load_id string")
        return written.join(self.files().select("load_id").distinct(), "load_id", "left_semi").drop("load_id")

    def load_new(self, visible: DataFrame, outputs: Callable[[DataFrame], dict[str, DataFrame]], at_once: int | None = None) -> None:
        """Loads the visible files (path, arrived_at, body) that are not loaded yet, in order of arrival and then of path.

        ``outputs`` turns some files into rows for each output table. With
        ``at_once``, so many files are loaded at a time.
        """
        while True:
            new = visible.join(self.files(), "path", "left_anti")
            if at_once:
                first = new.select("path", "arrived_at").orderBy("arrived_at", "path").limit(at_once)
                new = new.join(first.select("path"), "path", "left_semi")
            if new.isEmpty():
                return
            load_id = uuid.uuid4().hex
            for name, rows in outputs(new).items():
                rows.write.parquet(f"{self.paths.table(name)}/load_id={load_id}")
            taken = new.select("path", F.lit(load_id).alias("load_id"))
            taken.coalesce(1).write.mode("append").parquet(self.paths.table("loaded_files"))


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest batch that touched each key: the current state of a change log."""
    latest = changes.groupBy(*keys).agg(F.max(BATCH_ID).alias(BATCH_ID))
    return changes.join(latest, [*keys, BATCH_ID], "left_semi").drop(BATCH_ID)


def run_id(*parts: str) -> str:
    """Short stable id of a job's inputs, so separate inputs keep separate state."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


class StreamPaths:
    """Output and checkpoint folders of one streaming job over one input folder.

    The checkpoint key covers the job, the input and the output location:
    a stream resumes only against the outputs its checkpoint describes, and
    a new output location starts from the beginning of the input.
    """

    def __init__(self, spark: SparkSession, job: str, data_dir: str, store: TableStore | None = None, checkpoint: str | None = None):
        self.store = store or TableStore.for_input(spark, data_dir)
        self.root = self.store.path("streams", f"{job}/{run_id(job, data_dir)}")
        self.checkpoint = checkpoint or f"{checkpoint_root(spark)}/{job}/{run_id(job, data_dir, self.root)}"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def change_log(self) -> str:
        """Folder of the change log that belongs to the present checkpoint, or of a new one if there is no checkpoint."""
        logs = [int(name.rsplit("-", 1)[1]) for name in self.store.folders(self.root) if re.fullmatch(r"changes-\d+", name)]
        latest = max(logs, default=0)
        return self.table(f"changes-{latest if self.store.folders(self.checkpoint) else latest + 1}")


def run_to_end(writer, continuous: str | None = None):
    """Starts a stream writer once over all available input, or every ``continuous`` interval."""
    if continuous:
        return writer.trigger(processingTime=continuous).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


SNAPSHOT_ID = "snapshot_id"
DEFAULT_SNAPSHOT_EVERY = 50


def _snapshot_path(changes_path: str) -> str:
    return f"{changes_path.rstrip('/')}_snapshots"


def read_current(spark: SparkSession, changes_path: str, keys: list[str]) -> DataFrame:
    """Current state of a change log: per key, the rows of the latest batch that touched it.

    Starts from the latest snapshot, when there is one, and reads only the
    batch partitions written after it (both reads are pruned by partition).
    """
    changes = spark.read.parquet(changes_path)
    try:
        snapshots = spark.read.parquet(_snapshot_path(changes_path))
    except AnalysisException:
        return latest_per_key(changes, keys)
    latest = snapshots.agg(F.max(SNAPSHOT_ID)).first()[0]
    if latest is None:
        return latest_per_key(changes, keys)
    base = snapshots.where(F.col(SNAPSHOT_ID) == latest).drop(SNAPSHOT_ID).withColumn(BATCH_ID, F.lit(latest).cast("bigint"))
    recent = changes.where(F.col(BATCH_ID) > latest)
    return latest_per_key(base.unionByName(recent), keys)


def snapshot_if_due(spark: SparkSession, changes_path: str, keys: list[str], batch_id: int, every: int) -> None:
    """After batch ``batch_id``, writes the whole current state as snapshot ``batch_id`` every ``every`` batches."""
    if every <= 0 or batch_id <= 0 or batch_id % every:
        return
    current = read_current(spark, changes_path, keys)
    (
        current.withColumn(SNAPSHOT_ID, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_ID)
        .parquet(_snapshot_path(changes_path))
    )
