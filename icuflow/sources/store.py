"""Layered table store: Parquet tables under ``<root>/<layer>/<name>``.

Every Silver and Gold table is rebuilt whole. Each build of a table is written
to a folder of its own and becomes the current one once it is complete, so
results that read an earlier build stay valid and builds may run side by side.
Earlier builds are kept until their owner removes them. Roots are shared
storage on a cluster (the warehouse folder by default).
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OUTPUT_DIR_KEY = "spark.icuflow.outputDir"
BUILD_PREFIX = "build-"


def default_output_root(spark: SparkSession) -> str:
    """The store root: ``spark.icuflow.outputDir`` if set, else under the warehouse folder."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/icuflow"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, stable across applications.

    This is the configured ``spark.checkpoint.dir`` itself: the folder that
    ``SparkContext.getCheckpointDir`` reports has a random per-application
    subfolder appended, and a stream restarted in a new application must
    find its earlier checkpoint. Without any setting, a folder under the
    store root is used.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    return f"{default_output_root(spark)}/_checkpoints"


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one before anything is written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class TableStore:
    """Reads and replaces whole tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._temporary: dict[str, str] = {}

    @classmethod
    def default(cls, spark: SparkSession) -> "TableStore":
        return cls(spark, default_output_root(spark))

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """The store of the layers built from one raw folder.

        Each raw folder gets its own root (named after the folder plus a short
        hash of its full path), so builds over different inputs never replace
        each other's tables.
        """
        name = data_dir.rstrip("/").rsplit("/", 1)[-1] or "root"
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:8]
        return cls(spark, f"{default_output_root(spark)}/{name}-{digest}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def replace(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Writes ``df`` as the table's current build and returns a scan of that build."""
        path = self.next_path(layer, name)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def next_path(self, layer: str, name: str) -> str:
        """A new folder for a build of the table, current once a write to it completes."""
        return f"{self.path(layer, name)}/{BUILD_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def replace_temporary(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """As :meth:`replace`, for a table read only until the next one: deletes the build that this store wrote before."""
        folder = self.path(layer, name)
        if folder in self._temporary:
            path, fs = self._file_system(self._temporary.pop(folder))
            fs.delete(path, True)
        stored = self.replace(df, layer, name)
        self._temporary[folder] = self.current_path(layer, name)
        return stored

    def current_path(self, layer: str, name: str) -> str:
        """Folder of the latest complete build, or the table's own folder if it is not written in builds."""
        folder = self.path(layer, name)
        path, fs = self._file_system(folder)
        builds = [s.getPath() for s in fs.listStatus(path)] if fs.exists(path) else []
        builds = [b for b in builds if b.getName().startswith(BUILD_PREFIX)]
        complete = [b.getName() for b in builds if fs.exists(self._hadoop_path(f"{b}/_SUCCESS"))]
        return f"{folder}/{max(complete)}" if complete else folder

    def folders(self, path: str) -> list[str]:
        """Names of what a folder holds; none if it does not exist."""
        path, fs = self._file_system(path)
        return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []

    def _hadoop_path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _file_system(self, path: str):
        """The path and its file system, as Hadoop objects."""
        path = self._hadoop_path(path)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        df.write.mode("append").parquet(self.path(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current_path(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        """True when the table has been written and can be scanned."""
        try:
            self.read(layer, name).schema
        except AnalysisException:
            return False
        return True
