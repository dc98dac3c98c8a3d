"""Staged files on shared storage, read into the lab-file drop shape.

A stage folder receives CSV files (plain or gzip) over time. Reading each
file whole, with its path and modification time, gives rows of
(path, arrived_at, body): the same shape as the lab-file drop table, so the
batch loader and the streams parse files from either source the same way.
Each file is one row, so files are spread over tasks as the reader splits
the folder listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_drops(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("value").alias("body"),
    )


def read_staged_files(spark: SparkSession, stage_dir: str, glob: str | None = None) -> DataFrame:
    """Every file under ``stage_dir`` (recursively) as one (path, arrived_at, body) row."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _as_drops(reader.text(stage_dir, wholetext=True))


def stream_staged_files(spark: SparkSession, stage_dir: str, max_files: int | None = None) -> DataFrame:
    """Files arriving under ``stage_dir`` as a stream of (path, arrived_at, body) rows."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _as_drops(reader.text(stage_dir, wholetext=True))


CORRUPT_COLUMN = "_corrupt_record"


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Positional CSV scan with a header line per file, optional quotes and quoted line breaks.

    Rows that do not fit the schema keep their raw text in ``_corrupt_record``
    (null for good rows); see :func:`split_malformed`.
    """
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType())])
    return (
        spark.read.schema(with_corrupt)
        .options(header="true", quote='"', escape='"', multiLine="true", lineSep="\n", mode="PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def split_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows without the corrupt column, rejected raw records) of a typed CSV scan.

    The scan is cached once so both sides come from the same parse (a scan
    that only reads the corrupt column would otherwise parse differently).
    """
    parsed = parsed.cache()
    good = parsed.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    bad = parsed.where(F.col(CORRUPT_COLUMN).isNotNull()).select(F.col(CORRUPT_COLUMN).alias("raw"))
    return good, bad


def load_matching_files(spark: SparkSession, stage_dir: str, pattern: str, table: str) -> DataFrame:
    """Records of the staged files whose full path matches ``pattern``, typed as raw ``table``.

    Returns every record with path, arrived_at, record_no, raw text, the
    typed columns and ``accepted``; see :mod:`icuflow.sources.lab_files` for
    the record format and the accept rule.
    """
    from icuflow.sources.lab_files import parse_staged_files

    return parse_staged_files(read_staged_files(spark, stage_dir), table, pattern)
