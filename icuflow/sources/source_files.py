"""Load of the eight raw tables from the compressed CSV files they are delivered in.

Each file is read once, as a stream of records, so its size does not matter. A
record is accepted if it has exactly its table's columns, every field converts
to its column's type, and no text exceeds its column's width. The others are
kept beside the accepted ones with their file and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuflow.sources.bronze import RAW_SCHEMAS, RAW_TABLES, RawTables
from icuflow.sources.conform import CONFORMS, conform_to_schema
from icuflow.sources.stage import CORRUPT_COLUMN, read_typed_csv
from icuflow.sources.store import TableStore

BRONZE = "bronze"
#: Where a delivery holds each table: a file, or a folder of files with one header line each.
SOURCE_FILES = {
    "patients": "hosp/patients.csv.gz",
    "admissions": "hosp/admissions.csv.gz",
    "diagnoses_icd": "hosp/diagnoses_icd.csv.gz",
    "d_icd_diagnoses": "hosp/d_icd_diagnoses.csv.gz",
    "labevents": "hosp/labevents.csv.gz",
    "d_labitems": "hosp/d_labitems.csv.gz",
    "icustays": "icu/icustays.csv.gz",
    "d_items": "icu/d_items.csv.gz",
}
ACCEPTED = "accepted"
#: Set for rejected records only.
ORIGIN = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("record", T.StringType())])


def parse_source_records(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Every record of the table's files: its columns, then source_file and record (null if accepted), and accepted (1 or 0).

    The record's text is as delivered where its number of fields is wrong, and
    written anew from its fields otherwise.
    """
    columns = RAW_SCHEMAS[table].fieldNames()
    texts = T.StructType([T.StructField(column, T.StringType()) for column in columns])
    records = read_typed_csv(spark, path, texts).select(
        "*", F.col("_metadata.file_path").alias("source_file"), F.struct(*columns).alias("_fields")
    )
    typed = conform_to_schema(records, table, keep=("source_file", "_fields", CORRUPT_COLUMN), exact=True)
    accepted = F.col(CONFORMS) & F.col(CORRUPT_COLUMN).isNull()
    as_written = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    record = F.coalesce(F.col(CORRUPT_COLUMN), F.to_csv("_fields", as_written))
    return typed.select(
        *columns, F.when(~accepted, F.col("source_file")).alias("source_file"), F.when(~accepted, record).alias("record"),
        accepted.cast("int").alias(ACCEPTED),
    )


class LoadedTables(RawTables):
    """The raw tables as loaded from source files; rejected records stay out."""

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.path(BRONZE, ""))
        self.store = store

    def records(self, name: str) -> DataFrame:
        """Accepted and rejected records of the latest load."""
        schema = T.StructType([*RAW_SCHEMAS[name].fields, *ORIGIN.fields, T.StructField(ACCEPTED, T.IntegerType())])
        return self.spark.read.schema(schema).parquet(self.store.current_path(BRONZE, name))

    def table(self, name: str) -> DataFrame:
        return self.records(name).where(F.col(ACCEPTED) == 1).select(*RAW_SCHEMAS[name].fieldNames())


def load_source_files(spark: SparkSession, source_dir: str, store: TableStore) -> LoadedTables:
    """Replaces the eight raw tables with the accepted records of the files under ``source_dir``.

    Each table is parsed and written in one pass, accepted and rejected records
    apart. Also writes ``source_file_rejects`` (table_name, source_file, record)
    and ``source_file_report`` (table_name, accepted, rejected).
    """
    loaded = LoadedTables(store)
    rejects, report = [], []
    for name in RAW_TABLES:
        parsed = parse_source_records(spark, f"{source_dir.rstrip('/')}/{SOURCE_FILES[name]}", name)
        parsed.write.partitionBy(ACCEPTED).parquet(store.next_path(BRONZE, name))
        records = loaded.records(name).withColumn("table_name", F.lit(name))
        rejects.append(records.where(F.col(ACCEPTED) == 0).select("table_name", "source_file", "record"))
        counts = [F.count_if(F.col(ACCEPTED) == flag).alias(column) for column, flag in (("accepted", 1), ("rejected", 0))]
        report.append(records.agg(*counts).select(F.lit(name).alias("table_name"), "accepted", "rejected"))
    for tables, name in ((rejects, "source_file_rejects"), (report, "source_file_report")):
        union = tables[0]
        for table in tables[1:]:
            union = union.unionAll(table)
        store.replace(union.coalesce(1), BRONZE, name)
    return loaded
