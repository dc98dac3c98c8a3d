"""CSV export with a header line and reading CSV back by header name.

Exports quote a field only when it needs it, double inner quotes, write
null as an empty field and keep leading and trailing spaces; line breaks
inside a field are kept inside quotes.
Reading back takes every field as text, so values round-trip exactly.
Spark writes one part file (each with its header) per task, so exports of
any size are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "sep": ","}


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Writes text columns as CSV under ``path`` and returns the export read back."""
    rows.write.mode("overwrite").options(
        **CSV_OPTIONS,
        nullValue="",
        emptyValue='""',
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    ).csv(path)
    return read_named_csv(rows.sparkSession, path)


def read_named_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV scan addressed by header name, every field a string, quoted line breaks allowed."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true", inferSchema="false", mode="PERMISSIVE").csv(path)
