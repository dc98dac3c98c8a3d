"""Tolerant load of staged lab CSV files.

Staged files arrive as rows of (path, arrived_at, body). A file loads when
its path fully matches the load pattern (case-sensitive). Its first line is
a header; each following record is split, unquoted and typed with Spark's
own regular-expression and cast functions, so parsing runs inside the JVM
and each file is handled by whichever task holds its row. A record is
accepted only when it has exactly the 16 lab columns and every field
converts; all other records go to a quarantine with their file, position and
raw text, so nothing is silently dropped.

Record format: comma separators, LF line ends, optional double-quote
enclosure, doubled quotes inside quotes, commas and line breaks allowed
inside quotes, an empty field (quoted or not) is null, times are
'YYYY-MM-DD HH:MM:SS'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icuflow.sources.bronze import RAW_SCHEMAS, RAW_WIDTHS
from icuflow.sources.conform import typed_field

# Paths of this load's lab files; misnamed, upper-case and other tables' files do not match.
LAB_FILE_PATTERN = ".*labevents_part_.*"

_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r'[^,"\n]*+'
# One record and its line end: unquoted text or quoted sections (which may hold line breaks).
# A quote that never closes takes in the rest of the file.
RECORD_PATTERN = r'((?:[^"\n]++|' + _QUOTED + r')*+(?:"[\s\S]*(?=\n\z))?)\n'
# A record that is a comma-separated list of plain or fully quoted fields.
WELL_FORMED_PATTERN = r"^(?:" + _QUOTED + "|" + _PLAIN + r")(?:,(?:" + _QUOTED + "|" + _PLAIN + r"))*+\z"
# One field with the comma before it (a comma is prefixed to the record).
FIELD_PATTERN = r",(" + _QUOTED + r"|[^,\"]*+)"

RUN_EVERY = "15 minutes"


def matches_load_pattern(path: Column, pattern: str = LAB_FILE_PATTERN) -> Column:
    """True when the whole path matches the pattern, case-sensitively."""
    return path.rlike(f"^(?:{pattern})$")


def split_records(files: DataFrame) -> DataFrame:
    """One row per record after the header: path, arrived_at, record_no (1-based), raw text."""
    body = F.col("body")
    ended = F.when(body.endswith("\n"), body).otherwise(F.concat(body, F.lit("\n")))
    exploded = files.select(
        "path", "arrived_at", F.posexplode(F.regexp_extract_all(ended, F.lit(RECORD_PATTERN), 1)).alias("pos", "raw")
    )
    return exploded.where(F.col("pos") > 0).select(
        "path", "arrived_at", F.col("pos").cast("bigint").alias("record_no"), "raw"
    )


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), '""', '"')
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(value != "", value)


def parse_records(records: DataFrame, table: str = "labevents") -> DataFrame:
    """Typed columns of ``table`` for each record plus ``accepted``; keeps path, arrived_at, record_no, raw.

    Fields are unquoted by one lambda over the field array, and typing runs
    in a later projection, so each regular expression is evaluated once per
    record and the generated code stays small.
    """
    schema, widths = RAW_SCHEMAS[table], RAW_WIDTHS[table]
    columns = schema.fieldNames()
    raw = F.col("raw")
    fields = F.regexp_extract_all(F.concat(F.lit(","), raw), F.lit(FIELD_PATTERN), 1)
    shaped = records.select(
        "path", "arrived_at", "record_no", "raw", fields.alias("_fields")
    ).select(
        "path",
        "arrived_at",
        "record_no",
        "raw",
        F.when(
            raw.rlike(WELL_FORMED_PATTERN) & (F.size("_fields") == len(columns)),
            F.transform("_fields", _unquote),
        ).alias("_texts"),
    )
    typed = []
    oks = []
    for i, field in enumerate(schema.fields):
        value, ok = typed_field(F.col("_texts")[i], field.dataType, widths.get(field.name))
        typed.append(value.alias(field.name))
        oks.append(ok.alias(f"_ok{i}"))
    checked = shaped.select("path", "arrived_at", "record_no", "raw", "_texts", *typed, *oks)
    accepted = F.col("_texts").isNotNull()
    for i in range(len(columns)):
        accepted = accepted & F.col(f"_ok{i}")
    return checked.select(
        "path", "arrived_at", "record_no", "raw", *columns, F.coalesce(accepted, F.lit(False)).alias("accepted")
    )


def parse_staged_files(drops: DataFrame, table: str, pattern: str) -> DataFrame:
    """Every record of every staged file matching ``pattern``, typed as ``table`` and flagged."""
    files = drops.where(matches_load_pattern(F.col("path"), pattern))
    return parse_records(split_records(files), table)


def parse_lab_files(drops: DataFrame, pattern: str = LAB_FILE_PATTERN) -> DataFrame:
    """Every record of every lab file matching the load pattern, typed and flagged."""
    return parse_staged_files(drops, "labevents", pattern)


def accepted_rows(parsed: DataFrame, table: str, with_origin: bool = False) -> DataFrame:
    """Accepted records as rows of ``table``; optionally with path, arrived_at, record_no."""
    origin = ["path", "arrived_at", "record_no"] if with_origin else []
    return parsed.where(F.col("accepted")).select(*RAW_SCHEMAS[table].fieldNames(), *origin)


def accepted_labs(parsed: DataFrame, with_origin: bool = False) -> DataFrame:
    """Accepted records as lab rows (16 columns); optionally with path, arrived_at, record_no."""
    return accepted_rows(parsed, "labevents", with_origin)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: (path, record_no, raw) of each rejected record."""
    return parsed.where(~F.col("accepted")).select("path", "record_no", "raw")


def load_report(drops: DataFrame, parsed: DataFrame, pattern: str = LAB_FILE_PATTERN) -> DataFrame:
    """Per staged file: loaded flag and records, accepted, rejected (null when not loaded)."""
    counts = parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    files = drops.select("path", matches_load_pattern(F.col("path"), pattern).alias("_loaded"))
    joined = files.join(counts, "path", "left")
    zero = F.lit(0).cast("bigint")

    def count(c: str) -> Column:
        return F.when(F.col("_loaded"), F.coalesce(F.col(c), zero)).cast("bigint").alias(c)

    return joined.select(
        "path", F.col("_loaded").cast("int").alias("loaded"), count("records"), count("accepted"), count("rejected")
    )


def reports_by_run(drops: DataFrame, report: DataFrame) -> DataFrame:
    """The report's loaded files with run_at, the start of the run that loads each.

    Runs start every quarter hour and load what has arrived by then. Files
    without an arrival time are seen by no run.
    """
    arrived = drops.where("arrived_at IS NOT NULL").groupBy("path").agg(F.min("arrived_at").cast("timestamp_ntz").alias("_arrived"))
    arrived = arrived.withColumn("_quarter", F.window("_arrived", RUN_EVERY))
    run_at = F.when(F.col("_arrived") == F.col("_quarter.start"), F.col("_arrived")).otherwise(F.col("_quarter.end")).alias("run_at")
    return report.where("loaded = 1").join(arrived, "path").select(run_at, "path", "records", "accepted", "rejected")


def load_history(reports: DataFrame) -> DataFrame:
    """Per run: files loaded, files skipped because an earlier run loaded them, and record counts."""
    runs = reports.groupBy("run_at").agg(
        F.count(F.lit(1)).alias("files_loaded"), *[F.sum(c).alias(c) for c in ("records", "accepted", "rejected")]
    )
    earlier = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
    skipped = F.coalesce(F.sum("files_loaded").over(earlier), F.lit(0)).alias("files_skipped")
    return runs.select("run_at", "files_loaded", skipped, "records", "accepted", "rejected")
