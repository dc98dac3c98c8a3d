"""Raw (Bronze) tables: names, column order and string widths.

Raw tables live as Parquet under one folder, one ``<name>.parquet`` entry per
table. Reads go through :func:`read_raw` so that Catalyst sees a plain
Parquet scan and can prune columns and push filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TABLES = (
    "patients",
    "admissions",
    "diagnoses_icd",
    "d_icd_diagnoses",
    "labevents",
    "d_labitems",
    "icustays",
    "d_items",
)

_L, _D, _S, _TS, _DATE = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


# Column order and types of the eight raw tables, as the load files carry them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("subject_id", _L), ("gender", _S), ("anchor_age", _L), ("anchor_year", _L), ("anchor_year_group", _S), ("dod", _DATE)
    ),
    "admissions": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("admittime", _TS), ("dischtime", _TS), ("deathtime", _TS),
        ("admission_type", _S), ("admit_provider_id", _S), ("admission_location", _S), ("discharge_location", _S),
        ("insurance", _S), ("language", _S), ("marital_status", _S), ("race", _S), ("edregtime", _TS),
        ("edouttime", _TS), ("hospital_expire_flag", _L),
    ),
    "diagnoses_icd": _schema(("subject_id", _L), ("hadm_id", _L), ("seq_num", _L), ("icd_code", _S), ("icd_version", _L)),
    "d_icd_diagnoses": _schema(("icd_code", _S), ("icd_version", _L), ("long_title", _S)),
    "labevents": _schema(
        ("labevent_id", _L), ("subject_id", _L), ("hadm_id", _L), ("specimen_id", _L), ("itemid", _L),
        ("charttime", _TS), ("storetime", _TS), ("value", _S), ("valuenum", _D), ("valueuom", _S),
        ("ref_range_lower", _D), ("ref_range_upper", _D), ("flag", _S), ("priority", _S), ("comments", _S),
        ("order_provider_id", _S),
    ),
    "d_labitems": _schema(("itemid", _L), ("label", _S), ("fluid", _S), ("category", _S)),
    "icustays": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("first_careunit", _S), ("last_careunit", _S),
        ("intime", _TS), ("outtime", _TS), ("los", _D),
    ),
    "d_items": _schema(
        ("itemid", _L), ("label", _S), ("abbreviation", _S), ("linksto", _S), ("category", _S), ("unitname", _S),
        ("param_type", _S), ("lownormalvalue", _D), ("highnormalvalue", _D),
    ),
}

# Maximum character length of each text column of the raw tables.
RAW_WIDTHS: dict[str, dict[str, int]] = {
    "patients": {"gender": 1, "anchor_year_group": 20},
    "admissions": {
        "admission_type": 100, "admit_provider_id": 20, "admission_location": 100, "discharge_location": 100,
        "insurance": 30, "language": 50, "marital_status": 30, "race": 100,
    },
    "diagnoses_icd": {"icd_code": 10},
    "d_icd_diagnoses": {"icd_code": 10, "long_title": 300},
    "labevents": {"value": 200, "valueuom": 50, "flag": 10, "priority": 10, "comments": 600, "order_provider_id": 50},
    "d_labitems": {"label": 100, "fluid": 50, "category": 50},
    "icustays": {"first_careunit": 50, "last_careunit": 50},
    "d_items": {
        "label": 200, "abbreviation": 100, "linksto": 50, "category": 50, "unitname": 50, "param_type": 30,
    },
}

LABEVENTS_SCHEMA = RAW_SCHEMAS["labevents"]
LABEVENTS_COLUMNS = [f.name for f in LABEVENTS_SCHEMA.fields]
LABEVENTS_WIDTHS = RAW_WIDTHS["labevents"]

LAB_FILE_DROPS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scans one raw table of ``data_dir``."""
    return spark.read.parquet(raw_path(data_dir, name))


class RawTables:
    """The raw tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)
