"""Raw tables survive a CSV round trip through the stage loader; bad fields are caught."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuflow.sources import conform, stage
from icuflow.sources.bronze import RAW_SCHEMAS, RAW_TABLES
from icuflow.sources.export import export_csv
from tests.compare import spark_rows


def as_text(df):
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.simpleString() == "timestamp_ntz":
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        cols.append(c.cast("string").alias(field.name))
    return df.select(*cols)


def cut(df):
    return df.select(
        *[
            F.to_timestamp_ntz(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss")).alias(f.name)
            if f.dataType.simpleString() == "timestamp_ntz"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


@pytest.mark.parametrize("table", [t for t in RAW_TABLES if t != "labevents"])
def test_raw_tables_round_trip_through_stage_files(spark, tmp_path, data_root, table):
    original = spark.read.parquet(f"{data_root}/odd/{table}.parquet")
    export_csv(as_text(original), str(tmp_path / "stage" / f"{table}_part_1"))
    parsed = stage.load_matching_files(spark, str(tmp_path / "stage"), f".*{table}_part_.*", table)
    columns = RAW_SCHEMAS[table].fieldNames()
    assert parsed.where(~F.col("accepted")).count() == 0
    assert spark_rows(parsed.select(*columns))[1] == spark_rows(cut(original))[1]


def test_conform_flags_bad_fields(spark):
    texts = spark.createDataFrame(
        [
            ("1", "F", "30", "2100", "2014 - 2016", "2101-02-03"),
            ("2", "FF", "30", "2100", "2014 - 2016", None),
            ("3x", "M", "30", "2100", "2014 - 2016", ""),
            ("4", "M", "30", "2100", "2014 - 2016", "2101-02-30"),
            ("5", "", "", "2100", "2014 - 2016", ""),
        ],
        "subject_id string, gender string, anchor_age string, anchor_year string, anchor_year_group string, dod string",
    )
    good, bad = conform.split_conformed(conform.conform_to_schema(texts, "patients"))
    assert sorted(r.subject_id for r in good.collect()) == [1, 5]
    assert good.where("subject_id = 5").first().gender is None
    assert bad.count() == 3


def test_numbers_and_times_must_have_their_plain_form(spark):
    cases = {
        T.DoubleType(): {"12": 12.0, "-1.5e3": -1500.0, ".5": 0.5, "12d": None, "1.5f": None, "0x1p3": None, "1\n": None, "Infinity": None},
        T.LongType(): {"2": 2, "2\n": None, "2.0": None},
        T.TimestampNTZType(): {"2150-01-01 00:00:00\n": None},
    }
    for dtype, texts in cases.items():
        rows = spark.createDataFrame([(t,) for t in texts], "t string")
        assert [r[0] for r in rows.select(conform.typed_field(F.col("t"), dtype)[0]).collect()] == list(texts.values())
