"""Typing raw text fields into a raw table's schema, with a conformance flag per row.

Every field is converted with ``try_cast`` behind a strict shape check, so a
bad value never fails the job: it marks its row as not conforming instead.
Integers must be plain decimal digits, times exactly 'YYYY-MM-DD HH:MM:SS',
dates 'YYYY-MM-DD', doubles decimal numbers with or without an exponent, or
NaN, and text must fit the column's width. An empty field is null. Exports at
full precision may also carry fractions of a second and infinite numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuflow.functions.times import parse_exact_text, parse_second_text
from icuflow.sources.bronze import RAW_SCHEMAS, RAW_WIDTHS

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
INFINITE_PATTERN = r"\A[+-]?Infinity\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CONFORMS = "_conforms"


def typed_field(text: Column, dtype: T.DataType, width: int | None = None, exact: bool = False) -> tuple[Column, Column]:
    """(typed value, field ok) of one text field; a null text is a valid null.

    ``exact`` also takes fractions of a second and infinite numbers.
    """
    if isinstance(dtype, T.LongType):
        value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    elif isinstance(dtype, T.DoubleType):
        number = text.rlike(DOUBLE_PATTERN) | text.rlike(INFINITE_PATTERN) if exact else text.rlike(DOUBLE_PATTERN)
        value = F.when(number, text.try_cast("double"))
    elif isinstance(dtype, T.TimestampNTZType):
        value = parse_exact_text(text) if exact else parse_second_text(text)
    elif isinstance(dtype, T.DateType):
        value = F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
    else:
        value = text
    ok = text.isNull() | value.isNotNull()
    if width is not None:
        ok = ok & (F.coalesce(F.length(text), F.lit(0)) <= width)
    return value, ok


def conform_to_schema(texts: DataFrame, table: str, keep: tuple[str, ...] = (), exact: bool = False) -> DataFrame:
    """Types the text columns of ``texts`` (named as ``table``'s columns) into its schema.

    Adds ``_conforms``: true when every field converted and fits its width.
    ``keep`` names extra columns passed through unchanged; ``exact`` is as for :func:`typed_field`.
    """
    schema = RAW_SCHEMAS[table]
    widths = RAW_WIDTHS[table]
    values, oks = [], []
    for i, field in enumerate(schema.fields):
        text = F.col(field.name).cast("string")
        text = F.when(text != "", text)
        value, ok = typed_field(text, field.dataType, widths.get(field.name), exact)
        values.append(value.alias(field.name))
        oks.append(ok.alias(f"_ok{i}"))
    checked = texts.select(*keep, *values, *oks)
    conforms = F.lit(True)
    for i in range(len(schema.fields)):
        conforms = conforms & F.col(f"_ok{i}")
    return checked.select(*keep, *schema.fieldNames(), conforms.alias(CONFORMS))


def split_conformed(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conforming rows without the flag, rows that do not conform)."""
    good = conformed.where(F.col(CONFORMS)).drop(CONFORMS)
    bad = conformed.where(~F.col(CONFORMS)).drop(CONFORMS)
    return good, bad
