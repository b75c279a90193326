"""Cleaning raw trips into warehouse rows.

One transform serves every path. The batch loads and the streams differ in
two choices, passed as options:

* ``unknown``: an unlisted code keeps its integer text (``'keep'``: '99') or
  becomes ``'0'`` (``'zero'``, the green batch load).
* ``fill_text``: missing text becomes ``'0'`` (batch loads) or stays null
  (streams); a missing pickup's ``day_name`` follows the same choice.

Cleaning is a single projection and one filter: narrow, no shuffle, fully
code-generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripweave.functions import columns as C
from tripweave.services import CALENDAR_COLUMNS, Service


def require_columns(have: list[str], columns: tuple[str, ...] | list[str], what: str = "input") -> None:
    """Raise when any of ``columns`` is absent from ``have``; Spark's ``drop`` would ignore it."""
    missing = [c for c in columns if c not in have]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}")


def reject_cleaned(have: list[str]) -> None:
    """Cleaning twice would convert kilometres again; refuse input that was cleaned."""
    present = [c for c in CALENDAR_COLUMNS if c in have]
    if len(present) == len(CALENDAR_COLUMNS):
        raise ValueError("input already carries calendar columns; it has been cleaned before")


def _filled(src: str, dtype: T.DataType) -> str:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return C.zero_if_missing(src)
    return C.int_zero_if_missing(src)


def clean_columns(service: Service, unknown: str = "keep", fill_text: bool = True) -> list[str]:
    """The cleaning projection for ``service``: one SQL expression per output column."""
    raw = service.raw_schema
    exprs = []
    for name in service.clean_columns:
        if name in CALENDAR_COLUMNS:
            continue
        dtype = raw[name].dataType
        src = C.q(name)
        if name in service.codes:
            code = f"coalesce({C.truncate_to_int(_filled(src, dtype))}, 0)"
            out = C.label_codes(code, service.codes[name], unknown)
        elif name in service.int_columns:
            out = f"coalesce({C.truncate_to_int(_filled(src, dtype))}, 0)"
        elif name == service.distance:
            out = C.miles_to_km(C.zero_if_missing(src))
        elif isinstance(dtype, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType)):
            out = f"CAST({_filled(src, dtype)} AS {dtype.simpleString()})"
        elif isinstance(dtype, T.StringType):
            out = f"coalesce({src}, '0')" if fill_text else src
        else:
            out = src
        exprs.append(C.alias(out, name))
    cal = C.calendar(C.q(service.pickup), missing_day_name="0" if fill_text else None)
    exprs.extend(C.alias(cal[c], c) for c in CALENDAR_COLUMNS)
    return exprs


def clean_trips(df: DataFrame, service: Service, unknown: str = "keep", fill_text: bool = True) -> DataFrame:
    """Clean raw trips of ``service`` into warehouse rows.

    Numbers: null or NaN become 0; ``passenger_count`` (and ``trip_time``) are
    truncated to int; codes are truncated and labelled; the distance becomes
    kilometres rounded half to even to 2 places under its own name. Text: null
    becomes '0' when ``fill_text``. Rows whose fare, after filling, is negative
    are dropped; repeated rows all stay. Calendar columns come from the pickup
    wall clock; a null pickup stays null with calendar numbers 0.
    """
    columns = df.columns
    reject_cleaned(columns)
    require_columns(columns, service.raw_columns, f"{service.name} trips")
    out = df.selectExpr(*clean_columns(service, unknown, fill_text))
    return out.filter(f"{C.q(service.fare)} >= 0D")


def drop_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Remove columns, failing when one is missing."""
    require_columns(df.columns, columns)
    return df.drop(*columns)


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types."""
    return df.selectExpr(*[C.alias(f"CAST({C.q(f.name)} AS {f.dataType.simpleString()})", f.name) for f in schema.fields])


def fill_numeric(df: DataFrame) -> DataFrame:
    """Null and NaN become 0 in every numeric column; text and times are left alone."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            exprs.append(C.alias(f"CAST({_filled(C.q(f.name), f.dataType)} AS {f.dataType.simpleString()})", f.name))
        else:
            exprs.append(C.q(f.name))
    return df.selectExpr(*exprs)


def fill_all(df: DataFrame) -> DataFrame:
    """As ``fill_numeric``, and missing text becomes '0'."""
    filled = fill_numeric(df)
    return filled.selectExpr(*[
        C.alias(f"coalesce({C.q(f.name)}, '0')", f.name) if isinstance(f.dataType, T.StringType) else C.q(f.name)
        for f in filled.schema.fields])


def cast_codes(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Truncate code columns to int (missing or out-of-range values become 0)."""
    wanted = set(columns)
    require_columns(df.columns, list(columns))
    return df.selectExpr(*[
        C.alias(f"coalesce({C.truncate_to_int(C.q(c))}, 0)", c) if c in wanted else C.q(c) for c in df.columns])


def drop_negative_fares(df: DataFrame, fare: str) -> DataFrame:
    """Keep rows whose fare, with null or NaN read as 0, is >= 0."""
    return df.filter(C.fare_kept(C.q(fare)))
