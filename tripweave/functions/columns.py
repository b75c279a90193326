"""Column expressions shared by every job, written as Spark SQL expression text.

Each function takes expression text and returns expression text, so a whole
projection goes to Spark in one ``selectExpr`` call and is parsed on the JVM
side; building it from many small ``Column`` objects would cost one gateway
round trip per node. Everything here is a built-in Spark SQL function, so it
stays inside whole-stage code generation.

None of these depends on the session time zone: trip times are wall-clock
``timestamp_ntz`` values, and differences and truncations are done with
intervals and calendar fields rather than zone-aware helpers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statute miles to kilometres, as the warehouse has always converted them.
KM_PER_MILE = "1.60934D"

# English weekday names indexed by Spark's dayofweek (1 = Sunday ... 7 = Saturday).
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def q(name: str) -> str:
    """Quote a column name for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def lit(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def E(sql: str) -> Column:
    """Expression text as a Column."""
    return F.expr(sql)


def alias(sql: str, name: str) -> str:
    return f"{sql} AS {q(name)}"


def zero_if_missing(x: str) -> str:
    """Null and NaN read as 0.0 (floating input)."""
    return f"coalesce(nanvl({x}, 0D), 0D)"


def int_zero_if_missing(x: str) -> str:
    return f"coalesce({x}, 0)"


def present(x: str) -> str:
    """True when a floating value is neither null nor NaN."""
    return f"({x} IS NOT NULL AND NOT isnan({x}))"


def fare_kept(fare: str) -> str:
    """The fare check of every load: the fare, with null or NaN read as 0, is >= 0."""
    return f"{zero_if_missing(fare)} >= 0D"


def miles_to_km(x: str) -> str:
    """Miles to kilometres, rounded half to even to two places.

    ``rint`` rounds the scaled double half to even; Spark's ``round`` would
    round half up.
    """
    return f"(rint({x} * {KM_PER_MILE} * 100D) / 100D)"


def km_unrounded(x: str) -> str:
    return f"({x} * {KM_PER_MILE})"


def truncate_to_int(x: str) -> str:
    """Truncate toward zero; a value outside the int range becomes null, never an error."""
    return f"try_cast({x} AS INT)"


def weekday_name(ts: str) -> str:
    """Full English weekday of a wall-clock time, independent of session zone and locale."""
    whens = " ".join(f"WHEN {i} THEN {lit(n)}" for i, n in enumerate(WEEKDAYS, start=1))
    return f"(CASE dayofweek(to_date({ts})) {whens} END)"


def label_codes(code: str, labels: Mapping[int, str], unknown: str = "keep") -> str:
    """Replace an integer code with its label.

    ``unknown='keep'`` leaves an unlisted code as its integer text ('99');
    ``unknown='zero'`` turns it into '0'. A null code stays null.
    """
    whens = " ".join(f"WHEN {k} THEN {lit(v)}" for k, v in labels.items())
    if unknown == "keep":
        fallback = f"CAST({code} AS STRING)"
    elif unknown == "zero":
        fallback = f"CASE WHEN {code} IS NOT NULL THEN '0' END"
    else:
        raise ValueError(f"unknown must be 'keep' or 'zero', not {unknown!r}")
    return f"(CASE {code} {whens} ELSE {fallback} END)"


def strip_space(x: str) -> str:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return f"regexp_replace({x}, '^\\\\s+|\\\\s+$', '')"


def code_label_or_undefined(code: str, labels: Mapping[int, str]) -> str:
    """Label of a raw floating code: null, NaN or 0 'Not defined'; unlisted codes their integer text."""
    as_int = f"CASE WHEN {present(code)} THEN {truncate_to_int(code)} END"
    return f"coalesce({label_codes(as_int, labels, 'keep')}, {lit(labels[0])})"


def calendar(ts: str, missing_day_name: str | None = "0") -> dict[str, str]:
    """Calendar columns of a pickup: hour, day, month, year (0 when missing) and day_name."""
    name = weekday_name(ts)
    if missing_day_name is not None:
        name = f"coalesce({name}, {lit(missing_day_name)})"
    return {
        "hour": f"CAST(coalesce(hour({ts}), 0) AS INT)",
        "day": f"CAST(coalesce(dayofmonth({ts}), 0) AS INT)",
        "month": f"CAST(coalesce(month({ts}), 0) AS INT)",
        "year": f"CAST(coalesce(year({ts}), 0) AS INT)",
        "day_name": name,
    }


def cents(x: str) -> str:
    """A cent-valued amount as a whole number of cents."""
    return f"CAST(rint({x} * 100D) AS BIGINT)"


def cents_sum(x: str) -> str:
    """Exact sum of cent-valued doubles, in cents (a bigint).

    Integer addition is exact and order-free, so the total does not depend on
    partitioning or on the order rows arrive in, and it stays in fast 64-bit
    arithmetic (decimal sums would fall back to arbitrary-precision numbers).
    """
    return f"sum({cents(x)})"


def from_cents(x: str) -> str:
    """Cents back to a double: the double nearest the exact amount."""
    return f"(CAST({x} AS DOUBLE) / 100D)"


def exact_sum(x: str) -> str:
    """Sum of cent-valued doubles, exact in any order, as a double."""
    return from_cents(cents_sum(x))


def rounded_sum(x: str) -> str:
    """Exact sum rounded half to even to a whole number, as a double."""
    return f"CAST(bround(CAST({cents_sum(x)} AS DECIMAL(38,0)) / 100, 0) AS DOUBLE)"


def seconds_between(start: str, end: str) -> str:
    """Whole seconds from ``start`` to ``end`` on the wall clock (negative when end is earlier).

    Subtracting two ``timestamp_ntz`` values gives a day-time interval with no
    time zone involved; ``timestamp_diff`` would convert through the session zone.
    """
    return f"CAST(CAST(({end}) - ({start}) AS INTERVAL SECOND) AS BIGINT)"


def exact_seconds_between(start: str, end: str) -> str:
    """Seconds from ``start`` to ``end`` as a double, keeping fractions."""
    return f"CAST(CAST(CAST(({end}) - ({start}) AS INTERVAL SECOND) AS DECIMAL(18,6)) AS DOUBLE)"


def truncate_wall_clock(ts: str, grain: str) -> str:
    """Start of the hour, day, month or year holding a wall-clock time, as ``timestamp_ntz``.

    Built from calendar fields, so no time zone conversion can shift it.
    """
    parts = {
        "hour": f"year({ts}), month({ts}), dayofmonth({ts}), hour({ts})",
        "day": f"year({ts}), month({ts}), dayofmonth({ts}), 0",
        "month": f"year({ts}), month({ts}), 1, 0",
        "year": f"year({ts}), 1, 1, 0",
    }
    if grain not in parts:
        raise ValueError(f"grain must be one of {sorted(parts)}, not {grain!r}")
    return f"make_timestamp_ntz({parts[grain]}, 0, 0)"


def floor_minutes(ts: str, minutes: int) -> str:
    """Wall-clock time floored to a multiple of ``minutes`` within its hour."""
    minute = f"CAST(floor(minute({ts}) / {minutes}) * {minutes} AS INT)"
    return f"make_timestamp_ntz(year({ts}), month({ts}), dayofmonth({ts}), hour({ts}), {minute}, 0)"
