"""Trip messages: one UTF-8 JSON object per trip, as the service topics carry them.

Encoding writes every raw column under its own name with explicit nulls, NaN
as null and wall-clock times as text. Parsing reads every field as its JSON
text and casts afterwards: numbers through double (a value written ``1.0``
must not turn an int field null), times so that ``'NaT'`` becomes null and a
``T`` separator or a fraction is accepted, and the bare token ``NaN`` as
null. Keys are case-sensitive. A payload that is not exactly one JSON object
gives all-null fields. All of it is built-in Spark SQL, one parse per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripweave.functions import columns as C
from tripweave.services import Service

# Payloads are parsed as the first element of an array whose second is this mark. Text after the object, or a second
# object, breaks the array or moves the mark, so exactly one complete object is accepted.
END_FIELD = "_end"


def wire_schema(service: Service) -> T.StructType:
    """How a service's raw row is read from JSON: every field as its JSON text, plus the end mark.

    Reading values as text means no field can fail conversion inside the
    JSON reader (``1.0`` for an int, ``NaN``, a quoted number); values are
    cast afterwards, field by field.
    """
    fields = [T.StructField(f.name, T.StringType(), True) for f in service.raw_schema.fields]
    return T.StructType(fields + [T.StructField(END_FIELD, T.StringType(), True)])


def payload_text(value: str = "value") -> str:
    """Message bytes as text (no copy; invalid UTF-8 is detected separately)."""
    return f"CAST({value} AS STRING)"


def parsed_array(value: str, schema: str) -> str:
    """The payload and the end mark, parsed together; null if that is not valid JSON."""
    text = payload_text(value)
    return f"""from_json(IF(is_valid_utf8({text}), concat('[', {text}, ',{{"{END_FIELD}":"x"}}]'), NULL), 'ARRAY<{schema}>')"""


def is_one_object(parsed: str) -> str:
    """True when ``parsed`` (from ``parsed_array``) holds exactly one object before the end mark."""
    return f"coalesce(size({parsed}) = 2 AND get({parsed}, 0) IS NOT NULL AND get({parsed}, 1).{END_FIELD} = 'x', false)"


def is_malformed(value: str = "value") -> str:
    """True when the payload is not exactly one complete JSON object.

    Empty, truncated or plain-text payloads, arrays, bare values, text after
    the object and bytes that are not UTF-8 are malformed. White space around
    the object, the bare token NaN and unknown or miscased keys are fine.
    """
    return f"(NOT {is_one_object(parsed_array(value, f'STRUCT<{END_FIELD}: STRING>'))})"


def _from_text(target: T.DataType, src: str) -> str:
    """Cast one field's JSON text to its raw type; 'NaT', bare NaN and unparsable values become null."""
    if isinstance(target, (T.TimestampNTZType, T.TimestampType)):
        return f"try_cast({src} AS TIMESTAMP_NTZ)"
    if isinstance(target, T.StringType):
        # A bare NaN in a text field arrives as the token's text, possibly with quotes.
        return f"CASE WHEN {src} IN ('NaN', '\"NaN\"') THEN NULL ELSE {src} END"
    number = f"nanvl(try_cast({src} AS DOUBLE), CAST(NULL AS DOUBLE))"
    if isinstance(target, (T.DoubleType, T.FloatType)):
        return f"CAST({number} AS {target.simpleString()})"
    return f"try_cast({number} AS {target.simpleString()})"


def parse_trips(messages: DataFrame, service: Service, value: str = "value", keep: tuple[str, ...] = (),
                on_corrupt: str = "keep", valid: str | None = None) -> DataFrame:
    """Typed raw trips of ``service`` from JSON messages (batch or stream).

    Each payload is parsed once. A payload that is not exactly one valid JSON
    object (empty, truncated, plain text, trailing text, not UTF-8) yields a
    row with every field null, or none with ``on_corrupt='quarantine'``, which
    leaves it to the quarantine table; ``keep`` carries message columns along, and
    ``valid`` names a column that tells whether the payload was one object.
    """
    if on_corrupt not in ("keep", "quarantine"):
        raise ValueError(f"on_corrupt must be 'keep' or 'quarantine', not {on_corrupt!r}")
    schema = wire_schema(service).simpleString()
    # The parse is produced by a generator: filters on the parsed fields (the fare
    # check) cannot be pushed below it, so each payload is parsed exactly once.
    parsed = messages.selectExpr(
        *[C.q(k) for k in keep],
        f"inline(array(named_struct('parsed', {parsed_array(value, schema)})))",
    )
    ok = is_one_object("parsed")
    if on_corrupt == "quarantine":
        parsed = parsed.filter(ok)
    exprs = [C.q(k) for k in keep] + ([C.alias(ok, valid)] if valid else [])
    for f in service.raw_schema.fields:
        exprs.append(C.alias(f"CASE WHEN {ok} THEN {_from_text(f.dataType, f'get(parsed, 0).{C.q(f.name)}')} END", f.name))
    return parsed.selectExpr(*exprs)


def encode_trips(trips: DataFrame, service: Service) -> DataFrame:
    """One JSON message per raw trip: every raw column, nulls explicit, NaN as null, times as text.

    Times are written by casting the wall-clock value to text, which shows a
    fraction only when it is not zero and involves no time zone.
    """
    parts = []
    for f in service.raw_schema.fields:
        c = C.q(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            parts.append(f"CAST({c} AS STRING) AS {c}")
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            parts.append(f"nanvl({c}, CAST(NULL AS DOUBLE)) AS {c}")
        else:
            parts.append(c)
    body = f"to_json(struct({', '.join(parts)}), map('ignoreNullFields', 'false'))"
    return trips.selectExpr(f"CAST({body} AS BINARY) AS value")
