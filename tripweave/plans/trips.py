"""The trip relations every report starts from.

``raw_trips`` reads one service's raw table in its own layout.
``cleaned_trips`` gives the rows a batch load would store, without storing
them. ``trip_rows`` stacks services under shared column names (``pickup``,
``fare``, ``distance`` ...) with a ``flag`` per service, so a report is one
``groupBy`` over a union: Spark aggregates each branch partially before the
single shuffle, and column pruning reaches every scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripweave.functions import columns as C
from tripweave.operators.cleaning import clean_trips
from tripweave.services import BY_FLAG, FHV, GREEN, HVFHS, YELLOW, Service
from tripweave.session import table_path

TAXI = ("y", "g")
ALL_TRIPS = ("y", "g", "other")
ALL_SERVICES = ("y", "g", "other", "fhv")

# How each batch load cleans its service.
LOAD_OPTIONS: Mapping[str, dict] = {
    "y": {"unknown": "keep", "fill_text": True},
    "g": {"unknown": "zero", "fill_text": True},
    "other": {"unknown": "keep", "fill_text": True},
}

# How the streams clean their services.
STREAM_OPTIONS: Mapping[str, dict] = {
    "y": {"unknown": "keep", "fill_text": False},
    "g": {"unknown": "keep", "fill_text": False},
}


def raw_trips(spark: SparkSession, data_dir: str, service: Service | str) -> DataFrame:
    """One service's raw table, read with that service's declared layout.

    Declaring the layout skips footer inference on the driver. Folders whose
    files drifted from the layout go through ``sources.files.scan_trips``.
    """
    svc = service if isinstance(service, Service) else BY_FLAG[service]
    return spark.read.schema(svc.raw_schema).parquet(table_path(data_dir, svc.table))


def cleaned_trips(spark: SparkSession, data_dir: str, flag: str) -> DataFrame:
    """The rows the batch load of ``flag`` keeps, cleaned the way it cleans them."""
    svc = BY_FLAG[flag]
    return clean_trips(raw_trips(spark, data_dir, svc), svc, **LOAD_OPTIONS[flag])


def cleaned_facts(spark: SparkSession, data_dir: str, flags: Sequence[str] = ALL_TRIPS) -> dict[str, DataFrame]:
    return {f: cleaned_trips(spark, data_dir, f) for f in flags}


def _null(dtype: str) -> str:
    return f"CAST(NULL AS {dtype})"


def shared_columns(svc: Service) -> dict[str, str]:
    """Shared names for the columns most reports use, typed alike across services."""
    is_taxi = svc in (YELLOW, GREEN)
    if svc is FHV:
        pu = f"CASE WHEN {C.present('PUlocationID')} THEN {C.truncate_to_int('PUlocationID')} END"
        do = f"CASE WHEN {C.present('DOlocationID')} THEN {C.truncate_to_int('DOlocationID')} END"
    else:
        pu, do = "PULocationID", "DOLocationID"
    return {
        "pickup": C.q(svc.pickup),
        "dropoff": C.q(svc.dropoff),
        "VendorID": "VendorID" if svc.vendor else _null("int"),
        "PULocationID": f"CAST({pu} AS INT)",
        "DOLocationID": f"CAST({do} AS INT)",
        "distance": f"CAST({C.q(svc.distance)} AS DOUBLE)" if svc.distance else _null("double"),
        "fare": f"CAST({C.q(svc.fare)} AS DOUBLE)" if svc.fare else _null("double"),
        "total_amount": "total_amount" if is_taxi else _null("double"),
        "tip": "tip_amount" if is_taxi else ("tips" if svc is HVFHS else _null("double")),
        "extra": "extra" if is_taxi else _null("double"),
        "congestion_surcharge": "congestion_surcharge" if svc is not FHV else _null("double"),
        "airport_fee": "airport_fee" if svc in (YELLOW, HVFHS) else _null("double"),
        "payment_type": "CAST(payment_type AS DOUBLE)" if is_taxi else _null("double"),
        "RatecodeID": "CAST(RatecodeID AS DOUBLE)" if is_taxi else _null("double"),
        "passenger_count": "CAST(passenger_count AS DOUBLE)" if is_taxi else _null("double"),
        "trip_type": "trip_type" if svc is GREEN else _null("double"),
    }


def trip_rows(
    spark: SparkSession,
    data_dir: str,
    flags: Iterable[str] = ALL_TRIPS,
    columns: Sequence[str] | None = None,
    fare_checked: bool = False,
    with_pickup: bool = False,
    extra: Mapping[str, str] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Raw trips of several services stacked under shared column names.

    ``fare_checked`` keeps the rows a load keeps (fare, null or NaN as 0, >= 0);
    ``with_pickup`` drops rows with no pickup time. Repeated rows stay.
    ``extra`` adds named expressions over the shared columns. ``where`` is a
    condition on the stored rows, which may use Spark's ``_metadata``.
    """
    parts = []
    for flag in flags:
        svc = BY_FLAG[flag]
        shared = shared_columns(svc)
        wanted = list(columns) if columns is not None else list(shared)
        conditions = [where] if where else []
        if fare_checked:
            conditions.append(C.fare_kept(C.q(svc.fare)))
        if with_pickup:
            conditions.append(f"{C.q(svc.pickup)} IS NOT NULL")
        df = raw_trips(spark, data_dir, svc)
        if conditions:
            df = df.filter(" AND ".join(conditions))
        df = df.selectExpr(f"'{flag}' AS flag", *[C.alias(shared[c], c) for c in wanted])
        if extra:
            df = df.selectExpr("*", *[C.alias(e, n) for n, e in extra.items()])
        parts.append(df)
    return stack(parts)


def report_trips(spark: SparkSession, data_dir: str, flags: Iterable[str] = ALL_TRIPS, columns=None) -> DataFrame:
    """The trips most reports count: kept by the fare check and with a pickup time."""
    return trip_rows(spark, data_dir, flags, columns, fare_checked=True, with_pickup=True)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup (265 rows, fixed size)."""
    return spark.read.parquet(table_path(data_dir, "taxi_zones"))


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def typed(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to a flat schema such as ``'flag string, trips bigint'``."""
    exprs = []
    for part in schema.split(","):
        name, dtype = part.strip().split(None, 1)
        exprs.append(C.alias(f"CAST({C.q(name)} AS {dtype})", name))
    return df.selectExpr(*exprs)
