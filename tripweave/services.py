"""The trip services, described once as data.

Every transform in the package is driven by these descriptions, so the batch
loads, the streams and the reports share one definition of each service: its
raw layout, which columns hold the pickup, dropoff, distance and fare, which
columns carry codes, and how its measures line up with the taxi measures.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Code dictionaries shared by yellow and green taxis (code -> label).
PAYMENT_LABELS: Mapping[int, str] = {
    0: "Not defined",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
RATE_LABELS: Mapping[int, str] = {
    0: "Not defined",
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
TRIP_TYPE_LABELS: Mapping[int, str] = {
    0: "Not defined",
    1: "Street-hail",
    2: "Dispatch",
}

# Calendar columns appended by cleaning, in this order.
CALENDAR_COLUMNS = ("hour", "day", "month", "year", "day_name")

# The ten shared report measures, in report order.
MEASURES = (
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class Service:
    """One trip service and everything the transforms need to know about it."""

    name: str
    flag: str
    table: str
    raw_schema: T.StructType
    pickup: str
    dropoff: str
    distance: str
    fare: str
    topic: str | None = None
    # Code columns: name -> labels. Codes are truncated to int and labelled.
    codes: Mapping[str, Mapping[int, str]] = field(default_factory=dict)
    # Numeric columns truncated to int during cleaning.
    int_columns: tuple[str, ...] = ()
    # Columns removed by cleaning; each must be present in the input.
    dropped: tuple[str, ...] = ()
    # Report measure name -> own column, or None for a constant 0.0.
    measures: Mapping[str, str | None] = field(default_factory=dict)
    vendor: str | None = "VendorID"

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return tuple(self.raw_schema.fieldNames())

    @property
    def clean_columns(self) -> tuple[str, ...]:
        kept = tuple(c for c in self.raw_columns if c not in self.dropped)
        return kept + CALENDAR_COLUMNS

    def clean_type(self, column: str) -> T.DataType:
        """Spark type of a column after cleaning."""
        if column in self.codes or column == "day_name":
            return _S
        if column in self.int_columns or column in CALENDAR_COLUMNS:
            return _I
        return self.raw_schema[column].dataType

    @property
    def clean_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, self.clean_type(c), True) for c in self.clean_columns])


YELLOW = Service(
    name="yellow",
    flag="y",
    table="yellow_trips",
    topic="yellow_taxi_topic",
    raw_schema=_schema(
        ("VendorID", _I),
        ("tpep_pickup_datetime", _TS),
        ("tpep_dropoff_datetime", _TS),
        ("passenger_count", _D),
        ("trip_distance", _D),
        ("RatecodeID", _D),
        ("store_and_fwd_flag", _S),
        ("PULocationID", _I),
        ("DOLocationID", _I),
        ("payment_type", _L),
        ("fare_amount", _D),
        ("extra", _D),
        ("mta_tax", _D),
        ("tip_amount", _D),
        ("tolls_amount", _D),
        ("improvement_surcharge", _D),
        ("total_amount", _D),
        ("congestion_surcharge", _D),
        ("airport_fee", _D),
    ),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    distance="trip_distance",
    fare="fare_amount",
    codes={"RatecodeID": RATE_LABELS, "payment_type": PAYMENT_LABELS},
    int_columns=("passenger_count",),
    measures={m: m for m in MEASURES},
)

GREEN = Service(
    name="green",
    flag="g",
    table="green_trips",
    topic="green_taxi_topic",
    raw_schema=_schema(
        ("VendorID", _I),
        ("lpep_pickup_datetime", _TS),
        ("lpep_dropoff_datetime", _TS),
        ("store_and_fwd_flag", _S),
        ("RatecodeID", _D),
        ("PULocationID", _I),
        ("DOLocationID", _I),
        ("passenger_count", _D),
        ("trip_distance", _D),
        ("fare_amount", _D),
        ("extra", _D),
        ("mta_tax", _D),
        ("tip_amount", _D),
        ("tolls_amount", _D),
        ("ehail_fee", _D),
        ("improvement_surcharge", _D),
        ("total_amount", _D),
        ("payment_type", _D),
        ("trip_type", _D),
        ("congestion_surcharge", _D),
    ),
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    distance="trip_distance",
    fare="fare_amount",
    codes={"RatecodeID": RATE_LABELS, "payment_type": PAYMENT_LABELS, "trip_type": TRIP_TYPE_LABELS},
    int_columns=("passenger_count",),
    measures={**{m: m for m in MEASURES}, "airport_fee": None},
)

HVFHS = Service(
    name="hvfhs",
    flag="other",
    table="hvfhs_trips",
    raw_schema=_schema(
        ("hvfhs_license_num", _S),
        ("dispatching_base_num", _S),
        ("originating_base_num", _S),
        ("request_datetime", _TS),
        ("on_scene_datetime", _TS),
        ("pickup_datetime", _TS),
        ("dropoff_datetime", _TS),
        ("PULocationID", _I),
        ("DOLocationID", _I),
        ("trip_miles", _D),
        ("trip_time", _L),
        ("base_passenger_fare", _D),
        ("tolls", _D),
        ("bcf", _D),
        ("sales_tax", _D),
        ("congestion_surcharge", _D),
        ("airport_fee", _D),
        ("tips", _D),
        ("driver_pay", _D),
        ("shared_request_flag", _S),
        ("shared_match_flag", _S),
        ("access_a_ride_flag", _S),
        ("wav_request_flag", _S),
        ("wav_match_flag", _S),
    ),
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    distance="trip_miles",
    fare="base_passenger_fare",
    int_columns=("trip_time",),
    # Licence, base, request-time and flag columns leave the warehouse.
    dropped=(
        "hvfhs_license_num",
        "dispatching_base_num",
        "originating_base_num",
        "request_datetime",
        "on_scene_datetime",
        "shared_request_flag",
        "shared_match_flag",
        "access_a_ride_flag",
        "wav_request_flag",
        "wav_match_flag",
    ),
    # High-volume measures reported under the taxi names. driver_pay stands in
    # for improvement_surcharge and total_amount is absent, so those two are
    # not comparable across services.
    measures={
        "trip_distance": "trip_miles",
        "fare_amount": "base_passenger_fare",
        "extra": "bcf",
        "mta_tax": "sales_tax",
        "tip_amount": "tips",
        "tolls_amount": "tolls",
        "improvement_surcharge": "driver_pay",
        "total_amount": None,
        "congestion_surcharge": "congestion_surcharge",
        "airport_fee": "airport_fee",
    },
    vendor=None,
)

FHV = Service(
    name="fhv",
    flag="fhv",
    table="fhv_trips",
    topic="forhire_vehicle_topic",
    raw_schema=_schema(
        ("dispatching_base_num", _S),
        ("pickup_datetime", _TS),
        ("dropOff_datetime", _TS),
        ("PUlocationID", _D),
        ("DOlocationID", _D),
        ("SR_Flag", _S),
        ("Affiliated_base_number", _S),
    ),
    pickup="pickup_datetime",
    dropoff="dropOff_datetime",
    distance="",
    fare="",
    vendor=None,
)

SERVICES: Mapping[str, Service] = {s.name: s for s in (YELLOW, GREEN, HVFHS, FHV)}
BY_FLAG: Mapping[str, Service] = {s.flag: s for s in (YELLOW, GREEN, HVFHS, FHV)}
BY_TOPIC: Mapping[str, Service] = {s.topic: s for s in (YELLOW, GREEN, FHV) if s.topic}

# Location ids of the airport zones are read from the zone lookup, not listed here.
LEGACY_YELLOW_TABLE = "yellow_trips_legacy"
ZONES_TABLE = "taxi_zones"
MESSAGES_TABLE = "trip_messages"


def service(name_or_flag: str) -> Service:
    """Look a service up by name ('yellow') or flag ('y')."""
    if name_or_flag in SERVICES:
        return SERVICES[name_or_flag]
    if name_or_flag in BY_FLAG:
        return BY_FLAG[name_or_flag]
    raise KeyError(f"unknown service {name_or_flag!r}; expected one of {sorted(SERVICES)}")

# Columns of the fact table that all services share: keys into the date, zone,
# payment and rate dimensions, then the trip's times and measures.
STAR_SCHEMA = _schema(
    ("flag", _S),
    ("date_key", _I),
    ("pickup_zone", _I),
    ("dropoff_zone", _I),
    ("payment_type", _S),
    ("rate_code", _S),
    ("pickup", _TS),
    ("dropoff", _TS),
    *((m, _D) for m in MEASURES),
    ("year", _I),
    ("month", _I),
)
