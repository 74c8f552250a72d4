"""Declarations of the eight raw feeds and of the processed tables they become.

Each feed has a declared raw schema (never inferred), the file layout of one
delivery folder, and the projection that turns a raw row into a processed row.
Ids are BIGINT, other integers INT, points FLOAT; time-like strings stay text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    DateType,
)

from paddock.functions import columns as C


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, FL = StringType(), IntegerType(), LongType(), DoubleType(), FloatType()

NAME_STRUCT = _schema(("forename", S), ("surname", S))

AUDIT = [("data_source", S), ("file_date", S), ("ingestion_date", TimestampType())]


@dataclass(frozen=True)
class Feed:
    """One raw feed and the processed table it is loaded into.

    ``raw_schema`` is the schema declared on read, in file column order (CSV binds
    by position). ``path`` is relative to a delivery folder; ``fmt`` and
    ``options`` configure the reader. ``partition`` is the processed table's
    partition column, or None for snapshot tables that are replaced whole.
    """

    name: str
    raw_schema: StructType
    path: str
    fmt: str
    options: dict = field(default_factory=dict)
    partition: str | None = None
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def is_fact(self) -> bool:
        return self.partition is not None

    def project(self) -> list[Column]:
        """Processed columns computed from a raw row (audit columns excluded)."""
        return _PROJECTIONS[self.name]()

    @property
    def processed_schema(self) -> StructType:
        return PROCESSED_SCHEMAS[self.name]


CIRCUITS = Feed(
    "circuits",
    _schema(("circuitId", L), ("circuitRef", S), ("name", S), ("location", S), ("country", S),
            ("lat", D), ("lng", D), ("alt", I), ("url", S)),
    "circuits.csv", "csv", {"header": "true"},
    key=("circuitId",), required=("circuitId",),
)
RACES = Feed(
    "races",
    _schema(("raceId", L), ("year", I), ("round", I), ("circuitId", L), ("name", S),
            ("date", S), ("time", S), ("url", S)),
    "races.csv", "csv", {"header": "true"},
    key=("raceId",), required=("raceId",),
)
CONSTRUCTORS = Feed(
    "constructors",
    _schema(("constructorId", L), ("constructorRef", S), ("name", S), ("nationality", S), ("url", S)),
    "constructors.json", "json",
    key=("constructorId",), required=(),
)
DRIVERS = Feed(
    "drivers",
    _schema(("driverId", L), ("driverRef", S), ("number", I), ("code", S), ("dob", S),
            ("name", NAME_STRUCT), ("nationality", S), ("url", S)),
    "drivers.json", "json",
    key=("driverId",), required=("driverId",),
)
RESULTS = Feed(
    "results",
    _schema(("raceId", L), ("driverId", L), ("constructorId", L), ("number", I), ("grid", I),
            ("position", I), ("positionText", S), ("positionOrder", I), ("points", FL),
            ("laps", I), ("time", S), ("milliseconds", I), ("fastestLap", I), ("rank", I),
            ("fastestLapTime", S), ("fastestLapSpeed", S), ("statusId", I)),
    "results.json", "json",
    partition="race_id",
    required=("raceId", "driverId", "constructorId", "grid", "positionText", "positionOrder",
              "points", "laps", "statusId"),
)
PIT_STOPS = Feed(
    "pit_stops",
    _schema(("raceId", L), ("driverId", L), ("stop", I), ("lap", I), ("time", S),
            ("duration", S), ("milliseconds", I)),
    "pit_stops.json", "json", {"multiLine": "true"},
    partition="race_id",
    required=("duration", "milliseconds"),
)
LAP_TIMES = Feed(
    "lap_times",
    _schema(("raceId", L), ("driverId", L), ("lap", I), ("position", I), ("time", S),
            ("milliseconds", I)),
    "lap_times/lap_times_split*.csv", "csv", {"header": "false"},
    partition="race_id",
    required=("raceId", "driverId", "lap"),
)
QUALIFYING = Feed(
    "qualifying",
    _schema(("qualifyId", L), ("raceId", L), ("driverId", L), ("constructorId", L), ("number", I),
            ("position", I), ("q1", S), ("q2", S), ("q3", S)),
    "qualifying/qualifying_split*", "json", {"multiLine": "true"},
    partition="race_id",
    required=("qualifyId", "raceId", "driverId", "constructorId", "number"),
)

FEEDS: dict[str, Feed] = {
    f.name: f for f in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}
DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")


def _c(name: str) -> Column:
    return F.col(name)


_PROJECTIONS = {
    "circuits": lambda: [
        _c("circuitId").alias("circuit_id"), _c("circuitRef").alias("circuit_ref"), _c("name"),
        _c("location"), _c("country"), _c("lat").alias("latitude"), _c("lng").alias("longitude"),
        _c("alt").alias("altitude"),
    ],
    "races": lambda: [
        _c("raceId").alias("race_id"), _c("year").alias("race_year"), _c("round"),
        _c("circuitId").alias("circuit_id"), _c("name"),
        C.race_start(_c("date"), _c("time")).alias("race_timestamp"),
    ],
    "constructors": lambda: [
        _c("constructorId").alias("constructor_id"), _c("constructorRef").alias("constructor_ref"),
        _c("name"), _c("nationality"),
    ],
    "drivers": lambda: [
        _c("driverId").alias("driver_id"), _c("driverRef").alias("driver_ref"), _c("number"),
        _c("code"), C.iso_date(_c("dob")).alias("dob"),
        C.full_name(_c("name.forename"), _c("name.surname")).alias("name"), _c("nationality"),
    ],
    "results": lambda: [
        _c("driverId").alias("driver_id"), _c("constructorId").alias("constructor_id"),
        _c("number"), _c("grid"), _c("position"), _c("positionText").alias("position_text"),
        _c("positionOrder").alias("position_order"), _c("points"), _c("laps"), _c("time"),
        _c("milliseconds"), _c("fastestLap").alias("fastest_lap"), _c("rank"),
        _c("fastestLapTime").alias("fastest_lap_time"),
        _c("fastestLapSpeed").alias("fastest_lap_speed"), _c("raceId").alias("race_id"),
    ],
    "pit_stops": lambda: [
        _c("driverId").alias("driver_id"), _c("stop"), _c("lap"), _c("time"), _c("duration"),
        _c("milliseconds"), _c("raceId").alias("race_id"),
    ],
    "lap_times": lambda: [
        _c("driverId").alias("driver_id"), _c("lap"), _c("position"), _c("time"),
        _c("milliseconds"), _c("raceId").alias("race_id"),
    ],
    "qualifying": lambda: [
        _c("qualifyId").alias("qualify_id"), _c("driverId").alias("driver_id"),
        _c("constructorId").alias("constructor_id"), _c("number"), _c("position"),
        _c("q1"), _c("q2"), _c("q3"), _c("raceId").alias("race_id"),
    ],
}

T = TimestampType()

# Processed table schemas, in stored column order (partition column last).
PROCESSED_SCHEMAS: dict[str, StructType] = {
    "circuits": _schema(("circuit_id", L), ("circuit_ref", S), ("name", S), ("location", S),
                        ("country", S), ("latitude", D), ("longitude", D), ("altitude", I), *AUDIT),
    "races": _schema(("race_id", L), ("race_year", I), ("round", I), ("circuit_id", L), ("name", S),
                     ("race_timestamp", T), ("ingestion_date", T), ("data_source", S), ("file_date", S)),
    "constructors": _schema(("constructor_id", L), ("constructor_ref", S), ("name", S),
                            ("nationality", S), *AUDIT),
    "drivers": _schema(("driver_id", L), ("driver_ref", S), ("number", I), ("code", S),
                       ("dob", DateType()), ("name", S), ("nationality", S), *AUDIT),
    "results": _schema(("driver_id", L), ("constructor_id", L), ("number", I), ("grid", I),
                       ("position", I), ("position_text", S), ("position_order", I), ("points", FL),
                       ("laps", I), ("time", S), ("milliseconds", I), ("fastest_lap", I), ("rank", I),
                       ("fastest_lap_time", S), ("fastest_lap_speed", S), *AUDIT, ("race_id", L)),
    "pit_stops": _schema(("driver_id", L), ("stop", I), ("lap", I), ("time", S), ("duration", S),
                         ("milliseconds", I), *AUDIT, ("race_id", L)),
    "lap_times": _schema(("driver_id", L), ("lap", I), ("position", I), ("time", S),
                         ("milliseconds", I), *AUDIT, ("race_id", L)),
    "qualifying": _schema(("qualify_id", L), ("driver_id", L), ("constructor_id", L), ("number", I),
                          ("position", I), ("q1", S), ("q2", S), ("q3", S), *AUDIT, ("race_id", L)),
}

# Presentation tables.
RACE_RESULTS_SCHEMA = _schema(
    ("race_year", I), ("race_name", S), ("race_date", T), ("circuit_location", S),
    ("driver_name", S), ("driver_number", I), ("driver_nationality", S), ("team", S),
    ("grid", I), ("fastest_lap", I), ("points", FL), ("position", I), ("file_date", S),
    ("ingestion_date", T), ("race_id", L),
)
DRIVER_STANDINGS_SCHEMA = _schema(
    ("driver_nationality", S), ("driver_name", S), ("team", S), ("total_points", D),
    ("wins", L), ("rank", I), ("ingestion_date", T), ("race_year", I),
)
CONSTRUCTOR_STANDINGS_SCHEMA = _schema(
    ("team", S), ("total_points", D), ("wins", L), ("rank", I), ("ingestion_date", T), ("race_year", I),
)
RACE_ANALYSIS_SCHEMA = _schema(
    ("driver_id", L), ("constructor_id", L), ("grid", I), ("position", I), ("points", FL), ("quali_ms", L),
    ("best_lap_ms", I), ("mean_lap_ms", D), ("pit_stops", L), ("pit_ms", L), ("ingestion_date", T), ("race_id", L),
)
DIMENSION_HISTORY_SCHEMA = _schema(
    ("kind", S), ("id", L), ("name", S), ("nationality", S), ("valid_from", DateType()), ("valid_to", DateType()), ("part", I),
)
PRESENTATION_SCHEMAS: dict[str, StructType] = {
    "dimension_history": DIMENSION_HISTORY_SCHEMA,
    "race_analysis": RACE_ANALYSIS_SCHEMA,
    "race_results": RACE_RESULTS_SCHEMA,
    "driver_standings": DRIVER_STANDINGS_SCHEMA,
    "constructor_standings": CONSTRUCTOR_STANDINGS_SCHEMA,
}
PRESENTATION_PARTITIONS = {
    "dimension_history": "part",
    "race_analysis": "race_id",
    "race_results": "race_id",
    "driver_standings": "race_year",
    "constructor_standings": "race_year",
}
