"""Declared schemas and load rules of the eight landing feeds.

Each feed is described as data: its declared schema (the landing files are
never schema-inferred), how its columns are renamed for the processed layer,
which columns identify a row, and how a batch is loaded (full snapshot
replacement for dimensions, keyed upsert for facts).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DRIVER_NAME = _schema(("forename", S), ("surname", S))

CIRCUITS = _schema(("circuitId", L), ("circuitRef", S), ("name", S), ("location", S), ("country", S),
                   ("lat", D), ("lng", D), ("alt", I), ("url", S))
RACES = _schema(("raceId", L), ("year", I), ("round", I), ("circuitId", L), ("name", S), ("date", S),
                ("time", S), ("url", S))
CONSTRUCTORS = _schema(("constructorId", L), ("constructorRef", S), ("name", S), ("nationality", S),
                       ("url", S))
DRIVERS = _schema(("driverId", L), ("driverRef", S), ("number", I), ("code", S), ("name", DRIVER_NAME),
                  ("dob", DateType()), ("nationality", S), ("url", S))
RESULTS = _schema(("resultId", L), ("raceId", L), ("driverId", L), ("constructorId", L), ("number", I),
                  ("grid", I), ("position", I), ("positionText", S), ("positionOrder", I), ("points", D),
                  ("laps", I), ("time", S), ("milliseconds", I), ("fastestLap", I), ("rank", I),
                  ("fastestLapTime", S), ("fastestLapSpeed", S), ("statusId", I))
PIT_STOPS = _schema(("raceId", L), ("driverId", L), ("stop", I), ("lap", I), ("time", S), ("duration", S),
                    ("milliseconds", I))
LAP_TIMES = _schema(("raceId", L), ("driverId", L), ("lap", I), ("position", I), ("time", S),
                    ("milliseconds", I))
QUALIFYING = _schema(("qualifyId", L), ("raceId", L), ("driverId", L), ("constructorId", L), ("number", I),
                     ("position", I), ("q1", S), ("q2", S), ("q3", S))


# CSV with a header, quotes doubled inside quoted values, and line breaks allowed in them.
TEXT_CSV = {"header": "true", "escape": '"', "multiLine": "true"}


@dataclass(frozen=True)
class Feed:
    """How one landing feed is read, validated and loaded."""

    name: str
    schema: StructType
    kind: str                      # "dimension" (snapshot) or "fact" (keyed upsert)
    id_cols: tuple[str, ...]       # landing columns that must be non-null
    renames: dict[str, str]        # landing name -> processed name (columns not listed are dropped)
    merge_keys: tuple[str, ...]    # processed key of the stored table
    conflict_cols: tuple[str, ...] = ()   # facts: a key whose rows differ within a batch is quarantined
    keep_smallest: str | None = None      # dimensions: among rows of one id keep the smallest value
    raw_format: str = "json"       # format of the landing files in the file layout
    raw_options: dict[str, str] = field(default_factory=dict)
    raw_path: str = ""             # file or folder name under a batch folder

    @property
    def processed_columns(self) -> list[str]:
        return list(self.renames.values())


FEEDS: dict[str, Feed] = {
    "circuits": Feed(
        "circuits", CIRCUITS, "dimension", ("circuitId",),
        {"circuitId": "circuit_id", "circuitRef": "circuit_ref", "name": "name", "location": "location",
         "country": "country", "lat": "latitude", "lng": "longitude", "alt": "altitude"},
        ("circuit_id",), keep_smallest="circuitRef",
        raw_format="csv", raw_options=TEXT_CSV, raw_path="circuits.csv"),
    "races": Feed(
        "races", RACES, "dimension", ("raceId",),
        {"raceId": "race_id", "year": "race_year", "round": "round", "circuitId": "circuit_id",
         "name": "name", "race_timestamp": "race_timestamp"},
        ("race_id",), keep_smallest="url",
        raw_format="csv", raw_options=TEXT_CSV, raw_path="races.csv"),
    "constructors": Feed(
        "constructors", CONSTRUCTORS, "dimension", ("constructorId",),
        {"constructorId": "constructor_id", "constructorRef": "constructor_ref", "name": "name",
         "nationality": "nationality"},
        ("constructor_id",), keep_smallest="constructorRef", raw_path="constructors.json"),
    "drivers": Feed(
        "drivers", DRIVERS, "dimension", ("driverId",),
        {"driverId": "driver_id", "driverRef": "driver_ref", "number": "number", "code": "code",
         "full_name": "name", "dob": "dob", "nationality": "nationality"},
        ("driver_id",), keep_smallest="driverRef", raw_path="drivers.json"),
    "results": Feed(
        "results", RESULTS, "fact", ("resultId", "raceId", "driverId"),
        {"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
         "constructorId": "constructor_id", "number": "number", "grid": "grid", "position": "position",
         "positionText": "position_text", "positionOrder": "position_order", "points": "points",
         "laps": "laps", "time": "time", "milliseconds": "milliseconds", "fastestLap": "fastest_lap",
         "rank": "rank", "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"},
        ("result_id", "race_id"), conflict_cols=("resultId",), raw_path="results.json"),
    "pit_stops": Feed(
        "pit_stops", PIT_STOPS, "fact", ("raceId", "driverId", "stop"),
        {"raceId": "race_id", "driverId": "driver_id", "stop": "stop", "lap": "lap", "time": "time",
         "duration": "duration", "milliseconds": "milliseconds"},
        ("race_id", "driver_id", "stop"), conflict_cols=("raceId", "driverId", "stop"),
        raw_options={"multiLine": "true"}, raw_path="pit_stops.json"),
    "lap_times": Feed(
        "lap_times", LAP_TIMES, "fact", ("raceId", "driverId", "lap"),
        {"raceId": "race_id", "driverId": "driver_id", "lap": "lap", "position": "position", "time": "time",
         "milliseconds": "milliseconds"},
        ("race_id", "driver_id", "lap"), conflict_cols=("raceId", "driverId", "lap"),
        raw_format="csv", raw_options={"header": "false"}, raw_path="lap_times"),
    "qualifying": Feed(
        "qualifying", QUALIFYING, "fact", ("qualifyId", "raceId", "driverId"),
        {"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
         "constructorId": "constructor_id", "number": "number", "position": "position", "q1": "q1",
         "q2": "q2", "q3": "q3"},
        ("qualify_id", "race_id"), conflict_cols=("qualifyId",),
        raw_options={"multiLine": "true"}, raw_path="qualifying"),
}

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")
