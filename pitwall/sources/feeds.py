"""The eight feeds of a racing results archive, as data.

A :class:`FeedSpec` says how a feed is delivered (file layout and format),
its declared schema, how its columns map to the processed table and how the
processed table is replaced: dimensions keep the latest row per id, facts
replace whole races.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

DIMENSION = "dimension"
FACT = "fact"


@dataclass(frozen=True)
class FeedSpec:
    name: str
    schema: str                      # declared schema of the delivered rows (DDL)
    fmt: str                         # csv | json
    file_glob: str                   # location inside a dated delivery folder
    header: bool = False             # CSV only
    multiline: bool = False          # JSON only
    kind: str = DIMENSION
    key: str = ""                    # raw id of a dimension row
    race_key: str = "raceId"         # raw column a fact table is replaced by
    renames: dict = field(default_factory=dict)   # raw name -> processed name, in output order
    partition_by: tuple = ()         # partition columns of a processed dimension (appended last)

    @property
    def struct(self) -> T.StructType:
        return T._parse_datatype_string(self.schema)

    @property
    def raw_columns(self) -> list[str]:
        return [f.name for f in self.struct.fields]


# Declared schemas of the eight feeds, with the processed column for each raw one.
CIRCUITS = FeedSpec(
    name="circuits",
    schema=("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
            "lat DOUBLE, lng DOUBLE, alt INT, url STRING"),
    fmt="csv", file_glob="circuits.csv", header=True, kind=DIMENSION, key="circuitId",
    renames={"circuitId": "circuit_id", "circuitRef": "circuit_ref", "name": "name",
             "location": "location", "country": "country", "lat": "latitude",
             "lng": "longitude", "alt": "altitude"},
)

RACES = FeedSpec(
    name="races",
    schema=("raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
            "time STRING, url STRING"),
    fmt="csv", file_glob="races.csv", header=True, kind=DIMENSION, key="raceId",
    renames={"raceId": "race_id", "round": "round", "circuitId": "circuit_id", "name": "name"},
    partition_by=("race_year",),
)

CONSTRUCTORS = FeedSpec(
    name="constructors",
    schema="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    fmt="json", file_glob="constructors.json", kind=DIMENSION, key="constructorId",
    renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref",
             "name": "name", "nationality": "nationality"},
)

DRIVERS = FeedSpec(
    name="drivers",
    schema=("driverId BIGINT, driverRef STRING, number INT, code STRING, "
            "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"),
    fmt="json", file_glob="drivers.json", kind=DIMENSION, key="driverId",
    renames={"driverId": "driver_id", "driverRef": "driver_ref", "number": "number",
             "code": "code", "name": "name", "dob": "dob", "nationality": "nationality"},
)

RESULTS = FeedSpec(
    name="results",
    schema=("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
            "grid INT, position INT, positionText STRING, positionOrder INT, points DOUBLE, laps INT, "
            "time STRING, milliseconds INT, fastestLap STRING, rank INT, fastestLapTime STRING, "
            "fastestLapSpeed STRING, statusId INT"),
    fmt="json", file_glob="results.json", kind=FACT,
    renames={"resultId": "result_id", "driverId": "driver_id", "constructorId": "constructor_id",
             "number": "number", "grid": "grid", "position": "position",
             "positionText": "position_text", "positionOrder": "position_order",
             "points": "points", "laps": "laps", "time": "time", "milliseconds": "milliseconds",
             "fastestLap": "fastest_lap", "rank": "rank", "fastestLapTime": "fastest_lap_time",
             "fastestLapSpeed": "fastest_lap_speed"},
)

PIT_STOPS = FeedSpec(
    name="pit_stops",
    schema=("raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
            "milliseconds INT"),
    fmt="json", file_glob="pit_stops.json", multiline=True, kind=FACT,
    renames={"driverId": "driver_id", "stop": "stop", "lap": "lap", "time": "time",
             "duration": "duration", "milliseconds": "milliseconds"},
)

LAP_TIMES = FeedSpec(
    name="lap_times",
    schema="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    fmt="csv", file_glob="lap_times/lap_times_split_*.csv", header=False, kind=FACT,
    renames={"driverId": "driver_id", "lap": "lap", "position": "position", "time": "time",
             "milliseconds": "milliseconds"},
)

QUALIFYING = FeedSpec(
    name="qualifying",
    schema=("qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
            "position INT, q1 STRING, q2 STRING, q3 STRING"),
    fmt="json", file_glob="qualifying/qualifying_split_*.json", multiline=True, kind=FACT,
    renames={"qualifyId": "qualify_id", "driverId": "driver_id", "constructorId": "constructor_id",
             "number": "number", "position": "position", "q1": "q1", "q2": "q2", "q3": "q3"},
)

FEEDS: dict[str, FeedSpec] = {
    spec.name: spec
    for spec in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}

DIMENSIONS = [name for name, spec in FEEDS.items() if spec.kind == DIMENSION]
FACTS = [name for name, spec in FEEDS.items() if spec.kind == FACT]

# Lineage columns stamped on every processed row, in this order.
LINEAGE_COLUMNS = ("data_source", "file_date", "ingestion_date")
