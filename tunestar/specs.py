"""Declarations of the warehouse tables: columns, types, constraints and layout.

Every write goes through a spec, so the loaders and the table writer work for any
schema; the seven tables of the star warehouse are instances.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

# The column types the warehouse tables use, by their SQL names.
_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
    "date": DateType(),
    "decimal(18,0)": DecimalType(18, 0),
}


def _fields(ddl: str) -> list[tuple[str, str]]:
    pairs = []
    for part in ddl.split(", "):
        name, type_name = part.strip().split(" ", 1)
        pairs.append((name, type_name))
    return pairs


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, its required (NOT NULL) columns and its storage layout.

    ``identity`` names a generated unique id column, ``distribute_by`` the column
    rows are bucketed on, and ``sort_by`` the column files are sorted by.
    """

    name: str
    ddl: str
    required: tuple[str, ...] = ()
    identity: str | None = None
    distribute_by: str | None = None
    sort_by: str | None = None
    primary_key: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, _TYPES[t], True) for n, t in _fields(self.ddl)])

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in _fields(self.ddl)]

    @property
    def loaded_columns(self) -> list[str]:
        """Columns filled from data, that is all but the generated identity."""
        return [c for c in self.columns if c != self.identity]


STAGING_EVENTS = TableSpec(
    name="staging_events",
    ddl=("event_id bigint, artist string, auth string, firstName string, gender string, "
         "itemInSession int, lastName string, length double, level string, location string, "
         "method string, page string, registration bigint, sessionId int, song string, "
         "status int, ts bigint, userAgent string, userId int"),
    required=("event_id",),
    identity="event_id",
    distribute_by="sessionId",
    sort_by="sessionId",
)

STAGING_SONGS = TableSpec(
    name="staging_songs",
    ddl=("num_songs int, artist_id string, artist_latitude decimal(18,0), "
         "artist_longitude decimal(18,0), artist_location string, artist_name string, "
         "song_id string, title string, duration double, year int"),
)

SONGPLAY = TableSpec(
    name="songplay",
    ddl=("songplay_id bigint, start_time timestamp_ntz, user_id int, level string, "
         "song_id string, artist_id string, session_id int, location string, user_agent string"),
    required=("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id"),
    identity="songplay_id",
    primary_key="songplay_id",
    distribute_by="user_id",
    sort_by="start_time",
)

USERS = TableSpec(
    name="users",
    ddl="user_id int, first_name string, last_name string, gender string, level string",
    required=("level",),
    distribute_by="user_id",
    sort_by="user_id",
)

SONG = TableSpec(
    name="song",
    ddl="song_id string, title string, artist_id string, year int, duration double",
    required=("song_id", "title", "artist_id", "duration"),
    sort_by="song_id",
)

ARTIST = TableSpec(
    name="artist",
    ddl="artist_id string, name string, location string, latitude double, longitude double",
    required=("artist_id", "name"),
    sort_by="artist_id",
)

TIME = TableSpec(
    name="time",
    ddl="start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int",
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    sort_by="start_time",
)

# Load and build order of the warehouse.
ALL_TABLES = (STAGING_EVENTS, STAGING_SONGS, SONGPLAY, USERS, SONG, ARTIST, TIME)
BY_NAME = {spec.name: spec for spec in ALL_TABLES}

# Raw activity fields in the order a client sends them.
EVENT_FIELDS = STAGING_EVENTS.loaded_columns
SONG_FIELDS = STAGING_SONGS.loaded_columns
