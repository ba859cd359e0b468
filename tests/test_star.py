"""Star-schema builds and their variants against DuckDB SQL."""

import pytest
from pyspark.sql import functions as F
from tunestar.plans import catalog, star


FACT_REQUIRED = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id"]


def test_songplay_ids_are_unique(spark, small_dir):
    fact = star.build_songplay(spark, small_dir)
    row = fact.agg(F.count("*").alias("n"), F.count_distinct("songplay_id").alias("d"),
                   F.min("songplay_id").alias("lo")).first()
    assert row["n"] == row["d"] and row["lo"] >= 0
