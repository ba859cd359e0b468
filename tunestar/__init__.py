"""tunestar: a Spark-native star-schema warehouse for music-streaming activity logs.

Raw JSON activity logs and song metadata are loaded into typed staging tables and
turned into a song-play fact table with users, song, artist and time dimensions.
Around that core sit data-quality checks, idempotent maintenance jobs, streaming
ingestion and listener analytics. Every job is a DataFrame plan; Catalyst and
adaptive query execution choose the physical strategy.
"""

__version__ = "0.1.0"
