"""Small helpers for DataFrames whose columns the caller names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import checkpoint_root


def col(name: str):
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(frame: DataFrame) -> DataFrame:
    """The frame computed once and stored in the shared checkpoint folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def small(frame: DataFrame, most: int) -> DataFrame:
    """A stored frame, marked for broadcast if it has at most ``most`` rows.

    A larger one is left to be joined by shuffling.
    """
    return F.broadcast(frame) if frame.count() <= most else frame
