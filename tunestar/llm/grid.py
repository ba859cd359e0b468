"""Vectors of whole numbers, on which sums and distances are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def on_grid(vector: Column, steps: int, limit: int = 1 << 31, shift: int = 0) -> Column:
    """The vector in whole steps, ``steps`` to one, rounded down, plus ``shift``.

    Null if it is empty or if a component is null, not finite, or ``limit`` steps or more from 0.
    """
    scaled = lambda x: x.cast("double") * steps
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(scaled(x)) < limit, F.lit(False)) & ~F.isnan(x))
    return F.when(fits & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(scaled(x)) + shift))
