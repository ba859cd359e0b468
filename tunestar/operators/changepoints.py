"""Change points of a series: cuts into segments of steady level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Costs closer than this count as equal.
TOLERANCE = 1e-6


def segments(series: np.ndarray, shortest: int, weight: float = 3.0) -> list[int]:
    """First positions of the segments that fit the series best.

    The cost of a cut is the squared distance of every value from its segment's
    mean, plus ``weight`` * v * ln(n) per segment, v being half the mean squared step
    from one value to the next. Of equal costs the fewest segments win, then the
    earliest cuts. No segment is shorter than ``shortest``.
    """
    n = len(series)
    if n < shortest:
        return [0]
    values = series.astype(np.float64)
    price = weight * (np.diff(values) ** 2).mean() / 2 * np.log(n) if n > 1 else 0.0
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values ** 2))

    def costs(start: int, ends: np.ndarray) -> np.ndarray:
        total = sums[ends] - sums[start]
        return np.maximum(squares[ends] - squares[start] - total ** 2 / (ends - start), 0) + price

    # rest[k][i]: least cost of the values from i on in k + 1 segments
    rest = [np.full(n + 1, np.inf)]
    for i in range(n - shortest + 1):
        rest[0][i] = costs(i, np.array([n]))[0]
    while len(rest) < n // shortest:
        # k + 1 segments cost at least that many times the price
        if (len(rest) + 1) * price > min(r[0] for r in rest) + TOLERANCE:
            break
        more = np.full(n + 1, np.inf)
        for i in range(n - shortest * (len(rest) + 1) + 1):
            ends = np.arange(i + shortest, n - shortest * len(rest) + 1)
            more[i] = (costs(i, ends) + rest[-1][ends]).min()
        rest.append(more)
    budget = min(r[0] for r in rest) + TOLERANCE
    left = next(k for k, r in enumerate(rest) if r[0] <= budget)
    starts, spent = [0], 0.0
    while left:
        ends = np.arange(starts[-1] + shortest, n - shortest * left + 1)
        own = costs(starts[-1], ends)
        at = int(np.argmax(spent + own + rest[left - 1][ends] <= budget + 1e-12))
        spent += own[at]
        starts.append(int(ends[at]))
        left -= 1
    return starts


def level_changes(series: Column, shortest: int) -> Column:
    """Where a series of longs changes its level: ``at`` (from 0), ``mean_before``, ``mean_after``."""

    @F.arrow_udf("array<struct<at: int, mean_before: double, mean_after: double>>")
    def changes(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows:
            values = np.array(row.as_py(), dtype=np.int64)
            starts = segments(values, shortest)
            means = [float(part.mean()) for part in np.split(values, starts[1:])]
            out.append([{"at": a, "mean_before": x, "mean_after": y} for a, x, y in zip(starts[1:], means, means[1:])])
        return pa.array(out, pa.list_(pa.struct([("at", pa.int32()), ("mean_before", pa.float64()), ("mean_after", pa.float64())])))

    return changes(series)
