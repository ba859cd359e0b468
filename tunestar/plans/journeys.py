"""What listeners do before they upgrade or cancel, read from the order of the pages they visit."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.numbers import listener_id
from tunestar.operators.ordered import with_previous
from tunestar.plans.common import raw_events
from tunestar.plans.listening import CANCEL_CONFIRMED_PAGE, SUBMIT_UPGRADE_PAGE
from tunestar.session import checkpoint_root

START, UPGRADED, LEFT = "start", "upgraded", "left"
ORDER = ["ts", "sessionId", "itemInSession", "page"]
# Pages that say nothing about why a listener cancels.
UNTOLD_PAGES = ("NextSong", "Cancel")


def _distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of listeners at a known time, those sent twice once."""
    rows = raw_events(spark, data_dir).where(F.col("ts").isNotNull()).distinct()
    return rows.withColumn("uid", listener_id("userId")).where(F.col("uid").isNotNull())


def page_steps(events: DataFrame) -> DataFrame:
    """How often listeners go from one page to the next: ``a``, ``b``, ``n``.

    A listener's steps lead from the start through the pages in order and end at
    the first submitted upgrade, or as left. ``a`` and ``b`` are structs of
    ``kind`` (page or one of the ends) and ``page``.
    """
    place = F.struct(*ORDER)
    paid = (events.where(F.col("page") == SUBMIT_UPGRADE_PAGE).groupBy("uid").agg(F.min(place).alias("paid")))
    before = events.select("uid", *ORDER).join(paid, "uid", "left").where(F.col("paid").isNull() | (place < F.col("paid")))
    checkpoint_root(events.sparkSession)
    before = before.select("uid", *ORDER).checkpoint()
    state = lambda kind, page=None: F.struct(F.lit(kind).alias("kind"), (F.lit(None).cast("string") if page is None else F.col(page)).alias("page"))
    hour = F.floor(F.col("ts") / 3_600_000)
    inner = (with_previous(before, "uid", ORDER, "page", hour)
             .select(F.when(F.col("previous").isNull(), state(START)).otherwise(state("page", "previous")).alias("a"),
                     state("page", "page").alias("b")))
    last = before.groupBy("uid").agg(F.max(place)["page"].alias("last")).join(paid, "uid", "full")
    ends = last.select(F.when(F.col("last").isNull(), state(START)).otherwise(state("page", "last")).alias("a"),
                       F.when(F.col("paid").isNull(), state(LEFT)).otherwise(state(UPGRADED)).alias("b"))
    return inner.union(ends).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def upgrade_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the share of upgrades that would remain if every visit to it ended the journey.

    Pages are states of a Markov chain whose steps have the shares seen in the
    log. The chances of ending as upgraded solve a linear system with one
    unknown for each page of the app.
    """
    events = _distinct_events(spark, data_dir).where((F.col("level") == "free") | (F.col("page") == SUBMIT_UPGRADE_PAGE))
    # one row for each pair of pages of the app
    steps = [(tuple(r["a"]), tuple(r["b"]), r["n"]) for r in page_steps(events).collect()]
    states = sorted({a for a, _, _ in steps} | {b for _, b, _ in steps if b[0] == "page"}, key=lambda s: (s[0] != START, s[1] or ""))
    number = {state: k for k, state in enumerate(states)}
    move, win, visits = np.zeros((len(states), len(states))), np.zeros(len(states)), np.zeros(len(states), dtype=np.int64)
    for a, b, n in steps:
        if b in number:
            move[number[a], number[b]] += n
            visits[number[b]] += n
        elif b[0] == UPGRADED:
            win[number[a]] += n
    left = np.zeros(len(states))
    for a, b, n in steps:
        left[number[a]] += n
    rows = []
    if win.any():
        move, win = move / left[:, None], win / left

        def chance(moves: np.ndarray) -> float:
            return float(np.linalg.solve(np.eye(len(states)) - moves, win)[0])

        every = chance(move)
        for k, (_, page) in enumerate(states):
            if k:
                without = move.copy()
                without[:, k] = 0
                rows.append((page, int(visits[k]), min(max(chance(without) / every, 0.0), 1.0)))
    return spark.createDataFrame(rows, "page string, visits long, upgrades_kept double")


def paths_to_cancellation(spark: SparkSession, data_dir: str, least_share: float = 0.05, least_sessions: int = 2) -> DataFrame:
    """Sequences of pages that many sessions contain before they cancel.

    A sequence is left out if a longer one that contains it has the same sessions.
    """
    events = _distinct_events(spark, data_dir).select("uid", *ORDER)
    session = ["uid", "sessionId"]
    cancelled = events.where(F.col("page") == CANCEL_CONFIRMED_PAGE).groupBy(*session).agg(F.min("ts").alias("end"))
    told = (F.col("ts") < F.col("end")) & ~F.col("page").isin(*UNTOLD_PAGES)
    # a path is as long as one session
    visited = F.sort_array(F.collect_list(F.when(told, F.struct("ts", "itemInSession", "page"))))
    checkpoint_root(spark)
    paths = (events.join(cancelled, session).groupBy(*session).agg(visited["page"].alias("pages"))
             .select(F.transform("pages", lambda page: F.array(page)).alias("sequence"))).checkpoint()
    total = paths.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.size("sequence") > 0, 1)).alias("filled"),
                      F.max(F.size("sequence")).alias("longest")).first()
    if not total["filled"]:
        return spark.createDataFrame([], "pages string, sessions long, share double")
    least = max(least_sessions, math.ceil(least_share * total["n"] - 1e-9))
    miner = PrefixSpan(minSupport=max(least - 0.5, 0) / total["filled"], maxPatternLength=total["longest"])
    found = (miner.findFrequentSequentialPatterns(paths.where(F.size("sequence") > 0))
             .select(F.flatten("sequence").alias("pages"), F.col("freq").alias("sessions"))).checkpoint()
    # if any longer sequence has the same sessions, so has one with a single page more
    shorter = F.transform(F.sequence(F.lit(1), F.size("pages")), lambda k: F.concat(
        F.slice("pages", 1, k - 1), F.slice("pages", k + 1, F.size("pages"))))
    covered = found.select(F.explode(shorter).alias("pages"), "sessions").distinct()
    return (found.join(covered, ["pages", "sessions"], "left_anti")
            .select(F.array_join("pages", " > ").alias("pages"), "sessions", (F.col("sessions") / total["n"]).alias("share")))
