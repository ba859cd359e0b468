"""Pages before upgrades and cancellations, and changes of level, against brute force."""

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tunestar.functions.numbers import listener_id
from tunestar.operators.changepoints import segments
from tunestar.plans import journeys, listening

EPOCH = dt.date(1970, 1, 1)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def events(spark, data_dir):
    log = spark.read.parquet(os.path.join(data_dir, "activity_log.parquet")).where("ts is not null").distinct()
    return log.withColumn("uid", listener_id("userId")).collect()


def brute_attribution(events):
    of = defaultdict(list)
    for r in events:
        if r["uid"] is not None and (r["level"] == "free" or r["page"] == "Submit Upgrade"):
            of[r["uid"]].append((r["ts"], r["sessionId"], r["itemInSession"], r["page"]))
    steps = defaultdict(Counter)
    for rows in of.values():
        pages = [r[3] for r in sorted(rows)]
        won = "Submit Upgrade" in pages
        pages = pages[:pages.index("Submit Upgrade")] if won else pages
        for a, b in zip(["<start>", *pages], [*pages, "<won>" if won else "<left>"]):
            steps[a][b] += 1

    def chance(without=None):
        value = dict.fromkeys(steps, 0.0)
        for _ in range(20_000):
            new = {a: sum(n * (b == "<won>" or (b != without and value.get(b, 0.0))) for b, n in to.items()) / to.total()
                   for a, to in steps.items()}
            done = max(abs(new[a] - value[a]) for a in new) < 1e-13
            value = new
            if done:
                break
        return value["<start>"]

    visits = Counter()
    for to in steps.values():
        visits.update(to)
    every = chance()
    return {p: (visits[p], chance(p) / every) for p in steps if p != "<start>"} if every else {}


def test_upgrades_without_each_page(spark, data_dir, events):
    got = {r["page"]: (r["visits"], r["upgrades_kept"]) for r in journeys.upgrade_attribution(spark, data_dir).collect()}
    want = brute_attribution(events)
    assert {p: v for p, (v, _) in got.items()} == {p: v for p, (v, _) in want.items()}
    assert all(got[p][1] == pytest.approx(kept, rel=1e-4, abs=1e-9) for p, (_, kept) in want.items())


def brute_paths(sessions):
    held = Counter()
    for path in sessions:
        held.update({tuple(path[k] for k in at) for n in range(1, len(path) + 1) for at in combinations(range(len(path)), n)})
    often = {p: n for p, n in held.items() if n >= 2 and n / len(sessions) >= 0.05}

    def within(short, long_):
        rest = iter(long_)
        return all(page in rest for page in short)

    return {" > ".join(p): n for p, n in often.items()
            if not any(len(q) > len(p) and n == m and within(p, q) for q, m in often.items())}


def test_paths_to_cancellation(spark, tmp_path):
    # Made-up sessions over few pages; some repeat a row, and one cancels at once.
    rnd = random.Random(8)
    rows, sessions = [], []
    for s in range(30):
        path = [rnd.choice(["Home", "Help", "Settings", "Thumbs Down", "NextSong"]) for _ in range(rnd.randint(0, 7))] if s else []
        sessions.append([p for p in path if p != "NextSong"])
        pages = [*path, "Cancel", "Cancellation Confirmation", "Home"]
        rows += [(str(s % 4), s, k, 10 * (k + 1), page, "free") for k, page in enumerate(pages)] * rnd.choice([1, 2])
    rows += [("1", 99, k, 5, "Home", "free") for k in range(3)]
    spark.createDataFrame(rows, "userId string, sessionId int, itemInSession int, ts long, page string, level string").write.parquet(
        f"{tmp_path}/activity_log.parquet")
    found = journeys.paths_to_cancellation(spark, str(tmp_path)).collect()
    got = {r["pages"]: r["sessions"] for r in found}
    assert got == brute_paths(sessions) and len(got) == len(found) > 20
    assert all(r["share"] == r["sessions"] / 30 for r in found)


def test_paths_without_cancellations(spark, data_dir):
    assert all(r["sessions"] >= 2 for r in journeys.paths_to_cancellation(spark, data_dir).collect())


def brute_segments(series, shortest):
    n = len(series)
    price = 3 * np.mean(np.diff(series) ** 2) / 2 * math.log(n)
    options = []
    for cuts in (c for k in range(n // shortest) for c in combinations(range(shortest, n), k)):
        edges = [0, *cuts, n]
        if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
            cost = sum(((series[a:b] - series[a:b].mean()) ** 2).sum() + price for a, b in zip(edges, edges[1:]))
            options.append((cost, len(edges), edges[:-1]))
    least = min(options)[0]
    return min(o[1:] for o in options if o[0] <= least + 1e-6)[1]


def test_segments_equal_an_exhaustive_search():
    rnd = np.random.default_rng(3)
    for k in range(60):
        size = int(rnd.integers(6, 19))
        series = np.repeat(rnd.integers(0, 30, 6), 4)[:size] + rnd.integers(0, 1 + k % 4, size)
        assert segments(series, 3) == brute_segments(series, 3)
    assert segments(np.full(20, 5), 7) == [0] and segments(np.array([0] * 10 + [9] * 10), 7) == [0, 10]


def test_changes_of_level_by_location(spark, data_dir, events):
    plays = Counter((r["location"], r["ts"] // 86_400_000) for r in events if r["page"] == "NextSong" and r["location"] and r["location"].strip())
    first, last = min(d for _, d in plays), max(d for _, d in plays)
    want = set()
    for place in {p for p, _ in plays}:
        series = np.array([plays[place, d] for d in range(first, last + 1)])
        starts = segments(series, 7) if len(series) >= 14 else [0]
        for before, at, end in zip(starts, starts[1:], [*starts[2:], len(series)]):
            want.add((place, EPOCH + dt.timedelta(days=int(first + at)), series[before:at].mean(), series[at:end].mean()))
    assert {tuple(r) for r in listening.activity_change_points(spark, data_dir).collect()} == want
