"""Profiles at the time of a play, listeners who meet, subtotals, survival and counts with noise, against brute force."""

import datetime as dt
import math
import os
from collections import defaultdict
from itertools import combinations, groupby

import pytest

from tunestar.functions.numbers import listener_id
from tunestar.functions.text import platform_of
from tunestar.operators.intervals import overlapping_pairs
from tunestar.operators.ordered import earlier_values
from tunestar.plans import audience, listening, privacy, profiles
from tunestar.sources.raw_json import parse_log_lines

EPOCH = dt.datetime(1970, 1, 1)


def at(ms):
    return EPOCH + dt.timedelta(milliseconds=ms)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def events(spark, data_dir):
    log = spark.read.parquet(os.path.join(data_dir, "activity_log.parquet"))
    return log.withColumn("uid", listener_id("userId")).withColumn("platform", platform_of("userAgent")).collect()


def test_earlier_values_of_each_moment(spark):
    hour = 3_600_000
    rows = [(1, 0, "b", None), (1, 0, "a", None), (1, 5, None, "x"), (1, 5, None, None), (1, hour, None, None),
            (1, 3 * hour, "c", None), (1, 3 * hour + 1, None, "y"), (2, 7, None, "z"), (2, 8, None, None)]
    got = earlier_values(spark.createDataFrame(rows, "k int, ts long, v string, w string"), "k", "ts", ["v", "w"]).collect()
    assert {tuple(r) for r in got} == {
        (1, 0, None, None), (1, 5, "a", None), (1, hour, "a", "x"), (1, 3 * hour, "a", "x"), (1, 3 * hour + 1, "c", "x"),
        (2, 7, None, None), (2, 8, None, "z")}


def test_profile_at_the_time_of_each_play(spark, data_dir):
    lines = parse_log_lines(spark.read.parquet(os.path.join(data_dir, "log_lines.parquet"))).where("_status = 'ok'").collect()
    known = [r for r in lines if r["userId"] is not None and r["ts"] is not None]
    of = {k: sorted(g, key=lambda r: r["ts"]) for k, g in groupby(sorted(known, key=lambda r: r["userId"]), lambda r: r["userId"])}

    def then(play, field):
        if play[field] is not None:
            return play[field]
        earlier = [(r["ts"], r[field]) for r in of[play["userId"]] if r["ts"] < play["ts"] and r[field] is not None]
        return min(v for t, v in earlier if t == max(earlier)[0]) if earlier else None

    want = sorted((r["file"], r["line_no"], r["userId"], r["sessionId"], at(r["ts"]), r["song"], *(
        then(r, f) for f in ("firstName", "lastName", "gender", "level", "location"))) for r in known if r["page"] == "NextSong")
    got = sorted((tuple(r) for r in profiles.plays_with_profile_then(spark, data_dir).select(
        "file", "line_no", "user_id", "session_id", "played_at", "song", "first_name", "last_name", "gender", "level",
        "location").collect()), key=lambda r: r[:2])
    assert got == want and want
    assert any(r["level"] is None for r in known if r["page"] == "NextSong")


def test_spans_meet_once_however_long_they_are(spark):
    spans = [(u, s, float(n), k) for k in "xy" for u, s, n in [
        (1, 0, 60_000), (2, 60_000, 10), (2, 59_999, 1), (3, 0, 0.5), (3, 0, 1e15), (4, 10 ** 12, 5), (4, -7, 7), (4, -7, 7.5), (5, 0, 60_000)]]
    want = sorted((k, min(a[0], b[0]), max(a[0], b[0]), max(a[1], b[1])) for a, b in combinations(spans, 2) for k in [a[3]]
                  if a[3] == b[3] and a[0] != b[0] and max(a[1], b[1]) - a[1] < a[2] and max(a[1], b[1]) - b[1] < b[2])
    frame = spark.createDataFrame(spans, "u int, s long, n double, k string")
    assert sorted(tuple(r) for r in overlapping_pairs(frame, ["k"], "u", "s", "n").collect()) == want
    assert overlapping_pairs(frame.where("false"), ["k"], "u", "s", "n").count() == 0


def test_listeners_who_hear_a_song_together(spark, data_dir, events):
    plays = {(r["song"], r["artist"], r["ts"], r["uid"], r["length"]) for r in events
             if r["page"] == "NextSong" and None not in (r["song"], r["artist"], r["ts"], r["uid"], r["length"]) and r["length"] > 0}
    want = defaultdict(list)
    for key, same in groupby(sorted(plays), lambda p: p[:2]):
        for a, b in combinations(same, 2):
            later = max(a[2], b[2])
            if a[3] != b[3] and later - a[2] < a[4] * 1000 and later - b[2] < b[4] * 1000:
                want[min(a[3], b[3]), max(a[3], b[3])].append((later, key))
    got = {(r["user_a"], r["user_b"]): tuple(r)[2:] for r in audience.listening_together(spark, data_dir).collect()}
    assert got == {pair: (len(m), len({k for _, k in m}), at(min(m)[0])) for pair, m in want.items()}


def test_plays_are_compared_by_number_of_their_song(spark, small_dir):
    """Text is left behind before plays are paired."""
    plan = audience.listening_together(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "song_no" in plan and "artist" not in plan


def test_cube_of_plays(spark, data_dir, events):
    blank = lambda v: v if v and v.strip() else None
    want = defaultdict(list)
    for r in events:
        if r["page"] == "NextSong" and r["ts"] is not None:
            parts = (at(r["ts"]).strftime("%Y-%m"), blank(r["level"]), blank(r["gender"]), r["platform"])
            for mask in range(16):
                want[mask, *(None if mask >> (3 - k) & 1 else p for k, p in enumerate(parts))].append(r["uid"])
    got = {tuple(r)[:5]: tuple(r)[5:] for r in listening.plays_cube(spark, data_dir).collect()}
    assert got == {k: (len(v), len(set(v) - {None})) for k, v in want.items()}


def test_survival_of_subscriptions(spark, data_dir, events):
    rows = [r for r in events if r["uid"] is not None and r["ts"] is not None]
    last, lived = max(r["ts"] for r in rows), []
    for _, own in groupby(sorted(rows, key=lambda r: r["uid"]), lambda r: r["uid"]):
        own = list(own)
        start = min((r["ts"] for r in own if r["level"] == "paid"), default=None)
        if start is not None:
            end = min((r["ts"] for r in own if (r["page"] == "Cancellation Confirmation" and r["ts"] >= start)
                       or (r["level"] == "free" and r["ts"] > start)), default=None)
            lived.append((((last if end is None else end) - start) // 604_800_000, end is not None))
    survival, want = 1.0, []
    for week in sorted({w for w, _ in lived}):
        at_risk, ended = sum(w >= week for w, _ in lived), sum(w == week and e for w, e in lived)
        survival *= 1 - ended / at_risk
        want.append((week, at_risk, ended, pytest.approx(survival)))
    assert sorted(tuple(r) for r in listening.subscriber_survival(spark, data_dir).collect()) == want and want


def test_noisy_counts_are_close_and_repeatable(spark, data_dir, events):
    homes = {}
    for r in events:
        if r["uid"] is not None and r["ts"] is not None and r["location"] and r["location"].strip():
            best = homes.get(r["uid"])
            if best is None or r["ts"] > best[0] or (r["ts"] == best[0] and r["location"] < best[1]):
                homes[r["uid"]] = (r["ts"], r["location"])
    true = defaultdict(int)
    for _, place in homes.values():
        true[place] += 1
    true[None] = len(homes)
    count = lambda secret=None: {r["location"]: r["listeners"] for r in privacy.private_location_counts(spark, data_dir, secret).collect()}
    got = count("made up for the test")
    assert None in got and all(abs(n - true[place]) <= 20 and (n >= 15 or place is None) for place, n in got.items())
    assert {place for place, n in true.items() if n >= 35} <= got.keys()
    assert got == count("made up for the test") and count() == count()


def test_noise_follows_the_laplace_distribution(spark):
    noise = spark.range(20_000).select(privacy.laplace(privacy.keyed_hash("s", privacy.F.col("id").cast("string")))).collect()
    values = sorted(r[0] for r in noise)
    assert abs(sum(values) / len(values)) < 0.05 and abs(sum(map(abs, values)) / len(values) - 1) < 0.05
    assert abs(values[len(values) * 3 // 4] - math.log(2)) < 0.05
