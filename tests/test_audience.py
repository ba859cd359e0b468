"""Audience reports and the change feed against brute force."""

import json
import os
from collections import Counter, defaultdict

import pytest

from tunestar.functions.numbers import listener_id
from tunestar.plans import audience, catalog


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def events(spark, data_dir):
    rows = (spark.read.parquet(os.path.join(data_dir, "activity_log.parquet"))
            .withColumn("uid", listener_id("userId")).collect())
    blank = lambda v: None if isinstance(v, str) and not v.strip() else v
    return [r.asDict() for r in rows], list({tuple(map(blank, r)): {k: blank(v) for k, v in r.asDict().items()} for r in rows}.values())


def test_payouts_add_up(spark, data_dir):
    plays = [r for r in events(spark, data_dir)[1] if r["page"] == "NextSong" and r["level"] == "paid" and r["uid"] and r["ts"]]
    import datetime as dt
    month = lambda r: dt.datetime.fromtimestamp(r["ts"] / 1000, dt.timezone.utc).strftime("%Y-%m")
    of = Counter((month(r), r["uid"]) for r in plays)
    want = defaultdict(float)
    for r in plays:
        want[month(r), r["artist"]] += 1 / of[month(r), r["uid"]]
    got = {(r["month"], r["artist"]): r for r in audience.artist_payouts_monthly(spark, data_dir).collect()}
    assert {k: r["payout"] for k, r in got.items()} == pytest.approx(dict(want)) and want
    assert sum(r["plays"] for r in got.values()) == len(plays)


def test_skips(spark, data_dir):
    plays = [r for r in events(spark, data_dir)[1] if r["page"] == "NextSong" and r["ts"] is not None]
    times = defaultdict(set)
    for r in plays:
        times[r["sessionId"]].add(r["ts"])
    want = defaultdict(lambda: [0, 0])
    for r in plays:
        later = [t for t in times[r["sessionId"]] if t > r["ts"]] if r["sessionId"] is not None else []
        if later and r["song"] is not None and r["length"] is not None:
            want[r["song"], r["artist"]][0] += 1
            want[r["song"], r["artist"]][1] += (min(later) - r["ts"]) / 1000 < r["length"]
    rows = audience.song_skip_rate(spark, data_dir).where("judged_plays > 0").collect()
    got = {(r["song"], r["artist"]): [r["judged_plays"], r["skipped_plays"]] for r in rows}
    assert {k: got.get(k) for k in want} == dict(want) and want


def test_shared_accounts(spark, data_dir):
    spans = defaultdict(list)
    for r in events(spark, data_dir)[0]:
        if r["uid"] is not None and r["ts"] is not None:
            spans[r["uid"], r["sessionId"]].append(r["ts"])
    users = defaultdict(list)
    for (uid, _), ts in spans.items():
        users[uid].append((min(ts), max(ts)))
    want = {}
    for uid, own in users.items():
        moments = sorted({t for s in own for t in s})
        open_at = {t: sum(a <= t <= b for a, b in own) for t in moments}
        if max(open_at.values()) >= 2:
            shared = sum(y - x for x, y in zip(moments, moments[1:]) if sum(a <= x and y <= b for a, b in own) >= 2)
            want[uid] = (len(own), max(open_at.values()), shared)
    got = {r["user_id"]: (r["sessions"], r["peak_sessions"], r["shared_ms"]) for r in audience.shared_accounts(spark, data_dir).collect()}
    assert got == want


def test_change_feed(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "song_deliveries.parquet")).orderBy("path").collect()
    days = sorted({r["delivered_on"] for r in docs})
    songs = {d: {s: doc for r in docs if r["delivered_on"] == d for doc in [json.loads(r["body"])] if (s := doc["song_id"])} for d in days}
    old, new = songs[days[0]], songs[days[-1]]
    got = {r["song_id"]: r for r in catalog.catalog_change_feed(spark, small_dir).collect()}
    assert {k for k, r in got.items() if r["change"] == "added"} == new.keys() - old.keys()
    assert {k for k, r in got.items() if r["change"] == "removed"} == old.keys() - new.keys()
    titles = {k for k in old.keys() & new.keys() if old[k]["title"] != new[k]["title"]}
    assert titles == {k for k, r in got.items() if "title" in r["changed_fields"]}
    assert all(r["title"] == new.get(k, old.get(k))["title"] for k, r in got.items())
