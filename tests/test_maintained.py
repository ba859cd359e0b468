"""Stored play counts and song versions through deliveries and erasures, against brute force."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from tunestar.operators.warehouse import Warehouse
from tunestar.plans import maintained

DAYS = [dt.date(2020, 1, d) for d in range(1, 5)]


@pytest.fixture
def delivered(spark, small_dir):
    return (spark.read.parquet(os.path.join(small_dir, "log_deliveries.parquet")),
            spark.read.parquet(os.path.join(small_dir, "song_deliveries.parquet")))


def current_songs(docs, day):
    """Records of the latest delivery up to ``day``, one for each id."""
    latest = max(r["delivered_on"] for r in docs if r["delivered_on"] <= day)
    rows = sorted((r for r in docs if r["delivered_on"] == latest), key=lambda r: r["path"])
    return {s["song_id"]: s for s in (json.loads(r["body"]) for r in rows) if s.get("song_id")}


def fresh_count(lines, docs, day, erased=()):
    events = (json.loads(r["line"]) for r in lines if r["delivered_on"] <= day)
    plays = Counter(e.get("song") for e in events if e.get("page") == "NextSong"
                    and (not e.get("userId") or float(e["userId"]) not in erased))
    songs = current_songs(docs, day)
    return {(k, s["title"], s["artist_id"], plays[s["title"]]) for k, s in songs.items() if plays.get(s["title"]) and s["title"].strip()}


def stored(wh):
    rows = [tuple(r) for r in wh.table(maintained.SONG_PLAYS).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_stored_counts_equal_a_fresh_count_after_every_change(spark, delivered):
    lines, docs = delivered
    all_lines, all_docs = lines.collect(), docs.collect()
    wh = Warehouse.fresh(spark, "counts")
    days = sorted({r["delivered_on"] for r in all_lines})
    for day in days:
        for _ in range(2):  # the second time changes nothing
            maintained.add_delivery(wh, lines, docs, day)
            assert stored(wh) == fresh_count(all_lines, all_docs, day)
    ids = {r["event_id"] for r in wh.table(maintained.EVENTS).where("userId is null or userId <> 77").collect()}
    for _ in range(2):
        maintained.erase_listener(wh, 77)
        maintained.add_delivery(wh, lines, docs, days[0])
        assert stored(wh) == fresh_count(all_lines, all_docs, days[-1], {77}) != fresh_count(all_lines, all_docs, days[-1])
        assert {r["event_id"] for r in wh.table(maintained.EVENTS).collect()} == ids
    assert stored(wh)


def test_an_erased_listener_stays_out_of_later_counts(spark):
    # Made-up deliveries: listener 5 plays on both days and is erased in between.
    line = lambda user: f'{{"page": "NextSong", "song": "one", "ts": 1, "userId": "{user}", "level": "free", "sessionId": 5}}'
    lines = spark.createDataFrame([("f", 1, DAYS[0], line(5)), ("f", 2, DAYS[0], line(6)), ("g", 1, DAYS[1], line(5)), ("g", 2, DAYS[1], line(6))],
                                  "file string, line_no bigint, delivered_on date, line string")
    docs = spark.createDataFrame([("p", DAYS[0], '{"song_id": "A", "title": "one", "artist_id": "X"}')], "path string, delivered_on date, body string")
    wh = Warehouse.fresh(spark, "erased")
    maintained.add_delivery(wh, lines, docs, DAYS[0])
    maintained.erase_listener(wh, 5)
    assert stored(wh) == {("A", "one", "X", 1)}
    maintained.add_delivery(wh, lines, docs, DAYS[1])
    assert stored(wh) == {("A", "one", "X", 2)}


def brute_versions(docs):
    days, out, held = sorted({r["delivered_on"] for r in docs}), [], {}
    for day in days:
        now = {k: (s.get("title"), s.get("artist_id"), s.get("year"), s.get("duration"))
               for k, s in current_songs([r for r in docs if r["delivered_on"] == day], day).items()}
        for key in [k for k in held if now.get(k) != held[k][1]]:
            out.append((key, held[key][0], day, False, *held.pop(key)[1]))
        held.update({k: (day, record) for k, record in now.items() if k not in held})
    return {*out, *((k, since, None, True, *record) for k, (since, record) in held.items())}


def test_versions_of_songs_that_change_leave_and_return(spark):
    # Made-up deliveries of up to three songs; a song's document with the greatest path counts.
    songs = [[("p1", "A", "one", 1), ("p2", "A", "two", 1), ("p3", "B", "x", None)], [("p1", "A", "two", 1)],
             [("p1", "A", "two", 2), ("p3", "B", "x", None)], [("p9", "A", "two", 2), ("p3", "B", "x", None), ("p4", None, "x", None)]]
    body = lambda song, title, year: json.dumps({"song_id": song, "title": title, "artist_id": "X", "year": year, "duration": 2.5})
    rows = [(f"{d}/{p}", day, body(*rest)) for d, (day, records) in enumerate(zip(DAYS, songs)) for p, *rest in records]
    docs = spark.createDataFrame(rows, "path string, delivered_on date, body string")
    wh = Warehouse.fresh(spark, "versions")
    for day in [*DAYS, DAYS[1], DAYS[3]]:
        maintained.add_song_versions(wh, docs, day)
    got = {(r["song_id"], r["valid_from"], r["valid_to"], r["valid_to"] is None, r["title"], r["artist_id"], r["year"], r["duration"])
           for r in wh.table(maintained.SONG_VERSIONS).collect()}
    assert got == brute_versions(docs.collect()) and len(got) == wh.count(maintained.SONG_VERSIONS) == 4


def test_versions_of_delivered_songs(spark, small_dir, delivered):
    rows = delivered[1].collect()
    number = lambda v, kind: None if v is None else kind(float(v))
    want = {(*r[:6], number(r[6], int), number(r[7], float)) for r in brute_numbers(rows)}
    got = [tuple(r) for r in maintained.song_history(spark, small_dir).collect()]
    assert set(got) == want and len(got) == len(want)


def brute_numbers(docs):
    """Versions with numbers compared by value, as they may come as text."""
    fixed = []
    for r in docs:
        record = json.loads(r["body"])
        for name in ("year", "duration"):
            record[name] = None if record.get(name) in (None, "") else float(record[name])
        fixed.append({"delivered_on": r["delivered_on"], "path": r["path"], "body": json.dumps(record)})
    return brute_versions(fixed)
