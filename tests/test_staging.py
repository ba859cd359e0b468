"""Raw record parsing and staging loads.

Parsing is checked against a brute-force classifier written with Python's json
module over every line of the small and odd tables.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from tunestar.operators.warehouse import Warehouse
from tunestar.plans import staging
from tunestar.sources.raw_json import (
    EVENT_FIELD_TYPES, SONG_FIELD_TYPES, parse_log_lines, parse_records_by_paths, parse_song_docs, read_log_files,
    read_song_files,
)
from tunestar.specs import EVENT_FIELDS, STAGING_EVENTS

INT_RANGE = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}
INT_TEXT = re.compile(r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*$")
BLANK = re.compile(r"^\s*$")


def _convert(value, type_name):
    """(ok, converted) for one JSON value under the load rules."""
    if value is None:
        return True, None
    if isinstance(value, str) and BLANK.match(value):
        return True, None
    if type_name == "string":
        return True, value if isinstance(value, str) else json.dumps(value)
    if isinstance(value, (dict, list, bool)):
        return False, None
    if type_name in INT_RANGE:
        if isinstance(value, float):
            if not value.is_integer():
                return False, None
            value = int(value)
        elif isinstance(value, str):
            m = INT_TEXT.match(value)
            if not m:
                return False, None
            value = int(m.group(1))
        lo, hi = INT_RANGE[type_name]
        return (True, value) if lo <= value <= hi else (False, None)
    if type_name == "double":
        try:
            return True, float(value)
        except ValueError:
            return False, None
    if type_name.startswith("decimal"):
        try:
            x = float(value)
        except ValueError:
            return False, None
        return True, float(int(abs(x) + 0.5) * (1 if x >= 0 else -1))
    raise AssertionError(type_name)


def brute_classify(text, fields):
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    out = {}
    for name, t in fields:
        ok, v = _convert(obj.get(name), t)
        if not ok:
            return "bad_value", None
        out[name] = v
    return "ok", out


def _rows(data_dir, table, cols):
    con = duckdb.connect()
    return con.execute(f"SELECT {', '.join(cols)} FROM read_parquet('{os.path.join(data_dir, table)}.parquet')").fetchall()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_log_lines_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = spark.read.parquet(os.path.join(data_dir, "log_lines.parquet"))
    names = [n for n, _ in EVENT_FIELD_TYPES]
    got = {(r["file"], r["line_no"], r["line"]): r
           for r in parse_log_lines(lines).select("file", "line_no", "line", "_status", *names).collect()}
    for file, line_no, line in _rows(data_dir, "log_lines", ["file", "line_no", "line"]):
        status, values = brute_classify(line, EVENT_FIELD_TYPES)
        row = got[(file, line_no, line)]
        assert row["_status"] == status, (file, line_no, line[:200])
        if status == "ok":
            for name, t in EVENT_FIELD_TYPES:
                if t != "string" or isinstance(values[name], str):
                    want, have = values[name], row[name]
                    assert want == have or (isinstance(want, float) and abs(want - have) < 1e-9), (name, line[:200])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_song_docs_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(os.path.join(data_dir, "song_docs.parquet"))
    got = {r["path"]: r for r in parse_song_docs(docs).collect()}
    for path, body in _rows(data_dir, "song_docs", ["path", "body"]):
        status, values = brute_classify(body, SONG_FIELD_TYPES)
        row = got[path]
        assert row["_status"] == status, (path, body[:200])
        if status == "ok":
            assert row["title"] == values["title"] and row["duration"] == values["duration"]
            lat = row["artist_latitude"]
            assert (lat is None) == (values["artist_latitude"] is None)
            if lat is not None:
                assert float(lat) == values["artist_latitude"]


def test_edge_records(spark):
    # Made-up records exercising each conversion rule.
    lines = [
        ('{"userId": "12.0", "ts": 1541105830796.0, "sessionId": "7", "level": " \\t", "page": "NextSong"}', "ok"),
        ('{"userId": "3000000000"}', "bad_value"),
        ('{"itemInSession": 1.5}', "bad_value"),
        ('{"length": "long"}', "bad_value"),
        ('{"USERID": "abc", "extra": {"nested": [1, 2]}}', "ok"),
        ('{"userId": "1"', "not_json"),
        ('[1, 2]', "not_json"),
        ('', "not_json"),
    ]
    df = spark.createDataFrame([(f"f{i}", i, t) for i, (t, _) in enumerate(lines)], "file string, line_no int, line string")
    got = {r["line_no"]: r for r in parse_log_lines(df).collect()}
    for i, (_, status) in enumerate(lines):
        assert got[i]["_status"] == status, lines[i]
    first = got[0]
    assert (first["userId"], first["ts"], first["sessionId"], first["level"]) == (12, 1541105830796, 7, None)
    assert got[4]["userId"] is None


def test_strict_load_writes_nothing_on_a_bad_line(spark):
    # Made-up log lines; the last one has a user id that is not a number.
    good = '{"userId": "1", "ts": 1, "sessionId": 3, "level": "free", "page": "Home"}'
    df = spark.createDataFrame([("f", 1, good), ("f", 2, good), ("f", 3, '{"userId": "x"}')],
                               "file string, line_no int, line string")
    wh = Warehouse.fresh(spark, "strict_load")
    with pytest.raises(staging.LoadError):
        staging.stage_events(wh, df)
    assert wh.count(STAGING_EVENTS) == 0
    staging.stage_events(wh, df.where("line_no < 3"))
    staged = wh.table(STAGING_EVENTS)
    assert staged.count() == 2
    assert staged.select(F.count_distinct("event_id")).first()[0] == 2


def test_quarantine_accounts_for_every_line(spark, small_dir):
    wh = Warehouse.fresh(spark, "quarantine")
    quarantine = staging.load_events_quarantine(spark, small_dir, wh)
    lines = spark.read.parquet(os.path.join(small_dir, "log_lines.parquet"))
    assert quarantine.count() + wh.count(STAGING_EVENTS) == lines.count()
    assert {r[0] for r in quarantine.select("reason").distinct().collect()} <= {"not_json", "bad_value"}


def test_resume_stages_each_file_once(spark, small_dir):
    wh = Warehouse.fresh(spark, "resume")
    first = staging.resume_staging_load(spark, small_dir, wh)
    outcome = {r["file"]: (r["status"], r["staged_rows"]) for r in first.collect()}
    staged = wh.count(STAGING_EVENTS)
    assert staged == sum(n for s, n in outcome.values() if s == "committed")
    second = staging.resume_staging_load(spark, small_dir, wh)
    again = {r["file"] for r in second.collect()}
    assert again == {f for f, (s, _) in outcome.items() if s == "failed"}
    assert wh.count(STAGING_EVENTS) == staged


def test_resume_after_a_stop_between_staging_and_recording(spark, monkeypatch):
    # Made-up log files, one with a broken line, and one earlier attempt.
    lines = spark.createDataFrame(
        [("a", 1, '{"ts": 1}'), ("a", 2, '{"ts": 2}'), ("b", 1, '{"ts": 3}'), ("c", 1, '{"ts"')],
        "file string, line_no int, line string")
    wh = Warehouse.fresh(spark, "resume_stop")
    wh.append(spark.sql("select 70L run_id, 'c' file, 'failed' status, timestamp_ntz'2018-11-01' started_at"),
              replace(staging.LOAD_HISTORY, identity=None))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(staging, "_record", stop)
        with pytest.raises(KeyboardInterrupt):
            staging.resume_files(wh, lines)
    assert wh.count(STAGING_EVENTS) == 3
    assert [r["file"] for r in staging.resume_files(wh, lines).collect()] == ["c"]
    assert sorted(r["ts"] for r in wh.table(STAGING_EVENTS).collect()) == [1, 2, 3]
    history = wh.table(staging.LOAD_HISTORY)
    assert sorted((r["file"], r["status"]) for r in history.collect()) == [
        ("a", "committed"), ("b", "committed"), ("c", "failed"), ("c", "failed"), ("c", "failed")]
    assert history.where("run_id = 70 and file = 'c'").count() == 1
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    assert all(now - r["started_at"] < timedelta(hours=1) for r in history.where("run_id > 70").collect())


def test_reads_files_under_a_prefix(spark, tmp_path):
    # Made-up raw files in nested folders.
    (tmp_path / "log" / "2018" / "11").mkdir(parents=True)
    (tmp_path / "log" / "2018" / "11" / "a.json").write_text('{"ts": 1}\n{"ts": 2}\n')
    (tmp_path / "log" / "b.json").write_text('{"ts": 3}')
    (tmp_path / "songs" / "A" / "B").mkdir(parents=True)
    (tmp_path / "songs" / "A" / "B" / "s.json").write_text('{\n  "song_id": "S1",\n  "title": "T"\n}\n')
    lines = read_log_files(spark, str(tmp_path / "log"))
    assert sorted((r["line_no"], r["line"]) for r in lines.collect()) == [
        (1, '{"ts": 1}'), (1, '{"ts": 3}'), (2, '{"ts": 2}')]
    docs = parse_song_docs(read_song_files(spark, str(tmp_path / "songs"))).collect()
    assert [(d["_status"], d["song_id"], d["title"]) for d in docs] == [("ok", "S1", "T")]


def test_json_paths_mapping(spark):
    # Made-up records whose keys differ from the column names.
    fields = [("userId", "int"), ("level", "string"), ("ts", "bigint")]
    paths = ["$.user.id", "$['Level']", "$.when"]
    df = spark.createDataFrame([('{"user": {"id": "7.0"}, "Level": "paid", "when": 12}',),
                                ('{"user": {"id": "x"}}',), ('{"user"',)], "line string")
    rows = [r.asDict() for r in parse_records_by_paths(df, "line", fields, paths).collect()]
    assert [r["_status"] for r in rows] == ["ok", "bad_value", "not_json"]
    assert (rows[0]["userId"], rows[0]["level"], rows[0]["ts"]) == (7, "paid", 12)


@pytest.mark.parametrize("line, status", [
    ('{"ts": 1}', "ok"), ('{"ts": 1} {"ts": 2}', "not_json"), ('{"ts": 1}, {"ts": 2}', "not_json"), ('{"ts": 1} x}', "not_json"),
    ("{'ts': 1}", "not_json"), ('{"ts": 1}] [{}', "not_json"), ('{"length": NaN}', "not_json"), ('{"length": "NaN"}', "bad_value"),
    ('{"length": "12d"}', "bad_value"), ('{"ts": 1e-12}', "bad_value"), ('{"ts": "1.5E3"}', "ok"), ('{"a": {"b": [1, "}"]}}', "ok"),
    ("[1]", "not_json"), ("", "not_json"), (None, "not_json"), ('{"ts": 1', "not_json"), ('  {"userId": "77.0"}  ', "ok")])
def test_one_object_per_record(spark, line, status):
    from tunestar.sources.raw_json import parse_log_lines
    assert parse_log_lines(spark.createDataFrame([(line,)], "line string")).first()["_status"] == status


def test_strict_build_rejects_a_bad_id_on_any_page(spark, tmp_path, small_dir):
    from pyspark.sql import functions as F
    from tunestar.operators.constraints import ConstraintError
    from tunestar.plans import star
    log = spark.read.parquet(f"{small_dir}/activity_log.parquet")
    bad = log.limit(1).withColumn("page", F.lit("Home")).withColumn("userId", F.lit("abc"))
    log.union(bad).write.parquet(f"{tmp_path}/activity_log.parquet")
    spark.read.parquet(f"{small_dir}/song_catalog.parquet").write.parquet(f"{tmp_path}/song_catalog.parquet")
    with pytest.raises(ConstraintError):
        star.build_songplay(spark, str(tmp_path))


def _delivery(spark, folder, lines):
    """A folder with delivered log lines, and song documents without any row."""
    rows = [(f"f{k}", 1, dt.date(2020, 1, 1), line) for k, line in enumerate(lines)]
    spark.createDataFrame(rows, "file string, line_no bigint, delivered_on date, line string").write.parquet(f"{folder}/log_deliveries.parquet")
    (spark.createDataFrame([], "path string, delivered_on date, body string").write.parquet(f"{folder}/song_deliveries.parquet"))
    return str(folder)


GOOD_LINE = '{"page": "NextSong", "song": "a", "ts": 5, "userId": "1", "level": "free", "sessionId": 5}'


def test_a_bad_line_fails_the_load_and_keeps_earlier_rows(spark, tmp_path):
    # The second folder's line is cut off on purpose.
    wh = Warehouse.fresh(spark, "fails")
    assert staging.load_staging_events(spark, _delivery(spark, tmp_path / "good", [GOOD_LINE]), wh).count() == 1
    with pytest.raises(staging.LoadError):
        staging.load_staging_events(spark, _delivery(spark, tmp_path / "bad", [GOOD_LINE, GOOD_LINE[:20]]), wh)
    with pytest.raises(staging.LoadError):
        spark.createDataFrame([(GOOD_LINE[:20],)], "value string").write.text(str(tmp_path / "files"))
        staging.load_events_by_paths(spark, str(tmp_path / "files"), [f"$.{name}" for name in EVENT_FIELDS], wh)
    assert wh.count(STAGING_EVENTS) == 1


def test_paths_into_values_of_records_that_repeat_a_key(spark):
    line = '{"ts": 1, "ts": 2, "ext": {"a.b": "x", "n": {"deep": 7}, "list": [4, 5]}, "other": null}'
    paths = ["$.ts", "$['ext']['a.b']", "$.ext.n.deep", "$.ext.list[1]", "$.ext.none", "$.other.x"]
    fields = [("ts", "int"), ("b", "string"), ("deep", "int"), ("item", "int"), ("none", "string"), ("x", "string")]
    row = parse_records_by_paths(spark.createDataFrame([(line,)], "line string"), "line", fields, paths).first()
    assert (row["_status"], row["ts"], row["b"], row["deep"], row["item"], row["none"], row["x"]) == ("ok", 2, "x", 7, 5, None, None)


def test_late_lines_are_parsed_once(spark, tmp_path):
    # Made-up log lines; 1546300800000 is the start of 2019.
    lines = [('{"ts": 1546300799999, "userId": "x"}', 1), ('{"ts": "1546300799999.0"}', 2), ('{"ts": 1546300800000}', 3), ('{"ts": 1.5}', 4),
             ('{"ts": null}', 5), ('{"ts": 1546300799999} {}', 6), ('[{"ts": 1546300799999}]', 7), ("broken", 8), ('{"song": "s"}', 9)]
    rows = spark.createDataFrame([("logs/2019-01-02-events.json" if n != 3 else "logs/2019-01-01-events.json", n, line) for line, n in lines],
                                 "file string, line_no int, line string")
    rows.write.parquet(str(tmp_path / "log_lines.parquet"))
    late = staging.late_log_lines(spark, str(tmp_path))
    assert sorted((r["line_no"], r["ts"], r["days_late"]) for r in late.collect()) == [(1, 1546300799999, 2), (2, 1546300799999, 2)]
    assert late._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
