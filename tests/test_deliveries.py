"""Loads by delivery, loads by field mapping and the released activity log."""

import collections
import datetime as dt
import hashlib
import hmac
import json
import os

import pytest
from pyspark.sql import functions as F

from tunestar.operators.warehouse import Warehouse
from tunestar.plans import privacy, staging
from tunestar.specs import EVENT_FIELDS, STAGING_EVENTS


def _brute_force_plays(lines, docs):
    """(file, line_no, song_id) -> day that adds it."""
    plays, found = [], {}
    catalog = {}
    for day in sorted({r["delivered_on"] for r in lines} | {r["delivered_on"] for r in docs}):
        plays += [(r["file"], r["line_no"], json.loads(r["line"])) for r in lines if r["delivered_on"] == day]
        today = sorted((r for r in docs if r["delivered_on"] == day), key=lambda r: r["path"])
        if today:
            catalog = {record["song_id"]: record for record in (json.loads(r["body"]) for r in today)}
        by_title = collections.defaultdict(list)
        for record in catalog.values():
            by_title[record["title"]].append(record["song_id"])
        for file, line_no, event in plays:
            if event.get("page") == "NextSong" and event.get("song"):
                for song_id in by_title[event["song"]]:
                    found.setdefault((file, line_no, song_id), day)
    return found


def test_mapping_by_own_names_equals_the_load_by_names(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "log_deliveries.parquet"))
    by_name, by_path = Warehouse.fresh(spark, "by_name"), Warehouse.fresh(spark, "by_path")
    staging.stage_events(by_name, lines)
    staging.stage_events(by_path, lines, paths=[f"$.{name}" for name in EVENT_FIELDS])
    one, other = (wh.table(STAGING_EVENTS).drop("event_id") for wh in (by_name, by_path))
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty() and not one.isEmpty()


def test_released_log_keeps_listeners_apart(spark, small_dir, tmp_path):
    one = spark.read.parquet(os.path.join(small_dir, "activity_log.parquet")).limit(1)
    ids = ["77", "77.0", " +077 ", "-77", "0", "-0.0", "99999999999", "99999999999.00", "guest", "Guest", "77.5", "", " \t", None]
    same = [0, 0, 0, 1, 2, 2, 3, 3, 4, 5, 6, None, None, None]
    table = one.withColumn("itemInSession", F.explode(F.sequence(F.lit(0), F.lit(len(ids) - 1))))
    table = table.withColumn("userId", F.array(*[F.lit(x) for x in ids])[F.col("itemInSession")])
    table.write.parquet(f"{tmp_path}/activity_log.parquet")

    def keys(secret=None):
        rows = privacy.pseudonymize_activity(spark, str(tmp_path), secret).orderBy("itemInSession").collect()
        return [r["listener_key"] for r in rows]

    secret = "made-up secret for this test"
    found = keys(secret)
    assert [None if k is None else same[found.index(k)] for k in found] == same
    assert len(set(found) - {None}) == 7
    assert found == keys(secret) and not set(found) - {None} & set(keys("x" * 100)) and keys() != keys()
    assert found[0] == hmac.new(secret.encode(), b"listener number 77", hashlib.sha256).hexdigest()
    with pytest.raises(ValueError):
        keys("")
