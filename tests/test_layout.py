"""Table layout: bucketed tables join without a shuffle, files are sorted,
constraints reject writes, and ids stay unique over appends."""

from pyspark.sql import functions as F

from tunestar.operators import warehouse
from tunestar.operators.constraints import ConstraintError, check_primary_key
from tunestar.operators.warehouse import Warehouse
from tunestar.plans import star
from tunestar.specs import SONG, SONGPLAY, USERS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_joins_users_without_exchange(spark, small_dir):
    wh = Warehouse.fresh(spark, "layout_join")
    star.build_songplay(spark, small_dir, wh)
    star.build_users(spark, small_dir, wh)
    fact, users = wh.table(SONGPLAY), wh.table(USERS)
    joined = fact.join(users.select("user_id", "gender"), "user_id")
    joined.collect()
    plan = _plan(joined)
    assert "Exchange hashpartitioning" not in plan, plan
    assert joined.count() == fact.join(users.select("user_id"), "user_id").count()


def test_bucket_files_are_sorted(spark, small_dir):
    wh = Warehouse.fresh(spark, "layout_sorted")
    fact = star.build_songplay(spark, small_dir, wh)
    per_file = (fact.select(F.input_file_name().alias("f"), "start_time", F.monotonically_increasing_id().alias("i"))
                .collect())
    by_file = {}
    for row in per_file:
        by_file.setdefault(row["f"], []).append((row["i"], row["start_time"]))
    for rows in by_file.values():
        times = [t for _, t in sorted(rows)]
        assert times == sorted(times)


def test_tasks_sort_a_bounded_number_of_rows(spark, small_dir, monkeypatch):
    """A large fact is written by several tasks for each bucket, each with rows of one bucket."""
    monkeypatch.setattr(warehouse, "ROWS_PER_TASK", 50)
    fact = star.build_songplay(spark, small_dir, Warehouse.fresh(spark, "layout_tasks", buckets=2))
    count = star.songplay_count(star._events(spark, small_dir), star._songs(spark, small_dir))
    assert fact.count() == count > 100
    assert 2 < len(fact.inputFiles()) <= count // 50 + 2


def test_rejected_write_leaves_table_unchanged(spark):
    wh = Warehouse.fresh(spark, "layout_reject")
    # A made-up catalog record, then a copy missing its title.
    good = spark.createDataFrame([("S1", "T", "A1", 2001, 1.0)], "song_id string, title string, artist_id string, "
                                                                 "year int, duration double")
    wh.append(good, SONG)
    bad = spark.createDataFrame([("S2", None, "A1", 2001, 1.0)], good.schema)
    try:
        wh.append(bad, SONG)
        raise AssertionError("a NULL title was accepted")
    except ConstraintError as exc:
        assert "song.title" in str(exc)
    assert [r["song_id"] for r in wh.table(SONG).collect()] == ["S1"]


def test_primary_key_holds_over_two_appends(spark, small_dir):
    wh = Warehouse.fresh(spark, "layout_key")
    star.build_songplay(spark, small_dir, wh)
    star.build_songplay(spark, small_dir, wh)
    fact = wh.table(SONGPLAY)
    assert check_primary_key(fact, "songplay_id").count() == 0
    dup = fact.unionByName(fact.limit(1))
    assert check_primary_key(dup, "songplay_id").count() == 1
