"""Listener profiles: the latest profile per listener and the jobs built on it
(account reconciliation and upsert, enriched plays, plays by gender)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.numbers import listener_id
from tunestar.functions.times import epoch_ms_to_time
from tunestar.operators.cleaning import blanks_to_null
from tunestar.operators.constraints import enforce_not_null
from tunestar.operators.ordered import earlier_values
from tunestar.operators.warehouse import Warehouse
from tunestar.plans.catalog import artist_names
from tunestar.plans.common import cleaned_catalog, cleaned_events, is_play, raw_events
from tunestar.plans.star import songplay_rows
from tunestar.session import checkpoint_root
from tunestar.sources.raw_json import OK, parse_log_lines
from tunestar.sources.tables import accounts, log_lines
from tunestar.specs import SONGPLAY, TableSpec

PROFILE = ["firstName", "lastName", "gender", "level"]

ACCOUNTS = TableSpec(
    name="accounts",
    ddl=("user_id bigint, first_name string, last_name string, gender string, level string, "
         "registered_at timestamp_ntz, updated_at timestamp_ntz"),
    required=("user_id",),
    distribute_by="user_id",
    sort_by="user_id",
)


def latest_events(events: DataFrame) -> DataFrame:
    """Each listener's latest event: greatest ts, then sessionId, then
    itemInSession; remaining ties take the smallest profile, NULLs first.

    ``events`` needs ``uid``, the ordering and the profile columns. The greatest
    ts per listener comes from a hash aggregation over two columns of the log.
    Only the few rows at that ts are then put in order. The join back is on
    listener and ts together, so a listener with many rows does not skew it.
    """
    rows = events.where(F.col("uid").isNotNull())
    newest = rows.groupBy(F.col("uid").alias("_uid")).agg(F.max("ts").alias("_ts"))
    at_top = rows.join(newest, (F.col("uid") == F.col("_uid")) & F.col("ts").eqNullSafe(F.col("_ts")))
    # ~x falls as x rises, so the smallest struct holds the greatest ids, NULLs last.
    falling = [key for c in ("sessionId", "itemInSession")
               for key in (F.col(c).isNull().alias(f"_no_{c}"), F.bitwise_not(c).alias(f"_not_{c}"))]
    rest = [c for c in events.columns if c not in PROFILE and c != "uid"]
    picked = at_top.groupBy("uid").agg(F.min(F.struct(*falling, *PROFILE, *rest)).alias("_p"))
    return picked.select("uid", *[F.col(f"_p.{c}").alias(c) for c in PROFILE + rest])


def users_latest_rows(raw: DataFrame) -> DataFrame:
    """One users row per listener id with the profile of the latest event."""
    events = blanks_to_null(raw).withColumn("uid", listener_id(F.col("userId")))
    latest = latest_events(events.select("uid", "ts", "sessionId", "itemInSession", *PROFILE))
    return latest.select(F.col("uid").alias("user_id"), F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level")


def users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension with one row per listener, from the latest event."""
    return users_latest_rows(raw_events(spark, data_dir))


def accounts_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every listener in the accounts or the log by how the account
    compares with the latest logged profile."""
    log = users_latest(spark, data_dir).select(
        F.col("user_id").cast("bigint").alias("user_id"), F.col("first_name").alias("l_first"),
        F.col("last_name").alias("l_last"), F.col("gender").alias("l_gender"), F.col("level").alias("log_level"))
    acc = accounts(spark, data_dir).select(
        "user_id", F.col("first_name").alias("a_first"), F.col("last_name").alias("a_last"),
        F.col("gender").alias("a_gender"), F.col("level").alias("account_level"),
        F.lit(True).alias("_acc"))
    log = log.withColumn("_log", F.lit(True))
    both = acc.join(log, "user_id", "full")
    same_profile = (F.col("a_first").eqNullSafe(F.col("l_first")) & F.col("a_last").eqNullSafe(F.col("l_last"))
                    & F.col("a_gender").eqNullSafe(F.col("l_gender")))
    status = (F.when(F.col("_acc").isNull(), "no_account")
              .when(F.col("_log").isNull(), "no_activity")
              .when(~same_profile, "profile_changed")
              .when(~F.col("account_level").eqNullSafe(F.col("log_level")), "level_changed")
              .otherwise("in_sync"))
    return both.select("user_id", status.alias("status"), "account_level", "log_level")


def upserted_accounts(accounts_df: DataFrame, raw: DataFrame) -> DataFrame:
    """Accounts merged with each listener's latest logged profile.

    The latest event wins when it is newer than the account's ``updated_at``
    or when there is no account; new accounts take their registration time
    from the event.
    """
    events = blanks_to_null(raw).withColumn("uid", listener_id(F.col("userId")))
    latest = latest_events(events.select("uid", "ts", "sessionId", "itemInSession", *PROFILE, "registration"))
    ev = latest.select(F.col("uid").cast("bigint").alias("user_id"),
                       F.col("firstName").alias("e_first"), F.col("lastName").alias("e_last"),
                       F.col("gender").alias("e_gender"), F.col("level").alias("e_level"),
                       epoch_ms_to_time("ts").alias("e_time"),
                       epoch_ms_to_time(F.col("registration").cast("bigint")).alias("e_registered"),
                       F.lit(True).alias("_ev"))
    acc = accounts_df.withColumn("_acc", F.lit(True))
    both = acc.join(ev, "user_id", "full")
    take = F.col("_ev") & (F.col("_acc").isNull() | (F.col("e_time") > F.col("updated_at")))
    take = F.coalesce(take, F.lit(False))

    def pick(event_col, account_col):
        return F.when(take, F.col(event_col)).otherwise(F.col(account_col))

    return both.select(
        "user_id",
        pick("e_first", "first_name").alias("first_name"),
        pick("e_last", "last_name").alias("last_name"),
        pick("e_gender", "gender").alias("gender"),
        pick("e_level", "level").alias("level"),
        F.when(F.col("_acc").isNull(), F.col("e_registered")).otherwise(F.col("registered_at")).alias("registered_at"),
        pick("e_time", "updated_at").alias("updated_at"))


def upsert_accounts(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the latest logged profiles into the account table by user_id."""
    wh = warehouse or Warehouse.fresh(spark, "upsert_accounts")
    if not wh.exists(ACCOUNTS):
        wh.append(accounts(spark, data_dir), ACCOUNTS)
    current = wh.table(ACCOUNTS)
    merged = upserted_accounts(current, raw_events(spark, data_dir))
    # The merge reads the table it replaces, so stage it in the checkpoint folder first.
    checkpoint_root(spark)
    staged = merged.checkpoint(eager=True)
    wh.overwrite(staged, ACCOUNTS)
    return wh.table(ACCOUNTS)


def enriched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the listener's latest profile, song title and artist name."""
    events = cleaned_events(spark, data_dir, strict=True)
    songs = cleaned_catalog(spark, data_dir)
    # The played song is the record's title, and names are added to the catalog before plays multiply it.
    named = songs.drop("artist_name").join(artist_names(songs), "artist_id", "left")
    fact = enforce_not_null(songplay_rows(events, named, keep=("song", "artist_name")), SONGPLAY.required, SONGPLAY.name)
    users = users_latest_rows(raw_events(spark, data_dir)).select("user_id", "first_name", "last_name", "gender")
    return (fact.join(users, "user_id", "left")
            .select("start_time", "user_id", "first_name", "last_name", "gender", "level", "song_id",
                    F.col("song").alias("title"), "artist_id", "artist_name", "session_id", "location"))


def plays_by_gender_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and listeners by the listener's latest gender and the level at
    play time.

    Plays are counted per (listener, level, title) and catalog records per
    title before the join, so the join and the profile lookup run over
    aggregates instead of fact rows.
    """
    events = cleaned_events(spark, data_dir, strict=False)
    songs = cleaned_catalog(spark, data_dir)
    plays = (events.where(F.col("page") == "NextSong")
             .groupBy(F.col("userId").alias("user_id"), "level", F.col("song").alias("title"))
             .agg(F.count(F.lit(1)).alias("_c")))
    records = songs.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("_r"))
    fact = (plays.join(records, "title")
            .groupBy("user_id", "level").agg(F.sum(F.col("_c") * F.col("_r")).alias("_rows")))
    gender = users_latest_rows(raw_events(spark, data_dir)).select("user_id", "gender")
    return (fact.join(gender, "user_id", "left")
            .groupBy("gender", "level")
            .agg(F.sum("_rows").cast("bigint").alias("plays"), F.count_distinct("user_id").alias("listeners")))


def plays_with_profile_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play of the raw log lines with the listener's profile, level and place at that moment.

    A value that the play itself lacks is the listener's latest earlier one, from
    any page and file. Lines that cannot be loaded are left out.
    """
    filled = [*PROFILE, "location"]
    # Parsing is the costly part, so its result is stored and then read twice.
    checkpoint_root(spark)
    parsed = parse_log_lines(log_lines(spark, data_dir)).select(
        "file", "line_no", "_status", "userId", "sessionId", "ts", "page", "song", *filled).checkpoint()
    events = parsed.where((F.col("_status") == OK) & F.col("userId").isNotNull() & F.col("ts").isNotNull())
    before = earlier_values(events, "userId", "ts", filled)
    before = before.select("userId", "ts", *[F.col(c).alias(f"earlier_{c}") for c in filled])
    then = lambda c: F.coalesce(c, f"earlier_{c}")
    return (events.where(is_play()).join(before, ["userId", "ts"])
            .select("file", "line_no", F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
                    epoch_ms_to_time("ts").alias("played_at"), "song", then("firstName").alias("first_name"),
                    then("lastName").alias("last_name"), *[then(c).alias(c) for c in ("gender", "level", "location")]))
