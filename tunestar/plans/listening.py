"""Listener activity reports over the raw activity log.

Every report is one or two hash aggregations with map-side partial
aggregation, so hot keys (a shared account holding a tenth of all rows, hit
songs) are combined before the shuffle. Per-listener ordered logic runs over
per-(listener, bucket) summaries instead of raw rows for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.text import blank_to_null, is_blank, platform_of
from tunestar.functions.times import epoch_ms_to_time, month_label, utc_date
from tunestar.operators.changepoints import level_changes
from tunestar.operators.ordered import gap_sessions, value_runs
from tunestar.plans.common import is_play, listener_rows, raw_events, with_listener

# Pages that mark a cancellation and an upgrade.
CANCEL_CONFIRMED_PAGE = "Cancellation Confirmation"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"

SESSION_GAP_MS = 1_800_000


def _count_if(cond) -> "F.Column":
    return F.count(F.when(cond, F.lit(1)))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active and paying listeners per UTC day."""
    rows = listener_rows(spark, data_dir)
    return (rows.groupBy("day")
            .agg(F.count_distinct("uid").alias("active_users"),
                 F.count_distinct(F.when(F.col("level") == "paid", F.col("uid"))).alias("paid_users")))


def plays_by_hour_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct listeners by hour of day (UTC) and subscription level."""
    rows = with_listener(raw_events(spark, data_dir)).where(is_play() & F.col("ts").isNotNull())
    return (rows.select(F.hour(epoch_ms_to_time("ts")).cast("int").alias("hour"),
                        blank_to_null("level").alias("level"), "uid")
            .groupBy("hour", "level")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("uid").alias("listeners")))


def page_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct listeners and logged-out events per day and page."""
    rows = with_listener(raw_events(spark, data_dir)).where(F.col("ts").isNotNull())
    return (rows.withColumn("day", utc_date("ts"))
            .groupBy("day", "page")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("uid").alias("listeners"),
                 _count_if(F.col("auth") == "Logged Out").alias("logged_out")))


def location_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct listeners per listener location."""
    rows = with_listener(raw_events(spark, data_dir)).where(is_play())
    return (rows.select(blank_to_null("location").alias("location"), "uid")
            .groupBy("location")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("uid").alias("listeners")))


def user_agent_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct listeners per client platform."""
    rows = with_listener(raw_events(spark, data_dir)).where(is_play())
    return (rows.select(platform_of("userAgent").alias("platform"), "uid")
            .groupBy("platform")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("uid").alias("listeners")))


def listening_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, hours listened and distinct listeners per day and level."""
    rows = with_listener(raw_events(spark, data_dir)).where(is_play() & F.col("ts").isNotNull())
    return (rows.select(utc_date("ts").alias("day"), blank_to_null("level").alias("level"), "uid", "length")
            .groupBy("day", "level")
            .agg(F.count(F.lit(1)).alias("plays"),
                 (F.sum("length") / F.lit(3600.0)).alias("listening_hours"),
                 F.count_distinct("uid").alias("listeners")))


def error_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, errors (status >= 400) and redirects (3xx) per day."""
    rows = raw_events(spark, data_dir).where(F.col("ts").isNotNull())
    agg = (rows.groupBy(utc_date("ts").alias("day"))
           .agg(F.count(F.lit(1)).alias("requests"),
                _count_if(F.col("status") >= 400).alias("errors"),
                _count_if(F.col("status").between(300, 399)).alias("redirects")))
    return agg.withColumn("error_rate", F.col("errors") / F.col("requests"))


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: events, plays, distinct songs, sessions, seconds listened,
    first and last event."""
    rows = with_listener(raw_events(spark, data_dir)).where(F.col("uid").isNotNull())
    play = is_play()
    return (rows.groupBy(F.col("uid").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("events"),
                 _count_if(play).alias("plays"),
                 F.count_distinct(F.when(play, F.col("song"))).alias("distinct_songs"),
                 F.count_distinct("sessionId").alias("sessions"),
                 F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listening_seconds"),
                 epoch_ms_to_time(F.min("ts")).alias("first_event"),
                 epoch_ms_to_time(F.max("ts")).alias("last_event")))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged session: listener, start, end, events, plays, distinct songs."""
    rows = with_listener(raw_events(spark, data_dir)).where(F.col("sessionId").isNotNull())
    play = is_play()
    return (rows.groupBy(F.col("sessionId").alias("session_id"))
            .agg(F.min("uid").alias("user_id"),
                 epoch_ms_to_time(F.min("ts")).alias("started_at"),
                 epoch_ms_to_time(F.max("ts")).alias("ended_at"),
                 F.count(F.lit(1)).alias("events"),
                 _count_if(play).alias("plays"),
                 F.count_distinct(F.when(play, F.col("song"))).alias("distinct_songs")))


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener and title pairs played at least three times."""
    rows = listener_rows(spark, data_dir).where(is_play() & F.col("song").isNotNull())
    agg = (rows.groupBy(F.col("uid").alias("user_id"), "song")
           .agg(F.count(F.lit(1)).alias("plays"), F.min("ts").alias("first_ms"), F.max("ts").alias("last_ms")))
    return (agg.where(F.col("plays") >= 3)
            .select("user_id", "song", "plays", epoch_ms_to_time("first_ms").alias("first_play"),
                    epoch_ms_to_time("last_ms").alias("last_play")))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners who cancelled: when, their level then, plays and active days before."""
    rows = listener_rows(spark, data_dir)
    churn = (rows.where(F.col("page") == CANCEL_CONFIRMED_PAGE)
             .groupBy("uid").agg(F.min(F.struct("ts", F.col("level").isNull().alias("no_level"), "level")).alias("c"))
             .select("uid", F.col("c.ts").alias("churn_ts"), F.col("c.level").alias("level")))
    joined = rows.select("uid", "ts", "page", "day").join(churn, "uid")
    return (joined.groupBy("uid", "churn_ts", "level")
            .agg(_count_if(is_play() & (F.col("ts") < F.col("churn_ts"))).alias("plays_before"),
                 F.count_distinct(F.when(F.col("ts") <= F.col("churn_ts"), F.col("day"))).alias("active_days"))
            .select(F.col("uid").alias("user_id"), epoch_ms_to_time("churn_ts").alias("churn_time"),
                    "level", "plays_before", "active_days"))


def new_listeners_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners seen for the first time each day, by level at first sight."""
    rows = listener_rows(spark, data_dir).withColumn("lvl", blank_to_null("level"))
    first = (rows.groupBy("uid")
             .agg(F.min(F.struct("ts", "sessionId", "itemInSession", "lvl")).alias("f")))
    return (first.select(utc_date("f.ts").alias("day"), F.col("f.lvl").alias("level"))
            .groupBy("day", "level").agg(F.count(F.lit(1)).alias("new_listeners")))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts by first week seen, and how many are active k weeks later."""
    rows = listener_rows(spark, data_dir)
    weeks = rows.select("uid", F.to_date(F.date_trunc("week", F.col("t"))).alias("week")).distinct()
    cohorts = weeks.groupBy("uid").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohorts, "uid")
              .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "uid")
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    return (active.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "active_users")
            .where(F.col("active_users") > 0))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's number of play days and longest run of consecutive days."""
    days = (listener_rows(spark, data_dir).where(is_play())
            .select("uid", "day").distinct())
    # Days of one run share day - position; the window runs over distinct
    # (listener, day) rows, at most one per calendar day per listener.
    w = Window.partitionBy("uid").orderBy("day")
    runs = (days.withColumn("grp", F.date_sub(F.col("day"), F.row_number().over(w)))
            .groupBy("uid", "grp").agg(F.count(F.lit(1)).alias("len"), F.min("day").alias("start")))
    return (runs.groupBy("uid")
            .agg(F.sum("len").alias("play_days"),
                 F.min(F.struct((-F.col("len")).alias("neg"), F.col("start"))).alias("best"))
            .select(F.col("uid").alias("user_id"), F.col("play_days").cast("bigint"),
                    (-F.col("best.neg")).cast("int").alias("longest_streak"),
                    F.col("best.start").alias("streak_start")))


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions derived from inactivity: a gap of more than thirty minutes
    between a listener's consecutive events starts a new session."""
    rows = listener_rows(spark, data_dir).withColumn("is_play", is_play().cast("int"))
    sessions = gap_sessions(rows, key="uid", ts="ts", gap_ms=SESSION_GAP_MS, inclusive_gap=False,
                            sums={"is_play": "plays"})
    return sessions.select(F.col("uid").alias("user_id"),
                           epoch_ms_to_time("start_ms").alias("session_start"),
                           epoch_ms_to_time("end_ms").alias("session_end"),
                           "events", F.col("plays").cast("bigint"))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's subscription level as validity intervals."""
    rows = (listener_rows(spark, data_dir).withColumn("lvl", blank_to_null("level"))
            .where(F.col("lvl").isNotNull()))
    runs = value_runs(rows, key="uid", order=["ts", "sessionId", "itemInSession", "lvl"], value="lvl",
                      bucket=(F.col("ts") - F.col("ts") % 3_600_000))
    return runs.select(F.col("uid").alias("user_id"), F.col("lvl").alias("level"),
                       epoch_ms_to_time("from_ts").alias("valid_from"),
                       epoch_ms_to_time("to_ts").alias("valid_to"),
                       F.col("to_ts").isNull().alias("is_current"))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners opening the upgrade page and how many later submit an upgrade,
    by month of first visit."""
    rows = listener_rows(spark, data_dir)
    per_user = (rows.groupBy("uid")
                .agg(F.min(F.when(F.col("page") == UPGRADE_PAGE, F.col("ts"))).alias("first_visit"),
                     F.max(F.when(F.col("page") == SUBMIT_UPGRADE_PAGE, F.col("ts"))).alias("last_submit"))
                .where(F.col("first_visit").isNotNull()))
    agg = (per_user.groupBy(month_label(epoch_ms_to_time("first_visit")).alias("month"))
           .agg(F.count(F.lit(1)).alias("visitors"),
                _count_if(F.col("last_submit") >= F.col("first_visit")).alias("converted")))
    return agg.withColumn("conversion_rate", F.col("converted") / F.col("visitors"))


# Funnel stages of a logged session, in order, with the pages that reach each.
FUNNEL_STAGES = [
    (1, "active", None),
    (2, "played", ["NextSong"]),
    (3, "engaged", ["Thumbs Up", "Add to Playlist", "Add Friend"]),
    (4, "upgraded", ["Submit Upgrade"]),
]


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many logged sessions reach each engagement stage: any event, a
    play, an engagement action (thumbs up, playlist, friend), an upgrade.

    A session reaches a stage when it has any of the stage's pages, whatever
    the earlier stages. One aggregation per session, then one over sessions.
    """
    rows = raw_events(spark, data_dir).where(F.col("sessionId").isNotNull())
    flags = [F.max(F.lit(True) if pages is None else F.col("page").isin(pages)).alias(name)
             for _, name, pages in FUNNEL_STAGES]
    per_session = rows.groupBy("sessionId").agg(*flags)
    totals = per_session.agg(*[F.count(F.when(F.col(name), F.lit(1))).alias(name) for _, name, _ in FUNNEL_STAGES])
    stages = F.explode(F.array(*[
        F.struct(F.lit(order).alias("stage_order"), F.lit(name).alias("stage"), F.col(name).alias("sessions"))
        for order, name, _ in FUNNEL_STAGES]))
    out = totals.select(F.col("active").alias("_all"), stages.alias("s"))
    return out.select("s.*", (F.col("s.sessions") / F.col("_all")).alias("share"))


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct listeners by month, level, gender and platform, with all subtotals.

    ``totalled`` adds 8 for month, 4 for level, 2 for gender and 1 for platform
    where a row sums over that column. Plays are counted per listener first, so
    that only those counts are copied into the 16 groupings.
    """
    parts = ["month", "level", "gender", "platform"]
    plays = with_listener(raw_events(spark, data_dir)).where(is_play() & F.col("ts").isNotNull())
    counted = (plays.select(month_label(epoch_ms_to_time("ts")).alias("month"), blank_to_null("level").alias("level"),
                            blank_to_null("gender").alias("gender"), platform_of("userAgent").alias("platform"), "uid")
               .groupBy(*parts, "uid").agg(F.count(F.lit(1)).alias("n")))
    return (counted.cube(*parts).agg(F.grouping_id().cast("int").alias("totalled"), F.sum("n").alias("plays"),
                                     F.count_distinct("uid").alias("listeners"))
            .select("totalled", *parts, "plays", "listeners"))


WEEK_MS = 604_800_000


def subscriber_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of first subscriptions that outlast each week since their start (product-limit estimate).

    Subscriptions that are still running count as at risk up to the log's last moment.
    """
    rows = listener_rows(spark, data_dir).select("uid", "ts", "page", "level")
    started = rows.where(F.col("level") == "paid").groupBy("uid").agg(F.min("ts").alias("start"))
    over = (((F.col("page") == CANCEL_CONFIRMED_PAGE) & (F.col("ts") >= F.col("start")))
            | ((F.col("level") == "free") & (F.col("ts") > F.col("start"))))
    lived = rows.join(started, "uid").groupBy("uid", "start").agg(F.min(F.when(over, F.col("ts"))).alias("end"))
    # one row, the last moment of the log
    weeks = (lived.crossJoin(rows.agg(F.max("ts").alias("last")))
             .groupBy(F.floor((F.coalesce("end", "last") - F.col("start")) / WEEK_MS).cast("int").alias("week"))
             .agg(F.count(F.lit(1)).alias("n"), F.count("end").alias("ended")))
    # one row a week from here on
    onwards = Window.orderBy("week").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return (weeks.withColumn("at_risk", F.sum("n").over(onwards))
            .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far))
            .select("week", "at_risk", "ended", "survival"))


def activity_change_points(spark: SparkSession, data_dir: str, shortest: int = 7) -> DataFrame:
    """Days on which a location's plays a day rose or fell to a new level.

    Levels last ``shortest`` days at least; events that were sent twice count once.
    """
    plays = (raw_events(spark, data_dir).where(is_play() & F.col("ts").isNotNull()).distinct()
             .where(F.coalesce(~is_blank("location"), F.lit(False))))
    daily = plays.groupBy("location", utc_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    # one row, the first and last day of all plays
    span = (raw_events(spark, data_dir).where(is_play() & F.col("ts").isNotNull() & ~is_blank("location"))
            .agg(utc_date(F.min("ts")).alias("first"), utc_date(F.max("ts")).alias("last")))
    counts = daily.groupBy("location").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("of"))
    days = F.sequence("first", "last")
    series = F.transform(days, lambda day: F.coalesce(F.col("of")[day], F.lit(0)))
    return (counts.crossJoin(span).where(F.datediff("last", "first") + 1 >= 2 * shortest)
            .select("location", "first", F.explode(level_changes(series, shortest)).alias("c"))
            .select("location", F.date_add("first", F.col("c.at")).alias("change_day"), "c.mean_before", "c.mean_after"))
