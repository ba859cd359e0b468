"""Listener activity reports against DuckDB SQL that states what each returns."""

import pytest

from tests.oracle import assert_same_bag, sql_text
from tunestar.plans import listening

REPORTS = [
    "daily_active_users", "plays_by_hour_level", "page_counts_daily", "location_plays",
    "user_agent_platform", "listening_time_daily", "error_rate_daily", "user_listening_summary",
    "session_summary", "repeat_listens", "churned_users", "new_listeners_daily", "retention_cohorts",
    "listening_streaks", "sessionize_by_gap", "user_level_history", "upgrade_funnel", "session_funnel",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = getattr(listening, name)(spark, data_dir)
    assert_same_bag(result, data_dir, sql_text(name))
