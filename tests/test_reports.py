"""Tests for the reports, using small inputs and hand-calculated results."""

import math
from datetime import date, timedelta

import pytest

from helpgauge import schemas
from helpgauge.operators.actions import to_actions
from helpgauge.operators.visits import sessionize_visits
from helpgauge.reports import articles, journeys, quality, trends, tuning, users
from helpgauge.sources.replay import replay_loads
from helpgauge.streaming.classifiers import TimerClassifier
from tests.comparison import collect_sorted_rows
from tests.scenarios import timestamp_at, events, create_local_df

TODAY = date(2021, 3, 11)

# User a's read times out in load 1. Their issue arrives in load 2, along with a late read by c.
TIMEOUT_SCENARIO = "a:f1@10:02 b:f1@10:02 / b:f2@10:03 / a:i1@10:04 c:f3@09:58"


@pytest.fixture
def actions(spark):
    """Actions for users a (failure at 359 s), b (success at 360 s), c (read only) and d (issues only)."""
    return to_actions(
        events(
            spark,
            a="f1@09:59 f2@10:00 i1@10:05:59",
            b="f2@10:00 i2@10:06",
            c="f1@10:00",
            d="i3@10:00 i4@10:01",
        )
    )


def outcomes(spark, *verdict_specs):
    """Build outcomes from (day offset, user, article, codes) tuples, with one `S` or `F` code per verdict."""
    rows = [
        (event_time, eid, int(code == "S"), int(code == "F"), event_time, "id", uid, 0)
        for day_offset, uid, eid, codes in verdict_specs
        for event_time in [timestamp_at("10:00") + timedelta(day_offset)]
        for code in codes
    ]
    return create_local_df(spark, rows, schemas.OUTCOME)


def test_scorecard(actions):
    count_cols = (
        "read_count",
        "unjudged",
        "failures",
        "slow_issue_successes",
        "silent_successes",
    )
    scorecard_df = articles.build_scorecard(actions).select(
        "eid", *count_cols, "median_failure_seconds", "readers"
    )
    assert collect_sorted_rows(scorecard_df) == [
        ("f1", 2, 1, 0, 0, 1, None, 2),
        ("f2", 2, 0, 1, 1, 0, 359, 2),
    ]


def test_sessionize_visits(actions):
    assert collect_sorted_rows(
        sessionize_visits(actions),
        "uid",
        "visit_no",
        "read_count",
        "last_eid",
        "result",
    ) == [
        ("a", 1, 2, "f2", "escalated"),
        ("b", 1, 1, "f2", "self_served"),
        ("b", 2, 0, None, "direct_issue"),
        ("c", 1, 1, "f1", "self_served"),
        ("d", 1, 0, None, "direct_issue"),
    ]


def test_depth_funnel(actions):
    expected = [(0, 5, 2, 0, 0.4), (1, 3, 0, 2, 0.0), (2, 1, 1, 0, 1.0)]
    assert collect_sorted_rows(journeys.compute_depth_funnel(actions)) == expected


def test_failure_attribution_and_top_failing_paths(actions):
    assert collect_sorted_rows(journeys.attribute_failures(actions)) == [
        ("f1", 1, 0, 1, 0.5),
        ("f2", 1, 1, 0, 0.5),
    ]
    assert collect_sorted_rows(journeys.find_top_failing_paths(actions)) == [
        (1, "f2", "f1", None, 1, 1)
    ]


def test_transitions(actions):
    assert collect_sorted_rows(journeys.compute_transitions(actions)) == [
        ("f1", "exit", None, 1, 0.5),
        ("f1", "read", "f2", 1, 0.5),
        ("f2", "exit", None, 1, 0.5),
        ("f2", "issue", None, 1, 0.5),
    ]


def test_numbers_actions_per_user(actions):
    numbered_df = users.number_actions(actions).filter("uid IN ('a', 'b')")
    assert collect_sorted_rows(
        numbered_df, "uid", "action_no", "prev_eid", "gap_minutes", "is_latest"
    ) == [
        ("a", 1, None, None, False),
        ("a", 2, "f1", 1, False),
        ("a", 3, "f2", 5, True),
        ("b", 1, None, None, False),
        ("b", 2, "f2", 6, True),
    ]


def test_issue_origins(actions):
    assert collect_sorted_rows(
        users.trace_issue_origins(actions), "issue_eid", "origin", "read_eid"
    ) == [
        ("i1", "failed_deflection", "f2"),
        ("i2", "successful_deflection", "f2"),
        ("i3", "first_action", None),
        ("i4", "after_issue", None),
    ]


def test_heavy_user_detection_and_rate_bias(actions):
    assert collect_sorted_rows(users.find_heavy_users(actions, least_share=3 / 8)) == [
        ("a", 3, 8)
    ]
    assert collect_sorted_rows(
        users.compute_rates_without_heavy_users(actions, least_share=3 / 8)
    ) == [
        ("f1", 1, 0, 1.0, 1.0, 0.0),
        ("f2", 2, 1, 0.5, 1.0, -0.5),
    ]


def test_rates_by_threshold_and_survival_curve(actions):
    rates_df = tuning.compute_rates_by_threshold(actions, [4, 5, 6]).filter(
        "eid = 'f2'"
    )
    assert collect_sorted_rows(rates_df, "threshold_minutes", "deflection_rate") == [
        (4, 1.0),
        (5, 0.5),
        (6, 0.0),
    ]
    expected_curve = [(5, 1, 3, pytest.approx(2 / 3)), (6, 1, 2, pytest.approx(1 / 3))]
    assert (
        collect_sorted_rows(tuning.estimate_survival_curve(actions)) == expected_curve
    )


def test_drops_by_watermark_delay(spark):
    drops_df = tuning.count_drops_by_watermark_delay(
        events(spark, TIMEOUT_SCENARIO), [5, 6]
    )
    assert collect_sorted_rows(drops_df) == [(5, 1, 0, 1, 0.2), (6, 0, 0, 0, 0.0)]


def test_clock_skew_drops_and_idle_periods(spark):
    # The first read is timestamped an hour after it arrives. The arrival gaps are 300 and 301 seconds.
    arrivals = [("10:00", "11:00"), ("10:05", "10:05"), ("10:10:01", "10:10")]
    rows = [
        (n, n, timestamp_at(received_at), str(timestamp_at(ts)), "u", "a", "f")
        for n, (received_at, ts) in enumerate(arrivals)
    ]
    events_df = create_local_df(spark, rows, schemas.RECEIVED_EVENT)
    drops_df = tuning.count_drops_by_clock_skew(
        to_actions(events_df), leads=[3599, 3600]
    )
    assert collect_sorted_rows(drops_df) == [(3599, 1, 0, 0.0), (3600, 0, 2, 2 / 3)]
    assert collect_sorted_rows(tuning.find_idle_periods(events_df)) == [
        (timestamp_at("10:05"), timestamp_at("10:10:01"), 301)
    ]


@pytest.mark.usefixtures("at_both_sizes")
def test_premature_timeouts(spark):
    timeouts_df = tuning.find_premature_timeouts(events(spark, TIMEOUT_SCENARIO))
    assert collect_sorted_rows(
        timeouts_df, "uid", "timeout_load_no", "issue_load_no"
    ) == [("a", 1, 2)]


def test_compare_stream_to_batch(spark):
    assert collect_sorted_rows(
        tuning.compare_stream_to_batch(events(spark, TIMEOUT_SCENARIO))
    ) == [
        (TODAY, "late", "success", 1, 1),
        (TODAY, "none", "none", 1, 1),
        (TODAY, "success", "failure", 1, 1),
        (TODAY, "success", "success", 1, 1),
    ]


def test_state_summary_matches_classifier_state_after_each_run(spark, home):
    classifier = TimerClassifier(home / "outcomes", home / "checkpoint")
    state_counts = []

    def run_and_count_state(table):
        classifier.run_once(table)
        state_counts.append(classifier.held().count())

    replay_loads(events(spark, TIMEOUT_SCENARIO), schemas.EVENT, run_and_count_state)
    report = collect_sorted_rows(tuning.summarize_state_by_run(classifier))
    assert report == [(0, 2, 0, 0, 2), (1, 1, 1, 1, 1), (2, 0, 1, 0, 0)]
    assert [row[-1] for row in report] == state_counts


def test_event_validation(spark):
    # Synthetic rows: an empty user ID, a malformed timestamp and a null `eid`.
    ts = str(timestamp_at("10:00"))
    invalid_rows = [
        (7, 1, ts, "", "a", "f"),
        (8, 1, "?", "u", "a", "i"),
        (9, 1, ts, "u", None, "f"),
    ]
    valid_df = events(spark, "f1@10:00 x1@10:00 / f1@10:00")
    events_df = valid_df.union(create_local_df(spark, invalid_rows, schemas.EVENT))
    expected = [(0, 2, 1, 0, 0, 1, 0, 0), (1, 4, 0, 1, 1, 2, 1, 1)]
    assert collect_sorted_rows(quality.validate_events(events_df)) == expected


def test_finds_future_dated_actions_in_small_and_large_loads(spark):
    counts_by_load = {0: (50, 1), 1: (1000, 20)}
    rows = [
        (load_no, f"{year}-03-1{i % 3} 10:00:00")
        for load_no, counts in counts_by_load.items()
        for year, count in zip((2021, 2034), counts)
        for i in range(count)
    ]
    events_df = create_local_df(
        spark, [(n, *row, "u", "a", "f") for n, row in enumerate(rows)], schemas.EVENT
    )
    future_rows = collect_sorted_rows(
        quality.find_future_dated_actions(to_actions(events_df)), "event_time"
    )
    assert [event_time.year for [event_time] in future_rows] == [2034] * 21


def test_audit_flags_inconsistent_outcomes(spark):
    verdicts = {
        "sound failure": [(0, 1, "10:05:59")],
        "sound success": [(1, 0, "10:06")],
        "slow failure": [(0, 1, "10:06")],
        "both": [(0, 1, "10:01"), (1, 0, "10:00")],
        "backwards": [(0, 1, "09:59")],
    }
    rows = [
        (
            timestamp_at("10:00"),
            "f1",
            success,
            failure,
            timestamp_at(issue_time),
            "i1",
            uid,
            0,
        )
        for uid, user_verdicts in verdicts.items()
        for success, failure, issue_time in user_verdicts
    ]
    audit_df = quality.audit_outcomes(create_local_df(spark, rows, schemas.OUTCOME))
    assert collect_sorted_rows(audit_df.drop("event_time", "eid")) == [
        ("backwards", 1, False, True, False, False),
        ("both", 2, True, False, False, False),
        ("slow failure", 1, False, False, False, True),
    ]


def test_user_profiles_and_success_durability(spark):
    outcomes_df = outcomes(
        spark,
        (0, "u", "a", "FFS"),
        (7, "u", "a", "F"),
        (8, "u", "b", "S"),
        (15.001, "u", "b", "F"),
    )
    streak_cols = "longest_failure_streak", "current_failure_streak"
    assert collect_sorted_rows(
        users.build_user_profiles(outcomes_df), "verdicts", "faqs", *streak_cols
    ) == [(6, 2, 2, 1)]
    assert collect_sorted_rows(articles.compute_success_durability(outcomes_df)) == [
        ("a", 1, 1, 1, 0.0),
        ("b", 1, 0, 0, 1.0),
    ]


def test_daily_failure_ranking_and_rollup(spark):
    outcomes_df = outcomes(
        spark, (0, "u", "a", "FS"), (0, "v", "b", "F"), (1, "u", "a", "S")
    )
    expected_ranking = [(TODAY, 1, "b", 0, 1, 0.5), (TODAY, 2, "a", 1, 1, 0.5)]
    assert (
        collect_sorted_rows(trends.rank_daily_failing_articles(outcomes_df))
        == expected_ranking
    )
    totals_df = trends.rollup_outcomes(outcomes_df).filter(
        "all_faqs AND grain != 'hour'"
    )
    expected_totals = [("all", 2, 2, 2), ("day", 1, 0, 1), ("day", 1, 2, 2)]
    assert (
        collect_sorted_rows(totals_df, "grain", "successes", "failures", "users")
        == expected_totals
    )


def test_trailing_and_weekly_rates(spark):
    outcomes_df = outcomes(spark, (0, "u", "a", "SSSF"), (7, "u", "a", "SFFF"))
    rates = collect_sorted_rows(
        trends.compute_trailing_week_totals(outcomes_df),
        "read_date",
        "deflection_rate_7d",
    )
    assert [rate for _, rate in rates] == [0.75] * 7 + [0.25]
    expected_change = (
        "a",
        date(2021, 3, 15),
        4,
        4,
        0.75,
        0.25,
        pytest.approx(math.sqrt(2)),
    )
    assert collect_sorted_rows(trends.compare_week_on_week(outcomes_df)) == [
        expected_change
    ]


def test_spike_detection_requires_full_day_of_history(spark):
    outcomes_df = outcomes(
        spark, (0, "u", "a", "FFF"), (1, "u", "b", "FF"), (1, "u", "a", "F")
    )
    assert collect_sorted_rows(trends.detect_failure_spikes(outcomes_df)) == [
        (timestamp_at("10:00") + timedelta(1), 3, 3 / 288, "b", 2)
    ]
