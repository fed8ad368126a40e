"""Tests for the deflection rule on hand-verified cases, in batch and in both streaming classifiers."""

from datetime import timedelta

import pytest

from helpgauge import Rules, schemas
from helpgauge.operators.actions import to_actions
from helpgauge.operators.verdicts import Reread, classify
from helpgauge.sources.replay import replay_loads
from helpgauge.streaming.classifiers import DeadlineClassifier, TimerClassifier
from tests.comparison import collect_sorted_rows
from tests.scenarios import timestamp_at, events, create_local_df, verdicts_by_user

# Per user: the events in arrival order, the expected verdicts under SUPERSEDE (only the last read
# counts), and the expected verdicts under EXPIRE (a read can also expire).
CASES = {
    "five_minutes": ("f1@10:00 i1@10:05", "F(f1)", "F(f1)"),
    "last_second": ("f1@10:00 i1@10:05:59", "F(f1)", "F(f1)"),
    "deadline": ("f1@10:00 i1@10:06", "S(f1)", "S(f1)"),
    "six_minute_marks": ("f1@10:00:59 i1@10:06", "F(f1)", "F(f1)"),
    "issue_alone": ("i1@10:00", None, None),
    "read_alone": ("f1@10:00", "S(f1)", "S(f1)"),
    "second_issue": ("f1@10:00 i1@10:01 i2@10:02", "F(f1)", "F(f1)"),
    "two_visits": ("f1@10:00 i1@10:01 f2@10:02 i2@10:09", "F(f1) S(f2)", "F(f1) S(f2)"),
    "quick_reread": ("f1@10:00 f2@10:04 i1@10:08", "F(f2)", "F(f2)"),
    "slow_reread": ("f1@10:00 f2@10:30", "S(f2)", "S(f1) S(f2)"),
    "ignored_between": ("f1@10:00 x1@10:01 i1@10:02", "F(f1)", "F(f1)"),
    "unsorted": ("i1@10:02 f1@10:00", "F(f1)", "F(f1)"),
    "tie_read_first": ("f1@10:00 i1@10:00", "F(f1)", "F(f1)"),
    "tie_issue_first": ("i1@10:00 f1@10:00", "S(f1)", "S(f1)"),
}
SCRIPTS = {user: script for user, (script, _, _) in CASES.items()}
EXPECTED = {
    Reread.SUPERSEDE: {
        user: verdicts for user, (_, verdicts, _) in CASES.items() if verdicts
    },
    Reread.EXPIRE: {
        user: verdicts for user, (_, _, verdicts) in CASES.items() if verdicts
    },
}


def run_classifier(classifier_cls, home, events_df, **rule_overrides):
    folder = home / classifier_cls.__name__
    classifier = classifier_cls(
        folder / "outcomes", folder / "checkpoint", Rules(**rule_overrides)
    )
    replay_loads(events_df, schemas.EVENT, classifier.run_once)
    return classifier


@pytest.mark.parametrize("reread", Reread)
def test_batch_classification(spark, reread):
    outcomes_df = classify(to_actions(events(spark, **SCRIPTS)), reread=reread)
    assert verdicts_by_user(outcomes_df) == EXPECTED[reread]


@pytest.mark.parametrize(
    ("kind", "reread"),
    [(TimerClassifier, Reread.SUPERSEDE), (DeadlineClassifier, Reread.EXPIRE)],
)
def test_stream_classifies_single_load_and_flushes_state_at_end_of_input(
    spark, home, kind, reread
):
    classifier = run_classifier(kind, home, events(spark, **SCRIPTS))
    classifier.settle()
    assert verdicts_by_user(classifier.table.read()) == EXPECTED[reread]
    assert classifier.held().isEmpty()


def test_outcome_references_issue_or_falls_back_to_read(spark):
    outcomes_df = classify(to_actions(events(spark, "f1@10:00 i1@11:00 f2@12:00")))
    assert collect_sorted_rows(outcomes_df) == [
        (0, timestamp_at("10:00"), "f1", 1, 0, timestamp_at("11:00"), "i1", "me"),
        (2, timestamp_at("12:00"), "f2", 1, 0, timestamp_at("12:00"), "f2", "me"),
    ]


def test_threshold_is_configurable(spark):
    actions_df = to_actions(
        events(spark, quick="f1@10:00 i1@10:01:59", slow="f1@10:00 i1@10:02")
    )
    outcomes_df = classify(actions_df, Rules(threshold_minutes=1))
    assert verdicts_by_user(outcomes_df) == {"quick": "F(f1)", "slow": "S(f1)"}


@pytest.mark.parametrize(
    ("script", "by_timer", "by_deadline"),
    [
        pytest.param(
            "f1@10:02 / z:i9@10:03 / i1@10:04", "S(f1)", "F(f1)", id="early timer"
        ),
        pytest.param(
            "f1@10:04 / i1@10:01", "F(f1)", "S(f1)", id="older issue comes later"
        ),
        pytest.param(
            "f1@10:10 / i1@10:05", "S(f1)", "S(f1)", id="issue at the watermark"
        ),
        pytest.param(
            "f1@10:00 x1@12:00 / i1@10:03", "F(f1)", "F(f1)", id="ignored type is later"
        ),
        pytest.param(
            "i1@10:03 / f1@10:01", None, "F(f1)", id="read comes after its issue"
        ),
    ],
)
def test_timer_and_deadline_verdicts_across_runs(
    spark, home, script, by_timer, by_deadline
):
    timer_classifier = run_classifier(TimerClassifier, home, events(spark, script))
    deadline_classifier = run_classifier(
        DeadlineClassifier, home, events(spark, script)
    )
    deadline_classifier.settle()
    assert verdicts_by_user(timer_classifier.table.read()).get("me") == by_timer
    assert verdicts_by_user(deadline_classifier.table.read()).get("me") == by_deadline


def test_timer_classifier_clears_user_state_after_issue(spark, home):
    events_df = events(
        spark, filer="f1@10:00 i1@10:01", reader="i1@10:00 f1@10:01 f2@10:02"
    )
    state_df = run_classifier(TimerClassifier, home, events_df).held()
    assert collect_sorted_rows(state_df, "uid", "eid") == [("reader", "f2")]


def test_deadline_classifier_waits_for_watermark(spark, home):
    events_df = events(spark, due="f1@10:00", open="f1@10:00:01", latest="i1@10:11")
    classifier = run_classifier(DeadlineClassifier, home, events_df)
    assert verdicts_by_user(classifier.table.read()) == {"due": "S(f1)"}
    assert collect_sorted_rows(classifier.held(), "uid") == [("latest",), ("open",)]


@pytest.mark.parametrize(("lead", "late_actions"), [(None, 1), (timedelta(hours=1), 0)])
def test_max_clock_lead_prevents_future_events_from_advancing_watermark(
    spark, home, lead, late_actions
):
    future_df = create_local_df(
        spark, [(9, 0, "2999-01-01 00:00:00", "z", "f1", "f")], schemas.EVENT
    )
    events_df = events(spark, "f1@10:00 / i1@10:01").union(future_df)
    classifier = run_classifier(
        DeadlineClassifier, home, events_df, max_clock_lead=lead
    )
    assert classifier.last_run().late_actions == late_actions


@pytest.mark.parametrize(
    "wrong",
    [{"threshold_minutes": -1}, {"window": timedelta(0)}, {"timer": timedelta(-1)}],
)
def test_invalid_rules_raise_value_error(wrong):
    with pytest.raises(ValueError, match="must"):
        Rules(**wrong)
