"""Test the models for holdout accuracy, temporal leakage and handling of very small inputs."""

import tracemalloc
from collections import Counter
from datetime import UTC, timedelta
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from helpgauge.models import recommendations
from helpgauge.models.avoided import estimate_issues_avoided
from helpgauge.models.forecast import forecast_week
from helpgauge.models.recommendations import recommend
from helpgauge.models.risk import RiskModel, backtest, build_read_histories
from helpgauge.models.segments import ACTIVITY_METRICS, segment_users
from helpgauge.operators import overlap
from helpgauge.operators.actions import to_actions
from helpgauge.plans import learning
from helpgauge.plans.common_sql import (
    ACTIONS,
    EVENT_TIME,
    READS,
    build_visit_number_sql,
)
from helpgauge.sources.dataset import read_actions
from tests.comparison import run_duckdb_query, collect_sorted_rows, to_pandas
from tests.scenarios import timestamp_at, events

CUTOFF = learning.CUTOFF.replace(tzinfo=None)


def split_reads_at_cutoff(data_dir):
    reads = run_duckdb_query(
        f"WITH {ACTIONS}, {READS} FROM reads ORDER BY seq", data_dir
    )
    return reads[reads.event_time < CUTOFF], reads[reads.event_time >= CUTOFF]


def area_under_roc(labels, scores):
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].mean() - (positives + 1) / 2) / (len(labels) - positives)


def test_risk_model_is_calibrated_and_beats_article_rate_baseline(spark, sample_dir):
    train, holdout = split_reads_at_cutoff(sample_dir)
    scored = to_pandas(learning.failure_risk_model(spark, sample_dir)).sort_values(
        "seq"
    )
    baseline = holdout.eid.map(train.groupby("eid").failed.mean()).fillna(
        train.failed.mean()
    )

    assert list(zip(scored.seq, scored.failed)) == list(
        zip(holdout.seq, holdout.failed)
    )
    assert scored.risk.between(0, 1).all()
    assert scored.risk.mean() == pytest.approx(scored.failed.mean(), abs=0.03)
    assert area_under_roc(scored.failed, scored.risk) > area_under_roc(
        holdout.failed, baseline
    )


def test_risk_model_has_no_temporal_leakage(spark, home, awkward_dir):
    actions = read_actions(spark, awkward_dir)
    scored = backtest(actions, learning.CUTOFF, RiskModel(home / "all"))
    train_actions = actions.where(F.col("event_time") < F.lit(learning.CUTOFF))
    backtest(train_actions, learning.CUTOFF, RiskModel(home / "known"))

    snapshot = actions.where(
        F.col("event_time") <= F.lit(learning.CUTOFF + timedelta(minutes=2))
    )
    online_scores = dict(
        collect_sorted_rows(
            RiskModel(home / "known").score(build_read_histories(snapshot)),
            "seq",
            "risk",
        )
    )
    backtest_scores = {
        seq: risk
        for seq, risk in collect_sorted_rows(scored, "seq", "risk")
        if seq in online_scores
    }
    assert backtest_scores
    assert backtest_scores == pytest.approx(
        {seq: online_scores[seq] for seq in backtest_scores}, abs=1e-6
    )


def test_risk_defaults_to_one_half_without_training_data(spark, home):
    actions = to_actions(events(spark, "f1@10:00"))
    scored = backtest(
        actions, timestamp_at("09:00").replace(tzinfo=UTC), RiskModel(home)
    )
    assert collect_sorted_rows(scored, "risk") == [(0.5,)]


def get_recommendations_and_candidates(spark, data_dir):
    """Yield each user's recommendations, unread articles by popularity, and holdout articles."""
    train, holdout = (
        reads.dropna(subset="eid") for reads in split_reads_at_cutoff(data_dir)
    )
    reader_counts = train.groupby("eid").uid.nunique().to_dict()
    by_popularity = sorted(reader_counts, key=lambda eid: (-reader_counts[eid], eid))
    holdout_by_user = holdout.groupby("uid").eid.agg(set).to_dict()
    ranked = to_pandas(learning.faq_recommendations(spark, data_dir)).sort_values(
        "place"
    )
    assert (ranked.place == ranked.groupby("uid").cumcount() + 1).all()
    recommended_by_user = ranked.groupby("uid").eid.agg(list).to_dict()
    for uid, already_read in train.groupby("uid").eid.agg(set).items():
        unread = [eid for eid in by_popularity if eid not in already_read]
        yield recommended_by_user.get(uid, []), unread, holdout_by_user.get(uid, set())


@pytest.mark.usefixtures("at_both_sizes")
def test_recommends_five_unread_articles_or_all_remaining(spark, awkward_dir):
    for recommended, unread, _ in get_recommendations_and_candidates(
        spark, awkward_dir
    ):
        assert (
            len(recommended)
            == len(set(recommended) & set(unread))
            == min(5, len(unread))
        )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample_dir):
    users = list(get_recommendations_and_candidates(spark, sample_dir))
    hits = sum(
        bool(holdout.intersection(recommended)) for recommended, _, holdout in users
    )
    baseline_hits = sum(
        bool(holdout.intersection(unread[:5])) for _, unread, holdout in users
    )
    assert all(
        len(set(recommended) & set(unread)) == 5 for recommended, unread, _ in users
    )
    assert hits > 1.2 * baseline_hits


def test_recommendations_fall_back_to_popularity_without_transitions(spark):
    events_df = events(
        spark,
        a="f1@01:00 f2@02:00 f3@03:00 f4@04:00",
        b="f1@01:00 f2@02:00",
        c="f1@01:00",
    )
    recommended = recommend(to_actions(events_df), listed=2)
    assert collect_sorted_rows(recommended) == [
        ("b", 1, "f3"),
        ("b", 2, "f4"),
        ("c", 1, "f2"),
        ("c", 2, "f3"),
    ]


@pytest.mark.parametrize("tile_width", [3, 4096])
def test_weakest_transition_outranks_popularity_fallback(spark, tile_width):
    # Readers of f0 transition to f1 through f7 with decreasing frequency; f9 has no transitions.
    transitions = {
        f"u{n}-{i}": f"f0@10:00 f{n}@10:01" for n in range(1, 8) for i in range(9 - n)
    }
    isolated_reads = {f"v{i}": "f9@10:00" for i in range(3)}
    actions = to_actions(events(spark, "f0@10:00", **transitions, **isolated_reads))
    recommended = recommend(actions, listed=9, tile_width=tile_width).where(
        "uid = 'me'"
    )
    assert [eid for _, _, eid in collect_sorted_rows(recommended)] == [
        f"f{n}" for n in (*range(1, 8), 9)
    ]


def measure_scoring_peak_bytes(n_users):
    """Return one task's peak memory when scoring `n_users` readers of the first of nine articles."""

    def generate_batches():
        edges = [(None, 0, rank, 1 / rank) for rank in range(1, 10)] + [
            (None, 1, 1, -np.inf)
        ]
        for start in range(0, n_users, 1000):
            reads = [(f"u{user:06}", 1, 0, 1.0) for user in range(start, start + 1000)]
            rows = [(0, 0, *row) for row in (reads if start else edges + reads)]
            yield pa.record_batch(
                list(zip(*rows)), ["shard", "tile", "uid", "source", "slot", "weight"]
            )

    select_top_k = recommendations._make_tile_top_k(5, tiles=1, width=10)
    tracemalloc.start()
    try:
        rank_counts = Counter(
            rank
            for batch in select_top_k(generate_batches())
            for rank in batch["rank"].to_pylist()
        )
        assert rank_counts == dict.fromkeys(range(2, 7), n_users)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_recommendation_memory_does_not_grow_with_user_count():
    assert measure_scoring_peak_bytes(30_000) < 1.25 * measure_scoring_peak_bytes(6_000)


@pytest.mark.parametrize(
    ("tile_width", "tile_links"), [(1, 10_000), (5, 10_000), (4096, 40)]
)
def test_recommendations_are_independent_of_batch_shard_and_tile_size(
    spark, configure, monkeypatch, tile_width, tile_links
):
    rng = Random(0)
    reads_by_user = {
        f"u{user}": rng.sample(range(12), rng.randint(1, 12)) for user in range(40)
    }
    scenarios = {
        user: " ".join(
            f"f{article}@10:{minute:02}" for minute, article in enumerate(articles)
        )
        for user, articles in reads_by_user.items()
    }
    actions = to_actions(events(spark, **scenarios))
    expected = collect_sorted_rows(recommend(actions))
    assert len(expected) == sum(
        min(5, 12 - len(articles)) for articles in reads_by_user.values()
    )

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    monkeypatch.setattr(overlap, "SHARD_BYTES", 100)
    monkeypatch.setattr(recommendations, "TILE_LINKS", tile_links)
    assert collect_sorted_rows(recommend(actions, tile_width=tile_width)) == expected


def test_recommendations_are_empty_without_reads(spark):
    assert collect_sorted_rows(recommend(to_actions(events(spark, "i1@10:00")))) == []


def test_segments_are_compact_and_ordered_by_activity(spark, data_dir):
    users = to_pandas(learning.user_segments(spark, data_dir)).sort_values("uid")
    count_exprs = (
        "count_if(type = 'f'), count_if(type = 'i'), count(DISTINCT event_time::DATE)"
    )
    sql = f"WITH {ACTIONS} SELECT {count_exprs} FROM actions GROUP BY uid ORDER BY uid"
    np.testing.assert_array_equal(
        users[list(ACTIVITY_METRICS)], run_duckdb_query(sql, data_dir)
    )

    features = np.log1p(users[list(ACTIVITY_METRICS)])
    centroids = features.groupby(users.segment).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4
    assert (np.diff(centroids.sum(axis=1)) > 0).all()
    assert (squared_distances.argmin(axis=1) == users.segment).all()
    assert squared_distances.min(axis=1).mean() < 0.4 * features.var(ddof=0).sum()


def test_users_with_identical_metrics_share_a_segment(spark):
    actions = to_actions(
        events(spark, a="f1@10:00", b="f2@10:00", c="f1@10:00 i1@10:01")
    )
    assert collect_sorted_rows(segment_users(actions), "uid", "segment") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


def get_forecast_and_counts(spark, data_dir):
    """Return the forecast and hourly issue counts for the three prior weeks and the forecast week."""
    issues = run_duckdb_query(f"WITH {ACTIONS} FROM actions WHERE type = 'i'", data_dir)
    hours = pd.date_range(CUTOFF - timedelta(weeks=3), periods=4 * 168, freq="h")
    counts = issues.event_time.dt.floor("h").value_counts().reindex(hours, fill_value=0)
    forecast = to_pandas(learning.issue_volume_forecast(spark, data_dir)).sort_values(
        "hour_start"
    )
    return forecast, counts.to_numpy().reshape(4, 168)


def test_forecast_covers_every_hour_of_target_week(spark, data_dir):
    forecast, (*_, actual) = get_forecast_and_counts(spark, data_dir)
    assert (
        forecast.hour_start.tolist()
        == pd.date_range(CUTOFF, periods=168, freq="h").tolist()
    )
    assert forecast.actual_issues.tolist() == actual.tolist()
    assert (forecast.forecast_issues >= 0).all()


def test_forecast_beats_three_week_median_baseline(spark, sample_dir):
    forecast, (*history, actual) = get_forecast_and_counts(spark, sample_dir)
    mae = np.abs(forecast.forecast_issues - actual).mean()
    assert mae < np.abs(np.median(history, axis=0) - actual).mean()


def forecast_from_synthetic_history(spark, n_weeks, hourly_issues_expr):
    """Forecast from `n_weeks` of history; `id` in the expression is the hour offset from the cutoff."""
    actions = spark.range(-n_weeks * 168, 168).selectExpr(
        f"timestamp_seconds({learning.CUTOFF.timestamp():.0f} + 3600 * id) AS event_time",
        f"explode(array_repeat('i', {hourly_issues_expr})) AS type",
    )
    return to_pandas(forecast_week(actions, learning.CUTOFF)).forecast_issues


def test_forecast_ignores_outage_spikes_and_target_week(spark):
    forecast = forecast_from_synthetic_history(
        spark, 3, "IF(id IN (-100, 5), 5000, 10)"
    )
    np.testing.assert_allclose(forecast, np.full(168, 10.0))


def test_forecast_downweights_oldest_of_four_weeks(spark):
    assert (
        forecast_from_synthetic_history(spark, 4, "IF(id < -3 * 168, 18, 10)")
        .between(11.5, 11.9)
        .all()
    )


def test_forecast_treats_inactive_source_days_as_missing(spark):
    forecast = forecast_from_synthetic_history(
        spark, 9, "IF(id >= -72, 10, INT(id = -999))"
    )
    np.testing.assert_allclose(forecast, np.full(168, 10.0))


def test_avoided_issues_use_visits_without_reads_as_baseline(spark):
    cohorts = {
        "searched_and_filed": ("s1@10:00 i1@10:01 f1@10:02", 20),
        "searched_and_left": ("s1@10:00", 20),
        "filed_at_once": ("i1@10:00", 50),
        "helped": ("f1@10:00 f2@10:01", 9),
        "not_helped": ("f1@10:00 i1@10:01", 1),
        "left_anyway": ("f3@10:00", 5),
        "filed_anyway": ("p1@10:00 f3@10:01 i1@10:02", 5),
    }
    scenarios = {
        f"{cohort}{n}": scenario
        for cohort, (scenario, n_users) in cohorts.items()
        for n in range(n_users)
    }
    estimate = estimate_issues_avoided(events(spark, **scenarios))
    assert collect_sorted_rows(estimate.drop("standard_error")) == [
        ("f1", 10, 1, 9, 5.0, 4.0),
        ("f3", 10, 5, 5, 5.0, 0.0),
    ]


def test_visit_is_attributed_to_first_read_before_any_issue(spark, awkward_dir):
    valid_events_sql = f"""(
        FROM (SELECT *, {EVENT_TIME} AS event_time FROM faq_events)
        WHERE uid <> '' AND event_time IS NOT NULL AND type IN ('f', 'i', 's', 'p', 'c'))"""
    sessionized = run_duckdb_query(
        f"{build_visit_number_sql(valid_events_sql)} ORDER BY event_time, seq",
        awkward_dir,
    )
    visits, filed_visits = Counter(), Counter()
    for _, visit in sessionized[sessionized.type.isin(["f", "i"])].groupby(
        ["uid", "visit_no"]
    ):
        first_action = visit.iloc[0]
        if first_action.type == "f" and first_action.eid is not None:
            visits[first_action.eid] += 1
            filed_visits[first_action.eid] += "i" in set(visit.type)
    estimate = learning.tickets_avoided_estimate(spark, awkward_dir)
    assert collect_sorted_rows(estimate, "eid", "visits", "filed_visits") == [
        (eid, visits[eid], filed_visits[eid]) for eid in sorted(visits)
    ]


def test_avoided_issues_are_under_half_of_visits_without_issues(spark, sample_dir):
    estimate = to_pandas(learning.tickets_avoided_estimate(spark, sample_dir))
    assert estimate.eid.is_unique
    assert (estimate.standard_error > 0).all()
    assert 0 < estimate.avoided_issues.sum() < estimate.silent_visits.sum() / 2
