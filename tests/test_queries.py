"""Tests that the built-in queries match their DuckDB reference SQL."""

import pytest

from helpgauge.plans import (
    articles,
    classifying,
    feeds,
    history,
    journeys,
    trends,
    tuning,
    users,
)
from tests.comparison import assert_matches_sql
from tests.statements import REFERENCE_SQL_BY_QUERY

# These queries only add feeds or another view on top of a classifier that is tested separately.
SHARED_CLASSIFIER_QUERIES = {
    classifying.classify_event_stream,
    classifying.classify_stream_clock_guard,
    classifying.pending_reads,
    classifying.idle_source_timeouts,
    classifying.deflection_job,
    classifying.deflection_job_deadline,
    classifying.files_to_totals,
    tuning.classifier_state_by_run,
}

# Feeds and trends are simple aggregations that use the same plan regardless of input size.
SIZE_DEPENDENT_QUERIES = [
    query
    for query in REFERENCE_SQL_BY_QUERY
    if query not in SHARED_CLASSIFIER_QUERIES
    and query.__module__ not in (feeds.__name__, trends.__name__)
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY, ids=name_of)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(
    spark, configure, awkward_dir, query
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_matches_sql(
        query(spark, awkward_dir), REFERENCE_SQL_BY_QUERY[query], awkward_dir
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES, ids=name_of)
def test_matches_sql_with_large_input_plan(spark, awkward_dir, query):
    assert_matches_sql(
        query(spark, awkward_dir), REFERENCE_SQL_BY_QUERY[query], awkward_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        history.deflection_totals,
        classifying.classify_event_stream,
        tuning.time_to_issue_curve,
        users.approx_heavy_users,
        articles.faqs_read_together,
        trends.failure_spikes,
        journeys.top_failing_paths,
        journeys.faq_topic_groups,
    ],
    ids=name_of,
)
def test_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), REFERENCE_SQL_BY_QUERY[query], sample_dir
    )
