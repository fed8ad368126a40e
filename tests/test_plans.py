"""Test the physical plan properties needed to scale to large inputs."""

import re

import pytest

from helpgauge.plans import articles, history, journeys, loading, trends, users


@pytest.fixture
def plan_of(spark, sample_dir, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def explain(query):
        query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("at_both_sizes")
def test_deflection_totals_use_two_shuffles_and_no_python_udfs(plan_of):
    plan = plan_of(history.deflection_totals)
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("FileScan") == plan.count("Window [") == plan.count("RLIKE") == 1
    assert re.search(r"PushedFilters: \[.*In\(type, \[f,i\]\)", plan)
    assert not re.search("load_no|Python|Pandas|Arrow", plan)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", [users.user_timeline, journeys.help_visits])
def test_large_timeline_windows_are_partitioned_by_slice(plan_of, query):
    partition_specs = re.findall(
        r"Window \[.*?\], \[(.*?)\], \[event_time", plan_of(query)
    )
    assert partition_specs
    assert all("_slice" in spec for spec in partition_specs)


@pytest.mark.parametrize(
    "query", [trends.worst_faqs_by_day, articles.verdict_review_sample]
)
def test_top_k_queries_apply_partial_limit_before_shuffle(plan_of, query):
    assert re.search("WindowGroupLimit .* Partial", plan_of(query))


@pytest.mark.usefixtures("at_both_sizes")
@pytest.mark.parametrize(
    "query", [articles.faq_scorecard, loading.event_validation_report]
)
def test_two_aggregations_share_one_scan(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == plan.count("RLIKE") == 1
