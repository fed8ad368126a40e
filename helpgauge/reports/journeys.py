"""User journey reports: navigation through the help centre and the paths that lead to an issue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpgauge.functions.columns import sum_if
from helpgauge.operators.actions import is_issue
from helpgauge.operators.chains import (
    find_failed_chains,
    count_transitions,
    count_article_transitions,
)
from helpgauge.operators.components import connected_components
from helpgauge.operators.graphs import compute_absorption_probabilities
from helpgauge.operators.joins import join_lookup
from helpgauge.operators.ranking import top_n
from helpgauge.operators.visits import with_visit_number
from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.sources.folders import materialize

_PATH_COLUMNS = ("last_eid", "second_last_eid", "third_last_eid")


def compute_depth_funnel(actions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the visits that reached each read depth, and those that filed an issue or left at it."""
    first_issue_no = F.min(F.when(is_issue(), F.col("event_no")))
    depth = F.coalesce(first_issue_no - F.min("event_no"), F.count("*"))
    filed = F.col("filed")
    # N actions give at most sqrt(2N) + 1 distinct depths, so this unpartitioned window stays small.
    reached = F.sum(filed + F.col("not_filed")).over(Window.orderBy(F.desc("depth")))
    return (
        with_visit_number(actions, rules)
        .groupBy("uid", "visit_no")
        .agg(depth.alias("depth"), first_issue_no.isNotNull().alias("filed"))
        .groupBy("depth")
        .agg(F.count_if(filed).alias("filed"), F.count_if(~filed).alias("not_filed"))
        .select("depth", reached.alias("reached"), "filed", "not_filed")
        .withColumn("filing_rate", F.col("filed") / F.col("reached"))
    )


def attribute_failures(actions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attribute failures to articles using last-touch, first-touch and linear attribution."""
    sort_key = F.struct("event_time", "seq")
    # Pre-aggregate to one row per chain and article, so even a bot's chain is a small partition.
    chain_articles = (
        find_failed_chains(actions, rules)
        .groupBy("uid", "chain", "eid")
        .agg(
            F.count("*").alias("reads"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    chain_window = Window.partitionBy("uid", "chain")
    return (
        chain_articles.select(
            "eid",
            (F.col("first") == F.min("first").over(chain_window)).alias("starts"),
            (F.col("last.seq") == F.col("chain")).alias("ends"),
            (F.col("reads") / F.sum("reads").over(chain_window)).alias("share"),
        )
        .groupBy("eid")
        .agg(
            F.count("*").alias("chains"),
            F.count_if("ends").alias("last_read_failures"),
            F.count_if("starts").alias("first_read_failures"),
            F.sum("share").alias("shared_failures"),
        )
    )


def find_top_failing_paths(
    actions: DataFrame, rules: Rules = DEFAULT_RULES, limit: int = 100
) -> DataFrame:
    """Return the most common paths (last three articles read) before a failed deflection."""
    latest_first = [F.desc("event_time"), F.desc("seq")]
    path_aggs = [
        F.max(F.when(F.col("place") == position, F.col("eid"))).alias(name)
        for position, name in enumerate(_PATH_COLUMNS, start=1)
    ]
    paths = (
        top_n(
            find_failed_chains(actions, rules),
            len(_PATH_COLUMNS),
            latest_first,
            per=["uid", "chain"],
        )
        .groupBy("uid", "chain")
        .agg(*path_aggs)
        .groupBy(*_PATH_COLUMNS)
        .agg(F.count("*").alias("failures"), F.count_distinct("uid").alias("users"))
    )
    return top_n(paths, limit, [F.desc("failures"), *_PATH_COLUMNS]).select(
        "place", *paths.columns
    )


def compute_transitions(actions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each article's outgoing transitions, as counts and as shares of its reads."""
    total_reads = F.sum("moves").over(Window.partitionBy("from_eid"))
    return count_transitions(actions, rules).withColumn(
        "share", F.col("moves") / total_reads
    )


def compute_escalation_probabilities(
    actions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the probability that a reader of each article eventually files an issue.

    This is the absorption probability of the Markov chain built from the observed transitions.
    """
    transitions = materialize(count_transitions(actions, rules))
    articles = _aggregate_transitions_by_article(transitions)
    # Self-loops only delay absorption. Dropping them gives the same probabilities in fewer steps.
    article_edges = transitions.filter(F.col("from_eid") != F.col("to_eid")).select(
        F.col("from_eid").alias("eid"), F.col("to_eid").alias("target"), "moves"
    )
    issue_edges = articles.select("eid", F.col("direct_issues").alias("moves"))
    probability = F.col("moves") / (F.col("read_count") - F.col("rereads"))
    transition_probs = (
        article_edges.unionByName(issue_edges, allowMissingColumns=True)
        .join(articles, "eid")
        .select(F.col("eid").alias("node"), "target", probability.alias("probability"))
    )
    escalation_probs = compute_absorption_probabilities(transition_probs).select(
        F.col("node").alias("eid"),
        F.least("chance", F.lit(1.0)).alias("escalation_chance"),
    )
    return articles.drop("rereads").join(escalation_probs, "eid")


def find_topic_groups(
    actions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_transitions: int = 2,
    min_share: float = 0.1,
) -> DataFrame:
    """Group articles into connected components, each labelled with its smallest article id.

    Two articles share an edge if the transition count between them is at least `min_transitions`
    and at least `min_share` of each article's reads.
    """
    transitions = materialize(count_transitions(actions, rules))
    articles = _aggregate_transitions_by_article(transitions).select(
        "eid", "read_count"
    )
    share = F.col("moves") / F.greatest("read_count", "other_read_count")
    edges = (
        count_article_transitions(transitions)
        .filter(
            (F.col("eid") < F.col("other_eid")) & (F.col("moves") >= min_transitions)
        )
        .join(articles, "eid")
        .join(articles.toDF("other_eid", "other_read_count"), "other_eid")
        .filter(share >= min_share)
        .select(F.col("eid").alias("node"), F.col("other_eid").alias("other"))
    )
    members = articles.join(
        connected_components(edges).withColumnRenamed("node", "eid"), "eid", "left"
    ).withColumn("group_eid", F.coalesce("component", "eid"))
    groups = members.groupBy("group_eid").agg(
        F.count("*").alias("group_size"), F.sum("read_count").alias("group_reads")
    )
    return join_lookup(members, groups, ["group_eid"]).select("eid", *groups.columns)


def _aggregate_transitions_by_article(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy(F.col("from_eid").alias("eid")).agg(
        F.sum("moves").alias("read_count"),
        sum_if(F.col("step") == "issue", "moves").alias("direct_issues"),
        sum_if(F.col("to_eid") == F.col("from_eid"), "moves").alias("rereads"),
    )
