"""Article-to-article transitions and read chains. Reads with a null article ID are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.running import NextNonNull
from helpgauge.operators.actions import is_read, drop_reads_without_article
from helpgauge.operators.timelines import Timelines
from helpgauge.operators.verdicts import (
    is_failed_deflection,
    is_next_action_before_deadline,
    is_followed_by_read,
    with_next_action,
)
from helpgauge.rules import DEFAULT_RULES, Rules


def count_transitions(actions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count transitions (`moves`) by `from_eid`, `step` and `to_eid`. Each read counts once.

    `step` is `read` or `issue` if that action follows before the deadline, and `exit` otherwise.
    `to_eid` is set only for `read`, and may equal `from_eid`.
    """
    continues_reading = is_followed_by_read() & is_next_action_before_deadline(rules)
    return (
        with_next_action(drop_reads_without_article(actions))
        .filter(is_read())
        .groupBy(
            F.col("eid").alias("from_eid"),
            F.when(continues_reading, "read")
            .when(is_failed_deflection(rules), "issue")
            .otherwise("exit")
            .alias("step"),
            F.when(continues_reading, F.col("next_eid")).alias("to_eid"),
        )
        .agg(F.count("*").alias("moves"))
    )


def count_article_transitions(transitions: DataFrame) -> DataFrame:
    """Sum `moves` in both directions between `eid` and `other_eid`, excluding self-transitions.

    The result is symmetric: each pair of articles appears in both orders.
    """
    both_directions = F.array(
        F.struct(F.col("from_eid").alias("eid"), F.col("to_eid").alias("other_eid")),
        F.struct(F.col("to_eid").alias("eid"), F.col("from_eid").alias("other_eid")),
    )
    return (
        transitions.filter(F.col("from_eid") != F.col("to_eid"))
        .select(F.inline(both_directions), "moves")
        .groupBy("eid", "other_eid")
        .agg(F.sum("moves").alias("moves"))
    )


def find_failed_chains(actions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the reads leading to each failed deflection, with the failed read's `seq` as `chain`.

    A chain is the longest run of consecutive reads that ends with the failed read and in which
    every gap is shorter than the deadline.
    """
    is_chain_end = ~(is_followed_by_read() & is_next_action_before_deadline(rules))
    chain_end = F.when(
        is_chain_end,
        F.struct(F.when(is_failed_deflection(rules), F.col("seq")).alias("failed_seq")),
    )
    timelines = (
        Timelines.of(drop_reads_without_article(actions))
        .with_next("type", "event_time")
        .with_running(later_ending=NextNonNull(chain_end))
    )
    chain_id = F.coalesce(chain_end, "later_ending")["failed_seq"]
    return timelines.rows.filter(is_read() & chain_id.isNotNull()).select(
        "uid", chain_id.alias("chain"), "seq", "event_time", "eid"
    )
