"""Predict at read time whether an article read will end in a failed deflection.

The model is a logistic regression on the article's failure rate and the user's history to date.
"""

from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.running import NextNonNull, CumulativeSum
from helpgauge.functions.times import is_gap_less_than
from helpgauge.operators.actions import ISSUE, READ, is_issue, is_read
from helpgauge.operators.joins import join_lookup
from helpgauge.operators.timelines import Timelines
from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.sources.folders import Folder, materialize
from helpgauge.sources.tables import SnapshotTable

FEATURES = (
    "article_odds",
    "user_odds",
    "user_filing",
    "first_action",
    "just_filed",
    "just_read",
)

# Smooth article and user failure rates with this many pseudo-reads at the overall failure rate.
_PRIOR_READS = 15


def build_read_histories(actions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each read with its user's point-in-time history and the `failed` label."""
    is_recent = is_gap_less_than("prev_event_time", "event_time", rules.deadline)
    just_read = is_recent & (F.col("prev_type") == READ)
    is_failed_deflection = is_issue() & just_read
    timelines = (
        Timelines.of(actions)
        .with_previous("type", "event_time")
        .with_running(
            user_reads=CumulativeSum(is_read().cast("int")),
            user_issues=CumulativeSum(is_issue().cast("int")),
            user_failures=CumulativeSum(is_failed_deflection.cast("int")),
            failed=NextNonNull(is_failed_deflection),
        )
    )
    return timelines.rows.filter(is_read()).select(
        "seq",
        "uid",
        "eid",
        "event_time",
        F.coalesce("failed", F.lit(False)).alias("failed"),
        (F.col("user_reads") - 1).alias("user_reads"),
        "user_issues",
        "user_failures",
        F.isnull("prev_type").alias("first_action"),
        (is_recent & (F.col("prev_type") == ISSUE)).alias("just_filed"),
        just_read.alias("just_read"),
    )


@dataclass(frozen=True)
class RiskModel:
    """A model persisted under `home` as a table of article statistics and one row of weights."""

    home: Folder

    @property
    def articles(self) -> SnapshotTable:
        schema = "eid STRING, article_reads BIGINT, article_failures BIGINT"
        return SnapshotTable(self.home / "articles", schema)

    @property
    def weights(self) -> SnapshotTable:
        schema = ", ".join(
            f"{name} DOUBLE" for name in ("base_rate", "intercept", *FEATURES)
        )
        return SnapshotTable(self.home / "weights", schema)

    def train(self, reads: DataFrame) -> None:
        """Fit and persist the model on rows from `build_read_histories` whose labels are final."""
        label = F.col("failed").cast("int")
        self.articles.replace(
            reads.filter(F.isnotnull("eid"))
            .groupBy("eid")
            .agg(
                F.count("*").alias("article_reads"),
                F.sum(label).alias("article_failures"),
            )
        )
        [[n_reads, n_failures]] = reads.agg(
            F.count("*"), F.count_if("failed")
        ).collect()
        base_rate = (n_failures + 1) / (n_reads + 2)
        weights = dict.fromkeys(["intercept", *FEATURES], 0.0) | {"article_odds": 1.0}
        if 0 < n_failures < n_reads:
            # Exclude each read from its own article's statistics to prevent target leakage.
            leave_one_out = self._with_articles(reads).withColumns(
                {
                    "article_reads": F.col("article_reads") - 1,
                    "article_failures": F.col("article_failures") - label,
                }
            )
            weights = _fit_weights(
                leave_one_out.withColumns(_build_features(base_rate))
            )
        weights_table = pa.Table.from_pylist([{"base_rate": base_rate, **weights}])
        self.weights.replace(reads.sparkSession.createDataFrame(weights_table))

    def score(self, reads: DataFrame) -> DataFrame:
        """Add `risk` to rows from `build_read_histories`, including unseen articles and users."""
        weights = self.weights.read().first()
        log_odds = F.lit(weights["intercept"])
        for name, feature in _build_features(weights["base_rate"]).items():
            log_odds += weights[name] * feature
        risk = 1 / (1 + F.exp(-log_odds))
        return self._with_articles(reads).select(*reads.columns, risk.alias("risk"))

    def _with_articles(self, reads: DataFrame) -> DataFrame:
        return join_lookup(reads, self.articles.read(), ["eid"], "left")


def backtest(
    actions: DataFrame, cutoff: datetime, model: RiskModel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train `model` on reads whose labels were final by `cutoff`, and score reads from then on."""
    reads = materialize(build_read_histories(actions, rules))
    model.train(reads.filter(F.col("event_time") <= F.lit(cutoff - rules.deadline)))
    scored = model.score(reads.filter(F.col("event_time") >= F.lit(cutoff)))
    return scored.select("seq", "uid", "eid", "failed", "risk")


def _build_features(base_rate: float) -> dict[str, Column]:
    def compute_log_odds(failures_col: str, reads_col: str) -> Column:
        smoothed_failures = F.zeroifnull(failures_col) + _PRIOR_READS * base_rate
        return F.log(
            smoothed_failures
            / (F.zeroifnull(reads_col) + _PRIOR_READS - smoothed_failures)
        )

    return {
        "article_odds": compute_log_odds("article_failures", "article_reads"),
        "user_odds": compute_log_odds("user_failures", "user_reads"),
        "user_filing": F.log((F.col("user_issues") + 1) / (F.col("user_reads") + 5)),
        "first_action": F.col("first_action").cast("double"),
        "just_filed": F.col("just_filed").cast("double"),
        "just_read": F.col("just_read").cast("double"),
    }


def _fit_weights(examples: DataFrame) -> dict[str, float]:
    """Fit on binned features weighted by count, so iteration cost does not grow with traffic."""
    bin_counts = materialize(
        examples.groupBy(
            F.col("failed").cast("double").alias("label"),
            *((F.rint(F.col(name) * 5) / 5).alias(name) for name in FEATURES),
        ).count()
    )
    training_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(bin_counts)
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(
        training_df
    )
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.tolist())),
    }
