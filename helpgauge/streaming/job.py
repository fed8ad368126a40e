"""The main pipeline: classify events into outcomes, then write a feed and windowed totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from helpgauge.operators.joins import join_null_safe
from helpgauge.operators.totals import compute_window_totals
from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.sources.folders import Folder
from helpgauge.sources.tables import AppendTable
from helpgauge.streaming.classifiers import DeadlineClassifier, TimerClassifier
from helpgauge.streaming.feeds import OutcomeFeed, TotalsFeed, TotalsTable


class DeflectionJob:
    """Three streaming stages that share only the outcome table, each with its own checkpoint.

    The job can be stopped at any time. Rerunning it completes any interrupted work, and is
    otherwise a no-op when there are no new events.
    """

    def __init__(
        self,
        base_dir: Folder,
        rules: Rules = DEFAULT_RULES,
        classifier: type[DeadlineClassifier | TimerClassifier] = DeadlineClassifier,
        totals: type[TotalsTable | TotalsFeed] = TotalsTable,
    ) -> None:
        checkpoint_dir = base_dir / "checkpoints"
        self.rules = rules
        self.classifier = classifier(
            base_dir / "outcomes", checkpoint_dir / "outcomes", rules
        )
        self.feed = OutcomeFeed(
            base_dir / "outcome_feed", checkpoint_dir / "outcome_feed", rules
        )
        self.totals = totals(base_dir / "totals", checkpoint_dir / "totals", rules)

    def run_once(self, events: AppendTable) -> None:
        """Classify new events, write their outcomes to the feed, then update the totals."""
        self.classifier.run_once(events)
        self.report()

    def finish(self) -> None:
        """Classify the reads that are still pending at the end of the input, and report them."""
        self.classifier.settle()
        self.report()

    def report(self) -> None:
        """Bring the feed and the totals up to date with the outcome table."""
        self.feed.run_once(self.classifier.table)
        self.totals.run_once(self.classifier.table)

    def news(self, run_numbers: Sequence[int]) -> tuple[DataFrame, DataFrame]:
        """Return the outcomes written by the given feed runs and the totals they affected."""
        outcomes = self.feed.table.read(run_numbers)
        affected_groups = compute_window_totals(outcomes, self.rules.window)
        totals = join_null_safe(
            self.totals.current(), affected_groups, ["window_start", "eid"], "semi"
        )
        return outcomes, totals
