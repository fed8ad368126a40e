"""Settings that control how reads are classified and aggregated."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Rules:
    """Independent duration settings shared by the batch and streaming jobs.

    Attributes:
        threshold_minutes: Maximum read-to-issue gap, in whole minutes, for a failed deflection.
        watermark_delay: How far behind the latest event time a stream still accepts actions.
        window: Length of the windows in which verdicts are aggregated.
        timer: How far the watermark must advance before the timer classifier times out a read.
        max_clock_lead: Optional clock skew tolerance. An action dated more than this after it was
            received does not advance the watermark. If unset, one skewed clock makes all
            subsequent actions late.
    """

    threshold_minutes: int = 5
    watermark_delay: timedelta = timedelta(minutes=5)
    window: timedelta = timedelta(minutes=5)
    timer: timedelta = timedelta(seconds=10)
    max_clock_lead: timedelta | None = None

    def __post_init__(self) -> None:
        if self.threshold_minutes < 0:
            raise ValueError("threshold_minutes must not be negative")
        if min(self.watermark_delay, self.timer) < timedelta(0):
            raise ValueError("watermark_delay and timer must not be negative")
        if self.window <= timedelta(0):
            raise ValueError("window must be positive")

    @property
    def deadline(self) -> timedelta:
        """The exclusive upper bound on the read-to-issue gap for a failed deflection.

        Gaps are truncated to whole minutes before comparison, so with a five-minute threshold
        an issue after 359 seconds still counts as a failure, and one after 360 does not.
        """
        return timedelta(minutes=self.threshold_minutes + 1)


DEFAULT_RULES = Rules()
