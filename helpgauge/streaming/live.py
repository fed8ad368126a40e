"""Run a stream continuously, falling back to wall-clock time when its source is idle.

The watermark advances only when actions arrive. Overnight, or when the collectors are down,
pending reads would wait indefinitely for their verdicts. An idle timeout therefore advances the
watermark past their deadlines, and older actions that arrive afterwards are treated as late.
"""

import time
from datetime import timedelta
from typing import Self

from helpgauge.functions.times import SECOND, to_interval_string
from helpgauge.sources.tables import AppendTable
from helpgauge.streaming.action_stream import StatefulActionStream


class LiveRun:
    """Context manager that runs `stream` on a processing-time trigger.

    Args:
        stream: The stream to run. It uses the same checkpoint as `run_once`.
        events: The source event table.
        patience: The idle timeout after which pending reads are classified. Defaults to the
            deadline plus the watermark delay: with an active source, the watermark would have
            passed every deadline by then.
        poll: The polling interval for new events.
    """

    def __init__(
        self,
        stream: StatefulActionStream,
        events: AppendTable,
        patience: timedelta | None = None,
        poll: timedelta = 5 * SECOND,
    ) -> None:
        if patience is None:
            patience = stream.rules.deadline + stream.rules.watermark_delay
        self._stream = stream
        self._writer = stream.writer(events).trigger(
            processingTime=to_interval_string(poll)
        )
        self._patience = patience
        self._poll = poll
        self._last_batch_id: int | None = None
        self._quiet_since = time.monotonic()

    def __enter__(self) -> Self:
        self._query = self._writer.start()
        return self

    def __exit__(self, *_: object) -> None:
        self._query.stop()

    def catch_up(self) -> None:
        """Block until all available events are processed."""
        self._query.processAllAvailable()

    def tick(self) -> bool:
        """Wait one polling interval. On idle timeout, flush pending state and return True."""
        self._query.awaitTermination(self._poll.total_seconds())
        if not self._is_out_of_patience():
            return False
        # The stream may have just picked up new events, so process them and check again.
        self.catch_up()
        if not self._is_out_of_patience():
            return False
        self._stream.fall_silent()
        return True

    def _is_out_of_patience(self) -> bool:
        batch_id = self._stream.last_run().batch_id
        if batch_id != self._last_batch_id:
            self._last_batch_id, self._quiet_since = batch_id, time.monotonic()
        return time.monotonic() - self._quiet_since >= self._patience.total_seconds()
