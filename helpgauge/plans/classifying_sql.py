"""DuckDB reference SQL for the `classifying` queries."""

from helpgauge.plans.common_sql import (
    ACTIONS,
    DEADLINE_VERDICTS,
    EVENT_TIME,
    RUNS,
    TIMER_VERDICTS,
    WINDOW,
)
from helpgauge.plans.loading_sql import DATA_LINES

_VERDICT_SUMS = """
    sum(s_def_count)::BIGINT AS successful_deflections,
    sum(f_def_count)::BIGINT AS failed_deflections"""

TIMER_OUTCOMES = f"""
WITH {ACTIONS}, {RUNS}, {TIMER_VERDICTS}
SELECT * EXCLUDE (seq) FROM timer_verdicts"""

PENDING_READS = f"""
WITH {ACTIONS}, {RUNS}, {TIMER_VERDICTS}
SELECT uid, eid AS prev_eid, event_time AS read_time, load_no,
    watermark + INTERVAL 10 SECOND AS timeout_at
FROM timed_reads WHERE next_type IS NULL AND NOT timeout"""

OUTCOMES_WITH_CARRIED_READS = f"""
WITH {ACTIONS}, {RUNS}, {TIMER_VERDICTS},
first_actions AS (
    FROM kept QUALIFY row_number() OVER (PARTITION BY uid ORDER BY load_no, event_time, seq) = 1
),
carried AS (
    SELECT *, make_timestamp(epoch_us(ts)) AS read_time,
        (SELECT min(load_no) FROM runs WHERE epoch(watermark) > 10) AS timer_load_no
    FROM faq_user_state LEFT JOIN first_actions USING (uid)
    WHERE prev_action_type = 'f' AND uid <> '' AND ts IS NOT NULL
),
judged AS (
    SELECT *, coalesce(timer_load_no < coalesce(load_no, timer_load_no + 1), false) AS timeout,
        event_time < read_time + INTERVAL 360 SECOND AS failed
    FROM carried
)
SELECT * EXCLUDE (seq), false AS carried FROM timer_verdicts
UNION ALL
SELECT read_time, prev_eid, 1, 0, read_time, prev_eid, uid, timer_load_no, true
FROM judged WHERE timeout
UNION ALL
SELECT read_time, prev_eid, (NOT failed)::INT, failed::INT, event_time, eid, uid, load_no, true
FROM judged WHERE NOT timeout AND type = 'i'"""

DEADLINE_OUTCOMES = (
    f"WITH {ACTIONS}, {RUNS}, {DEADLINE_VERDICTS} FROM deadline_verdicts"
)

_RECEIVED_LOADS = f"""
received AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        if(type IN ('f', 'i') AND uid <> '', {EVENT_TIME}, NULL) AS event_time
    FROM faq_received_events
),
actions AS (
    SELECT *, event_time > received_at + INTERVAL 60 SECOND AS ahead
    FROM received WHERE event_time IS NOT NULL
),
loads AS (
    SELECT load_no, min(received_at) AS first_receipt, max(received_at) AS last_receipt,
        max(event_time) FILTER (event_time <= received_at + INTERVAL 60 SECOND) AS peak
    FROM received GROUP BY load_no
)"""

# Requires the `actions` and `pauses` CTEs; `pauses` has each load's `peak` and following `idle_at`.
_RUNS_WITH_IDLE_PERIODS = f"""
runs AS (
    SELECT load_no, idle_at, idle_at - INTERVAL 5 MINUTE AS lifted,
        greatest(max(greatest(peak, idle_at)) OVER earlier - INTERVAL 5 MINUTE,
            TIMESTAMP '1970-01-01') AS watermark,
        greatest(watermark, peak - INTERVAL 5 MINUTE) AS moved
    FROM pauses
    WINDOW earlier AS (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
kept AS (FROM actions JOIN runs USING (load_no) WHERE event_time > watermark),
{DEADLINE_VERDICTS}"""

_VERDICTS_AND_LATE_ACTIONS = """
SELECT seq, load_no, kept.uid, kept.eid, type, kept.event_time,
    if(f_def_count = 1, 'failure', 'success') AS result,
    (SELECT idle_at FROM runs WHERE s_def_count = 1
        AND kept.event_time + INTERVAL 360 SECOND > runs.moved
        AND kept.event_time + INTERVAL 360 SECOND <= runs.lifted) AS settled_at
FROM deadline_verdicts JOIN kept USING (seq)
UNION ALL
SELECT seq, load_no, uid, eid, type, event_time, 'late', NULL
FROM actions ANTI JOIN kept USING (seq)"""

CLOCK_GUARDED_OUTCOMES = f"""
WITH {_RECEIVED_LOADS},
pauses AS (SELECT load_no, peak, NULL::TIMESTAMP AS idle_at FROM loads),
{_RUNS_WITH_IDLE_PERIODS}
SELECT deadline_verdicts.*, ahead FROM deadline_verdicts JOIN kept USING (seq)"""

RESULTS_WITH_IDLE_PERIODS = f"""
WITH {_RECEIVED_LOADS},
pauses AS (
    SELECT load_no, peak, max(last_receipt) OVER w + INTERVAL 15 MINUTE AS due,
        if(lead(first_receipt) OVER w > due, due, NULL) AS idle_at
    FROM loads WINDOW w AS (ORDER BY load_no)
),
{_RUNS_WITH_IDLE_PERIODS} {_VERDICTS_AND_LATE_ACTIONS}"""

RESULTS_WITH_SINGLE_IDLE_PERIOD = f"""
WITH {ACTIONS},
loads AS (
    SELECT load_no, (SELECT max(event_time) FROM actions WHERE load_no <= seen.load_no) AS peak
    FROM (SELECT DISTINCT load_no FROM faq_events) AS seen
),
pauses AS (
    SELECT *, if(load_no IN (min(load_no) OVER (), max(load_no) OVER ()),
        peak + INTERVAL 11 MINUTE, NULL) AS idle_at
    FROM loads
),
{_RUNS_WITH_IDLE_PERIODS} {_VERDICTS_AND_LATE_ACTIONS}"""

OUTCOMES_BY_PHASE = f"""
WITH {ACTIONS}, {RUNS}, {DEADLINE_VERDICTS},
handover AS (
    SELECT max(event_time) - INTERVAL 5 MINUTE FROM actions
    WHERE load_no = (SELECT min(load_no) FROM faq_events)
)
SELECT seq, uid, eid, event_time, f_def_count = 1 AS failed,
    if(event_time + INTERVAL 360 SECOND <= (FROM handover), 'backfill', 'stream') AS phase
FROM deadline_verdicts"""

TIMER_TOTALS = f"""
WITH {ACTIONS}, {RUNS}, {TIMER_VERDICTS}
SELECT {WINDOW}, eid, {_VERDICT_SUMS}, count(DISTINCT load_no) AS updates
FROM timer_verdicts GROUP BY ALL"""

DEADLINE_TOTALS = f"""
WITH {ACTIONS}, {RUNS}, {DEADLINE_VERDICTS}
SELECT {WINDOW}, eid, {_VERDICT_SUMS} FROM deadline_verdicts GROUP BY ALL"""

UPDATES_FROM_FILES = f"""
WITH {DATA_LINES},
faq_events AS (
    SELECT *, row_number() OVER (ORDER BY load_no, file_name, line_no) AS seq FROM data_lines
    UNION ALL BY NAME SELECT DISTINCT load_no FROM faq_file_lines
),
{ACTIONS}, {RUNS}, {TIMER_VERDICTS},
per_run AS (SELECT load_no, {WINDOW}, eid, {_VERDICT_SUMS} FROM timer_verdicts GROUP BY ALL)
SELECT load_no, window_start, window_end, eid,
    (sum(successful_deflections) OVER w)::BIGINT AS successful_deflections,
    (sum(failed_deflections) OVER w)::BIGINT AS failed_deflections
FROM per_run WINDOW w AS (PARTITION BY window_start, eid ORDER BY load_no)"""
