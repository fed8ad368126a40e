"""DuckDB SQL equivalents of the `tuning` queries."""

from helpgauge.plans.common_sql import ACTIONS, EVENT_TIME, READS, RUNS, TIMER_VERDICTS

RUN_PROGRESS = f"""
WITH {ACTIONS}, {RUNS}
SELECT load_no,
    (SELECT count(*) FROM faq_events WHERE load_no = runs.load_no) AS input_rows,
    (SELECT count(*) FROM actions WHERE load_no = runs.load_no) AS actions,
    (SELECT count(*) FROM dropped WHERE load_no = runs.load_no) AS late_actions,
    watermark,
    (SELECT max(event_time) FROM actions WHERE load_no = runs.load_no) AS max_action_time
FROM runs"""

LATE_ACTIONS = f"""
WITH {ACTIONS}, {RUNS}
SELECT seq, load_no, uid, eid, type, event_time, watermark,
    date_diff('second', event_time, watermark) AS seconds_late
FROM dropped"""

DROPS_BY_WATERMARK_DELAY = f"""
WITH {ACTIONS}, {RUNS},
delays AS (SELECT unnest([0, 1, 5, 15, 60, 1440, 10080]) AS delay_minutes)
SELECT delay_minutes, count(*) FILTER (type = 'f') AS dropped_reads,
    count(*) FILTER (type = 'i') AS dropped_issues, count(DISTINCT uid) AS users_affected,
    count(uid) / nullif((SELECT count(*) FROM actions), 0) AS dropped_share
FROM delays LEFT JOIN (FROM actions JOIN runs USING (load_no))
    ON event_time <= greatest(earlier_peak - to_minutes(delay_minutes), TIMESTAMP '1970-01-01')
GROUP BY delay_minutes"""

PREMATURE_TIMEOUTS = f"""
WITH {ACTIONS}, {READS}, {RUNS}, {TIMER_VERDICTS}
SELECT seq, uid, eid, event_time, timer_load_no AS timeout_load_no, next_eid AS issue_eid,
    next_time AS issue_time, next_load_no AS issue_load_no
FROM reads JOIN (SELECT seq, timer_load_no FROM timed_reads WHERE timeout) USING (seq)
WHERE failed"""

STREAM_BATCH_COMPARISON = f"""
WITH {ACTIONS}, {READS}, {RUNS}, {TIMER_VERDICTS},
labels AS (
    SELECT seq, 'late' AS label FROM dropped
    UNION ALL
    SELECT seq, if(f_def_count = 1, 'failure', 'success') FROM timer_verdicts
)
SELECT event_time::DATE AS read_date, coalesce(label, 'none') AS stream_verdict,
    CASE WHEN failed THEN 'failure' WHEN next_type = 'f' THEN 'none' ELSE 'success' END
        AS batch_verdict,
    count(*) AS read_count, count(DISTINCT uid) AS users
FROM reads LEFT JOIN labels USING (seq) GROUP BY ALL"""

STATE_BY_RUN = f"""
WITH {ACTIONS}, {RUNS}, {TIMER_VERDICTS},
held AS (
    SELECT load_no AS since, if(timeout, timer_load_no, next_load_no) AS until, timeout
    FROM timed_reads WHERE next_load_no IS DISTINCT FROM load_no
)
SELECT load_no, count(*) FILTER (since = load_no) AS newly_held,
    count(*) FILTER (until = load_no AND timeout) AS released_by_timer,
    count(*) FILTER (until = load_no AND NOT timeout) AS released_by_action,
    count(since) FILTER (until IS NULL OR until > load_no) AS held_reads
FROM runs LEFT JOIN held ON since <= load_no GROUP BY load_no"""

RATES_BY_THRESHOLD = f"""
WITH {ACTIONS}, {READS},
trials AS (
    SELECT *, unnest([1, 2, 5, 10, 30, 60, 1440]) AS threshold_minutes
    FROM reads WHERE next_type IS DISTINCT FROM 'f'
)
SELECT threshold_minutes, eid,
    count(*) FILTER (gap IS NULL OR gap // 60 > threshold_minutes) AS successful_deflections,
    count(*) FILTER (gap // 60 <= threshold_minutes) AS failed_deflections,
    successful_deflections / count(*) AS deflection_rate
FROM trials GROUP BY threshold_minutes, eid"""

SURVIVAL_CURVE = f"""
WITH {ACTIONS}, {READS},
durations AS (
    SELECT gap // 60 AS gap_minutes, next_type,
        count(*) OVER (ORDER BY gap // 60 DESC NULLS FIRST) AS at_risk
    FROM reads
)
SELECT gap_minutes, count(*) AS issues, at_risk,
    product(1 - count(*) / at_risk) OVER (ORDER BY gap_minutes) AS survival
FROM durations WHERE next_type = 'i' GROUP BY gap_minutes, at_risk"""

DROPS_BY_CLOCK_SKEW = f"""
WITH leads AS (SELECT unnest([0, 60, 300, 3600, 86400]) AS lead_seconds),
trials AS (
    SELECT lead_seconds, load_no, {EVENT_TIME} AS event_time,
        epoch_us(event_time) - epoch_us(received_at) > 1e6 * lead_seconds AS ahead
    FROM faq_received_events, leads
    WHERE type IN ('f', 'i') AND uid <> '' AND event_time IS NOT NULL
),
judged AS (
    SELECT *, event_time <= greatest(TIMESTAMP '1970-01-01', (
        SELECT max(event_time) - INTERVAL 5 MINUTE FROM trials AS earlier
        WHERE earlier.load_no < trials.load_no AND earlier.lead_seconds = trials.lead_seconds
            AND NOT earlier.ahead)) AS late
    FROM trials
)
SELECT lead_seconds, count(*) FILTER (ahead) AS ahead_actions,
    count(*) FILTER (late) AS late_actions, avg(late::INT) AS late_share
FROM leads LEFT JOIN judged USING (lead_seconds) GROUP BY lead_seconds"""

IDLE_PERIODS = """
SELECT make_timestamp(before) AS silent_from, make_timestamp(receipt) AS resumed_at,
    (receipt - before) // 1000000 AS silent_seconds
FROM (
    SELECT epoch_us(received_at) AS receipt, lag(receipt) OVER (ORDER BY received_at) AS before
    FROM faq_received_events)
WHERE receipt - before > 300000000"""
