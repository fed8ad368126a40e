"""CTEs shared by the DuckDB reference queries. Timestamps are in UTC.

Comments list the CTEs that must precede each constant in a WITH clause.
"""

# `ts` parsed as a timestamp, or null unless it matches the format exactly.
EVENT_TIME = """
    CASE WHEN length(ts) = 19 AND CAST(TRY_CAST(ts AS TIMESTAMP) AS VARCHAR) = ts
         THEN TRY_CAST(ts AS TIMESTAMP) END"""

ACTIONS = f"""
actions AS (
    FROM (SELECT seq, load_no, {EVENT_TIME} AS event_time, uid, eid, type FROM faq_events)
    WHERE type IN ('f', 'i') AND uid <> '' AND event_time IS NOT NULL
)"""

OUTCOMES = """
outcomes AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(event_time)) AS event_time,
        make_timestamp(epoch_us(current_event_time)) AS current_event_time)
    FROM faq_outcomes
),
attributable AS (FROM outcomes WHERE event_time IS NOT NULL AND eid IS NOT NULL)"""

WINDOW_START = "time_bucket(INTERVAL 5 MINUTE, event_time, TIMESTAMP '1970-01-01')"
WINDOW = (
    f"{WINDOW_START} AS window_start, {WINDOW_START} + INTERVAL 5 MINUTE AS window_end"
)


def build_reads_with_next_sql(source: str, order_by: str = "event_time, seq") -> str:
    """Build SQL that selects each read in `source` with its next action and `gap` in seconds."""
    return f"""
    SELECT *, coalesce(next_type = 'i' AND gap < 360, false) AS failed
    FROM (
        SELECT *, lead(type) OVER w AS next_type, lead(event_time) OVER w AS next_time,
            lead(eid) OVER w AS next_eid, lead(load_no) OVER w AS next_load_no,
            date_diff('second', event_time, lead(event_time) OVER w) AS gap
        FROM {source} WINDOW w AS (PARTITION BY uid ORDER BY {order_by}))
    WHERE type = 'f'"""


# Requires ACTIONS.
READS = f"reads AS ({build_reads_with_next_sql('actions')})"

# Requires ACTIONS.
RUNS = """
runs AS (
    SELECT load_no, earlier_peak,
        greatest(earlier_peak - INTERVAL 5 MINUTE, TIMESTAMP '1970-01-01') AS watermark
    FROM (
        SELECT load_no,
            (SELECT max(event_time) FROM actions WHERE load_no < loads.load_no) AS earlier_peak
        FROM (SELECT DISTINCT load_no FROM faq_events) AS loads)
),
kept AS (FROM actions JOIN runs USING (load_no) WHERE event_time > watermark),
dropped AS (FROM actions JOIN runs USING (load_no) WHERE event_time <= watermark)"""

# Requires RUNS.
TIMER_VERDICTS = f"""
timers AS (
    SELECT load_no, (
        SELECT min(load_no) FROM runs AS later
        WHERE later.watermark > runs.watermark + INTERVAL 10 SECOND) AS timer_load_no
    FROM runs
),
timed_reads AS (
    SELECT *, coalesce(timer_load_no < coalesce(next_load_no, timer_load_no + 1), false) AS timeout
    FROM ({build_reads_with_next_sql("kept", "load_no, event_time, seq")}) JOIN timers USING (load_no)
),
timer_verdicts AS (
    SELECT seq, event_time, eid, 1 AS s_def_count, 0 AS f_def_count,
        event_time AS current_event_time, eid AS current_eid, uid, timer_load_no AS load_no
    FROM timed_reads WHERE timeout
    UNION ALL
    SELECT seq, event_time, eid, (NOT failed)::INT, failed::INT, next_time, next_eid, uid,
        next_load_no
    FROM timed_reads WHERE NOT timeout AND next_type = 'i'
)"""

# Requires RUNS.
DEADLINE_VERDICTS = f"""
deadline_verdicts AS (
    SELECT seq, event_time, eid, (NOT failed)::INT AS s_def_count, failed::INT AS f_def_count,
        if(failed, next_time, event_time) AS current_event_time,
        if(failed, next_eid, eid) AS current_eid, uid
    FROM ({build_reads_with_next_sql("kept")})
    WHERE failed OR gap IS NULL OR gap >= 360
)"""


def build_visit_number_sql(source: str) -> str:
    """Build SQL that sessionizes the rows of `source`, adding a per-user `visit_no`."""
    return f"""
    SELECT *, (sum(opens) OVER (PARTITION BY uid ORDER BY event_time, seq))::BIGINT AS visit_no
    FROM (
        SELECT *,
            if(event_time - lag(event_time) OVER w < INTERVAL 360 SECOND, 0, 1) AS opens
        FROM {source} WINDOW w AS (PARTITION BY uid ORDER BY event_time, seq))"""
