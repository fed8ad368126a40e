"""DuckDB reference SQL for the `history` queries."""

from helpgauge.plans.common_sql import ACTIONS, OUTCOMES, READS, WINDOW

_VERDICT = """
    seq, event_time, eid, (NOT failed)::INT AS s_def_count, failed::INT AS f_def_count,
    if(next_type = 'i', next_time, event_time) AS current_event_time,
    if(next_type = 'i', next_eid, eid) AS current_eid, uid"""

LAST_READ_VERDICTS = f"""
WITH {ACTIONS}, {READS}
SELECT {_VERDICT} FROM reads WHERE next_type IS DISTINCT FROM 'f'"""

EXPIRING_VERDICTS = f"""
WITH {ACTIONS}, {READS}
SELECT {_VERDICT} FROM reads WHERE next_type IS DISTINCT FROM 'f' OR gap >= 360"""

WINDOW_TOTALS = f"""
WITH {ACTIONS}, {READS}
SELECT {WINDOW}, eid, count(*) FILTER (NOT failed) AS successful_deflections,
    count(*) FILTER (failed) AS failed_deflections
FROM reads WHERE next_type IS DISTINCT FROM 'f' GROUP BY ALL"""

VERDICT_CHANGES = f"""
WITH {ACTIONS},
loads AS (
    SELECT load_no AS up_to, lead(load_no) OVER (ORDER BY load_no) AS following_load
    FROM (SELECT DISTINCT load_no FROM faq_events)
),
snapshots AS (
    SELECT up_to, following_load, seq, {{
        'uid': uid, 'eid': eid, 'event_time': event_time,
        'failed': coalesce(lead(event_time) OVER w - event_time < INTERVAL 360 SECOND, false),
        'issue_seq': lead(seq) OVER w}} AS verdict
    FROM loads JOIN actions ON load_no <= up_to
    WINDOW w AS (PARTITION BY up_to, uid ORDER BY event_time, seq)
    QUALIFY type = 'f' AND lead(type) OVER w IS DISTINCT FROM 'f'
)
SELECT coalesce(later.up_to, earlier.following_load) AS load_no,
    coalesce(later.seq, earlier.seq) AS seq,
    CASE WHEN earlier.seq IS NULL THEN 'insert' WHEN later.seq IS NULL THEN 'delete'
         ELSE 'update' END AS change,
    unnest(coalesce(later.verdict, earlier.verdict))
FROM snapshots AS later
FULL JOIN (FROM snapshots WHERE following_load IS NOT NULL) AS earlier
    ON later.up_to = earlier.following_load AND later.seq = earlier.seq
WHERE later.verdict IS DISTINCT FROM earlier.verdict"""

INVALID_OUTCOMES = f"""
WITH {OUTCOMES},
gaps AS (
    SELECT *, epoch_us(current_event_time) - epoch_us(event_time) AS gap,
        row_number() OVER () AS row_no, [s_def_count, f_def_count] AS flags
    FROM outcomes
)
SELECT uid, event_time, eid, count(*) AS verdicts,
    coalesce(min(row_no) FILTER (s_def_count = 1) <> max(row_no) FILTER (f_def_count = 1)
        OR max(row_no) FILTER (s_def_count = 1) <> min(row_no) FILTER (f_def_count = 1),
        false) AS conflicting,
    count(*) FILTER (gap < 0) > 0 AS negative_gap,
    count(*) FILTER (event_time IS NULL OR eid IS NULL OR current_event_time IS NULL
        OR current_eid IS NULL) > 0 AS incomplete,
    count(*) FILTER (flags NOT IN ([1, 0], [0, 1]) OR (flags = [0, 1] AND gap >= 360000000)
        OR (flags = [1, 0] AND gap <> 0 AND gap < 360000000)) > 0 AS wrong_flags
FROM gaps GROUP BY uid, event_time, eid
HAVING verdicts > 1 OR conflicting OR negative_gap OR incomplete OR wrong_flags"""

SITE_TOTALS = r"""
WITH actions AS (
    SELECT user_id, date_trunc('second', ts) AS event_time, event_id,
        event_type = 'error' AS is_issue,
        'f' || nullif(regexp_extract(props, '"k":\s*\d*(\d)\s*[,}]', 1), '') AS eid
    FROM events WHERE event_type IN ('view', 'error') AND ts IS NOT NULL AND user_id IS NOT NULL
),
judged AS (
    SELECT *, date_diff('second', event_time, lead(event_time) OVER w) // 60 AS gap_minutes
    FROM actions
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id, is_issue, eid NULLS FIRST)
    QUALIFY NOT is_issue AND coalesce(lead(is_issue) OVER w, true)
),
verdicts AS (
    SELECT *, coalesce(gap_minutes <= threshold_minutes, false) AS failed,
        time_bucket(to_minutes(threshold_minutes), event_time, TIMESTAMP '1970-01-01') AS start
    FROM (SELECT *, unnest([5, 1440]) AS threshold_minutes FROM judged)
)
SELECT threshold_minutes, start AS window_start,
    start + to_minutes(threshold_minutes) AS window_end, eid,
    count(*) FILTER (NOT failed) AS successful_deflections,
    count(*) FILTER (failed) AS failed_deflections
FROM verdicts GROUP BY ALL"""
