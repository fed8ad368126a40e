"""DuckDB SQL equivalents of the `users` queries."""

from helpgauge.plans.common_sql import ACTIONS, OUTCOMES, READS

_TIMELINE = """
timeline AS (
    SELECT seq, uid, row_number() OVER w AS action_no, event_time, eid, type,
        lag(eid) OVER w AS prev_eid, lag(type) OVER w AS prev_action_type,
        lag(event_time) OVER w AS prev_time,
        date_diff('second', lag(event_time) OVER w, event_time) // 60 AS gap_minutes,
        lead(seq) OVER w IS NULL AS is_latest
    FROM actions WINDOW w AS (PARTITION BY uid ORDER BY event_time, seq)
)"""

NUMBERED_ACTIONS = f"WITH {ACTIONS}, {_TIMELINE} FROM timeline"

ISSUE_ORIGINS = f"""
WITH {ACTIONS}, {_TIMELINE}
SELECT seq, uid, eid AS issue_eid, event_time AS issue_time,
    CASE prev_action_type
        WHEN 'f' THEN if(timeline.gap_minutes <= 5, 'failed_deflection', 'successful_deflection')
        WHEN 'i' THEN 'after_issue' ELSE 'first_action' END AS origin,
    if(prev_action_type = 'f', prev_eid, NULL) AS read_eid,
    if(prev_action_type = 'f', prev_time, NULL) AS read_time,
    if(prev_action_type = 'f', timeline.gap_minutes, NULL) AS gap_minutes
FROM timeline WHERE type = 'i'"""

MERGED_USER_STATE = f"""
WITH {ACTIONS},
latest AS (
    FROM actions QUALIFY row_number() OVER (PARTITION BY uid ORDER BY event_time DESC, seq DESC) = 1
),
saved AS (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM faq_user_state),
compared AS (
    SELECT *,
        CASE WHEN prev_action_type IS NULL THEN 'inserted'
             WHEN seq IS NOT NULL AND (ts IS NULL OR ts <= event_time) THEN 'updated'
             ELSE 'kept' END AS change
    FROM saved FULL JOIN latest USING (uid)
)
SELECT uid, prev_eid, prev_action_type, ts, change FROM compared WHERE change = 'kept'
UNION ALL
SELECT uid, eid, type, event_time, change FROM compared WHERE change <> 'kept'"""

USER_PROFILES = f"""
WITH {OUTCOMES},
placed AS (
    SELECT *, f_def_count = 1 AS failed,
        row_number() OVER (PARTITION BY uid ORDER BY event_time, f_def_count <> 1) AS place
    FROM outcomes WHERE event_time IS NOT NULL
),
streaks AS (
    SELECT *, place - max(if(failed, 0, place)) OVER (PARTITION BY uid ORDER BY place) AS streak
    FROM placed
)
SELECT uid, count(*) AS verdicts, count(*) FILTER (failed) AS failures,
    count(DISTINCT eid) AS faqs, min(event_time) AS first_time, max(event_time) AS last_time,
    max(streak) AS longest_failure_streak, arg_max(streak, place) AS current_failure_streak
FROM streaks GROUP BY uid"""

HEAVY_USERS = f"""
WITH {ACTIONS}
SELECT uid, count(*) AS estimated_actions, (SELECT count(*) FROM actions) AS total_actions
FROM actions GROUP BY uid HAVING 200 * count(*) >= (SELECT count(*) FROM actions)"""

RATES_WITHOUT_HEAVY_USERS = f"""
WITH {ACTIONS}, {READS},
users AS (
    SELECT uid, 200 * count(*) >= (SELECT count(*) FROM actions) AS heavy FROM actions GROUP BY uid
)
SELECT eid, count(*) AS verdicts, count(*) FILTER (heavy) AS shared_verdicts,
    avg((NOT failed)::INT) AS deflection_rate,
    avg((NOT failed)::INT) FILTER (NOT heavy) AS personal_rate,
    deflection_rate - personal_rate AS bias
FROM reads JOIN users USING (uid) WHERE next_type IS DISTINCT FROM 'f' GROUP BY eid"""
