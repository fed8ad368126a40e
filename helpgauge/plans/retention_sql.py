"""DuckDB SQL equivalents of the `retention` queries."""

from helpgauge.plans.common_sql import EVENT_TIME, OUTCOMES

ERASURE_REPORT = f"""
WITH {OUTCOMES},
traces AS (
    SELECT 'faq_events' AS table_name, load_no, uid, {EVENT_TIME} AS seen_at FROM faq_events
    UNION ALL
    SELECT 'faq_outcomes', load_no, uid, greatest(event_time, current_event_time) FROM outcomes
    UNION ALL
    SELECT 'faq_user_state', NULL, uid, make_timestamp(epoch_us(ts)) FROM faq_user_state
),
marked AS (
    SELECT *, coalesce(uid, '') <> '' AND NOT EXISTS (
        FROM traces AS recent WHERE recent.uid = traces.uid AND seen_at >= TIMESTAMP '2025-09-15'
    ) AS erased
    FROM traces
)
SELECT table_name, load_no, count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased,
    count(DISTINCT uid) FILTER (erased) AS users_erased,
    count(*) FILTER (NOT erased OR table_name = 'faq_outcomes') AS rows_after,
    count(DISTINCT uid) FILTER (NOT erased AND uid <> '') AS users_after
FROM marked GROUP BY ALL"""

ARCHIVED_EVENTS = """
WITH received AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM faq_received_events
),
loads AS (SELECT load_no, max(received_at)::DATE AS day FROM received GROUP BY load_no),
runs AS (SELECT load_no, max(day) OVER (ORDER BY load_no) AS today FROM loads),
moves AS (
    SELECT *, (SELECT min(load_no) FROM runs WHERE runs.load_no >= loads.load_no AND today > day)
        AS archived_after
    FROM loads
)
SELECT received.*, archived_after, if(archived_after IS NULL, NULL, day) AS archive_date,
    1::BIGINT AS deliveries
FROM received JOIN moves USING (load_no)"""
