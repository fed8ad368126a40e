"""DuckDB reference SQL for the `enriching` queries."""

from helpgauge.plans.common_sql import ACTIONS, RUNS, build_visit_number_sql

DISTINCT_ACTIONS = f"""
WITH {ACTIONS}, {RUNS}
SELECT event_time, uid, eid, type, min(load_no) AS load_no FROM kept GROUP BY ALL"""

STREAMED_VISITS = f"""
WITH {ACTIONS}, {RUNS}
SELECT uid, min(event_time) AS visit_start, max(event_time) AS visit_end,
    count(*) FILTER (type = 'f') AS read_count, count(*) FILTER (type = 'i') AS issue_count
FROM ({build_visit_number_sql("kept")}) GROUP BY uid, visit_no"""

ISSUES_WITH_CONTEXT = f"""
WITH {ACTIONS}, {RUNS}
SELECT issue.seq, issue.uid, issue.eid AS issue_eid, issue.event_time AS issue_time,
    count(recent.seq) AS recent_reads,
    first(recent.eid ORDER BY recent.event_time, recent.seq) AS first_eid,
    last(recent.eid ORDER BY recent.event_time, recent.seq) AS last_eid
FROM (FROM kept WHERE type = 'i') AS issue
LEFT JOIN (FROM kept WHERE type = 'f') AS recent
    ON recent.uid = issue.uid AND recent.event_time > issue.event_time - INTERVAL 360 SECOND
    AND (recent.event_time, recent.seq) < (issue.event_time, issue.seq)
GROUP BY ALL"""
