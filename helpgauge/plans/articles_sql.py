"""DuckDB reference SQL for the `articles` queries that have exact results."""

from helpgauge.plans.common_sql import ACTIONS, OUTCOMES, READS

SCORECARD = f"""
WITH {ACTIONS}, {READS}
SELECT eid, count(*) AS read_count, count(DISTINCT uid) AS readers,
    count(*) FILTER (next_type = 'f') AS unjudged, count(*) FILTER (failed) AS failures,
    count(*) FILTER (next_type = 'i' AND NOT failed) AS slow_issue_successes,
    count(*) FILTER (next_type IS NULL) AS silent_successes,
    avg((NOT failed)::INT) FILTER (next_type IS DISTINCT FROM 'f') AS deflection_rate,
    median(gap) FILTER (failed) AS median_failure_seconds
FROM reads GROUP BY eid"""

LASTING_SUCCESSES = f"""
WITH {OUTCOMES},
successes AS (
    SELECT eid, (
        SELECT bool_or(f_def_count = 1) FROM attributable AS later
        WHERE later.uid = success.uid AND later.eid = success.eid
            AND later.event_time > success.event_time
            AND later.event_time <= success.event_time + INTERVAL 7 DAY) AS return_failed
    FROM attributable AS success WHERE s_def_count = 1
)
SELECT eid, count(*) AS successes, count(return_failed) AS came_back,
    count(*) FILTER (return_failed) AS failed_later,
    (count(*) - count(return_failed)) / count(*) AS lasting_rate
FROM successes GROUP BY eid"""

SIMILAR_ARTICLES = f"""
WITH {ACTIONS},
readings AS (
    SELECT uid, eid, count(*) OVER (PARTITION BY eid) AS readers
    FROM actions WHERE type = 'f' AND eid IS NOT NULL GROUP BY uid, eid
),
pairs AS (
    SELECT one.eid, other.eid AS other_eid, count(*) AS shared_readers,
        count(*) / (max(one.readers) + max(other.readers) - count(*)) AS similarity
    FROM readings AS one JOIN readings AS other ON one.uid = other.uid AND one.eid <> other.eid
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT eid, (row_number() OVER w)::INT AS place, other_eid, shared_readers, similarity FROM pairs
WINDOW w AS (PARTITION BY eid ORDER BY similarity DESC, shared_readers DESC, other_eid)
QUALIFY place <= 5"""
