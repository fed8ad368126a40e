"""DuckDB reference SQL for the `feeds` queries."""

from helpgauge.plans.common_sql import OUTCOMES, WINDOW, WINDOW_START

_VERDICT_SUMS = """
    sum(s_def_count)::BIGINT AS successful_deflections,
    sum(f_def_count)::BIGINT AS failed_deflections"""

_WINDOWED = (
    f"windowed AS (SELECT *, {WINDOW} FROM outcomes WHERE event_time IS NOT NULL)"
)

DELIVERED_OUTCOMES = f"""
WITH {OUTCOMES}
SELECT * EXCLUDE (load_no), (dense_rank() OVER (ORDER BY load_no))::INT AS run_no FROM outcomes"""

TOTALS_UPDATES = f"""
WITH {OUTCOMES}, {_WINDOWED}
SELECT load_no, window_start, window_end, eid,
    (sum(sum(s_def_count)) OVER w)::BIGINT AS successful_deflections,
    (sum(sum(f_def_count)) OVER w)::BIGINT AS failed_deflections
FROM windowed GROUP BY load_no, window_start, window_end, eid
WINDOW w AS (PARTITION BY window_start, eid ORDER BY load_no)"""

CURRENT_TOTALS = f"""
WITH {OUTCOMES}, {_WINDOWED}
SELECT window_start, window_end, eid, {_VERDICT_SUMS},
    min(load_no) AS first_load_no, max(load_no) AS last_load_no
FROM windowed GROUP BY ALL"""

CLOSED_TOTALS = f"""
WITH {OUTCOMES}, {_WINDOWED},
runs AS (
    SELECT load_no, greatest(TIMESTAMP '1970-01-01', (
        SELECT max(event_time) - INTERVAL 1 HOUR FROM outcomes WHERE load_no < loads.load_no)
    ) AS watermark
    FROM (SELECT DISTINCT load_no FROM outcomes) AS loads
)
SELECT window_start, window_end, eid, {_VERDICT_SUMS}
FROM windowed JOIN runs USING (load_no)
WHERE window_end > watermark
    AND window_end <= (SELECT max(event_time) - INTERVAL 1 HOUR FROM outcomes)
GROUP BY ALL"""

FAILURE_ALERTS = f"""
WITH {OUTCOMES},
sliding AS (
    SELECT *, {WINDOW_START} - to_minutes(unnest(range(0, 30, 5))) AS window_start FROM attributable
),
after_run AS (
    SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, eid, load_no,
        (sum(sum(s_def_count)) OVER w)::BIGINT AS successes,
        (sum(sum(f_def_count)) OVER w)::BIGINT AS failures
    FROM sliding GROUP BY window_start, eid, load_no
    WINDOW w AS (PARTITION BY window_start, eid ORDER BY load_no)
)
FROM after_run WHERE failures >= 3 AND failures > successes
QUALIFY row_number() OVER (PARTITION BY window_start, eid ORDER BY load_no) = 1"""

TOP_FAILING_ARTICLES_BY_RUN = """
WITH runs AS (
    SELECT load_no, lag(load_no) OVER (ORDER BY load_no) AS load_before
    FROM (SELECT DISTINCT load_no FROM faq_outcomes)
),
sums AS (
    SELECT runs.*, eid, sum(s_def_count)::BIGINT AS successes, sum(f_def_count)::BIGINT AS failures
    FROM runs JOIN faq_outcomes ON faq_outcomes.load_no <= runs.load_no
    WHERE eid IS NOT NULL GROUP BY ALL
),
lists AS (
    SELECT *, row_number() OVER w AS place FROM sums WHERE failures > 0
    WINDOW w AS (PARTITION BY load_no ORDER BY failures DESC, successes, eid) QUALIFY place <= 10
)
SELECT lists.load_no, lists.place::INT AS place, lists.eid, lists.successes, lists.failures,
    earlier.place::INT AS prev_place
FROM lists
LEFT JOIN lists AS earlier ON earlier.load_no = lists.load_before AND earlier.eid = lists.eid"""
