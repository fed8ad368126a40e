"""DuckDB SQL equivalents of the `trends` queries."""

from helpgauge.plans.common_sql import OUTCOMES, WINDOW_START

_VERDICT_SUMS = (
    "sum(s_def_count)::BIGINT AS successes, sum(f_def_count)::BIGINT AS failures"
)

_DAILY_TOTALS = f"""
daily AS (SELECT event_time::DATE AS read_date, eid, {_VERDICT_SUMS} FROM attributable GROUP BY ALL)"""

DAILY_TOP_FAILING_ARTICLES = f"""
WITH {OUTCOMES}, {_DAILY_TOTALS}
SELECT read_date, (row_number() OVER w)::INT AS place, eid, successes, failures,
    failures / nullif(sum(failures) OVER (PARTITION BY read_date), 0) AS failure_share
FROM daily WINDOW w AS (PARTITION BY read_date ORDER BY failures DESC, successes, eid)
QUALIFY place <= 10 AND failures > 0"""

ROLLUP = f"""
WITH {OUTCOMES},
periods AS (
    SELECT *, unnest(['hour', 'day', 'all']) AS grain,
        unnest([date_trunc('hour', event_time), date_trunc('day', event_time), NULL]) AS start
    FROM outcomes WHERE event_time IS NOT NULL
),
totals AS (
    SELECT grain, start AS period_start, all_faqs, if(all_faqs, NULL, eid) AS eid, {_VERDICT_SUMS},
        count(DISTINCT uid) AS users
    FROM (SELECT *, unnest([false, true]) AS all_faqs FROM periods) GROUP BY ALL
)
SELECT *, successes / nullif(successes + failures, 0) AS deflection_rate FROM totals"""

TRAILING_WEEK = f"""
WITH {OUTCOMES}, {_DAILY_TOTALS},
calendar AS (
    SELECT eid,
        unnest(generate_series(min(read_date), max(read_date), INTERVAL 1 DAY))::DATE AS read_date
    FROM daily GROUP BY eid
),
filled AS (
    SELECT eid, read_date, coalesce(successes, 0) AS successes, coalesce(failures, 0) AS failures
    FROM calendar LEFT JOIN daily USING (eid, read_date)
)
SELECT *, (sum(successes) OVER w)::BIGINT AS successes_7d,
    (sum(failures) OVER w)::BIGINT AS failures_7d,
    successes_7d / nullif(successes_7d + failures_7d, 0) AS deflection_rate_7d
FROM filled WINDOW w AS (PARTITION BY eid ORDER BY read_date ROWS 6 PRECEDING)"""

WEEK_ON_WEEK = f"""
WITH {OUTCOMES},
weeks AS (
    SELECT eid, date_trunc('week', event_time)::DATE AS week_start, count(*) AS verdicts,
        count(*) FILTER (f_def_count = 1) AS failures
    FROM attributable GROUP BY ALL
),
compared AS (
    SELECT weeks.eid, weeks.week_start, weeks.verdicts, earlier.verdicts AS prev_verdicts,
        weeks.failures / weeks.verdicts AS failure_rate,
        earlier.failures / earlier.verdicts AS prev_failure_rate,
        (weeks.failures + earlier.failures) / (weeks.verdicts + earlier.verdicts) AS pooled
    FROM weeks JOIN weeks AS earlier
        ON earlier.eid = weeks.eid AND earlier.week_start = weeks.week_start - 7
)
SELECT * EXCLUDE (pooled), if(pooled IN (0, 1), NULL, (failure_rate - prev_failure_rate)
    / sqrt(pooled * (1 - pooled) * (1 / verdicts + 1 / prev_verdicts))) AS z_score
FROM compared"""

FAILURE_SPIKES = f"""
WITH {OUTCOMES},
per_article AS (
    SELECT {WINDOW_START} AS window_start, eid, count(*) AS failed
    FROM outcomes WHERE f_def_count = 1 AND event_time IS NOT NULL GROUP BY ALL
),
windows AS (
    SELECT window_start, sum(failed)::BIGINT AS failures,
        coalesce(sum(sum(failed)) OVER day_before, 0) AS earlier,
        first(eid ORDER BY failed DESC, eid) FILTER (eid IS NOT NULL) AS top_eid,
        max(failed) FILTER (eid IS NOT NULL) AS top_eid_failures
    FROM per_article GROUP BY window_start
    WINDOW day_before AS (ORDER BY window_start
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 5 MINUTE PRECEDING)
)
SELECT window_start, failures, earlier / 288 AS baseline, top_eid, top_eid_failures FROM windows
WHERE failures >= 3 AND 288 * failures > 5 * earlier
    AND window_start >= (SELECT min(event_time) + INTERVAL 24 HOUR FROM outcomes)"""
