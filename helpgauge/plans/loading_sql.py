"""DuckDB SQL equivalents of the `loading` queries."""

from helpgauge.plans.common_sql import ACTIONS, EVENT_TIME

DATA_LINES = """
data_lines AS (
    SELECT *, fields[1] AS ts, fields[2] AS uid, fields[3] AS eid, fields[4] AS type
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
            lambda field: nullif(trim(field, '"'), '')) AS fields
        FROM faq_file_lines WHERE line_no <> 1 AND trim(line, ' ') <> '')
)"""

LOADED_EVENTS = f"WITH {DATA_LINES} SELECT ts, uid, eid, type, load_no FROM data_lines"

QUARANTINED_LINES = f"""
WITH {DATA_LINES}
SELECT file_name, load_no, line_no, line,
    CASE WHEN line = 'ts,uid,eid,type' THEN 'header'
         WHEN len(fields) <> 4 THEN 'field_count'
         WHEN {EVENT_TIME} IS NULL THEN 'bad_time'
         WHEN uid IS NULL THEN 'no_user'
         WHEN type IS NULL THEN 'no_type' END AS reason
FROM data_lines WHERE reason IS NOT NULL"""

DELIVERY_LEDGER = """
WITH deliveries AS (
    SELECT file_name, load_no,
        count(*) FILTER (line_no <> 1 AND trim(line, ' ') <> '') AS data_lines,
        min(load_no) OVER (PARTITION BY file_name) AS first_load_no
    FROM faq_file_lines GROUP BY file_name, load_no
)
SELECT file_name, load_no, data_lines, load_no = first_load_no AS loaded, first_load_no,
    if(load_no = first_load_no, data_lines, 0) AS rows_added
FROM deliveries"""

VALIDATION_COUNTS = f"""
WITH classed AS (
    SELECT *,
        CASE WHEN type IS NULL OR type NOT IN ('f', 'i') THEN 'ignored_type'
             WHEN uid IS NULL OR uid = '' THEN 'no_user'
             WHEN {EVENT_TIME} IS NULL THEN 'bad_time'
             ELSE 'accepted' END AS class,
        row_number() OVER (PARTITION BY ts, uid, eid, type ORDER BY seq) AS copy_no
    FROM faq_events
)
SELECT load_no, count(*) AS input_rows,
    count(*) FILTER (class = 'ignored_type') AS ignored_type,
    count(*) FILTER (class = 'no_user') AS no_user,
    count(*) FILTER (class = 'bad_time') AS bad_time,
    count(*) FILTER (class = 'accepted') AS accepted,
    count(*) FILTER (class = 'accepted' AND eid IS NULL) AS accepted_no_eid,
    count(*) FILTER (class = 'accepted' AND copy_no > 1) AS accepted_repeats
FROM classed GROUP BY load_no"""

FUTURE_DATED_ACTIONS = f"""
WITH {ACTIONS},
hours AS (
    SELECT DISTINCT load_no, date_trunc('hour', event_time) AS hour,
        date_trunc('hour', quantile_disc(event_time, 0.5) OVER (PARTITION BY load_no)) AS median
    FROM actions
),
loads AS (
    SELECT load_no, min(hour) AS load_hour FROM hours
    WHERE hour >= median AND NOT EXISTS (
        FROM hours AS later WHERE later.load_no = hours.load_no
            AND later.hour > hours.hour AND later.hour <= hours.hour + INTERVAL 24 HOUR)
    GROUP BY load_no
)
SELECT seq, load_no, uid, type, event_time, load_hour,
    date_diff('second', load_hour, event_time) // 3600 AS hours_ahead
FROM actions JOIN loads USING (load_no) WHERE hours_ahead > 24"""

TYPED_ACTIONS = f"""
WITH {ACTIONS}
SELECT seq, event_time, event_time::DATE AS event_date, uid, eid, type FROM actions"""
