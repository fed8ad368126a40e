"""DuckDB SQL equivalents of the `journeys` queries that can be written as a single statement."""

from helpgauge.plans.common_sql import (
    ACTIONS,
    build_reads_with_next_sql,
    build_visit_number_sql,
)

_READS_WITH_ARTICLE_ID = f"""
reads AS (
    SELECT *, coalesce(next_type = 'f' AND gap < 360, false) AS reads_on
    FROM ({build_reads_with_next_sql("(FROM actions WHERE type = 'i' OR eid IS NOT NULL)")})
)"""

_CHAINS = """
chains AS (
    SELECT uid, chain_no, list(eid ORDER BY event_time, seq) AS eids
    FROM (
        SELECT *, count(*) FILTER (NOT reads_on) OVER w AS chain_no
        FROM reads WINDOW w AS (PARTITION BY uid ORDER BY event_time DESC, seq DESC))
    GROUP BY uid, chain_no HAVING bool_or(failed)
)"""

VISITS = f"""
WITH {ACTIONS}
SELECT uid, visit_no, min(event_time) AS visit_start, max(event_time) AS visit_end,
    count(*) FILTER (type = 'f') AS read_count, count(*) FILTER (type = 'i') AS issue_count,
    count(DISTINCT eid) FILTER (type = 'f') AS faqs,
    first(eid ORDER BY event_time, seq) FILTER (type = 'f') AS first_eid,
    last(eid ORDER BY event_time, seq) FILTER (type = 'f') AS last_eid,
    CASE WHEN issue_count = 0 THEN 'self_served'
         WHEN first(type ORDER BY event_time, seq) = 'i' THEN 'direct_issue'
         ELSE 'escalated' END AS result
FROM ({build_visit_number_sql("actions")}) GROUP BY uid, visit_no"""

DEPTH_FUNNEL = f"""
WITH {ACTIONS},
visits AS (
    SELECT string_agg(type, '' ORDER BY event_time, seq) AS types
    FROM ({build_visit_number_sql("actions")}) GROUP BY uid, visit_no
),
depths AS (
    SELECT length(split_part(types, 'i', 1)) AS depth,
        count(*) FILTER (contains(types, 'i')) AS filed,
        count(*) FILTER (NOT contains(types, 'i')) AS not_filed
    FROM visits GROUP BY ALL
)
SELECT depth, (sum(filed + not_filed) OVER (ORDER BY depth DESC))::BIGINT AS reached,
    filed, not_filed, filed / reached AS filing_rate
FROM depths"""

FAILURE_ATTRIBUTION = f"""
WITH {ACTIONS}, {_READS_WITH_ARTICLE_ID}, {_CHAINS},
links AS (
    SELECT (uid, chain_no) AS chain, len(eids) AS length, unnest(eids) AS eid,
        generate_subscripts(eids, 1) AS place
    FROM chains
)
SELECT eid, count(DISTINCT chain) AS chains, count(*) FILTER (place = length) AS last_read_failures,
    count(*) FILTER (place = 1) AS first_read_failures, sum(1 / length) AS shared_failures
FROM links GROUP BY eid"""

FAILING_PATHS = f"""
WITH {ACTIONS}, {_READS_WITH_ARTICLE_ID}, {_CHAINS},
paths AS (
    SELECT eids[-1] AS last_eid, eids[-2] AS second_last_eid, eids[-3] AS third_last_eid,
        count(*) AS failures, count(DISTINCT uid) AS users
    FROM chains GROUP BY ALL
)
SELECT (row_number() OVER w)::INT AS place, * FROM paths
WINDOW w AS (
    ORDER BY failures DESC, last_eid, second_last_eid NULLS FIRST, third_last_eid NULLS FIRST)
QUALIFY place <= 100"""

TRANSITIONS = f"""
WITH {ACTIONS}, {_READS_WITH_ARTICLE_ID},
counted AS (
    SELECT eid AS from_eid,
        CASE WHEN reads_on THEN 'read' WHEN failed THEN 'issue' ELSE 'exit' END AS step,
        if(reads_on, next_eid, NULL) AS to_eid, count(*) AS moves
    FROM reads GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_eid) AS share FROM counted"""

TOPIC_GROUPS = f"""
WITH RECURSIVE {ACTIONS}, {_READS_WITH_ARTICLE_ID},
articles AS (SELECT eid, count(*) AS read_count FROM reads GROUP BY eid),
moves AS (
    SELECT unnest([eid, next_eid]) AS one, unnest([next_eid, eid]) AS other
    FROM reads WHERE reads_on AND eid <> next_eid
),
links AS (
    SELECT one, other FROM moves
    JOIN articles AS origin ON origin.eid = one JOIN articles AS target ON target.eid = other
    GROUP BY one, other
    HAVING count(*) >= 2 AND 10 * count(*) >= max(greatest(origin.read_count, target.read_count))
),
reachable(eid, reached) AS (
    SELECT eid, eid FROM articles
    UNION
    SELECT eid, other FROM reachable JOIN links ON one = reached
),
members AS (SELECT eid, min(reached) AS group_eid FROM reachable GROUP BY eid)
SELECT eid, group_eid, count(*) OVER w AS group_size,
    (sum(read_count) OVER w)::BIGINT AS group_reads
FROM members JOIN articles USING (eid) WINDOW w AS (PARTITION BY group_eid)"""
