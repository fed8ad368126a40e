"""DuckDB SQL reference implementations of some corpus queries, not designed to scale."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_NORMALISED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _build_ngrams_sql(source: str, key: str, width: str) -> str:
    """Build a query for every `width`-word n-gram in the `words` of `source`, with its `start`."""
    starts = f"range(1, len(words) - {width} + 2)"
    ngram = f"array_to_string(words[i : i + {width} - 1], ' ')"
    return f"""
    SELECT {key}, {width} AS width, unnest({starts}) AS start,
        unnest(list_transform({starts}, lambda i: {ngram})) AS gram
    FROM {source} WHERE len(words) > 0"""


BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_NORMALISED_WORDS_SQL} AS words FROM benchmark),
texts AS (SELECT doc_id, {_NORMALISED_WORDS_SQL} AS words FROM documents),
grams AS ({_build_ngrams_sql("items", "item_id", "least(len(words), 10)")}),
probes AS ({_build_ngrams_sql("texts, (SELECT DISTINCT width AS size FROM grams)", "doc_id", "size")}),
covered AS (
    SELECT doc_id, item_id, unnest(range(probes.start, probes.start + width)) AS place
    FROM probes JOIN grams USING (gram, width)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_hit, len(ids) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts JOIN hits USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN_SQL}) AS words FROM documents),
repeats AS (
    SELECT doc_id, start FROM ({_build_ngrams_sql("texts", "doc_id", "50")})
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY gram)
),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
SELECT doc_id, count(word) AS n_words, count(removed.place) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed.place IS NULL), ''))
        AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN placed USING (doc_id)
    LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, gram FROM ({_build_ngrams_sql("texts", "doc_id", "least(len(words), 5)")})
),
sizes AS (
    SELECT doc_id, count(gram) AS n_shingles
    FROM (SELECT doc_id FROM texts) LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
pairs AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS shared
    FROM shingles AS a JOIN shingles AS b USING (gram) GROUP BY ALL
),
links AS (
    SELECT pairs.doc_id, other_id
    FROM pairs JOIN sizes USING (doc_id) JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * shared >= 80 * (sizes.n_shingles + other.n_shingles - shared)
),
reach AS (
    SELECT doc_id, doc_id AS origin FROM sizes
    UNION
    SELECT other_id, origin FROM reach JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""
