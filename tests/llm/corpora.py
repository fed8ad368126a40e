"""Small synthetic corpora and shared helpers for the tests."""

import random

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Internal and output column names of the operators. To expose name collisions, they are added to
# the input with a type that none of the real columns has.
CONFLICTING_COLUMNS = (
    "version",
    "words",
    "start",
    "end",
    "rank",
    "key",
    "label",
    "spans",
    "row",
    "original",
    "n_rows",
    "n_words",
    "n_lines",
    "n_tokens",
    "n_removed",
    "n_shingles",
    "kept",
    "kept_text",
    "component_id",
    "contaminated",
    "token_ids",
    "personal_spans",
    "stratum",
    "shard",
    "size",
    "group",
    "place",
    "_salt",
    "a.b",
)


def create_documents_df(spark, texts, clashing=False):
    """Create a documents DataFrame from (id, text) or (id, text, lang) tuples.

    If `clashing` is true, also add every column in `CONFLICTING_COLUMNS`.
    """
    rows = [
        (row[0], row[1], (*row, "en")[2], "src", len(row[1] or "")) for row in texts
    ]
    if not clashing:
        return spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    extra_schema = "".join(f", `{name}` array<boolean>" for name in CONFLICTING_COLUMNS)
    padded_rows = [row + ([True],) * len(CONFLICTING_COLUMNS) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA + extra_schema)


def generate_words(seed, n_words, vocabulary=50_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def generate_edge_case_texts(first_id):
    """Return null, empty, blank, non-ASCII and very long texts, a duplicate row and null-ID rows."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "İß É 漢字 😀\x00x\x1cy\x85z ",
        "x" * 30_000,
        " ".join(generate_words("long", 60_000)),
        " ".join(generate_words("twice", 70)),
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, texts[-1]), (None, None)]


def read_stored_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_rows_equal(df, expected):
    """Assert that a DataFrame contains exactly the expected rows, ignoring order."""
    assert sorted(map(_normalize_value, df.collect()), key=repr) == sorted(
        map(_normalize_value, expected), key=repr
    )


def _normalize_value(value):
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )
