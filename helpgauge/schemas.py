"""Schemas of the records that jobs exchange, as Spark DDL strings."""

# The four fields of an event file, unparsed. `eid` is an article id for a read (type `f`) and a
# ticket id for an issue (type `i`); it does not identify the event.
RAW_EVENT = "ts STRING, uid STRING, eid STRING, type STRING"

# `seq` is the unique arrival position, which breaks timestamp ties; `load_no` identifies the
# batch in which the event was appended.
EVENT = f"seq BIGINT, load_no INT, {RAW_EVENT}"

# An event with its ingestion timestamp, taken from the store's own clock.
RECEIVED_EVENT = f"seq BIGINT, load_no INT, received_at TIMESTAMP, {RAW_EVENT}"

# A read or issue event with a known user and a valid timestamp.
ACTION = (
    "seq BIGINT, load_no INT, event_time TIMESTAMP, uid STRING, eid STRING, type STRING"
)

FILE_LINE = "file_name STRING, load_no INT, line_no BIGINT, line STRING"

# One classified read. The `current_*` columns describe the issue that determined the verdict,
# or repeat the read's values if there is none.
VERDICT = (
    "event_time TIMESTAMP, eid STRING, s_def_count INT, f_def_count INT, "
    "current_event_time TIMESTAMP, current_eid STRING, uid STRING"
)

OUTCOME = f"{VERDICT}, load_no INT"

WINDOW_TOTAL = (
    "window_start TIMESTAMP, window_end TIMESTAMP, eid STRING, "
    "successful_deflections BIGINT, failed_deflections BIGINT"
)

USER_STATE = "uid STRING, prev_eid STRING, prev_action_type STRING, ts TIMESTAMP"

SITE_EVENT = (
    "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, props STRING"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema."""
    return [field.split()[0] for field in schema.split(",")]
