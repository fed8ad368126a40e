"""Small random edge-case tables with many ties, boundary values, nulls, duplicates and late rows.

All ids, and the deliberately malformed timestamps and lines, are synthetic test data.
"""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2025, 9, 21, 23, 0, tzinfo=UTC)

# A third of the rows belong to one user. The last two articles sort differently by code point and
# by UTF-16 code unit.
USERS = (
    ["guest"] * 30
    + [f"u{number}" for number in range(55)]
    + ["U1", " u1", "ü", "", None]
)
ARTICLES = (
    ["a"] * 8
    + list("bbbccdefghijkl")
    + ["A", "a ", "x" * 3000, None, "Ａ", "\U0001f600"]
)
TYPES = list("fffffffffffiiiiispc") + ["F", " i", None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-09-21 24:00:00",
    "2025-09-21 23:59:60",
    "2025-09-21T23:10:00",
    " 2025-09-21 23:10:00",
    "2025-09-21 23:10:00\n",
    "2025-09-21 23:10:00.5",
    "2025-9-21 23:10:00Z",
    "２０２５-09-21 23:10:00",
]
NEAR_EPOCH_TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "1970-01-01 00:00:01",
    "1969-12-31 23:57:30",
]
JITTER_SECONDS = [0, 0, 0, 0, 1, -1]

# (load number, row count, max event time offset in seconds). The watermark advances by 10 seconds
# after the third load, which fires no timer, and by 11 after the fourth, which does.
LOADS = [
    (2, 500, 3600),
    (3, 100, 3610),
    (5, 100, 3621),
    (8, 200, 4200),
    (12, 400, 7800),
]
LOAD_WITHOUT_ACTIONS = 9

# (load number, first and last receipt offset in seconds). The gaps between loads are 15 minutes,
# 15 minutes plus a second, and overnight; the last load was received out of order.
RECEIPTS = [
    (1, 0, 600),
    (2, 1500, 1800),
    (5, 2701, 4200),
    (9, 95000, 95100),
    (11, 4000, 4500),
]
CLOCK_SKEW_SECONDS = [
    0,
    0,
    0,
    0,
    -1,
    -60,
    -300,
    -301,
    -360,
    -1200,
    60,
    61,
    240,
    241,
    10**4,
    10**8,
]

TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    builders = {
        "faq_events": _generate_events,
        "faq_received_events": _generate_received_events,
        "faq_file_lines": _generate_file_lines,
        "faq_outcomes": _generate_outcomes,
        "faq_user_state": _generate_user_state,
        "events": _generate_site_events,
    }
    for name, build in builders.items():
        pq.write_table(build(Random(seed)), output_dir / f"{name}.parquet")


def _build_shuffled_table(
    random: Random, rows: list[tuple], **column_types: pa.DataType | str
) -> pa.Table:
    shuffled = random.sample(rows, len(rows))
    return pa.table(list(zip(*shuffled)), schema=pa.schema(column_types.items()))


def _format_timestamp(offset_seconds: int) -> str:
    return f"{START_TIME + timedelta(seconds=offset_seconds):%Y-%m-%d %H:%M:%S}"


def _generate_raw_events(random: Random, count: int, max_offset: int) -> list[tuple]:
    rows = [(_format_timestamp(max_offset), "u0", "a", "f")]
    while len(rows) < count:
        minutes_back = random.randrange(max(count // 7, 8))
        ts = _format_timestamp(
            min(
                max_offset,
                max_offset - 60 * minutes_back + random.choice(JITTER_SECONDS),
            )
        )
        if random.random() < 0.05:
            ts = random.choice(INVALID_TIMESTAMPS + NEAR_EPOCH_TIMESTAMPS)
        new_row = (
            ts,
            random.choice(USERS),
            random.choice(ARTICLES),
            random.choice(TYPES),
        )
        rows.append(random.choice(rows) if random.random() < 0.1 else new_row)
    return rows


def _generate_events(random: Random) -> pa.Table:
    rows, previous_events = [
        (LOAD_WITHOUT_ACTIONS, _format_timestamp(9999), "u1", "q", "s")
    ], []
    for load_no, count, max_offset in LOADS:
        events = _generate_raw_events(random, count, max_offset)
        rows += [(load_no, *event) for event in events + previous_events[:30]]
        previous_events = events
    rows += [(LOADS[-1][0], "2034-01-01 00:00:00", "u2", "b", "f")]
    # A bot that alternates between two articles that no other user reads.
    rows += [
        (LOADS[0][0], _format_timestamp(second), "robot", "yz"[second % 2], "f")
        for second in range(9)
    ]
    numbered = [
        (7 * seq, *row) for seq, row in enumerate(random.sample(rows, len(rows)))
    ]
    string_columns = dict.fromkeys(["ts", "uid", "eid", "type"], "string")
    return _build_shuffled_table(
        random, numbered, seq="int64", load_no="int32", **string_columns
    )


def _generate_received_events(random: Random) -> pa.Table:
    rows = []
    for load_no, first, last in RECEIPTS:
        for receipt_offset in [
            first,
            last,
            *(random.randint(first, last) // 60 * 60 for _ in range(90)),
        ]:
            receipt_offset = max(receipt_offset, first)
            ts = _format_timestamp(receipt_offset + random.choice(CLOCK_SKEW_SECONDS))
            event_type = (
                "p" if load_no == LOAD_WITHOUT_ACTIONS else random.choice(TYPES)
            )
            event = random.choice([ts] * 99 + INVALID_TIMESTAMPS), *map(
                random.choice, (USERS, ARTICLES)
            )
            rows.append(
                (
                    load_no,
                    START_TIME + timedelta(seconds=receipt_offset),
                    *event,
                    event_type,
                )
            )
    numbered = [(3 * seq, *row) for seq, row in enumerate(rows + rows[::20])]
    string_columns = dict.fromkeys(["ts", "uid", "eid", "type"], "string")
    return _build_shuffled_table(
        random,
        numbered,
        seq="int64",
        load_no="int32",
        received_at=TIMESTAMP_TYPE,
        **string_columns,
    )


def _generate_csv_line(random: Random, event: tuple) -> str:
    fields = [(field or "").replace("\n", " ") for field in event]
    valid_line = ",".join(fields)
    if random.random() < 0.7:
        return valid_line
    quoted = ",".join(f'"{field}"' for field in fields)
    with_comma = f'{fields[0]},{fields[1]},"a,b",{fields[3]}'
    malformed = [
        ";".join(fields),
        ",".join(fields[:3]),
        f"{valid_line},",
        f"{valid_line},more",
        ",,,",
    ]
    return random.choice(
        [quoted, with_comma, *malformed, "", "  ", "\t", "#", "ts,uid,eid,type"]
    )


def _generate_file_lines(random: Random) -> pa.Table:
    files_by_load = {
        1: ["b.csv", "B.csv", "_é 1+1%.csv", "header-only.csv"],
        4: ["b.csv", "dir/007", "header-only.csv"],
        6: ["header-only.csv"],
        10: ["b.csv.gz", "B.csv", "", "漢" * 200],
    }
    rows = []
    for load_no, names in files_by_load.items():
        for name in names:
            events = (
                []
                if name == "header-only.csv"
                else _generate_raw_events(random, 90, 100 * load_no)
            )
            lines = [
                "ts,uid,eid,type",
                *(_generate_csv_line(random, event) for event in events),
            ]
            rows += [
                (name, load_no, line_no, line)
                for line_no, line in enumerate(lines, start=1)
            ]
    wide_line = f'{_format_timestamp(100)},u1,"a,b",f' + "," * 30_000
    rows += [("wide.csv", 1, 1, "ts,uid,eid,type"), ("wide.csv", 1, 2, wide_line)]
    return _build_shuffled_table(
        random,
        rows,
        file_name="string",
        load_no="int32",
        line_no="int64",
        line="string",
    )


def _generate_outcomes(random: Random) -> pa.Table:
    rows = [(None, None, 0, 1, None, None, "u1", 6)]
    for load_no, days in [(1, [0]), (4, [0, 1]), (7, [1, 7, 8]), (11, [8, 22])]:
        for _ in range(300):
            offset_seconds = 300 * random.randrange(20) + random.choice(JITTER_SECONDS)
            read_time = START_TIME + timedelta(
                days=random.choice(days), seconds=offset_seconds
            )
            issue_time = read_time + timedelta(
                seconds=random.choice([0, 0, 1, 359, 360, 4000, -5])
            )
            verdict_counts = random.choice(
                [(1, 0), (0, 1)] * 10 + [(1, 1), (0, 0), (2, 0)]
            )
            read_time, issue_time, ticket_id = (
                None if random.random() < 0.02 else value
                for value in (read_time, issue_time, "t")
            )
            user = random.choice(USERS) or ""
            row = (
                read_time,
                random.choice(ARTICLES),
                *verdict_counts,
                issue_time,
                ticket_id,
                user,
                load_no,
            )
            rows += [row] * random.choice([1] * 9 + [2])
    return _build_shuffled_table(
        random,
        rows,
        event_time=TIMESTAMP_TYPE,
        eid="string",
        s_def_count="int32",
        f_def_count="int32",
        current_event_time=TIMESTAMP_TYPE,
        current_eid="string",
        uid="string",
        load_no="int32",
    )


def _generate_user_state(random: Random) -> pa.Table:
    timestamps = [
        None,
        *(START_TIME - timedelta(minutes=minutes) for minutes in range(0, 20, 2)),
    ]
    rows = [
        (
            user,
            random.choice(ARTICLES),
            random.choice("fffiF"),
            random.choice(timestamps),
        )
        for user in sorted({*USERS, "gone1", "gone2", "gone3"} - {None})
    ]
    return _build_shuffled_table(
        random,
        rows,
        uid="string",
        prev_eid="string",
        prev_action_type="string",
        ts=TIMESTAMP_TYPE,
    )


def _generate_site_events(random: Random) -> pa.Table:
    properties = [json.dumps({"k": k}) for k in (3, 120, 0, -4, 1.5, "7", 10**25 + 9)]
    properties += ["{}", "?", None]
    rows = []
    for _ in range(400):
        minutes = random.choice([0, 5, 6, 1440, 1441, 1446, 3000])
        ts = START_TIME.replace(tzinfo=None) + timedelta(
            minutes=minutes, seconds=random.uniform(-1, 1)
        )
        row = (
            random.randrange(6),
            random.choice([ts] * 20 + [None]),
            random.choice([0] * 20 + [*range(40), None]),
            random.choice(["view", "view", "error", "click", None]),
            random.choice(properties),
        )
        rows += [row] * random.choice([1, 1, 1, 2])
    key_columns = {"event_id": "int64", "ts": pa.timestamp("us"), "user_id": "int64"}
    return _build_shuffled_table(
        random, rows, **key_columns, event_type="string", props="string"
    )
