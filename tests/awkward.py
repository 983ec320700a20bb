"""A small dataset with a high share of edge cases. All data, including the malformed lines, is synthetic."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.rows import create_arrow_table, request
from tollbook.functions.clock import DAY, HOUR, MINUTE, SECOND, WINDOW
from tollbook.plans.common import utc
from tollbook.plans.visitors import CHECKOUT_STEPS
from tollbook.schema import LATE_LOG_COLUMNS, LINE_COLUMNS, LOG_COLUMNS

# Timestamps cluster around the Unix epoch, two day boundaries, the hour the job processes and a DST transition.
ANCHOR_TIMES = [
    "1970-01-01",
    "2024-02-29",
    "2024-02-29 12:00",
    "2024-02-29 13:00",
    "2024-03-01",
    "2024-03-10 05:30",
]
UUID = "0a1B2c3D-0000-4000-8000-00000000abcd"
EDGE_CASE_VALUES = {
    "http_route": [
        "hot",
        "hot",
        "hot",
        "hot",
        None,
        "",
        "Hot",
        "hot ",
        "café",
        "café",
    ],
    "hostname": [
        None,
        "",
        "-",
        "a.test",
        "A.test:8443",
        "a.test.",
        "a.test..",
        "a.test:",
        "Ä.test",
        "-:80",
    ],
    "method": ["GET", "GET", "get", "POST", None],
    "path": [
        None,
        "",
        "/",
        "/1/22/",
        "7",
        "/a/1x?b=/2",
        f"/a/{UUID}#c?d",
        "/a/1\n",
        "/１",
        "/\U0001f600",
    ],
    "status_code": [
        None,
        0,
        99,
        100,
        200,
        200,
        200,
        200,
        200,
        299,
        304,
        401,
        404,
        429,
        500,
        599,
        600,
        -1,
    ],
    "response_time_ms": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -1.0,
        0.0,
        0.2,
        5.0,
        10000.0,
        7.2e6,
        8.64e7,
        9e7,
    ],
    "bytes_sent": [None, -1, 0, 1, 2048, 5 * 2**32],
    "bytes_received": [None, -1, 0, 17],
    "user_agent": [
        None,
        "",
        "-",
        "  Tool/1 x",
        "tool",
        "/1",
        "\tTab/2",
        "LÄUFER 3",
        "x" * 5000,
    ],
    "remote_addr": [
        "proxy",
        "proxy",
        "proxy",
        None,
        "",
        *(f"192.0.2.{octet}" for octet in range(5)),
    ],
}
EDGE_CASE_JSON_FIELDS = {
    "timestamp": [
        None,
        "-",
        1709208000,
        "2024-02-30T00:00:00Z",
        "2024-02-29T12:00:00",
        "2024-02-29T24:00:00Z",
    ],
    "status_code": ["200", "-", 200.5, 2**31, "", True],
    "response_time_ms": ["1e2", "12ms", "NaN", "1e999", 3],
    "bytes_sent": ["-7", 2**63, [1]],
}
MALFORMED_LINES = [
    None,
    "",
    "listener drained",
    "[1,2]",
    "null",
    '{"timestamp":"2024',
    "{} {}",
    "{}",
]

TIMESTAMP_COLUMNS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "processed_at": "timestamp",
}
ROUTE_HISTORY_COLUMNS = {
    "http_route": "string",
    "hostname": "string",
    "request_count": "bigint",
    **{f"{stat}_response_time_ms": "double" for stat in ("avg", "min", "max")},
    "total_bytes_sent": "bigint",
    "total_bytes_received": "bigint",
} | TIMESTAMP_COLUMNS
STATUS_HISTORY_COLUMNS = {
    "http_route": "string",
    "status_code": "int",
    "count": "bigint",
} | TIMESTAMP_COLUMNS
RUN_COLUMNS = {"run_id": "bigint", "started_at": "timestamp", "exit_code": "int"}
TICKET_COLUMNS = {
    "incident_id": "bigint",
    "http_route": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
}
COUNTER_COLUMNS = {
    "hour_start": "timestamp",
    "http_route": "string",
    "request_count": "bigint",
}
LABEL_COLUMNS = {"remote_addr": "string", "is_bot": "boolean", "held_out": "boolean"}


def write_dataset(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    """Write every table as Parquet (schema only if `empty` is set) and return the output directory's path."""
    rng = Random(seed)
    tables = {
        "access_logs": (
            requests(rng, 1500) + _incident_requests() + _funnel_requests(),
            LOG_COLUMNS,
        ),
        "late_logs": (_late_requests(rng), LATE_LOG_COLUMNS),
        "log_lines": (_log_line_rows(rng), LINE_COLUMNS),
        "route_history": (_history_rows(rng, "hostname"), ROUTE_HISTORY_COLUMNS),
        "status_history": (_history_rows(rng, "status_code"), STATUS_HISTORY_COLUMNS),
        "job_runs": (_run_rows(rng), RUN_COLUMNS),
        "incident_labels": (_ticket_rows(rng), TICKET_COLUMNS),
        "visitor_labels": (_label_rows(), LABEL_COLUMNS),
        "traffic_history": (_counter_rows(rng), COUNTER_COLUMNS),
    }
    for name, (rows, columns) in tables.items():
        pq.write_table(
            create_arrow_table([] if empty else rows, columns),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def requests(rng: Random, count: int) -> list[dict]:
    """Generate requests in random order, including tied timestamps and exact duplicates."""
    rows = [
        {"timestamp": _random_timestamp(rng)}
        | {name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()}
        for _ in range(count)
    ]
    for row in rows[: count * 3 // 4]:
        row["response_time_ms"] = rng.lognormvariate(4, 2)
    for row in rows[::4]:
        row["remote_addr"] = f"2001:db8::{rng.randrange(40)}"
    rows += rng.choices(rows[:20], k=count // 10)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: Random) -> datetime:
    window_boundary = utc(rng.choice(ANCHOR_TIMES)) + rng.randint(-6, 6) * WINDOW
    return window_boundary + timedelta(
        microseconds=rng.choice([0, 0, -1, 1, 60_000_000, rng.randrange(300_000_000)])
    )


def _incident_requests() -> list[dict]:
    """Generate requests for a chain of overlapping route outages and two abusive clients."""
    start = utc("2024-02-28 23:45")
    outages = {
        "x": (0, 1, 2),
        "y": (1, 2, 3),
        "\U0001f600": (2, 3, 4),
        "Ａ": (2, 3, 4),
        "z": (0,),
        None: (1, 2),
    }
    rows = [
        request(start + window * WINDOW, route, status_code=503)
        for route, windows in outages.items()
        for window in windows * 3
    ]
    rows += [
        request(
            start + n * SECOND, path=f"/{n % 7}", status_code=404, remote_addr="probe"
        )
        for n in range(70)
    ]
    return rows + [
        request(start, status_code=status, remote_addr="guess")
        for status in (200, 401) * 10
    ]


def _funnel_requests() -> list[dict]:
    """Generate checkout funnel requests with steps in random order, either simultaneous or up to two days apart."""
    rng, start = Random(0), utc("2024-02-28 23:50")
    offsets = [
        timedelta(0),
        SECOND,
        20 * MINUTE,
        DAY,
        DAY + timedelta(microseconds=1),
        DAY + 20 * MINUTE,
    ]
    return [
        request(
            start + rng.choice(offsets),
            rng.choice(CHECKOUT_STEPS),
            status_code=rng.choice([200, 200, 399, 404, 500, None]),
            remote_addr=rng.choice(
                [None, *(f"198.51.100.{octet}" for octet in range(15))]
            ),
        )
        for _ in range(200)
    ]


def _late_requests(rng: Random) -> list[dict]:
    delays = [MINUTE, -MINUTE, 6 * HOUR, 6 * HOUR + WINDOW, 7 * HOUR]
    rows = [
        row
        for row in requests(rng, 300)
        if utc("2024-02-29") <= row["timestamp"] < utc("2024-03-01")
    ]
    rows.append(request("2024-02-29 07:00", "only late"))
    return [row | {"arrived_at": row["timestamp"] + rng.choice(delays)} for row in rows]


def _log_line_rows(rng: Random) -> list[dict]:
    lines = list(MALFORMED_LINES)
    for row in requests(rng, 200):
        tz = timezone(rng.choice([0, 330, -480]) * MINUTE)
        entry = row | {
            "timestamp": row["timestamp"].astimezone(tz).isoformat(),
            "inner": {"status_code": 1},
        }
        if not math.isfinite(entry["response_time_ms"] or 0):
            del entry["response_time_ms"]
        if rng.random() < 0.4:
            field = rng.choice(list(EDGE_CASE_JSON_FIELDS))
            entry[field] = rng.choice(EDGE_CASE_JSON_FIELDS[field])
        lines.append(json.dumps(entry).replace("+00:00", "Z"))
    rows = [
        {"line_id": n, "received_at": _random_timestamp(rng), "line": line}
        for n, line in enumerate(lines)
    ]
    return rows + rng.choices(rows, k=50)


def _history_rows(rng: Random, key_column: str) -> list[dict]:
    rows_by_key = {}
    for row in requests(rng, 400):
        hour = utc(rng.choice(["2024-01-01", "2024-01-30 23:00", "2024-01-31"]))
        window_start = hour + rng.randint(-1, 0) * WINDOW
        processed_at = hour + rng.choice([SECOND, 20 * MINUTE, HOUR])
        latency = row["response_time_ms"]
        count = rng.choice([0, 1, 3, 1000])
        rows_by_key[window_start, processed_at, row["http_route"], row[key_column]] = (
            row
            | {
                **dict.fromkeys(("request_count", "count"), count),
                **dict.fromkeys(
                    (
                        "avg_response_time_ms",
                        "min_response_time_ms",
                        "max_response_time_ms",
                    ),
                    latency,
                ),
                "total_bytes_sent": row["bytes_sent"],
                "total_bytes_received": row["bytes_received"],
                "window_start": window_start,
                "window_end": window_start + WINDOW,
                "processed_at": processed_at,
            }
        )
    return list(rows_by_key.values())


def _run_rows(rng: Random) -> list[dict]:
    start_times = (
        [_random_timestamp(rng) for _ in range(20)]
        + [utc("2024-02-29 13:00")] * 2
        + [utc("2030-01-01")]
    )
    exit_codes = rng.choices([0, 0, 0, 1, None], k=20) + [0, 0, 0]
    return [
        {"run_id": n, "started_at": started_at, "exit_code": exit_code}
        for n, (started_at, exit_code) in enumerate(
            zip(start_times, exit_codes, strict=True)
        )
    ]


def _ticket_rows(rng: Random) -> list[dict]:
    return [
        {
            "incident_id": n,
            "http_route": rng.choice(["hot", "hot", "", "unseen"]),
            "started_at": (start := _random_timestamp(rng)),
            "ended_at": rng.choice(
                [None, start, start + 7 * MINUTE, start + HOUR, _random_timestamp(rng)]
            ),
        }
        for n in range(25)
    ]


def _label_rows() -> list[dict]:
    return [
        {"remote_addr": f"2001:db8::{n}", "is_bot": n % 2 == 0, "held_out": n % 3 == 0}
        for n in range(50)
    ]


def _counter_rows(rng: Random) -> list[dict]:
    """Generate counts around midnight and noon on sampled days, ending midway through the log. Not all are hour-aligned."""
    return [
        {
            "hour_start": utc("2024-02-18")
            + day * DAY
            + hour * HOUR
            + rng.choice([0, 0, 59]) * MINUTE,
            "http_route": rng.choice(
                [*EDGE_CASE_VALUES["http_route"], "retired", "retired"]
            ),
            "request_count": rng.choice([-5, 0, 1, 2, 3]) * (100 if hour == 1 else 1),
        }
        for hour in (-1, 0, 1, 12, 13)
        for day in rng.sample(range(14), 7 + hour % 5)
        for _ in range(25)
    ]
