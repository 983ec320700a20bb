"""Test parsing of collector log lines. All sample lines and their defects are synthetic."""

import json

from tests.compare import assert_same_rows, to_records
from tests.rows import at, create_dataframe, request
from tollbook.jobs.ingest import LineLoader
from tollbook.schema import LINE_COLUMNS, LOG_COLUMNS
from tollbook.sources.lines import parse_lines


def entry(members: str = "", time: str = "2024-01-01T00:00:00Z") -> str:
    return f'{{"timestamp":"{time}"{members and ","}{members}}}'


LINES_BY_OUTCOME = {
    "malformed": [
        *(
            None,
            "",
            " ",
            "text",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{entry()}]",
            entry()[:-1],
        ),
        *(
            entry() + suffix
            for suffix in ("x", ",", "}", "]", entry(), f",{entry()}", ',{"_end":"0"}]')
        ),
        *map(
            entry,
            [
                "'path':'/'",
                "path:1",
                '"response_time_ms":NaN',
                '"status_code":007',
                '"a":1,',
            ],
        ),
        entry('"path":"raw\ttab"'),
    ],
    "bad_timestamp": [
        *(
            "{}",
            '{"timestamp":null}',
            '{"timestamp":1704067200}',
            entry().replace("timestamp", "Timestamp"),
        ),
        f'{{"inner":{entry()}}}',
        *(
            entry(time=f"{day}T00:00:00Z")
            for day in ("2023-02-29", "2024-13-01", "0000-01-01", "2024-1-1")
        ),
        *(
            entry(time=f"2024-01-01{suffix}")
            for suffix in (" 00:00:00Z", "T24:00:00Z", "T00:00:60Z", "T00:00:00")
        ),
        *(
            entry(time=f"2024-01-01T00:00:00{suffix}")
            for suffix in (".1234567Z", ".Z", "+0100", "+24:00", r"Z\n")
        ),
        entry('"status_code":"-"', time="-"),
    ],
    "bad_number": [
        *(
            entry(f'"status_code":{text}')
            for text in ("200.0", "2e2", '"+200"', '" 200"', '""', "true", "[200]")
        ),
        *(
            entry(f'"response_time_ms":{text}')
            for text in ('"NaN"', "1e999", '"1."', '"01"', '"1d"', "{}")
        ),
        *(
            entry(f'"status_code":{2**31}'),
            entry(f'"bytes_sent":{2**63}'),
            entry(f'"bytes_received":{10**2000}'),
        ),
    ],
    "ok": [
        f" {entry()}\r\n",
        entry('"status_code":null,"other":{"status_code":"x"},"_end":"1"'),
        entry(
            f'"status_code":"007","bytes_sent":{-(2**63)},"response_time_ms":"-1.5E+2"'
        ),
    ],
}


def lines(spark, raw_lines, first_id=0):
    rows = [
        {"line_id": n, "received_at": at("00:00"), "line": line}
        for n, line in enumerate(raw_lines, first_id)
    ]
    return create_dataframe(spark, rows, LINE_COLUMNS)


def test_each_line_gets_first_matching_verdict(spark):
    expected = {
        line: verdict
        for verdict, raw_lines in LINES_BY_OUTCOME.items()
        for line in raw_lines
    }
    parsed = to_records(parse_lines(lines(spark, expected)))
    assert {row["line"]: row["verdict"] for row in parsed} == expected
    assert all(
        row[column] is None
        for row in parsed
        if row["verdict"] != "ok"
        for column in LOG_COLUMNS
    )


def test_request_round_trips_through_json(spark):
    rows = [
        request(
            "00:00:00.000001",
            "café ",
            path='/"\\\n\U0001f600' * 3000,
            hostname=None,
            user_agent="",
        )
    ]
    raw_lines = [
        json.dumps(row | {"timestamp": row["timestamp"].isoformat()}) for row in rows
    ]
    assert_same_rows(
        parse_lines(lines(spark, raw_lines)).select(*LOG_COLUMNS),
        create_dataframe(spark, rows),
    )


def test_timezone_offsets_are_normalized_to_utc(spark):
    times = [
        "2024-01-01T05:30:00.5+05:30",
        "2023-12-31T23:30:00.50-00:30",
        "2024-01-01T23:59:00.500+23:59",
    ]
    parsed = parse_lines(lines(spark, [entry(time=time) for time in times]))
    assert_same_rows(parsed.select("timestamp"), [(at("00:00:00.5"),)] * 3)


def test_unselected_fields_are_not_validated(spark):
    parsed = parse_lines(
        lines(spark, [entry('"bytes_sent":"many"')]), ["timestamp", "status_code"]
    )
    assert_same_rows(parsed.select("verdict"), [("ok",)])


def test_loader_deduplicates_lines_within_and_across_batches(spark, namespace):
    loader = LineLoader(namespace)
    first_batch = lines(spark, [entry(), "cut off {"])
    assert loader.load(first_batch.union(first_batch)) == (1, 1)
    assert loader.load(first_batch.union(lines(spark, [entry()], first_id=2))) == (1, 0)
    assert_same_rows(loader.accepted.read().select("line_id"), [(0,), (2,)])
    assert_same_rows(
        loader.quarantine.read(), [(1, at("00:00"), "cut off {", "malformed")]
    )
