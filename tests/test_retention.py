"""Tests for masking and deleting stored logs. All IP addresses and tokens are synthetic."""

import ipaddress
from datetime import date
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.rows import create_dataframe, request
from tollbook.functions.privacy import network_prefix
from tollbook.jobs.retention import RetainedLog, RetentionPolicy, RetentionReport

RUN_DATE = date(2024, 1, 10)
POLICY = RetentionPolicy(unmasked_days=1, kept_days=3)


def logged(*timestamps: str) -> list[dict]:
    return [request(timestamp, path="/a?token=x") for timestamp in timestamps]


def masked_requests(*timestamps: str) -> list[dict]:
    return [
        request(timestamp, path="/a", user_agent=None, remote_addr="192.0.2.0")
        for timestamp in timestamps
    ]


def list_data_files(log: RetainedLog) -> set[Path]:
    return set(Path(urlparse(log.table.location()).path).rglob("*.parquet"))


def reference_network_prefix(raw_address: str) -> str | None:
    try:
        address = ipaddress.ip_address(raw_address)
    except ValueError:
        return None
    if address.version == 4:
        return str(address - int(address) % 256)
    hextets = (f"{int(hextet, 16):x}" for hextet in address.exploded.split(":")[:3])
    return None if "." in raw_address else ":".join(hextets) + "::"


def test_network_prefix_matches_standard_library_and_is_idempotent(spark):
    rng = Random(0)
    hextets = ["", "0", "00Ab", "fFfF", "12345"]
    addresses = [
        ":".join(rng.choices(hextets, [4, 6, 6, 6, 0.2], k=n % 10)) for n in range(3000)
    ]
    addresses += [
        ".".join(rng.choices(["0", "01", "9", "199", "255", "256", ""], k=3 + n % 3))
        for n in range(1000)
    ]
    addresses += ["::ffff:192.0.2.1", " 192.0.2.1", "192.0.2.1\n", "::1\n", "１.0.0.1"]
    logs = create_dataframe(
        spark, ({"remote_addr": address} for address in [*addresses, None])
    )
    masked_df = logs.select("remote_addr", network_prefix().alias("net"))
    expected = [
        (address, reference_network_prefix(address), reference_network_prefix(address))
        for address in addresses
    ]
    assert_same_rows(
        masked_df.withColumn("again", network_prefix("net")),
        [*expected, (None, None, None)],
    )


def test_retention_masks_and_deletes_old_partitions_on_disk_without_rewriting_others(
    spark, namespace
):
    log = RetainedLog(namespace)
    timestamps_to_mask = ["2024-01-07", "2024-01-08 23:59:59", "2024-01-08 23:59:59"]
    log.add(
        create_dataframe(
            spark, logged("2024-01-06 23:59:59", *timestamps_to_mask, "2024-01-09")
        )
    )
    files_before = list_data_files(log)
    assert log.enforce(RUN_DATE, POLICY) == RetentionReport(
        deleted_days=1, masked_days=2
    )
    assert_same_rows(
        log.read(),
        create_dataframe(
            spark, masked_requests(*timestamps_to_mask) + logged("2024-01-09")
        ),
    )
    files_after = list_data_files(log)
    assert [file.parent.name for file in files_before & files_after] == [
        "utc_day=2024-01-09"
    ]
    stored_request_paths = [
        path
        for file in files_after
        for path in pq.ParquetFile(file).read()["path"].to_pylist()
    ]
    assert sorted(stored_request_paths) == ["/a"] * 3 + ["/a?token=x"]
    assert (
        log.enforce(RUN_DATE, POLICY) == RetentionReport(0, 0)
        and list_data_files(log) == files_after
    )


def test_retention_masks_rows_appended_to_masked_partition_or_after_crash(
    spark, namespace, monkeypatch
):
    def simulate_crash(*_, **__):
        raise InterruptedError

    log = RetainedLog(namespace)
    failing_log = RetainedLog(namespace)
    log.add(create_dataframe(spark, logged("2024-01-08")))
    monkeypatch.setattr(failing_log.table, "replace_partitions", simulate_crash)
    with pytest.raises(InterruptedError):
        failing_log.enforce(RUN_DATE, POLICY)
    log.add(create_dataframe(spark, logged("2024-01-08 12:00")))
    log.enforce(RUN_DATE, POLICY)
    assert_same_rows(
        log.read(),
        create_dataframe(spark, masked_requests("2024-01-08", "2024-01-08 12:00")),
    )
