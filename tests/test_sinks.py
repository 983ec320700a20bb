from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from tests.compare import assert_same_rows
from tests.rows import at, create_dataframe, request
from tollbook.functions.clock import timestamp_literal
from tollbook.interval import Interval
from tollbook.operators.rollups import sum_by
from tollbook.sinks.archive import LogArchive
from tollbook.sinks.catalog import Namespace, Table
from tollbook.sinks.incremental import Batch, IncrementalTable, SideOutputTable
from tollbook.sinks.partitioned import BY_DAY, BY_HOUR, TimePartitionedTable
from tollbook.workspace import generate_scratch_path


def counts(spark, counts_by_window: dict[str, int]):
    rows = [
        {"window_start": at(time), "count": count}
        for time, count in counts_by_window.items()
    ]
    return create_dataframe(
        spark, rows, {"window_start": "timestamp", "count": "bigint"}
    )


def add_up(rows):
    return sum_by(rows, ["window_start"])


def compression_codecs(rows) -> set[str]:
    footers = [
        pq.read_metadata(unquote(urlparse(file).path)) for file in rows.inputFiles()
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def test_first_append_creates_zstd_table_and_later_appends_preserve_files(
    spark, namespace
):
    table = Table(namespace, "counts")
    rows = counts(spark, {"00:00": 1})
    assert table.append(rows) == 1
    initial_files = set(table.read().inputFiles())
    assert table.append(rows.select("count", "window_start")) == 1
    assert_same_rows(table.read(), rows.union(rows))
    assert initial_files < set(table.read().inputFiles())
    assert compression_codecs(table.read()) == {"ZSTD"}


def test_table_rejects_schema_mismatch_and_duplicate_create(spark, namespace):
    table = Table(namespace, "counts")
    rows = counts(spark, {"00:00": 1})
    table.create(rows)
    with pytest.raises(ValueError, match="differ in count"):
        table.append(rows.drop("count"))
    with pytest.raises(ValueError, match="exists already"):
        table.create(rows)


def test_unavailable_table_format_raises_without_falling_back_to_parquet(
    spark, namespace
):
    table = Table(replace(namespace, table_format="iceberg"), "counts")
    with pytest.raises(Py4JJavaError, match="DATA_SOURCE_NOT_FOUND"):
        table.append(counts(spark, {"00:00": 1}))
    assert not table.exists()


def test_iceberg_ddl_uses_format_v2_and_zstd(spark):
    mock_session = Mock(**{"catalog.tableExists.return_value": False})
    TimePartitionedTable(
        Namespace(mock_session, "lake.metrics", "iceberg"), "counts", BY_HOUR
    ).ensure(counts(spark, {}))
    statement, params = mock_session.sql.call_args.args
    assert params == {"table": "lake.metrics.counts"}
    parser = spark._jsparkSession.sessionState().sqlParser()
    plan = parser.parsePlan(statement.replace("IDENTIFIER(:table)", "counts"))
    assert (
        plan.tableSpec().provider().get() == "iceberg"
        and "utc_hour" in plan.partitioning().toString()
    )
    get_property = plan.tableSpec().properties().apply
    assert (
        get_property("format-version"),
        get_property("write.parquet.compression-codec"),
    ) == ("2", "zstd")


def test_iceberg_partition_overwrite_uses_dataframe_writer_v2(
    spark, namespace, monkeypatch
):
    def mock_write_to(rows, table):
        return Mock(
            overwritePartitions=lambda: overwrite_calls.append(
                (table, [row.utc_hour for row in rows.collect()])
            )
        )

    existing_df = counts(spark, {"00:00": 1, "01:00": 2})
    overwrite_calls = []
    TimePartitionedTable(namespace, "counts", BY_HOUR).append(existing_df)
    monkeypatch.setattr(type(existing_df), "writeTo", mock_write_to)
    table = TimePartitionedTable(
        replace(namespace, table_format="iceberg"), "counts", BY_HOUR
    )
    assert table.replace_partitions(counts(spark, {"01:10": 5})) == 1
    assert overwrite_calls == [(table.full_name, ["2024-01-01T01"])]
    assert_same_rows(table.read(), existing_df)


def test_failed_append_raises_and_leaves_no_partial_data(spark, namespace):
    table = Table(namespace, "counts")
    rows = counts(spark, {"00:00": 1, "00:05": 2})
    table.create(rows)
    with pytest.raises(ArithmeticException):
        table.append(rows.repartition(2).withColumn("count", expr("1 div (count - 2)")))
    assert_same_rows(table.read(), rows)


def test_namespace_accepts_catalog_qualified_name(spark, namespace):
    qualified_namespace = Namespace(
        spark, f"spark_catalog.{namespace.name}", location=namespace.location
    )
    Table(qualified_namespace, "counts").append(counts(spark, {"00:00": 1}))
    assert Table(namespace, "counts").read().count() == 1


def test_replace_partitions_preserves_other_partitions_and_can_truncate_one(
    spark, namespace
):
    table = TimePartitionedTable(namespace, "counts", BY_HOUR)
    table.append(counts(spark, {"00:00": 1, "01:00": 2, "01:05": 3, "02:00": 4}))
    table.replace_partitions(counts(spark, {"01:10": 5}), including=["2024-01-01T02"])
    assert_same_rows(table.read(), counts(spark, {"00:00": 1, "01:10": 5}))
    assert_same_rows(
        table.read_partitions(["2024-01-01T00"]), counts(spark, {"00:00": 1})
    )


def test_replace_partitions_rejects_table_without_dynamic_overwrite(spark, namespace):
    rows = counts(spark, {"00:00": 1, "01:00": 2})
    namespace.ensure()
    rows.write.saveAsTable(f"{namespace.name}.foreign", partitionBy="count")
    table = Table(namespace, "foreign", "count")
    with pytest.raises(ValueError, match="not set up"):
        table.replace_partitions(counts(spark, {"02:00": 1}))
    assert_same_rows(table.read(), rows)


def test_upsert_preserves_files_in_unaffected_partitions(spark, namespace):
    table = IncrementalTable(namespace, "counts", BY_DAY)
    table.merge(Batch("a", 0), counts(spark, {"23:55": 1, "2024-01-02": 2}), add_up)
    first_day_files = {
        file for file in table.read().inputFiles() if "utc_day=2024-01-01" in file
    }
    table.upsert(
        Batch("a", 1),
        counts(spark, {"2024-01-02": 5, "2024-01-02 00:05": 6}),
        ["window_start"],
    )
    assert first_day_files and first_day_files < set(table.read().inputFiles())
    assert_same_rows(
        table.read(),
        counts(spark, {"23:55": 1, "2024-01-02": 5, "2024-01-02 00:05": 6}),
    )
    assert_same_rows(
        table.read(Interval(at("2024-01-02 00:01"))),
        counts(spark, {"2024-01-02 00:05": 6}),
    )


@pytest.mark.parametrize("grain", [BY_HOUR, BY_DAY], ids=["by hour", "by day"])
def test_batches_are_merged_once_per_feed(spark, namespace, grain):
    table = IncrementalTable(namespace, "counts", grain)
    table.merge(Batch("a", 0), counts(spark, {"00:00": 1, "05:00": 1}), add_up)
    for batch in (Batch("a", 1), Batch("a", 1), Batch("a", 0), Batch("b", 0)):
        table.merge(batch, counts(spark, {"00:00": 10, "01:00": 10}), add_up)
    assert_same_rows(
        table.read(), counts(spark, {"00:00": 21, "01:00": 20, "05:00": 1})
    )
    assert [
        catalog_table.name for catalog_table in spark.catalog.listTables(namespace.name)
    ] == ["counts"]


@pytest.mark.parametrize("progress", ["nothing written", "an hour lost", "all written"])
def test_merge_retry_applies_batch_exactly_once_after_publish_failure(
    spark, namespace, progress
):
    class FailingTable(IncrementalTable):
        def replace_partitions(self, rows, including=()):
            if progress == "an hour lost":
                super().replace_partitions(
                    rows.where("count = 11"), including=["2024-01-01T01"]
                )
            if progress == "all written":
                super().replace_partitions(rows, including)
            raise InterruptedError

    table = IncrementalTable(namespace, "counts", BY_HOUR)
    batch_df = counts(spark, {"00:00": 10, "01:00": 10})
    table.replace_partitions(counts(spark, {"00:00": 1, "01:00": 2}))
    with pytest.raises(InterruptedError):
        FailingTable(namespace, "counts", BY_HOUR).merge(
            Batch("a", 0), batch_df, add_up
        )
    table.merge(Batch("a", 0), batch_df, add_up)
    assert_same_rows(table.read(), counts(spark, {"00:00": 11, "01:00": 12}))


def test_merge_accepts_out_of_order_batches_and_rejects_overlaps(spark, namespace):
    table = IncrementalTable(namespace, "counts", BY_DAY)
    rows = counts(spark, {"00:00": 1})
    for batch_id in (5, 0, 1, 5, 1):
        table.merge(Batch("a.b", batch_id), rows, add_up)
    assert table.applied("a.b") == [Batch("a.b", 0, length=2), Batch("a.b", 5)]
    for conflicting_batch in (
        Batch("a.b", 4, length=2),
        Batch("a.b", 5, digest="other rows"),
    ):
        with pytest.raises(ValueError, match="overlaps but does not repeat"):
            table.merge(conflicting_batch, rows, add_up)
    assert_same_rows(table.read(), counts(spark, {"00:00": 3}))


def test_merge_stages_only_existing_partitions_and_cleans_up_staging(spark, namespace):
    class SpyTable(IncrementalTable):
        def replace_partitions(self, rows, including=()):
            staged_partitions.append(self.partitions_of(rows))
            return super().replace_partitions(rows, including)

    table = SpyTable(namespace, "counts", BY_HOUR)
    staged_partitions = []
    table.merge(Batch("a", 0), counts(spark, {"00:00": 1, "01:00": 2}), add_up)
    table.merge(Batch("a", 1), counts(spark, {"01:00": 10, "02:00": 10}), add_up)
    assert staged_partitions == [["2024-01-01T01"]]
    assert_same_rows(
        table.read(), counts(spark, {"00:00": 1, "01:00": 12, "02:00": 10})
    )
    assert not list(Path(urlparse(table.location()).path).glob("_staged*"))


def test_new_partitions_are_rolled_back_when_merge_fails_before_commit(
    spark, namespace
):
    class FailingTable(IncrementalTable):
        def record_of(self, batch):
            raise InterruptedError

    table = IncrementalTable(namespace, "counts", BY_HOUR)
    batch_df = counts(spark, {"00:00": 10, "01:00": 10})
    table.merge(Batch("a", 0), counts(spark, {"00:00": 1}), add_up)
    with pytest.raises(InterruptedError):
        FailingTable(namespace, "counts", BY_HOUR).merge(
            Batch("a", 1), batch_df, add_up
        )
    table.merge(Batch("b", 0), counts(spark, {"01:00": 2}), add_up)
    table.merge(Batch("a", 1), batch_df, add_up)
    assert_same_rows(table.read(), counts(spark, {"00:00": 11, "01:00": 12}))


def test_spark_property_redaction_does_not_hide_table_state(
    spark, namespace, monkeypatch
):
    # Spark redacts a property if its key or value contains "url", as "hourly" does.
    failing_table, table = (
        IncrementalTable(namespace, "hourly_counts", BY_DAY) for _ in range(2)
    )
    rows = counts(spark, {"00:00": 1})
    table.merge(Batch("first", 0), rows, add_up)
    monkeypatch.setattr(
        failing_table, "replace_partitions", Mock(side_effect=InterruptedError)
    )
    with pytest.raises(InterruptedError):
        failing_table.merge(Batch("hourly", 0), rows, add_up)
    table.merge(Batch("hourly", 0), rows, add_up)
    assert_same_rows(table.read(), counts(spark, {"00:00": 2}))


def test_side_output_writes_are_idempotent_per_batch(spark, namespace):
    table = SideOutputTable(namespace, "aside")
    for batch_id in (0, 1, 1):
        table.put(Batch("a", batch_id), counts(spark, {"00:00": batch_id}))
    assert_same_rows(table.read().select("count"), [(0,), (1,)])


def test_archive_preserves_all_rows_and_prunes_partitions_on_read(spark):
    archive = LogArchive(spark, generate_scratch_path(spark, "archive"))
    target_day_rows = [
        request("00:00", None),
        request("23:59:59.999999"),
        request("23:59:59.999999"),
    ]
    other_day_rows = [request("1969-12-31 23:59"), request("2024-01-02")]
    archive.add(create_dataframe(spark, target_day_rows[:2] + other_day_rows))
    archive.add(create_dataframe(spark, target_day_rows[2:]))
    assert_same_rows(
        archive.read(), create_dataframe(spark, target_day_rows + other_day_rows)
    )
    assert compression_codecs(archive.read()) == {"ZSTD"}
    for file in archive.read().inputFiles():
        if "day=2024-01-01" not in file:
            with open(urlparse(file).path, "w") as other_day_file:
                other_day_file.write("made unreadable for this test")
    assert_same_rows(
        archive.read(Interval(at("2024-01-01"), at("2024-01-02"))),
        create_dataframe(spark, target_day_rows),
    )


@pytest.fixture
def small_write_tasks(spark):
    """Lower the advisory size so AQE does not coalesce sizeable shuffle partitions, regardless of core count."""
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(config_key, "1m")
    yield
    spark.conf.unset(config_key)


@pytest.mark.usefixtures("small_write_tasks")
@pytest.mark.parametrize("micros_apart", [80_000, 0], ids=["all day", "one instant"])
def test_archive_splits_large_input_partition_across_sort_tasks(spark, micros_apart):
    archive = LogArchive(spark, generate_scratch_path(spark, "archive"))
    row_count = 1_000_000
    timestamp_col = timestamp_micros(
        unix_micros(timestamp_literal(at("23:00"))) - col("id") * micros_apart
    )
    fields = {name: lit(value) for name, value in request(None).items()}
    logs = spark.range(row_count, numPartitions=1).withColumns(
        fields | {"timestamp": timestamp_col, "bytes_sent": col("id")}
    )
    archive.add(logs)
    files = [
        pq.ParquetFile(urlparse(file).path) for file in archive.read().inputFiles()
    ]
    assert max(file.metadata.num_rows for file in files) < 0.6 * row_count
    assert all(
        file.read(["timestamp"])["timestamp"].to_pandas().is_monotonic_increasing
        for file in files
    )
    assert_same_rows(
        archive.read().agg(F.count("*"), count_distinct("bytes_sent")),
        [(row_count, row_count)],
    )


def test_archive_writes_one_file_for_small_partition_and_keeps_null_timestamps(spark):
    archive = LogArchive(spark, generate_scratch_path(spark, "archive"))
    logs = create_dataframe(
        spark, [request(f"{hour:02}:00") for hour in range(24)] + [request(None)] * 2
    )
    archive.add(logs.repartition(4))
    assert_same_rows(spark.read.parquet(archive.path).drop("day"), logs)
    assert sum("day=2024-01-01" in file for file in archive.read().inputFiles()) == 1
