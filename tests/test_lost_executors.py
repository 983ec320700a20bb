"""Jobs give the same results if everything that executors hold is lost between their steps."""

from itertools import pairwise

import pytest
from pyspark.sql import SparkSession

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import create_dataframe
from tollbook import workspace
from tollbook.operators.graph import connected_components
from tollbook.plans import runs, streams
from tollbook.sinks.catalog import Table


def simulate_executor_loss(spark: SparkSession) -> None:
    """What Spark does when an executor dies, done to the only executor of a local session."""
    env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().keySet()):
        env.blockManager().master().removeRdd(rdd, True)


@pytest.fixture
def losses(spark, monkeypatch) -> list[str]:
    """Loses the executor before every write and every measured checkpoint, and lists those steps."""
    steps = []

    def after_a_loss(step):
        def run(*args, **options):
            simulate_executor_loss(spark)
            steps.append(step.__name__)
            return step(*args, **options)

        return run

    monkeypatch.setattr(Table, "append", after_a_loss(Table.append))
    monkeypatch.setattr(
        Table, "replace_partitions", after_a_loss(Table.replace_partitions)
    )
    monkeypatch.setattr(workspace, "checkpoint", after_a_loss(workspace.checkpoint))
    return steps


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (runs.hourly_metrics_job, runs.HOURLY_METRICS_JOB_SQL),
        (runs.route_metrics_late_upsert, runs.ROUTE_METRICS_LATE_UPSERT_SQL),
        (streams.stream_visitor_sessions, streams.STREAM_VISITOR_SESSIONS_SQL),
    ],
    ids=["hourly run", "upserts", "sessions"],
)
def test_jobs_that_write_tables(spark, awkward_data, losses, query, sql):
    assert_matches_sql(query(spark, awkward_data), awkward_data, sql)
    assert "append" in losses


def test_an_iteration(spark, losses):
    chain = create_dataframe(
        spark,
        ({"a": a, "b": b} for a, b in pairwise(range(20))),
        {"a": "int", "b": "int"},
    )
    components = connected_components(chain)
    simulate_executor_loss(spark)
    assert_same_rows(components.groupBy("component").count().select("count"), [(20,)])
    assert losses.count("checkpoint") > 2
