"""Scratch and checkpoint storage that is shared by all executors and survives executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")

# Maps each DataFrame checkpointed by this process to the directory Spark created for it.
_managed_checkpoints: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_checkpoints: ContextVar[list[DataFrame]] = ContextVar("scratch_checkpoints")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Where that is unset, a checkpoint folder given to the Spark context serves. Only a local session may
    have neither; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tollbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_unique_name(label: str) -> str:
    """Generate a table, namespace or directory name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def generate_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{generate_unique_name(label)}"


class ScratchDirectory:
    """A uniquely named directory under `parent` that contains only what this run writes to its `path`."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.spark = spark
        self._root = f"{parent}/{generate_unique_name(label)}"
        # Use a subdirectory, since Spark treats the root as hidden if the label starts with "_" or ".".
        self.path = f"{self._root}/rows"

    def remove(self) -> None:
        """Delete the directory and its contents."""
        _delete_dir(self.spark, self._root)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory and truncate the lineage."""
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _managed_checkpoints[checkpointed_df] = (
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    _scratch_checkpoints.get([]).append(checkpointed_df)
    return checkpointed_df


def checkpoint_with_aggregates(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and compute aggregates over them in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def release_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `checkpoint`, which must not be read again.

    Any other DataFrames are ignored.
    """
    for checkpointed_df in checkpoints:
        if checkpoint_dir := _managed_checkpoints.pop(checkpointed_df, None):
            _delete_dir(checkpointed_df.sparkSession, checkpoint_dir)


@contextmanager
def scratch_checkpoints() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the checkpoints created in a `with` block or decorated function when it exits.

    Yields a function that checkpoints a DataFrame and retains it for use after the block exits.
    """
    current_checkpoints = []
    outer_checkpoints = _scratch_checkpoints.get([])

    def checkpoint_and_retain(rows: DataFrame) -> DataFrame:
        checkpointed_df = checkpoint(rows)
        current_checkpoints.remove(checkpointed_df)
        outer_checkpoints.append(checkpointed_df)
        return checkpointed_df

    token = _scratch_checkpoints.set(current_checkpoints)
    try:
        yield checkpoint_and_retain
    finally:
        _scratch_checkpoints.reset(token)
        release_checkpoints(*current_checkpoints)


def keeping_only_the_result(
    compute: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an iterative computation to checkpoint its result and release its intermediate checkpoints."""

    @functools.wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_checkpoints() as checkpoint_and_retain:
            return checkpoint_and_retain(compute(*args, **kwargs))

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results. Exceptions propagate only after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _delete_dir(spark: SparkSession, own_folder: str) -> None:
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(own_folder)
    path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
