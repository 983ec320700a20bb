"""Streaming file source and micro-batch job runner."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollbook.schema import LOG_COLUMNS, to_ddl
from tollbook.sinks.incremental import Batch
from tollbook.workspace import generate_scratch_path, scratch_checkpoints

DEFAULT_BATCH_BYTES = 2**40
_UNLIMITED_FILES = 2**31 - 1
# By default, Spark silently skips files more than a week older than the newest file it has read.
_UNLIMITED_FILE_AGE = "3650000d"


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to their tables idempotently: a redelivered batch is a no-op."""

    input_columns = LOG_COLUMNS

    @abstractmethod
    def apply(self, batch: Batch, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the job's tables, creating them if they do not exist."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(
        self, stream_df: DataFrame, checkpoint_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "1 minute"), or with `availableNow` if omitted.

        Restarting with the same checkpoint directory resumes where the last run stopped.
        """

        @scratch_checkpoints()
        def apply_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint along with the batch IDs, so it is stable across restarts.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.apply(Batch(query_id, batch_id), batch_df)

        return (
            stream_df.writeStream.foreachBatch(apply_micro_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def drain(self, stream_df: DataFrame, checkpoint_dir: str) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self.start(stream_df, checkpoint_dir).awaitTermination()

    def step(self, stream_df: DataFrame, checkpoint_dir: str) -> None:
        """Process the next micro-batch, then stop. Unlike `Trigger.Once`, this respects the batch size limit."""
        query = self.start(stream_df, checkpoint_dir, every="365 days")
        try:
            while query.lastProgress is None and not query.awaitTermination(0.1):
                continue
        finally:
            query.stop()


def file_stream(
    spark: SparkSession,
    path: str,
    columns: dict[str, str] = LOG_COLUMNS,
    batch_files: int | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema.

    Micro-batches are limited to `batch_files` files if set, otherwise to `batch_bytes` bytes. Every file is
    read once regardless of its modification time, which requires Spark to track every file name.
    """
    rate_limit = (
        {"maxFilesPerTrigger": batch_files}
        if batch_files
        else {"maxBytesPerTrigger": batch_bytes}
    )
    return (
        spark.readStream.schema(to_ddl(columns))
        .options(maxFileAge=_UNLIMITED_FILE_AGE, **rate_limit)
        .parquet(path)
    )


def replay(
    job: StreamJob, spark: SparkSession, batch_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Replay static DataFrames through a streaming job, one micro-batch each, and return the job's result.

    The query stops after each micro-batch, so every subsequent one restarts the job from its checkpoint
    and tables.
    """
    scratch_dir = generate_scratch_path(spark, "replay")
    landing_dir = f"{scratch_dir}/landing"
    for batch_df in batch_dfs:
        batch_df.select(*job.input_columns).write.parquet(landing_dir, mode="append")
        job.drain(
            file_stream(spark, landing_dir, job.input_columns, _UNLIMITED_FILES),
            f"{scratch_dir}/checkpoint",
        )
    return job.result()
