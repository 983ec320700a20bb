"""Command-line interface. Cluster and catalog settings come from the Spark configuration."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tollbook.cli.arguments import build_parser

log = logging.getLogger(__name__)

SESSION_SETTINGS = {
    # Clean up unreferenced checkpoints so long-running streams reclaim the storage used by intermediate results.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Spark's default INT96 timestamps have no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report as a line of JSON, and return its exit code.

    If a SparkSession is already active, it is reused and left running.
    """
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tollbook").setLevel(logging.INFO)
    existing_session = SparkSession.getActiveSession()
    spark = existing_session or _create_session(args)
    try:
        if report := args.run(spark, args):
            print(json.dumps(report))
        return 0
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    finally:
        if not existing_session:
            spark.stop()


def _create_session(args: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName(f"tollbook {args.command}").config(
        map=SESSION_SETTINGS
    )
    # Use the Hive metastore because Spark's default in-memory catalog loses table metadata when the process exits.
    if getattr(args, "table_format", None) == "parquet":
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()
