"""Tables that support crash-safe rewrites of partitions from their existing rows."""

import logging
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set

from tollbook.sinks.partitioned import TimePartitionedTable
from tollbook.workspace import ScratchDirectory, run_concurrently

log = logging.getLogger(__name__)

# Table properties that track an in-progress rewrite: the empty partitions being loaded in place, the staging
# subdirectory with new rows for existing partitions, and the existing partitions to truncate.
_LOADING_PROPERTY = "tollbook.filling"
_STAGED_PROPERTY = "tollbook.staged"
_EMPTIED_PROPERTY = "tollbook.emptied"


class RewritableTable(TimePartitionedTable):
    """A table with all-or-nothing rewrites across multiple partitions. Supports only one writer at a time.

    Parquet has no transactions, so a single table property update serves as the commit. Before the commit, empty
    partitions are written in place and new rows for the others are staged in a hidden directory under the table.
    After it, the staged rows overwrite those partitions. `recover` rolls an interrupted rewrite back or forward.
    """

    def recover(self) -> None:
        """Roll back an uncommitted rewrite, or finish publishing a committed one."""
        properties = self.properties()
        if loading_partitions := properties.get(_LOADING_PROPERTY):
            self.empty(loading_partitions.split())
            self.set_properties({_LOADING_PROPERTY: ""})
        if staging_subdir := properties.get(_STAGED_PROPERTY):
            self._publish(
                self.location() + staging_subdir, properties[_EMPTIED_PROPERTY].split()
            )
            log.warning(
                "Finished an interrupted rewrite of %s, whose %s is now unused.",
                self.full_name,
                staging_subdir,
            )

    def occupied(self, partitions: Collection[str]) -> list[str]:
        """Return the subset of `partitions` that may contain rows. Parquet tables use the catalog's partition list."""
        if self.namespace.table_format != "parquet":
            return self.partitions_of(self.read_partitions(partitions))
        registered = {
            spec.partition("=")[2]
            for (spec,) in self._sql("SHOW PARTITIONS IDENTIFIER(:table)").collect()
        }
        return sorted(registered.intersection(partitions))

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        get_commit_properties: Callable[[], Mapping[str, str]] = dict,
    ) -> None:
        """Rewrite `partitions` by applying `transform` to their rows. Its output must stay within those partitions.

        `get_commit_properties` is called after the new rows are computed and returns properties to set in the commit.
        """
        existing_partitions = self.occupied(partitions)
        updated_df = transform(self.read_partitions(existing_partitions))
        in_existing_partition = self.partition().isin(existing_partitions)
        location = self.location()
        staging_dir = ScratchDirectory(self.spark, location, "_staged")
        if new_partitions := sorted(set(partitions) - set(existing_partitions)):
            self.set_properties({_LOADING_PROPERTY: " ".join(new_partitions)})
        _, staged_partitions = run_concurrently(
            self.spark,
            lambda: new_partitions
            and self.append(updated_df.filter(~in_existing_partition)),
            lambda: existing_partitions
            and self._stage(updated_df.filter(in_existing_partition), staging_dir.path),
        )
        to_truncate = sorted(set(existing_partitions) - set(staged_partitions))
        staging_properties = (
            {
                _STAGED_PROPERTY: staging_dir.path.removeprefix(location),
                _EMPTIED_PROPERTY: " ".join(to_truncate),
            }
            if existing_partitions
            else {}
        )
        self.set_properties(
            {**get_commit_properties(), **staging_properties, _LOADING_PROPERTY: ""}
        )
        if existing_partitions:
            self._publish(staging_dir.path, to_truncate)
            staging_dir.remove()

    def _stage(self, df: DataFrame, staging_path: str) -> list[str]:
        """Write `df` to the staging directory and return its distinct partition values."""
        observation = Observation()
        df.observe(
            observation, collect_set(self.partition()).alias("partitions")
        ).write.parquet(staging_path)
        return list(observation.get["partitions"])

    def _publish(self, staging_path: str, to_truncate: list[str]) -> None:
        self.replace_partitions(
            self.spark.read.schema(self.read().schema).parquet(staging_path),
            including=to_truncate,
        )
        self.set_properties({_STAGED_PROPERTY: "", _EMPTIED_PROPERTY: ""})
