"""Namespaces and tables in a Spark catalog.

Tables are stored as zstd Parquet: plain tables in Spark's built-in catalog, or Iceberg v2 tables in an Iceberg
catalog. Each table is created on first write with that DataFrame's schema. All errors propagate to the caller.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count

from tollbook.schema import to_ddl

# CREATE TABLE clause for each supported format.
TABLE_FORMATS = {
    "parquet": "USING parquet OPTIONS (compression 'zstd', partitionOverwriteMode 'dynamic')",
    "iceberg": "USING iceberg TBLPROPERTIES ('format-version' '2', 'write.parquet.compression-codec' 'zstd')",
}


@dataclass(frozen=True)
class Namespace:
    """A namespace such as `metrics` or `lake.metrics`, and the format of the tables made in it."""

    spark: SparkSession
    name: str
    table_format: str = "parquet"
    location: str | None = None

    def __post_init__(self) -> None:
        if self.table_format not in TABLE_FORMATS:
            raise ValueError(
                f"the table format must be one of {', '.join(TABLE_FORMATS)}"
            )

    def ensure(self) -> None:
        """Create the namespace if it does not exist. An existing namespace is left unchanged."""
        statement = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)"
        if self.location:
            self.spark.sql(
                f"{statement} LOCATION :location",
                {"name": self.name, "location": self.location},
            )
        else:
            self.spark.sql(statement, {"name": self.name})


class Table:
    """A catalog table, optionally partitioned by one of its columns."""

    def __init__(
        self, namespace: Namespace, name: str, partition_column: str | None = None
    ) -> None:
        self.namespace = namespace
        self.name = name
        self.partition_column = partition_column
        self.spark = namespace.spark
        self.full_name = f"{namespace.name}.{name}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.full_name)

    def columns(self) -> list[str]:
        """Return the table's column names in schema order."""
        return self.spark.table(self.full_name).columns

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.full_name)
        return self.spark.table(self.full_name)

    def ensure(self, like: DataFrame) -> None:
        """Create the namespace and an empty table based on the schema of `like`, if they do not exist."""
        if self.exists():
            return
        self.namespace.ensure()
        schema_ddl = to_ddl(dict(self._as_stored(like).dtypes))
        partition_clause = (
            f"PARTITIONED BY (`{self.partition_column}`)"
            if self.partition_column
            else ""
        )
        format_clause = TABLE_FORMATS[self.namespace.table_format]
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({schema_ddl}) {format_clause} {partition_clause}"
        )

    def create(self, df: DataFrame) -> int:
        """Create the table from `df` and return the number of rows written. Raises if the table already exists."""
        if self.exists():
            raise ValueError(f"{self.full_name} exists already")
        return self.append(df)

    def append(self, df: DataFrame) -> int:
        """Append `df` to the table and return the number of rows written."""
        self.ensure(df)
        observation = Observation()
        self._for_writing(df, observation).write.insertInto(self.full_name)
        return observation.get["rows"]

    def replace_partitions(self, df: DataFrame, including: Collection[str] = ()) -> int:
        """Overwrite the partitions present in `df` and return the number of rows written.

        Partitions listed in `including` are truncated if `df` has no rows for them. All other partitions are
        left unchanged. The operation is idempotent.
        """
        self.ensure(df)
        observation = Observation()
        output_df = self._for_writing(df, observation)
        if self.namespace.table_format == "parquet":
            self._require_dynamic_overwrite()
            output_df.write.insertInto(self.full_name, overwrite=True)
        else:
            output_df.writeTo(self.full_name).overwritePartitions()
        self.empty(set(including) - set(observation.get["partitions"]))
        return observation.get["rows"]

    def empty(self, partitions: Collection[str]) -> None:
        """Truncate the given partitions."""
        for partition in sorted(partitions):
            nulls = ", ".join(
                "NULL" for name in self.columns() if name != self.partition_column
            )
            self._sql(
                f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION (`{self.partition_column}` = :partition) "
                f"SELECT {nulls} WHERE false",
                partition=partition,
            )

    def location(self) -> str:
        """Return the table's storage location."""
        details = self._sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:table)").collect()
        return {name: value for name, value, _ in details}["Location"]

    def properties(self) -> dict[str, str]:
        """Return the table properties from the catalog."""
        return dict(self._sql("SHOW TBLPROPERTIES IDENTIFIER(:table)").collect())

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Set table properties atomically, in a single catalog update."""
        keys = {f"key{index}": key for index, key in enumerate(properties)}
        values = {
            f"value{index}": value for index, value in enumerate(properties.values())
        }
        assignments = ", ".join(
            f":{key} = :{value}" for key, value in zip(keys, values, strict=True)
        )
        self._sql(
            f"ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES ({assignments})",
            **keys,
            **values,
        )

    def _sql(self, statement: str, **params: str) -> DataFrame:
        return self.spark.sql(statement, {"table": self.full_name, **params})

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df

    def _for_writing(self, df: DataFrame, observation: Observation) -> DataFrame:
        df = self._as_stored(df)
        columns = self.columns()
        if mismatched_columns := set(columns) ^ set(df.columns):
            raise ValueError(
                f"{self.full_name} and the new rows differ in {', '.join(sorted(mismatched_columns))}"
            )
        metrics = [count("*").alias("rows")]
        if self.partition_column:
            # Rebalance to avoid small files while still splitting a large partition across several tasks.
            df = df.hint("rebalance", self.partition_column)
            metrics.append(collect_set(self.partition_column).alias("partitions"))
        return df.select(*columns).observe(observation, *metrics)

    def _require_dynamic_overwrite(self) -> None:
        """Require partitioning and dynamic overwrite mode, without which Spark would overwrite the whole table."""
        mode = self.properties().get("option.partitionOverwriteMode", "")
        if not self.partition_column or mode.lower() != "dynamic":
            raise ValueError(
                f"{self.full_name} is not set up for replacing single partitions"
            )
