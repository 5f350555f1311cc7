"""Warehouse tables for analyst queries, backed by the Spark catalog or a JDBC database."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registry_mart.schemas import WAREHOUSE_SCHEMA
from registry_mart.session import overridden
from registry_mart.sources import filesystem
from registry_mart.workspace import create_scratch_dir

LOAD_MODES = ("append", "overwrite")


@dataclass(frozen=True)
class CatalogTable:
    """A named table in the session's catalog."""

    name: str

    def create(
        self, spark: SparkSession, location: str | None = None
    ) -> "CatalogTable":
        """Create an empty Parquet table if it does not already exist."""
        if not spark.catalog.tableExists(self.name):
            path = location and filesystem.qualify_path(spark, location)
            spark.catalog.createTable(
                self.name, path, "parquet", StructType.fromDDL(WAREHOUSE_SCHEMA)
            )
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def write(self, rows: DataFrame, mode: str) -> None:
        # Dynamic overwrite would leave stale partitions for states that are absent from the new data.
        with overridden(
            rows.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "static"}
        ):
            rows.write.insertInto(self.name, overwrite=mode == "overwrite")


@dataclass(frozen=True)
class JdbcTable:
    """A table in an external database. Writes use at most ``connections`` concurrent connections."""

    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.name, properties=dict(self.properties))

    def write(self, rows: DataFrame, mode: str) -> None:
        """Write the rows and raise if the table's final row count is not as expected.

        Each task commits independently, so a retried task can insert duplicates.
        """
        expected_count = rows.count() + (
            self._count(rows.sparkSession) if mode == "append" else 0
        )
        # Truncate instead of dropping the table to preserve its definition and grants.
        options = {
            "truncate": "true",
            "batchsize": "10000",
            "numPartitions": str(self.connections),
        }
        rows.write.jdbc(self.url, self.name, mode, {**options, **self.properties})
        actual_count = self._count(rows.sparkSession)
        if actual_count != expected_count:
            raise RuntimeError(
                f"{self.name} has {actual_count} rows after the load, but should have {expected_count}"
            )

    def _count(self, spark: SparkSession) -> int:
        count_query = replace(
            self, name=f"(SELECT COUNT(*) AS n FROM {self.name}) counted"
        )
        return int(count_query.read(spark).first()[0])


WarehouseTable = CatalogTable | JdbcTable


def create_temp_warehouse_table(spark: SparkSession) -> CatalogTable:
    """Create an empty warehouse table in a scratch directory for a dry run of a load."""
    table = CatalogTable(f"vehicle_demographics_{uuid.uuid4().hex}")
    return table.create(spark, create_scratch_dir(spark, "warehouse"))


def load_to_warehouse(
    df: DataFrame, target: WarehouseTable, mode: str = "append"
) -> None:
    """Load rows into an existing table, matching columns by name and dropping extra columns.

    ``overwrite`` is atomic only if the table format supports it. With plain Parquet or JDBC, a load
    that fails partway leaves the table incomplete until the load is rerun.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"The load mode is one of {LOAD_MODES}, not {mode!r}")
    target.write(conform_to_table_schema(df, target), mode)


def conform_to_table_schema(df: DataFrame, target: WarehouseTable) -> DataFrame:
    """Select, reorder and cast columns to match the target table's schema."""
    schema = target.read(df.sparkSession).schema
    source_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in schema.names if name.lower() not in source_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{target.name} needs the columns {missing_columns}, which the data lacks"
        )
    return df.select(
        *(
            F.col(column.name).cast(column.dataType).alias(column.name)
            for column in schema
        )
    )
