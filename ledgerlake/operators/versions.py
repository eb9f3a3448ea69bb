"""Versions of a table that is replaced at every load.

All versions live in a table of their own, ``<table>_versions``, one partition each. The
main table points at the partition that is current, so publishing and going back are one
step in the catalog and copy nothing, and readers see one whole version. Spark removes the
files of a version when its partition is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.schema import conform
from ledgerlake.operators.sinks import sql_text, table_exists

VERSION = "version"


class TableVersions:
    """The last ``keep`` versions of ``table``, an existing Parquet table without partitions.

    One process at a time may publish or restore. The rows that the table had before its first
    version stay in their own folder and are no version.
    """

    def __init__(self, spark: SparkSession, table: str, keep: int = 12):
        if keep < 1:
            raise ValueError("at least one version must be kept")
        self.spark, self.table, self.history, self.keep = spark, table, f"{table}_versions", keep
        if not table_exists(spark, self.history):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.table(table).schema.fields)
            spark.sql(f"CREATE TABLE {self.history} ({columns}, {VERSION} INT) USING parquet PARTITIONED BY ({VERSION})")

    def kept(self) -> list[int]:
        """The versions that can be restored, in order."""
        return sorted(int(row[0].split("=")[1]) for row in self.spark.sql(f"SHOW PARTITIONS {self.history}").collect())

    def _location(self, table: str) -> str:
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
        return described.first()["data_type"].rstrip("/")

    def current(self) -> int | None:
        """The version that the table shows, or None before the first."""
        folder = self._location(self.table).rsplit("/", 1)[1]
        return int(folder.split("=")[1]) if folder.startswith(f"{VERSION}=") else None

    def publish(self, df: DataFrame) -> int:
        """Replace the table's rows with those of ``df``, as a new version, and remove the
        versions past retention. A failed write changes nothing that readers see."""
        version = max([0, *self.kept()]) + 1
        rows = conform(df, self.spark.table(self.table).schema).withColumn(VERSION, F.lit(version))
        rows.write.insertInto(self.history)
        # A version without rows is one too.
        self.spark.sql(f"ALTER TABLE {self.history} ADD IF NOT EXISTS PARTITION ({VERSION} = {version})")
        self._show(version)
        for old in self.kept()[: -self.keep]:
            if old != version:
                self.spark.sql(f"ALTER TABLE {self.history} DROP PARTITION ({VERSION} = {old})")
        return version

    def restore(self, version: int) -> None:
        """Show another version that is still kept; no version is changed or removed."""
        if version not in self.kept():
            raise ValueError(f"version {version} of {self.table} is not kept")
        self._show(version)

    def _show(self, version: int) -> None:
        folder = f"{self._location(self.history)}/{VERSION}={version}"
        self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{sql_text(folder)}'")
        self.spark.catalog.refreshTable(self.table)

    def rows(self) -> DataFrame:
        """Every row of every kept version: version, is_current, and the table's columns."""
        current = F.coalesce(F.col(VERSION) == F.lit(self.current()), F.lit(False))
        return self.spark.table(self.history).select(VERSION, current.alias("is_current"), *self.spark.table(self.table).columns)
