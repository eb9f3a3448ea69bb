"""A run log whose many small writes can be merged while jobs go on writing to it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.runlog import EVENT_SCHEMA, RunLog
from ledgerlake.operators.sinks import table_exists
from ledgerlake.operators.versions import TableVersions

_WRITE = "write_id"
_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
_MOST_DROPPED_AT_ONCE = 500


class MergedRunLog(RunLog):
    """A run log with a partition of ``table`` for each write, and ``<table>_merged`` for the
    events of writes that were merged.

    A write fills a folder of its own and then becomes visible in one step, so jobs can write at
    the same time. Merged events keep the id of their write: readers leave out the writes that
    they find merged. So a merge that stops anywhere neither loses nor doubles an event.
    """

    def __init__(self, spark: SparkSession, table: str, **options):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields) + f", {_WRITE} STRING"
        self.merged = f"{table}_merged"
        if not table_exists(spark, table):
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({_WRITE})")
        if not table_exists(spark, self.merged):
            spark.sql(f"CREATE TABLE {self.merged} ({columns}) USING parquet")
        super().__init__(spark, table, **options)
        # Reads that began before the latest merge still find the one before.
        self._versions = TableVersions(spark, self.merged, keep=2)
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
        self._folder = described.first()["data_type"].rstrip("/")

    def append(self, events: DataFrame) -> None:
        write = uuid.uuid4().hex
        typed = events.select(*[F.col(f.name).cast(f.dataType) for f in EVENT_SCHEMA.fields])
        typed.write.parquet(f"{self._folder}/{_WRITE}={write}")
        self.spark.sql(f"ALTER TABLE {self.table} ADD PARTITION ({_WRITE} = '{write}')")

    def _merged_and_new(self) -> tuple[DataFrame, DataFrame]:
        # The merged events first: a write that is merged after this line still counts as new.
        self.spark.catalog.refreshTable(self.merged)
        merged = self.spark.table(self.merged)
        return merged, self.spark.table(self.table).join(merged.select(_WRITE).distinct(), _WRITE, "left_anti")

    def events(self) -> DataFrame:
        merged, new = self._merged_and_new()
        return merged.select(_COLUMNS).unionByName(new.select(_COLUMNS))

    def merge(self) -> bool:
        """Merge all events into as few files as their size needs; False if none are new. One
        process at a time may merge. The small files stay until :meth:`remove_merged`."""
        merged, new = self._merged_and_new()
        if new.isEmpty():
            return False
        self._versions.publish(merged.unionByName(new).hint("rebalance"))
        return True

    def remove_merged(self) -> int:
        """Remove the writes that are merged, also those that a stopped run left; returns their
        number. Call it when the reads that began before the merge have ended."""
        self.spark.catalog.refreshTable(self.merged)
        writes = self.spark.sql(f"SHOW PARTITIONS {self.table}").select(F.substring_index("partition", "=", -1).alias(_WRITE))
        done = [row[0] for row in writes.join(self.spark.table(self.merged), _WRITE, "left_semi").collect()]
        for i in range(0, len(done), _MOST_DROPPED_AT_ONCE):
            parts = ", ".join(f"PARTITION ({_WRITE} = '{write}')" for write in done[i : i + _MOST_DROPPED_AT_ONCE])
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS {parts}")
        return len(done)
