"""Deal extract files appended to ``rd.deal_info`` as they arrive in a folder.

The folder is read as a file stream: the stream's checkpoint records which files
each micro-batch took, so every file is taken exactly once across stops and
restarts, and files that arrive late are taken like any other. Each micro-batch
parses its files with the same record scanner as the batch loads and writes its
typed rows to its own ``batch_<id>`` folder under the table, replacing that folder
if the batch is run again after a failure. The table reads its folder recursively,
so a replayed batch never adds its rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.catalog import qualified
from ledgerlake.functions.nulls import normalize_null_tokens
from ledgerlake.operators.schema import conform
from ledgerlake.plans.extracts import DEAL_INFO_SPEC, bind_text, require_clean
from ledgerlake.schemas import DEAL_INFO
from ledgerlake.sources.lines import positioned_lines
from ledgerlake.sources.records import scan_records


def create_stream_target(spark: SparkSession, table: str, location: str) -> None:
    """Create the deal table over ``location`` (read recursively) if missing. A table
    that reads another folder is refused, as it would never show the stream's rows."""
    if spark.catalog.tableExists(table):
        described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        found = described.get("Location") or ""
        if not found or qualified(spark, found) != qualified(spark, location):
            raise ValueError(f"{table} reads {found or 'no folder'}, not the stream's folder {location}")
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in DEAL_INFO.fields)
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'"
    )


def _batch_writer(table: str, location: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        scan = scan_records(positioned_lines(batch), DEAL_INFO_SPEC.dialect)
        text = normalize_null_tokens(bind_text(require_clean(scan), DEAL_INFO_SPEC.columns))
        typed = conform(text, DEAL_INFO)
        typed.write.mode("overwrite").parquet(f"{location.rstrip('/')}/batch_{batch_id:012d}")
        batch.sparkSession.catalog.refreshTable(table)

    return write


def start_deal_file_stream(
    spark: SparkSession,
    watch_dir: str,
    table: str,
    location: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start appending the deal files of ``watch_dir`` to ``table``.

    With ``available_now`` the query takes every file present and stops (a daily
    run); otherwise it keeps watching, triggering every ``processing_time``.
    """
    create_stream_target(spark, table, location)
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(watch_dir).select("value", "_metadata")
    writer = stream.writeStream.foreachBatch(_batch_writer(table, location)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
