"""The run log: an append-only table of run events, and the views read from it.

Every job run writes a ``start`` event when it begins and an ``end`` event with a
status (``success`` or ``failed``), an end message and the rows it wrote. Events are
only ever appended, so the log works on any table format and never needs an
``UPDATE``; a run that stops without an end simply stays unfinished. The views
rebuild one row per run with a single ``groupBy(run_id)``: a run is a run id with a
start event, and its end is its latest end event by time.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("message", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)
START, END = "start", "end"
SUCCESS, FAILED = "success", "failed"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class RunLog:
    """The event table ``table``, created on first use."""

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        clock: Callable[[], datetime] = utc_now,
        new_id: Callable[[], str] = lambda: str(uuid.uuid4()),
    ):
        self.spark, self.table, self.clock, self.new_id = spark, table, clock, new_id
        if not spark.catalog.tableExists(table):
            spark.createDataFrame([], EVENT_SCHEMA).write.format("parquet").saveAsTable(table)

    def events(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, events: DataFrame) -> None:
        """Append event rows (columns of ``EVENT_SCHEMA``, bound by name)."""
        events.select(*[F.col(f.name).cast(f.dataType) for f in EVENT_SCHEMA.fields]).write.insertInto(self.table)

    def record_starts(self, starts: DataFrame) -> None:
        """Record run starts from a frame of ``run_id, job, ts, message``."""
        self.append(
            starts.select(
                "run_id", "job", F.lit(START).alias("phase"), "ts", "message",
                F.lit(None).cast("string").alias("status"), F.lit(None).cast("bigint").alias("row_count"),
            )
        )

    def record_ends(self, ends: DataFrame) -> None:
        """Record run ends from a frame of ``run_id, job, ts, message, status, row_count``."""
        self.append(ends.select("run_id", "job", F.lit(END).alias("phase"), "ts", "message", "status", "row_count"))

    def _one(self, row: tuple) -> None:
        self.append(self.spark.createDataFrame([row], EVENT_SCHEMA))

    def start(self, job: str, message: str, run_id: str | None = None, ts: datetime | None = None) -> str:
        run_id = run_id or self.new_id()
        self._one((run_id, job, START, ts or self.clock(), message, None, None))
        return run_id

    def end(
        self,
        run_id: str,
        job: str,
        status: str,
        message: str,
        row_count: int | None = None,
        ts: datetime | None = None,
    ) -> None:
        if status not in (SUCCESS, FAILED):
            raise ValueError(f"status must be {SUCCESS!r} or {FAILED!r}")
        self._one((run_id, job, END, ts or self.clock(), message, status, row_count if status == SUCCESS else None))


@dataclass
class RunHandle:
    """What a job reports back to its run record."""

    run_id: str
    rows: int | None = None
    notes: list[str] = field(default_factory=list)


@contextlib.contextmanager
def logged_run(log: RunLog, job: str, start_message: str, end_message: str, failed_message: str | None = None) -> Iterator[RunHandle]:
    """Record a start, run the body, then record success with ``handle.rows`` or,
    if the body raises, a failed end, and re-raise."""
    handle = RunHandle(log.start(job, start_message))
    try:
        yield handle
    except BaseException:
        log.end(handle.run_id, job, FAILED, failed_message or f"{job} failed")
        raise
    log.end(handle.run_id, job, SUCCESS, end_message, handle.rows)


def _latest(value: Column, ts: Column, phase: str) -> Column:
    return F.max_by(value, F.when(F.col("phase") == phase, ts))


def _earliest(value: Column, ts: Column, phase: str) -> Column:
    return F.min_by(value, F.when(F.col("phase") == phase, ts))


def runs(events: DataFrame) -> DataFrame:
    """One row per run: run_id, job, start_time, end_time, status, row_count,
    end_message, start_message. End columns are null for unfinished runs."""
    ts = F.col("ts")
    per_run = events.groupBy("run_id").agg(
        F.max(F.col("phase") == START).alias("has_start"),
        F.max(F.col("phase") == END).alias("has_end"),
        _earliest(F.col("job"), ts, START).alias("job"),
        F.min(F.when(F.col("phase") == START, ts)).alias("start_time"),
        _earliest(F.col("message"), ts, START).alias("start_message"),
        F.max(F.when(F.col("phase") == END, ts)).alias("end_time"),
        _latest(F.col("status"), ts, END).alias("status"),
        _latest(F.col("row_count"), ts, END).alias("row_count"),
        _latest(F.col("message"), ts, END).alias("end_message"),
    )
    return per_run.where("has_start").select(
        "run_id", "job", "start_time", "end_time", "status", "row_count", "end_message", "start_message"
    )


def load_log_view(events: DataFrame, jobs: tuple[str, ...] = ("load_data",)) -> DataFrame:
    """The load log layout: log_id, start_time, end_time (successful ends only), message."""
    r = runs(events).where(F.col("job").isin(list(jobs)))
    ok = F.col("status") == SUCCESS
    return r.select(
        F.col("run_id").alias("log_id"),
        "start_time",
        F.when(ok, F.col("end_time")).alias("end_time"),
        F.col("start_message").alias("message"),
    )


def export_import_log_view(events: DataFrame, jobs: tuple[str, ...] = ("export_data", "import_data")) -> DataFrame:
    """The export-import log layout: log_id, start_time, end_time, start_message,
    end_message (end columns for successful ends only)."""
    r = runs(events).where(F.col("job").isin(list(jobs)))
    ok = F.col("status") == SUCCESS
    return r.select(
        F.col("run_id").alias("log_id"),
        "start_time",
        F.when(ok, F.col("end_time")).alias("end_time"),
        "start_message",
        F.when(ok, F.col("end_message")).alias("end_message"),
    )


def unfinished_runs(events: DataFrame) -> DataFrame:
    """Runs with a start event and no end event: run_id, job, start_time."""
    return runs(events).where(F.col("end_time").isNull()).select("run_id", "job", "start_time")


def run_stats_by_job(events: DataFrame) -> DataFrame:
    """Per job: runs, succeeded, failed, unfinished, rows_written, mean_seconds."""
    r = runs(events)
    ok = F.col("status") == SUCCESS
    micros = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time"))
    return r.groupBy("job").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count_if(F.col("end_time").isNull()).alias("unfinished"),
        F.coalesce(F.sum(F.when(ok, F.col("row_count"))), F.lit(0)).cast("bigint").alias("rows_written"),
        F.sum(F.when(ok, micros)).alias("_micros"),
    ).select(
        "job", "runs", "succeeded", "failed", "unfinished", "rows_written",
        (F.try_divide(F.col("_micros").cast("double"), F.col("succeeded")) / F.lit(1e6)).alias("mean_seconds"),
    )
