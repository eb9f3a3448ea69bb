"""Runs of one job that were open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.catalog import staged
from ledgerlake.operators.runlog import END, START


def overlapping_runs(events: DataFrame) -> DataFrame:
    """``(job, run_id, start_time, end_time, finished_overlaps, unfinished_overlaps)``: each run that
    was open together with another of its job, and how many of those ended and did not.

    A run begins at its earliest start and ends at its latest end from then on; without one it
    stays open. Runs that only touch do not overlap. Runs are not paired: those open with
    a run are all that began before it ended, less all that ended by the time it began. These
    counts run over days first and then within each day.
    """
    begun = F.min(F.when(F.col("phase") == START, F.col("ts")))
    ends = F.collect_set(F.when(F.col("phase") == END, F.col("ts")))
    found = events.groupBy("job", "run_id").agg(begun.alias("start_time"), F.array_max(ends).alias("last"))
    end_time = F.when(F.col("last") >= F.col("start_time"), F.col("last"))
    runs = staged(found.where("start_time IS NOT NULL").select("job", "run_id", "start_time", end_time.alias("end_time")), "runs")

    finished = F.col("end_time").isNotNull()
    point = lambda time, is_start, ended, began, open_: F.struct(
        time.alias("time"), F.lit(is_start).alias("is_start"),
        ended.cast("int").alias("ended"), began.cast("int").alias("began"), open_.cast("int").alias("left_open"),
    )
    no = F.lit(False)
    # At equal times ends come first: a start sees them, and they do not see starts.
    points = runs.select("job", "run_id", F.explode(F.array(
        point(F.col("end_time"), 0, finished, no, no), point(F.col("start_time"), 1, no, finished, ~finished)
    )).alias("p")).select("job", "run_id", "p.*", F.to_date("p.time").alias("day")).where("time IS NOT NULL")
    counts = ("ended", "began", "left_open")
    days = points.groupBy("job", "day").agg(*[F.sum(c).alias(c) for c in counts])
    earlier = Window.partitionBy("job").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("job", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in counts])
    so_far = Window.partitionBy("job", "day").orderBy("time", "is_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = points.select("job", "day", "run_id", "is_start", *[F.sum(c).over(so_far).alias(c) for c in counts]).join(days, ["job", "day"])
    at = lambda is_start, c: F.max(F.when(F.col("is_start") == is_start, F.col(c) + F.col(f"{c}_earlier"))).alias(c)
    seen = swept.groupBy("job", "run_id").agg(at(1, "ended"), at(0, "began"), at(0, "left_open"))

    totals = runs.groupBy("job").agg(F.count("end_time").alias("all_finished"), F.count_if(~finished).alias("all_open"))
    at_once = Window.partitionBy("job", "start_time", "end_time")
    took_time = ~F.col("end_time").eqNullSafe(F.col("start_time"))
    # A run without duration counts itself, and others at its moment, as ended before it began.
    moments = F.when(took_time, 0).otherwise(F.count("*").over(at_once))
    began_before = F.when(finished, F.col("began")).otherwise(F.col("all_finished"))
    open_before = F.when(finished, F.col("left_open")).otherwise(F.col("all_open") - 1)
    itself = F.when(finished & took_time, 1).otherwise(0)
    return (
        runs.withColumn("moments", moments).join(seen, ["job", "run_id"]).join(totals, "job")
        .select(
            "job", "run_id", "start_time", "end_time",
            (began_before - F.col("ended") + F.col("moments") - itself).cast("bigint").alias("finished_overlaps"),
            open_before.cast("bigint").alias("unfinished_overlaps"),
        )
        .where("finished_overlaps + unfinished_overlaps > 0")
    )
