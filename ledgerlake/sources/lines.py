"""Extract files as positioned byte lines.

``read_lines`` turns files into the frame ``(file_name, line_no, line)`` where
``line`` holds the exact bytes of one physical line without its ``\\n``. The files
are read by Spark's text source, which splits large files across tasks and keeps
bytes as they are (only a leading UTF-8 byte-order mark is dropped). Line numbers
come from each split's position: rows are counted per split, the counts are
summed over earlier splits of the same file, and no task ever holds a whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ("file_name", "line_no", "line")


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files (paths, globs or folders) as ``(file_name, line_no, line)``.

    ``file_name`` is the file's full path. A missing path fails at once.
    """
    return positioned_lines(read_text(spark, paths))


def read_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The lines of files as the text source gives them, with its file metadata."""
    return spark.read.option("lineSep", "\n").text([paths] if isinstance(paths, str) else list(paths))


def positioned_lines(text: DataFrame) -> DataFrame:
    """Number the lines of a frame read by the text source (with its file metadata),
    e.g. a micro-batch of a file stream."""
    raw = text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").cast("binary").alias("line"),
    )
    splits = raw.groupBy("file_name", "split_start").agg(
        F.count(F.lit(1)).alias("split_lines"), F.min("seq").alias("split_seq")
    )
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    splits = splits.withColumn("lines_before", F.sum("split_lines").over(earlier) - F.col("split_lines"))
    return raw.join(F.broadcast(splits), ["file_name", "split_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("seq") - F.col("split_seq") + 1).alias("line_no"),
        "line",
    )
