"""Extract files that bring the same records as an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeated_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """``(file_name, first_file_name, record_count)``: each file that holds the same records, equally
    often and in any order, as one of its kind with an earlier name; and the first such file.

    ``records`` has file_name, header and fields, ``files`` has file_name and kind. Fields are
    compared by name as exact text, and empty ones are like missing ones. A record's hashes do not
    depend on the order of its columns, and their sums not on the order of records, so each file comes
    down to one row without a sort. Files without records are alike.
    """
    named = F.arrays_zip(F.col("header").alias("name"), F.slice("fields", F.lit(1), F.size("header")).alias("value"))
    content = F.array_sort(F.filter(named, lambda f: f["value"].isNotNull()))
    both = records.select("file_name", *[F.xxhash64(F.lit(seed), content).cast("decimal(38,0)").alias(f"h{seed}") for seed in (1, 2)])
    sums = both.groupBy("file_name").agg(F.count("*").alias("n"), F.sum("h1").alias("h1"), F.sum("h2").alias("h2"))
    digests = files.select("file_name", "kind").join(sums, "file_name", "left").select("file_name", "kind", F.coalesce("n", F.lit(0)).alias("record_count"), "h1", "h2")
    alike = Window.partitionBy("kind", "record_count", "h1", "h2")
    first = digests.withColumn("first_file_name", F.min("file_name").over(alike))
    return first.where("file_name > first_file_name").select("file_name", "first_file_name", F.col("record_count").cast("bigint").alias("record_count"))
