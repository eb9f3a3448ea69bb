"""Referential checks: do a table's keys find their parent rows?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_reference(
    child: DataFrame, table_name: str, column: str, parent: DataFrame, parent_column: str, key: Column | None = None
) -> DataFrame:
    """One row on the reference ``column`` of ``child`` to ``parent_column``: the rows, those
    without a value, those whose value no parent row has, and how many such values there
    are. ``key`` is what is looked up, where it is not the whole value. Rows are counted
    per key before the join, so a frequent key is one row of it."""
    counted = child.groupBy((F.col(column) if key is None else key).cast("string").alias("key")).agg(F.count("*").alias("n"))
    known = parent.select(F.col(parent_column).cast("string").alias("key")).distinct().withColumn("known", F.lit(True))
    missing = F.col("key").isNotNull() & F.col("known").isNull()

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    return counted.join(known, "key", "left").agg(
        total(F.lit(True)).alias("row_count"),
        total(F.col("key").isNull()).alias("null_rows"),
        total(missing).alias("orphan_rows"),
        F.count_if(missing).alias("orphan_keys"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "*")
