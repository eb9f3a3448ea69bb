"""Table and file sinks: append, create on first write, truncate, safe full refresh,
CSV export, and their JDBC forms.

A full refresh never empties a target before its new rows are known to be good:
the typed rows are written to a new folder first (so a missing file, a bad value or a
malformed record fails there), and only then does the catalog switch the table to it.
A table can so be refreshed from a plan that reads it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.catalog import PACKED, folder_exists, list_files, move_file, new_work_dir, remove_own_dir
from ledgerlake.functions.codepages import UTF8, canonical_encoding, encodable_in, to_latin1_stand_in
from ledgerlake.functions.text import to_export_text
from ledgerlake.operators.schema import conform


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def append_rows(df: DataFrame, table: str) -> None:
    """Add every row of ``df`` to the existing ``table``, binding columns by name."""
    spark = df.sparkSession
    conform(df, spark.table(table).schema).write.insertInto(table)


def create_or_append(df: DataFrame, table: str) -> bool:
    """Append to ``table``, creating it from ``df``'s columns and types if missing.
    Returns True when the table was created."""
    spark = df.sparkSession
    if table_exists(spark, table):
        append_rows(df, table)
        return False
    df.write.format("parquet").mode("append").saveAsTable(table)
    return True


def truncate_table(spark: SparkSession, table: str) -> None:
    """Remove every row of ``table`` and keep its definition."""
    spark.sql(f"TRUNCATE TABLE {table}")


def stage(df: DataFrame, staging_dir: str) -> int:
    """Write ``df`` to ``staging_dir`` as Parquet; returns the rows written."""
    counter = Observation("staged")
    df.observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(staging_dir, compression=PACKED)
    return int(counter.get["rows"])


def _is_partitioned(spark: SparkSession, table: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(table))


def _next_version(spark: SparkSession, table: str) -> str | None:
    """A new folder beside the table's own, on the same storage; None for tables that are
    partitioned or not stored as Parquet files."""
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if not described.get("Location") or (described.get("Provider") or "").lower() != "parquet" or _is_partitioned(spark, table):
        return None
    first = re.sub(r"-v[0-9a-f]{12}(/part=[0-9]+)?\Z", "", described["Location"].rstrip("/"))
    return f"{first}-v{uuid.uuid4().hex[:12]}"


def replace_rows(df: DataFrame, table: str) -> int:
    """Make ``table`` hold exactly the rows of ``df``, typed to it; returns their number.

    The rows are written to a new folder, then the catalog switches the table to it in
    one step: readers, and runs that stop at any point, find all old rows or all new
    ones. The folder of the old rows stays for readers that still use it and is left to
    the storage's retention rules. Tables that cannot be switched are overwritten from a
    staged copy instead.
    """
    spark = df.sparkSession
    folder = _next_version(spark, table)
    written = folder or new_work_dir(spark, "stage")
    try:
        rows = stage(df, written)
    except Exception:
        remove_own_dir(spark, written)
        raise
    if folder:
        _switch(spark, table, folder)
        return rows
    try:
        spark.read.schema(spark.table(table).schema).parquet(written).write.insertInto(table, overwrite=True)
    finally:
        remove_own_dir(spark, written)
    return rows


def _switch(spark: SparkSession, table: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{sql_text(folder)}'")
    spark.catalog.refreshTable(table)


def stage_replacements(df: DataFrame, table: str, part: str) -> Callable[[int], None]:
    """Write several later contents of ``table`` in one job: the rows of ``df``, typed to it, by
    the number in their column ``part``. The function returned makes the table hold exactly
    the rows of one number, in one step as ``replace_rows`` does."""
    spark, schema = df.sparkSession, df.drop(part).schema
    folder = _next_version(spark, table)
    written = folder or new_work_dir(spark, "stage")
    rows = df.withColumn("part", F.col(part)).select("part", *schema.names)
    rows.hint("rebalance", "part").write.mode("errorifexists").partitionBy("part").parquet(written, compression=PACKED)

    def publish(number: int) -> None:
        if not folder_exists(spark, f"{written}/part={number}"):
            replace_rows(spark.createDataFrame([], schema), table)
        elif folder:
            _switch(spark, table, f"{folder}/part={number}")
        else:
            replace_rows(spark.read.schema(schema).parquet(f"{written}/part={number}"), table)

    return publish


def sql_text(text: str) -> str:
    """``text`` for use between single quotes in SQL."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def full_refresh(df: DataFrame, table: str) -> int:
    """Make ``table`` hold exactly the rows of ``df``, cast to the table's types; if
    anything fails the table keeps its previous rows. Returns the rows written."""
    return replace_rows(conform(df, df.sparkSession.table(table).schema), table)


def create_or_refresh(df: DataFrame, table: str) -> None:
    """Make ``table`` hold exactly the rows of ``df``, created from its columns if missing."""
    if table_exists(df.sparkSession, table):
        full_refresh(df, table)
    else:
        df.write.format("parquet").saveAsTable(table)


def _writer(text: DataFrame, sep: str, encoding: str):
    enc = canonical_encoding(encoding)
    if enc != UTF8:
        checked = []
        for c in text.columns:
            col = F.col(f"`{c}`")
            checked.append(
                F.when(~encodable_in(col, enc), F.raise_error(F.lit(f"column {c} has text outside {enc}")))
                .otherwise(to_latin1_stand_in(col, enc))
                .alias(to_latin1_stand_in_name(c, enc))
            )
        text = text.select(*checked)
    return text.write.options(**_csv_options(sep, enc))


def _writer_keep(text: DataFrame, sep: str, encoding: str, key: str):
    data = [c for c in text.columns if c != key]
    enc = canonical_encoding(encoding)
    if enc != UTF8:
        cols = [
            F.when(~encodable_in(F.col(f"`{c}`"), enc), F.raise_error(F.lit(f"column {c} has text outside {enc}")))
            .otherwise(to_latin1_stand_in(F.col(f"`{c}`"), enc))
            .alias(to_latin1_stand_in_name(c, enc))
            for c in data
        ]
        text = text.select(*cols, F.col(key))
    return text.write.options(**_csv_options(sep, enc))


def _csv_options(sep: str, enc: str) -> dict:
    return dict(
        header=True,
        sep=sep,
        quote='"',
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        nullValue="",
        lineSep="\n",
        encoding="UTF-8" if enc == UTF8 else "ISO-8859-1",
    )


def to_latin1_stand_in_name(name: str, encoding: str) -> str:
    """A header name re-spelt so an ISO-8859-1 writer emits its code-page bytes."""
    return name.encode(encoding).decode("latin-1")


def export_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    encoding: str = UTF8,
    single_file_name: str | None = None,
    split_by: str | None = None,
    compression: str | None = None,
) -> int:
    """Write ``df`` as CSV with a header, exact text and full-precision values.

    ``split_by`` names a column whose each value gets its own file (in a
    ``<column>=<value>`` sub-folder); the column stays in the files' records.

    ``compression`` (such as ``gzip``) packs the part files of a folder; loads read them as they are.

    Without ``single_file_name`` the output is a folder of part files, each with a
    header line, replacing any earlier folder at ``path``. With it, ``path`` is a
    folder that receives exactly one file of that name (replacing an earlier one);
    the rows then pass through one writing task, which suits bounded marts.
    Returns the rows written.
    """
    counter = Observation("exported")
    text, rows = to_export_text(df), F.count(F.lit(1)).alias("rows")
    # Rows are counted after the shuffle: Spark leaves out what lies before one without rows.
    if split_by is not None:
        key = f"{split_by}_part"
        keyed = text.withColumn(key, F.col(f"`{split_by}`")).repartition(F.col(key)).observe(counter, rows)
        _writer_keep(keyed, sep, encoding, key).mode("overwrite").partitionBy(key).csv(path)
        return int(counter.get["rows"])
    if single_file_name is None:
        _writer(text.observe(counter, rows), sep, encoding).mode("overwrite").csv(path, compression=compression)
        return int(counter.get["rows"])
    spark = df.sparkSession
    scratch = f"{path.rstrip('/')}/_export-{uuid.uuid4().hex[:12]}"
    try:
        _writer(text.repartition(1).observe(counter, rows), sep, encoding).mode("errorifexists").csv(scratch)
        parts = list_files(spark, scratch, ".csv")
        if len(parts) != 1:
            raise IOError(f"expected one part file in {scratch}, found {len(parts)}")
        move_file(spark, parts[0], f"{path.rstrip('/')}/{single_file_name}")
    finally:
        remove_own_dir(spark, scratch)
    return int(counter.get["rows"])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    slice_column: str | None = None,
    slices: int = 1,
) -> DataFrame:
    """Read a whole database table, in ``slices`` parallel range queries over
    ``slice_column`` (numeric or date). Spark's JDBC source adds ``OR col IS NULL``
    to the first slice, so rows with a null slice value are read exactly once."""
    props = dict(properties or {})
    if not slice_column or slices <= 1:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({slice_column}) AS lo, MAX({slice_column}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds["lo"], bounds["hi"]
    return (
        spark.read.format("jdbc")
        .options(**props)
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", slice_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi))
        .option("numPartitions", str(slices))
        .load()
    )


def jdbc_full_refresh(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    staging_dir: str | None = None,
) -> int:
    """Empty and refill a database table, keeping its column definitions.

    The rows are typed to the table's columns and staged first, so a bad value
    leaves the database table untouched; the table is truncated, never dropped.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    schema = spark.read.jdbc(url, table, properties=props).schema
    staged = staging_dir or new_work_dir(spark, "stage")
    try:
        rows = stage(conform(df, schema), staged)
        (
            spark.read.schema(schema).parquet(staged).write.mode("overwrite")
            .option("truncate", "true")
            .jdbc(url, table, properties=props)
        )
    finally:
        remove_own_dir(spark, staged)
    return rows
