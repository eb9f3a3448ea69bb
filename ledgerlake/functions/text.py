"""Text renderings used when values leave Spark as CSV.

Spark's CSV writer prints doubles in scientific notation, cuts timestamps to
milliseconds and puts a ``T`` in them. Exports therefore render every value to text
first, with these functions, and write strings only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def decimal_text(col: Column) -> Column:
    """Plain text of a decimal: sign, integer digits, '.', fraction digits without
    trailing zeros but at least one (``0.0``, ``4521870093.25``, ``-5.0``)."""
    size = F.abs(col)
    # A number from 1 to 2 never prints in scientific notation, whatever the session's mode.
    fraction = F.regexp_replace(F.substring((size % 1 + 1).cast("string"), 3, 38), "0+$", "")
    return F.concat(
        F.when(col < 0, F.lit("-")).otherwise(F.lit("")),
        F.floor(size).cast("string"),
        F.lit("."),
        F.when(fraction == "", F.lit("0")).otherwise(fraction),
    )


def double_text(col: Column) -> Column:
    """Plain text of a double, through an exact decimal of 18 fraction digits."""
    return decimal_text(col.cast(T.DecimalType(38, 18)))


def timestamp_text(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff`` of a timestamp without time zone."""
    plain = col.cast(T.TimestampNTZType()).cast("string")
    whole = F.regexp_extract(plain, r"^([^.]*)", 1)
    fraction = F.regexp_extract(plain, r"\.([0-9]+)$", 1)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(whole, F.lit("."), F.rpad(fraction, 6, "0"))
    )


def date_text(col: Column) -> Column:
    """ISO ``yyyy-MM-dd`` of a date."""
    return col.cast("string")


def value_text(col: Column, data_type: T.DataType) -> Column:
    """The export text of a column of the given type."""
    if isinstance(data_type, T.StringType):
        return col
    if isinstance(data_type, T.DecimalType):
        return decimal_text(col)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return double_text(col)
    if isinstance(data_type, T.TimestampNTZType):
        return timestamp_text(col)
    if isinstance(data_type, T.TimestampType):
        return timestamp_text(col.cast(T.TimestampNTZType()))
    if isinstance(data_type, T.DateType):
        return date_text(col)
    if isinstance(data_type, T.BooleanType):
        return F.when(col, F.lit("True")).when(~col, F.lit("False"))
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast("string")
    raise TypeError(f"no export text for type {data_type.simpleString()}")


def to_export_text(df: DataFrame) -> DataFrame:
    """Every column of ``df`` rendered as export text, names and order kept."""
    return df.select(*[value_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
