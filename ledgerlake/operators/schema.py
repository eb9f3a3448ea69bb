"""Binding frames to target schemas.

``conform`` is what a database does on ``INSERT``: columns bind by name, missing ones
are null, unknown ones are an error, and each value is cast to its column's type.
A value that cannot be cast fails the write (whatever the session's ANSI setting), as do
part of a date and an amount with more decimals than the column holds,
decimal text bound for an integer rounds half away from zero, and a
``varchar(n)`` column rejects longer text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VARCHAR_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def columns_of_type(df: DataFrame, type_name: str) -> list[str]:
    """Names of the columns whose type is ``type_name`` (e.g. ``'string'``), in order."""
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == type_name]


def select_columns_by_type(df: DataFrame, type_name: str = "string") -> DataFrame:
    """Only the columns of type ``type_name``, in the frame's order."""
    return df.select(*columns_of_type(df, type_name))


def _fail(message: str) -> Column:
    return F.raise_error(F.lit(message))


def plain_number(target: T.DataType) -> str | None:
    """A pattern of number texts, nearly all, that ``target`` surely holds as they stand."""
    if isinstance(target, T.LongType):
        return r"^[0-9]{1,18}\z"
    if isinstance(target, T.DecimalType) and 0 < target.scale < target.precision:
        return rf"^-?[0-9]{{1,{target.precision - target.scale}}}(\.[0-9]{{1,{target.scale}}})?\z"
    return None


def cast_strict(col: Column, source: T.DataType, target: T.DataType, name: str, strict: bool = True) -> Column:
    """Cast ``col`` to ``target``; raise when a non-null value does not convert
    (with ``strict=False`` such a value becomes null, for input already checked)."""
    if source == target:
        value = col
    elif isinstance(target, _INTEGRAL) and isinstance(source, (T.StringType, T.DecimalType, T.DoubleType, T.FloatType)):
        exact = col.try_cast(T.DecimalType(38, 18)) if not isinstance(source, T.DecimalType) else col
        value = F.round(exact, 0).try_cast(target)
        if isinstance(source, T.StringType):
            # Plain whole numbers, nearly all, need no decimals.
            value = F.when(col.rlike(r"^[0-9]{1,18}\z"), col.try_cast("bigint").try_cast(target)).otherwise(value)
    elif isinstance(target, T.StringType):
        value = col.cast(T.StringType())
    elif isinstance(target, T.DateType) and isinstance(source, T.StringType):
        # A plain cast reads ``2018`` as its first day and drops what follows a date.
        value = F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), col.try_cast(target))
    elif isinstance(target, T.DecimalType) and isinstance(source, T.StringType):
        value = col.try_cast(target)
        exact = col.try_cast(T.DecimalType(38, min(target.scale + 10, 38 - target.precision + target.scale)))
        value = F.when(value == exact, value)
        if plain_number(target):
            # One conversion instead of three.
            value = F.when(col.rlike(plain_number(target)), col.try_cast(target)).otherwise(value)
    else:
        value = col.try_cast(target)
    if not strict or source == target or isinstance(target, T.StringType):
        return value
    return F.when(
        col.isNotNull() & value.isNull(),
        _fail(f"value of column {name} cannot be cast to {target.simpleString()}").cast(target),
    ).otherwise(value)


def conform(df: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    """``df`` bound to ``schema`` by column name, in the schema's order.

    ``strict=False`` skips the per-value cast check, for rows whose casts were
    already verified (see the loaders)."""
    source = {f.name: f for f in df.schema.fields}
    known = {f.name for f in schema.fields}
    unknown = [name for name in source if name not in known]
    if unknown:
        raise ValueError(f"columns not in the target schema: {unknown}")
    out = []
    for field in schema.fields:
        if field.name not in source:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = cast_strict(F.col(f"`{field.name}`"), source[field.name].dataType, field.dataType, field.name, strict)
        limit = _varchar_limit(field)
        if limit is not None:
            value = F.when(
                F.length(value) > limit, _fail(f"value of column {field.name} exceeds varchar({limit})").cast("string")
            ).otherwise(value)
        out.append(value.alias(field.name))
    return df.select(*out)


def misfits(df: DataFrame, field: T.StructField) -> Column:
    """True where :func:`conform` would refuse the value that ``df`` has for ``field``."""
    col, source = F.col(f"`{field.name}`"), df.schema[field.name].dataType
    value = cast_strict(col, source, field.dataType, field.name, strict=False)
    limit = _varchar_limit(field)
    return col.isNotNull() & (value.isNull() | (F.length(value) > limit if limit is not None else F.lit(False)))


def _varchar_limit(field: T.StructField) -> int | None:
    spec = (field.metadata or {}).get(_VARCHAR_KEY, "")
    if spec.startswith("varchar(") or spec.startswith("char("):
        return int(spec[spec.index("(") + 1 : -1])
    return None
