"""Type tests and small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
DATETIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def q(name: str) -> Column:
    """A column by exact name, safe for dots and spaces in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGRAL_TYPES)


def is_datetime(dt: T.DataType) -> bool:
    return isinstance(dt, DATETIME_TYPES)


def is_string(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.CharType, T.VarcharType))


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric-typed columns in stored order (booleans excluded)."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType)]


def type_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in float and double columns into null, so NaN counts as missing everywhere."""
    cols = []
    changed = False
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            cols.append(F.nanvl(q(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
            changed = True
        else:
            cols.append(q(f.name))
    return df.select(*cols) if changed else df


def as_text(col: Column, dt: T.DataType) -> Column:
    """Values rendered as text: timestamps ISO, doubles in shortest round-trip form."""
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        ts = col.cast("timestamp_ntz")
        whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
        micros = F.date_format(ts, "SSSSSS")
        return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))
    if isinstance(dt, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    return col.cast("string")


def round_half_up(col: Column, digits: int) -> Column:
    """Round to ``digits`` places, half away from zero on the decimal value."""
    return F.round(col, digits)
