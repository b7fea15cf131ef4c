"""Reading typed cell values from text typed into the grid.

A value is readable as a column's type when, after trimming blanks:

* integral types: an optional sign and ASCII digits that fit the type;
* floating types: a decimal number without separators or exponent;
* timestamps: 'yyyy-MM-dd HH:mm:ss', read as UTC wall-clock time;
* booleans: true or false in any letter case;
* strings: anything, taken exactly as typed (untrimmed).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.time import parse_utc_timestamp

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING = (T.FloatType, T.DoubleType, T.DecimalType)


def read_text_as(text: Column, data_type: T.DataType) -> Column:
    """The typed value of ``text``, or null when it is not readable as ``data_type``."""
    if isinstance(data_type, T.StringType):
        return text
    trimmed = F.trim(text)
    if isinstance(data_type, INTEGRAL):
        return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast(data_type))
    if isinstance(data_type, FLOATING):
        return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast(data_type))
    if isinstance(data_type, T.TimestampType):
        return parse_utc_timestamp(trimmed)
    if isinstance(data_type, T.BooleanType):
        lowered = F.lower(trimmed)
        return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
    return trimmed.try_cast(data_type)


def readable_as(text: Column, data_type: T.DataType) -> Column:
    """True when ``text`` is null or reads as ``data_type``."""
    return text.isNull() | read_text_as(text, data_type).isNotNull()
