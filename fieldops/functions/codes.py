"""Integer coercion of the feeder (``primaria``) and box (``caixa``) codes.

Codes arrive as zero-padded text or as (possibly fractional) numbers.  They are stored as the
text of an integer.  Text that is not an optionally signed run of digits cannot be coerced and
fails the job, so that a bad code never reaches a snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# Doubles below this magnitude fit a 64-bit integer; larger ones are already whole numbers.
_LONG_SAFE = 9.0e18


def int_code_text(code: Column | str, data_type: T.DataType, name: str = "code") -> Column:
    """Integer text of a code column of the given type.

    Text: optional surrounding spaces and sign, then digits (``'07'`` -> ``'7'``); anything
    else raises.  Numbers: the fraction is dropped toward zero (3.9 -> ``'3'``); NULL and NaN
    give NULL.
    """
    c = F.col(code) if isinstance(code, str) else code
    if isinstance(data_type, T.StringType):
        valid = c.rlike(_INTEGER_TEXT)
        digits = F.regexp_extract(c, _INTEGER_TEXT, 1)
        return F.when(c.isNull(), F.lit(None).cast("string")).when(
            valid, digits.cast("decimal(38,0)").cast("string")
        ).otherwise(
            F.raise_error(F.concat(F.lit(f"{name} is not integer text: "), c)).cast("string")
        )
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return (
            F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
            .when(F.abs(c) < F.lit(_LONG_SAFE), c.cast("bigint").cast("string"))
            .otherwise(c.cast("decimal(38,0)").cast("string"))
        )
    return c.cast("decimal(38,0)").cast("string")
