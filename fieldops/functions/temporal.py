"""Date and time expressions.

Opening times are wall-clock timestamps without a time zone, so their calendar date and time
of day are read as written.  Edit and observation times are instants; their day is the UTC
calendar date, computed from epoch microseconds so that the session time zone never shifts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def opened_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp; NULL stays NULL."""
    return F.to_date(_col(ts))


def _written(ts: Column | str) -> Column:
    """A wall-clock timestamp as ``yyyy-MM-dd HH:mm:ss.ffffff``.

    ``date_format`` would go through the session time zone, where some wall-clock times don't exist.
    """
    text = _col(ts).cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def opened_time(ts: Column | str) -> Column:
    """Time of day of a wall-clock timestamp as text (``08:05:00.120999`` -> ``08:05:00.120``)."""
    return F.substring(_written(ts), 12, 12)


def timestamp_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, then ``.`` and six fraction digits only when the fraction is not zero."""
    text = _written(ts)
    return F.when(F.endswith(text, F.lit(".000000")), F.substring(text, 1, 19)).otherwise(text)


def _floor_to(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date((_floor_to(micros, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int"))


def utc_second(ts: Column | str) -> Column:
    """An instant truncated to the whole second."""
    return F.timestamp_micros(_floor_to(F.unix_micros(_col(ts)), MICROS_PER_SECOND))


def opening(day: Column | str = "data_abertura_os", time: Column | str = "hora_abertura_os") -> Column:
    """The wall-clock opening time of a worklist row, from its date and its time as text."""
    return F.concat(_col(day).cast("string"), F.lit(" "), _col(time)).cast("timestamp_ntz")
