"""Column expressions used by the worklist jobs.  All but the signal parser run in the JVM."""

from fieldops.functions.codes import int_code_text
from fieldops.functions.logins import is_blank, synthesize_login
from fieldops.functions.signal import parse_signal_reply
from fieldops.functions.temporal import (
    opened_date,
    opened_time,
    timestamp_text,
    utc_date,
    utc_second,
)

__all__ = [
    "int_code_text",
    "is_blank",
    "opened_date",
    "opened_time",
    "parse_signal_reply",
    "synthesize_login",
    "timestamp_text",
    "utc_date",
    "utc_second",
]
