"""Subscriber-login expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind: Unicode white space plus the four ASCII separator controls
# (file, group, record and unit separator) that text handling also treats as space.
_BLANK_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]*$"


def synthesize_login(account: Column | str, suffix: str) -> Column:
    """Account number in plain decimal followed by ``suffix``; a NULL account gives NULL."""
    c = F.col(account) if isinstance(account, str) else account
    return F.concat(c.cast("string"), F.lit(suffix))


def is_blank(login: Column | str) -> Column:
    """True for NULL, empty or all-white-space text; never NULL itself."""
    c = F.col(login) if isinstance(login, str) else login
    return c.isNull() | c.rlike(_BLANK_PATTERN)
