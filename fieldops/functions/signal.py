"""Parsing of landed optical-signal replies.

A reply is ``{"result": {"onu_rx": .., "olt_rx": ..}}``.  Each level is kept as text exactly as
the service wrote it: a JSON number keeps its digits (``-20.50`` stays ``-20.50``), a JSON
string is its text, and an explicit JSON null is NULL.  A key absent from ``result`` gives
``N/A`` for that level; a failed reply (status not 200, no body, invalid JSON, ``result``
missing, null or not an object) gives ``N/A`` for both.

Spark's JSON readers normalise numbers (``-20.50`` becomes ``-20.5``), so the parse runs as an
Arrow-batched pandas UDF with a number hook that keeps the written text.  It is a small per-row
helper; the lookup itself is a join (see ``fieldops.plans.signals``).
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_AVAILABLE = "N/A"
SIGNAL_FIELDS = ("onu_rx", "olt_rx")
REPLY_SCHEMA = T.StructType(
    [T.StructField("onu_rx", T.StringType()), T.StructField("olt_rx", T.StringType())]
)


def _render(value: object) -> str | None:
    """A level as text: strings as they are, numbers as written, anything else as compact JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return _json_text(value)


def _json_text(value: object) -> str:
    if isinstance(value, _Number):
        return value.text
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, list):
        return "[" + ",".join(_json_text(v) for v in value) + "]"
    return "{" + ",".join(
        json.dumps(k, ensure_ascii=False) + ":" + _json_text(v) for k, v in value.items()
    ) + "}"


class _Number:
    """A JSON number kept as the text the service wrote."""

    __slots__ = ("text",)

    def __init__(self, text: str) -> None:
        self.text = text


def _reject(constant: str) -> object:
    """``NaN`` and ``Infinity`` are not JSON: a reply holding them is invalid."""
    raise ValueError(f"not JSON: {constant}")


def parse_reply(status: object, body: object) -> tuple[str | None, str | None]:
    """Both signal levels of one reply, following the rules in the module docstring."""
    failed = (NOT_AVAILABLE, NOT_AVAILABLE)
    if status is None or pd.isna(status) or int(status) != 200 or body is None:
        return failed
    try:
        doc = json.loads(body, parse_float=_Number, parse_int=_Number, parse_constant=_reject)
    except (ValueError, TypeError, RecursionError):  # the last for very deep nesting
        return failed
    if not isinstance(doc, dict):
        return failed
    result = doc.get("result")
    if not isinstance(result, dict):
        return failed
    try:
        return tuple(
            _storable(_render(result[key])) if key in result else NOT_AVAILABLE for key in SIGNAL_FIELDS
        )
    except RecursionError:
        return failed


def _storable(text: str | None) -> str | None:
    """The text with halves of character pairs, which UTF-8 can't hold, marked as unknown."""
    return text and text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


@F.pandas_udf(REPLY_SCHEMA)
def _parse_replies(status: pd.Series, body: pd.Series) -> pd.DataFrame:
    rows = [parse_reply(s, b) for s, b in zip(status.tolist(), body.tolist())]
    return pd.DataFrame(rows, columns=list(SIGNAL_FIELDS), dtype=object)


def parse_signal_reply(status: Column | str, body: Column | str) -> Column:
    """Struct ``(onu_rx, olt_rx)`` of one reply."""
    s = F.col(status) if isinstance(status, str) else status
    b = F.col(body) if isinstance(body, str) else body
    return _parse_replies(s, b)
