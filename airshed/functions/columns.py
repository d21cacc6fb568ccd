"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "missing" in raw text exports (compared exactly,
# case-sensitive: a province may really be called "Nan").
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN", "nan")

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN replaced by null; other values unchanged."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def null_tokens(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """Text with exact missing-value tokens replaced by null; other text verbatim."""
    c = col_of(c)
    return F.when(~c.isin(*tokens), c)


def strip_ws(c: str | Column) -> Column:
    """Strip all leading and trailing white space, tabs, newlines and non-breaking spaces included."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def year_of(c: str | Column = "date_time") -> Column:
    return F.year(col_of(c)).cast("int")


def month_of(c: str | Column = "date_time") -> Column:
    return F.month(col_of(c)).cast("int")


def ym_of(c: str | Column = "date_time") -> Column:
    """Month partition value ``year * 100 + month`` of a timestamp."""
    return (F.year(col_of(c)) * 100 + F.month(col_of(c))).cast("int")


def epoch_to_ntz(c: str | Column) -> Column:
    """Epoch seconds to UTC wall-clock ``timestamp_ntz``, independent of the session zone."""
    return F.timestamp_add("SECOND", col_of(c), F.expr(_EPOCH_NTZ))


def epoch_to_local(c: str | Column, zone: str = "UTC") -> Column:
    """Epoch seconds to wall-clock time in ``zone`` (``timestamp_ntz``)."""
    utc = epoch_to_ntz(c)
    if zone == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def ntz_to_epoch(c: str | Column, zone: str = "UTC") -> Column:
    """Wall-clock time in ``zone`` to epoch seconds."""
    c = col_of(c)
    if zone != "UTC":
        c = F.convert_timezone(F.lit(zone), F.lit("UTC"), c)
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), c)


def load_time(value: _dt.datetime | None = None) -> _dt.datetime:
    """One load time per batch, cut to whole seconds; injectable for reruns."""
    value = value or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return value.replace(microsecond=0)


def ntz_literal(value: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of the wall-clock value, whatever the session zone.

    Built from ISO text: a Python ``datetime`` literal would be read as a
    zoned timestamp in the session zone and shift on the cast.
    """
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
