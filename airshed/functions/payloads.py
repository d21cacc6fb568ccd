"""Parsing and validating landed API payload bodies.

A body is parsed once, on executors, with Spark's JSON reader.  The typed
parse both extracts readings and flags any body whose values do not match the
declared types; only the (rare) flagged bodies are parsed again to tell why.

A loadable body is one JSON object whose ``list`` is an array of objects,
where ``dt`` and ``main.aqi`` are integers when present and every component is
a number or null.  Unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.schemas import PAYLOAD_READING

_CORRUPT = "_corrupt_body"

# ``allow...``: Spark's reader takes single quotes and bare or quoted NaN unless told otherwise.
_OPTS = {
    "columnNameOfCorruptRecord": _CORRUPT,
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Epoch seconds of the years 1 to 9999, the range of timestamps.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799

# Quarantine reasons, in the order they are tested.
HTTP_ERROR, NOT_JSON, NO_LIST, BAD_VALUE = "http_error", "not_json", "no_list", "bad_value"


def _parse(body: Column, list_type: T.DataType) -> Column:
    """``list`` of the body read as ``list_type``, and a marker when the body is not one JSON object of that form.

    The reader stops after the first value, so the body is read as the only
    element of an array: text after the object, or a second object, then shows.
    """
    schema = T.StructType(
        [
            T.StructField("bodies", T.ArrayType(T.StructType([T.StructField("list", list_type)]))),
            T.StructField(_CORRUPT, T.StringType()),
        ]
    )
    read = F.from_json(F.concat(F.lit('{"bodies":['), body, F.lit("]}")), schema, _OPTS)

    def single(r: Column) -> Column:
        one = (F.size(r["bodies"]) == 1) & F.get(r["bodies"], F.lit(0)).isNotNull()
        broken = r[_CORRUPT].isNotNull() | ~F.coalesce(one, F.lit(False))
        return F.struct(F.get(r["bodies"], F.lit(0))["list"].alias("list"), F.when(broken, F.lit("x")).alias(_CORRUPT))

    # Inside transform the parse has a name and runs once.
    return F.get(F.transform(F.array(read), single), F.lit(0))


def parse_body(body: str | Column = "body") -> Column:
    """Typed parse of a payload body (struct of ``list`` and a corrupt marker)."""
    return _parse(F.col(body) if isinstance(body, str) else body, T.ArrayType(PAYLOAD_READING))


def rejection_reason(parsed: str | Column = "parsed", body: str = "body", status: str = "http_status") -> Column:
    """Why a payload cannot be loaded, or null when it can.

    ``parsed`` is the result of :func:`parse_body` on ``body``.  The second
    and third parses sit in ``when`` branches, so they only run for flagged
    bodies.
    """
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    b = F.col(body)
    raw = _parse(b, T.StringType())
    as_array = _parse(b, T.ArrayType(T.StringType()))
    corrupt = parsed[_CORRUPT].isNotNull()
    lst = parsed["list"]
    return (
        F.when(F.col(status) != 200, F.lit(HTTP_ERROR))
        .when(b.isNull(), F.lit(NOT_JSON))
        .when(corrupt & raw[_CORRUPT].isNotNull(), F.lit(NOT_JSON))
        .when(corrupt & (as_array[_CORRUPT].isNotNull() | as_array["list"].isNull()), F.lit(NO_LIST))
        .when(corrupt, F.lit(BAD_VALUE))
        .when(lst.isNull(), F.lit(NO_LIST))
        .when(F.exists(lst, lambda e: e.isNull() | ~e["dt"].between(FIRST_SECOND, LAST_SECOND)), F.lit(BAD_VALUE))
    )
