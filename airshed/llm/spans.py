"""Positions of pattern matches inside texts, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


AT_ONCE = 256


def no_matches() -> Column:
    """The result of :func:`find_matches` over a text without matches."""
    return F.array().cast("array<struct<first:int,last:int,match:string,before:string>>")


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def find_matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, in order, as an array of structs.

    ``first`` and ``last`` are code point offsets (end exclusive), ``match`` is
    the matched text and ``before`` holds up to ``context`` characters between
    it and the previous match.  Splitting at the pattern gives the gaps between
    the matches; their running length gives the offsets.
    """
    gaps = F.transform(
        F.split(text, pattern, -1),
        lambda gap: F.struct(F.length(gap).alias("length"), F.substring(gap, -context, context).alias("tail"))
        if context
        else F.struct(F.length(gap).alias("length"), F.lit("").alias("tail")),
    )
    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    start = F.struct(F.lit(0).alias("at"), no_matches().alias("found"))

    def step(state: Column, pair: Column) -> Column:
        first = state["at"] + pair["gap"]["length"]
        last = first + F.length(pair["match"])
        hit = F.struct(
            first.alias("first"), last.alias("last"), pair["match"].alias("match"), pair["gap"]["tail"].alias("before")
        )
        return F.when(pair["match"].isNull(), state).otherwise(
            F.struct(last.alias("at"), F.concat(state["found"], F.array(hit)).alias("found"))
        )

    def add(state: Column, some: Column) -> Column:
        more = F.aggregate(some, F.struct(state["at"].alias("at"), no_matches().alias("found")), step)
        return _once(more, lambda m: F.struct(m["at"].alias("at"), F.concat(state["found"], m["found"]).alias("found")))

    # Appending copies an array, so a text with very many matches is done some at a time.
    def all_matches(pairs: Column) -> Column:
        parts = F.transform(
            F.sequence(F.lit(0), F.floor(F.size(pairs) / AT_ONCE).cast("int")),
            lambda i: F.slice(pairs, i * AT_ONCE + 1, F.lit(AT_ONCE)),
        )
        return F.aggregate(parts, start, add, lambda state: state["found"])

    return _once(pairs, all_matches)


def listing(spans: Column) -> Column:
    """``kind:first:last`` of every span, comma-joined in the given order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"].cast("string"), s["last"].cast("string"))),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
