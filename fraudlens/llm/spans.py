"""Positions of regular-expression matches, with built-in Spark functions only.

Spark returns matches but not where they are. The pieces between matches and the matches themselves cover the
text without gaps, so running lengths give every match's start and end in code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A match: code-point start, end (exclusive), its text, an optional group, and up to ``CONTEXT`` characters before it.
MATCH = "struct<start:int,end:int,value:string,part:string,before:string>"
CONTEXT = 40


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` as an array of :data:`MATCH`.

    ``group`` chooses the group returned as ``part``. An empty text gives an empty array. The pattern must not
    match the empty string. Texts without a match cost one pass.
    """
    regex = F.lit(pattern)
    values = F.regexp_extract_all(text, regex, F.lit(0))
    parts = F.regexp_extract_all(text, regex, F.lit(group)) if group else values
    found = F.arrays_zip(values.alias("value"), parts.alias("part"), F.split(text, pattern, -1).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{MATCH}>").alias("spans"))

    def add(state: Column, item: Column) -> Column:
        begin = state["at"] + F.length(item["gap"])
        end = begin + F.length(item["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), item["value"].alias("value"),
                        item["part"].alias("part"), F.right(item["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(F.coalesce(end, state["at"]).alias("at"),
                        F.when(item["value"].isNull(), state["spans"])
                        .otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    return F.when(F.size(values) > 0, F.aggregate(found, start, add, lambda s: s["spans"])) \
        .otherwise(F.array().cast(f"array<{MATCH}>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.reverse(number)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, digit).otherwise(doubled)

    return F.when(F.length(number) > 0,
                  F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0).otherwise(F.lit(False))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, in order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
