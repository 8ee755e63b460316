"""Arrays of half-open ranges within one document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from fareledger.llm.frames import let

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merge_spans(spans: Column) -> Column:
    """The maximal ranges that these cover, in order. Ranges that only touch are joined too.

    With the starts and the ends each sorted on their own, there is a gap wherever a start exceeds the end before it.
    """

    def merge(edges: Column) -> Column:
        starts, ends = edges["starts"], edges["ends"]
        opening = F.filter(
            starts,
            lambda start, place: coalesce(start > get(ends, place - 1), lit(True)),
        )
        closing = F.filter(
            ends, lambda end, place: coalesce(get(starts, place + 1) > end, lit(True))
        )
        return zip_with(
            opening,
            closing,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def total_length(spans: Column | str) -> Column:
    """The sum of the ranges' lengths."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
