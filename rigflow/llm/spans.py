"""Where patterns match in a text, as Spark columns.

A span is a struct (start, end, value): places are counted in code points from
0 and ``end`` is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPANS = "array<struct<start:int,end:int,value:string>>"


def no_spans() -> Column:
    return F.array().cast(_SPANS)


def find_spans(text: Column, pattern: str, where: Column) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern``, in order.

    ``where`` must be true for every text with a match; it is the cheap test that
    spares the others the search.  NULL texts have no spans.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(found, F.slice(between, 1, F.greatest(F.size(found), F.lit(0))), lambda v, gap: F.struct(v.alias("value"), F.length(gap).alias("gap")))
    place = F.aggregate(
        pairs,
        F.struct(F.lit(0).alias("at"), no_spans().alias("spans")),
        lambda seen, x: F.struct(
            (seen["at"] + x["gap"] + F.length(x["value"])).alias("at"),
            F.array_append(
                seen["spans"],
                F.struct(
                    (seen["at"] + x["gap"]).alias("start"),
                    (seen["at"] + x["gap"] + F.length(x["value"])).alias("end"),
                    x["value"].alias("value"),
                ),
            ).alias("spans"),
        ),
        lambda seen: seen["spans"],
    )
    return F.when(F.coalesce(where, F.lit(False)), place).otherwise(no_spans())


def apart_from(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``."""
    return F.filter(spans, lambda x: ~F.exists(others, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))


def labelled(kinds: dict[str, Column], by_start: bool) -> Column:
    """All spans as sorted ``kind:start:end`` texts, comma-joined.

    ``kinds`` maps a kind to its spans; the order is by start and then by kind as
    listed, or the other way round.
    """
    def labels(rank: int, kind: str, spans: Column) -> Column:
        def label(x: Column) -> Column:
            order = [x["start"], F.lit(rank)] if by_start else [F.lit(rank), x["start"]]
            text = F.concat(F.lit(f"{kind}:"), x["start"].cast("string"), F.lit(":"), x["end"].cast("string"))
            return F.struct(order[0].alias("a"), order[1].alias("b"), text.alias("label"))

        return F.transform(spans, label)

    parts = [labels(i, kind, spans) for i, (kind, spans) in enumerate(kinds.items())]
    return F.array_join(F.transform(F.array_sort(F.concat(*parts)), lambda x: x["label"]), ",")
