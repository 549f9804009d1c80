"""Where patterns match in a text, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:int,start:int,end:int,found:string>"
BLOCK = 256  # matches placed at a time


def find(text: Column, pattern: str, kind: int, has: str | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of ``SPAN``.

    Positions count code points from 0, the end is exclusive. They follow from
    the lengths of the matches and of the text between them. ``has``, a pattern
    that every text with a useful match also matches, spares the other texts
    the search.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda match, gap: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("size"), match.alias("found")))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + step["size"]
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span(begin, end, step["found"]))).alias("spans"))

    def span(begin: Column, end: Column, match: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), match.alias("found"))

    def append(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: span(s["start"] + state["at"], s["end"] + state["at"], s["found"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["blocks"], F.array(moved)).alias("blocks"))

    # Growing an array copies it, so matches are placed in blocks first and the blocks then in the text.
    none = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))
    blocks = lambda steps: F.transform(F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(BLOCK)),
                                       lambda first: F.aggregate(F.slice(steps, first, BLOCK), none, add))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
    return F.when(text.rlike(has or pattern), F.aggregate(
        blocks(steps), start, append, lambda state: F.flatten(state["blocks"]))).otherwise(no_spans())


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def written(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order of the array."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
