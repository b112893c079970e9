"""Positions of regular-expression matches, with SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string,before:string>"
FOUND = "struct<start:int,end:int,value:string,score:double>"
#: Matches whose spans are listed before they join the others. Each step copies the
#: list that it adds to, so one list for all would take a time that grows with its square.
CHUNK = 256
#: Characters of text before a match that are kept to judge its context.
CONTEXT_CHARS = 48


def match_spans(text: Column, pattern: str, accept: Callable[[Column], Column]) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` that ``accept``,
    an expression over the matched string, allows.

    Returns ``array<struct<start, end, value, before>>``: code points from 0,
    end exclusive, and up to ``CONTEXT_CHARS`` characters that precede the
    match. The text is cut at the matches; the lengths of the pieces and
    matches, added up, give the positions. Texts without a match are not cut.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def walk(found: Column) -> Column:
        pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"))

        def step(state: Column, pair: Column) -> Column:
            hit = pair["hit"]
            begin = state["at"] + F.length(pair["gap"])
            end = begin + F.coalesce(F.length(hit), F.lit(0))
            before = F.right(F.concat(state["before"], F.right(pair["gap"], F.lit(CONTEXT_CHARS))), F.lit(CONTEXT_CHARS))
            span = F.struct(begin.alias("start"), end.alias("end"), hit.alias("value"), before.alias("before"))
            kept = F.when(hit.isNotNull() & accept(hit), F.array_append(state["spans"], span)).otherwise(state["spans"])
            return F.struct(end.alias("at"), before.alias("before"), kept.alias("spans"))

        def step_chunk(state: Column, chunk: Column) -> Column:
            begin = F.struct(state["at"].alias("at"), state["before"].alias("before"), F.array().cast(f"array<{SPAN}>").alias("spans"))
            join = lambda end: F.struct(end["at"].alias("at"), end["before"].alias("before"), F.array_append(state["chunks"], end["spans"]).alias("chunks"))
            return F.aggregate(chunk, begin, step, join)

        chunks = lambda all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / CHUNK).cast("int")), lambda k: F.slice(all_, k * CHUNK + 1, F.lit(CHUNK)))
        cut = F.element_at(F.transform(F.array(pairs), chunks), 1)
        none = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(f"array<array<{SPAN}>>").alias("chunks"))
        return F.aggregate(cut, none, step_chunk, lambda state: F.flatten(state["chunks"]))

    # the lambda's variable holds the matches, so they are searched for once
    found = F.transform(F.array(matches), lambda m: F.when(F.size(m) > 0, walk(m)))
    return F.coalesce(F.element_at(found, 1), F.array().cast(f"array<{SPAN}>"))


def describe(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of each span, ordered by start and then by the
    place of its kind in ``kinds``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in kinds])

    def key(span: Column) -> Column:
        place = F.array_position(names, span["kind"])
        return F.struct(span["start"].alias("start"), place.alias("place"), span["end"].alias("end"), span["kind"].alias("kind"))

    ordered = F.array_sort(F.transform(spans, key))
    return F.concat_ws(",", F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
