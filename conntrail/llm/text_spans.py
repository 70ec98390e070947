"""Regular-expression matches with their positions, as column expressions.

Positions count code points from 0; ends are exclusive. Patterns are Java
regular expressions, so everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,match:string,before:string>"
CONTEXT_CHARS = 80
RUN = 256  # matches gathered at once


def find_spans(text: Column, pattern: str, hint: Column | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of SPAN.

    ``before`` holds up to CONTEXT_CHARS characters between the previous match
    and this one. ``hint`` is a cheap condition that every text with a match
    fulfils; it defaults to a search for the pattern. NULL text has no match.
    """
    # The text between the matches and the matches themselves alternate, so a
    # running sum of their lengths gives every position.
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
    )
    none = F.array().cast(f"array<{SPAN}>")
    nothing = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"),
                        F.substring(part["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"))
        return F.when(part["match"].isNull(), seen).otherwise(
            F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans")))

    def move(span: Column, by: Column) -> Column:
        return F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["match"].alias("match"), span["before"].alias("before"))

    def follow(seen: Column, run: Column) -> Column:
        moved = F.transform(run["spans"], lambda span: move(span, seen["at"]))
        return F.struct((seen["at"] + run["at"]).alias("at"), F.concat(seen["runs"], F.array(moved)).alias("runs"))

    # Growing one array by every match would copy it each time, so matches are
    # gathered in short runs first. The one-element array holds the parts, which
    # are so found only once.
    runs = F.transform(F.array(parts), lambda found: F.transform(
        F.sequence(F.lit(1), F.size(found), F.lit(RUN)), lambda first: F.aggregate(F.slice(found, first, RUN), nothing, add)))[0]
    spans = F.aggregate(runs, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("runs")), follow, lambda seen: F.flatten(seen["runs"]))
    return F.when(text.rlike(pattern) if hint is None else hint & text.rlike(pattern), spans).otherwise(none)


def join_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined, by start and then rank.

    ``spans`` is an array of structs with start, rank, end and kind, in that
    order, so that their natural order is the order wanted.
    """
    named = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(named, ",")


def ranked(spans: Column, kind: str, rank: int) -> Column:
    """Spans of one kind in the form ``join_spans`` takes."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def mask_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans merge."""
    def mask_run(seen: Column, run: Column) -> Column:
        # Only the text of the run is cut up, as every cut reads its text from the start.
        piece = F.substring(text, seen["at"] + 1, F.array_max(F.transform(run, lambda s: s["end"])) - seen["at"])

        def cut(piece: Column) -> Column:
            def hide(masked: Column, s: Column) -> Column:
                gap = F.substring(piece, masked["at"] - seen["at"] + 1, s["start"] - masked["at"])
                return (
                    F.when(s["end"] <= masked["at"], masked)
                    .when(s["start"] < masked["at"], F.struct(s["end"].alias("at"), masked["out"].alias("out")))
                    .otherwise(F.struct(s["end"].alias("at"), F.concat(masked["out"], gap, F.lit(mark)).alias("out"))))

            return F.aggregate(run, F.struct(seen["at"].alias("at"), F.lit("").alias("out")), hide)

        # One-element arrays hold the piece and its masked form, which are so made only once.
        return F.transform(F.transform(F.array(piece), cut), lambda masked: F.struct(
            masked["at"].alias("at"), F.concat(seen["parts"], F.array(masked["out"])).alias("parts")))[0]

    runs = F.transform(F.array(F.array_sort(spans)), lambda ordered: F.transform(
        F.sequence(F.lit(1), F.size(ordered), F.lit(RUN)), lambda first: F.slice(ordered, first, RUN)))[0]
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(
        runs, start, mask_run,
        lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.char_length(text)))),
    ).otherwise(text)
