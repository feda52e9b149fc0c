"""Find text spans with Spark's own regular expressions and string functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans are put together in blocks of so many matches, so that long lists are not copied for each match.
BLOCK = 256
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out only once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def match_spans(text: Column, pattern: str | Column, kind: str,
                keep: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost, non-overlapping matches of ``pattern`` that pass ``keep``.

    Positions count characters (code points) from 0, the end excluded. A match
    that fails ``keep`` is dropped and its text is not searched again. Null or
    empty text has no spans.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    pieces = F.zip_with(F.split(text, regex, -1), F.regexp_extract_all(text, regex, F.lit(0)),
                        lambda gap, found: F.struct(F.length(gap).alias("gap"), found.alias("found")))
    length = lambda piece: piece["gap"] + F.coalesce(F.length(piece["found"]), F.lit(0))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = state["at"] + length(piece)
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"),
                        piece["found"].alias("value"))
        wanted = piece["found"].isNotNull() if keep is None else piece["found"].isNotNull() & keep(piece["found"])
        return F.struct(end.alias("at"),
                        F.when(wanted, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def spans_of(block: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.array().cast(SPAN).alias("spans"))
        return F.aggregate(block, start, step, lambda state: state["spans"])

    def spans_of_all(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, block: F.concat(ends, F.array(
            F.aggregate(block, F.element_at(ends, -1), lambda at, piece: at + length(piece)))))
        return F.flatten(F.zip_with(blocks, F.slice(ends, F.lit(1), F.size(blocks)), spans_of))

    last = lambda p: F.floor((F.size(p) - 1) / BLOCK).cast("int")
    found = _once(pieces, lambda p: _once(
        F.transform(F.sequence(F.lit(0), last(p)), lambda b: F.slice(p, b * BLOCK + 1, F.lit(BLOCK))), spans_of_all))
    return F.when(F.regexp_like(text, regex), found).otherwise(F.array().cast(SPAN))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def ordered_spans(spans: Column, kinds: list[str], kind_first: bool) -> Column:
    """Spans by position, then by the place of their kind in ``kinds``; or the other way round."""
    order = F.array(*[F.lit(k) for k in kinds])

    def key(s: Column) -> list[Column]:
        place = F.array_position(order, s["kind"])
        return [place, s["start"]] if kind_first else [s["start"], place]

    keyed = F.transform(spans, lambda s: F.struct(key(s)[0].alias("a"), key(s)[1].alias("b"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def replace_spans(text: Column, spans: Column, marker: Callable[[Column], Column]) -> Column:
    """``text`` with every span replaced by its marker; overlapping spans become one.

    ``spans`` must be ordered by start.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        inside = s["start"] < state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["out"], gap, F.when(inside, F.lit("")).otherwise(marker(s))).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step,
                    lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))))


def rewrite_text(docs: DataFrame, text: str, mark: Callable[[DataFrame], DataFrame], new: Column) -> DataFrame:
    """``docs`` with ``text`` changed to ``new``, which may use the columns that ``mark`` adds.

    ``mark`` sees a single column ``text`` beside the packed row, so no column of ``docs`` can clash
    with those it adds. Rows that ``mark`` drops are dropped.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_packed"), F.col(text).alias("text"))
    done = mark(packed).select("_packed", new.alias("_new"))
    return done.select(*[F.col("_new").alias(c) if c == text else F.col("_packed")[c].alias(c) for c in docs.columns])
