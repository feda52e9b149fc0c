"""Cleaning steps: each takes a DataFrame and parameters and returns a new one.

A step works on the columns that still exist and reports the ones that do not
(``StepResult.absent``). Data-dependent findings, such as how many values could
not be read as numbers, are returned as a small lazy DataFrame (``findings``)
so that callers decide whether to pay for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.numbers import parse_number, round_number
from ledgerloom.functions.text import (
    change_case_title,
    collapse_whitespace,
    is_blank,
    keep_characters,
    literal_replace,
    regex_replace,
    strip_whitespace,
)
from ledgerloom.operators.common import string_columns
from ledgerloom.operators.ordering import drop_edges, exact_median, forward_fill

SEMANTIC_TYPES = ("text", "categorical", "id", "numeric", "date")


@dataclass
class StepResult:
    frame: DataFrame
    absent: list[str] = field(default_factory=list)
    warnings: list[str] = field(default_factory=list)
    findings: DataFrame | None = None   # column_name, failed, examples
    changes_rows: bool = False
    skipped: bool = False


def _split(df: DataFrame, columns: Sequence[str]) -> tuple[list[str], list[str]]:
    have = set(df.columns)
    return [c for c in columns if c in have], [c for c in columns if c not in have]


def _is_text(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.simpleString() == "string"


def blank_test(df: DataFrame, column: str, blank_strings: bool = True) -> Column:
    return is_blank(column, text=blank_strings and _is_text(df, column))


# -- rows ---------------------------------------------------------------------

def skip_rows(df: DataFrame, top: int = 0, bottom: int = 0, group: Sequence[str] = ("source_file",),
              order: str = "row_no") -> StepResult:
    """Drop the first ``top`` and last ``bottom`` rows of each group in ``order``."""
    if top < 0 or bottom < 0:
        raise ValueError("top and bottom must not be negative")
    if top == 0 and bottom == 0:
        return StepResult(df)
    return StepResult(drop_edges(df, group, order, top, bottom), changes_rows=True)


def remove_empty_rows(df: DataFrame, columns: Sequence[str], blank_strings_count_as_empty: bool = True) -> StepResult:
    """Drop rows in which **all** of ``columns`` are blank (or NULL when the flag is off)."""
    cols, absent = _split(df, columns)
    if not cols:
        return StepResult(df, absent, skipped=True)
    all_blank = F.lit(True)
    for c in cols:
        all_blank = all_blank & blank_test(df, c, blank_strings_count_as_empty)
    return StepResult(df.filter(~all_blank), absent, changes_rows=True)


def drop_missing_rows(df: DataFrame, columns: Sequence[str]) -> StepResult:
    """Drop rows blank in **any** of ``columns``."""
    cols, absent = _split(df, columns)
    if not cols:
        return StepResult(df, absent, skipped=True)
    any_blank = F.lit(False)
    for c in cols:
        any_blank = any_blank | blank_test(df, c)
    return StepResult(df.filter(~any_blank), absent, changes_rows=True)


def drop_duplicates(df: DataFrame, columns: Sequence[str] | None = None, keep: str = "first",
                    order: Sequence[str] = ("source_file", "row_no")) -> StepResult:
    """Keep one row per value of ``columns``, the first or last in ``order``.

    Without ``columns`` all count but the last of ``order``, the row's position in its file.

    Implemented as a grouped ``min_by`` / ``max_by`` so the choice is combined
    map-side and a hot key never gathers its rows in one task. NULL equals
    NULL, as in grouping.
    """
    cols, absent = _split(df, columns or [])
    if columns and not cols:
        return StepResult(df, absent, skipped=True)
    order = [c for c in order if c in df.columns]
    keys = cols or [c for c in df.columns if c not in order[-1:]] or list(df.columns)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return StepResult(df.select(*keys).distinct(), absent, changes_rows=True)
    pick = F.min_by if keep == "first" else F.max_by
    ordering = F.struct(*[F.col(c) for c in order]) if order else F.lit(0)
    chosen = pick(F.struct(*[F.col(c) for c in others]), ordering).alias("_row")
    out = df.groupBy(*keys).agg(chosen).select(*keys, "_row.*").select(*df.columns)
    return StepResult(out, absent, changes_rows=True)


# -- columns ------------------------------------------------------------------

def delete_columns(df: DataFrame, columns: Sequence[str]) -> StepResult:
    cols, absent = _split(df, columns)
    if not cols:
        return StepResult(df, absent, skipped=True)
    if len(cols) == len(df.columns):
        raise ValueError("a step may not delete every column")
    return StepResult(df.drop(*cols), absent)


def rename_columns(df: DataFrame, renames: dict[str, str]) -> StepResult:
    """Rename at once (so swaps work); empty or repeated results are refused."""
    absent = [c for c in renames if c not in df.columns]
    names = [renames.get(c, c) for c in df.columns]
    if any(n is None or str(n).strip() == "" for n in names):
        raise ValueError("a column may not be renamed to an empty name")
    if len({n.lower() for n in names}) != len(names):
        raise ValueError("renaming would give repeated column names")
    if not [c for c in renames if c in df.columns]:
        return StepResult(df, absent, skipped=True)
    return StepResult(df.toDF(*names), absent)


def trim_whitespace(df: DataFrame, collapse_internal: bool = True) -> StepResult:
    """Trim every text column; optionally collapse inner runs to one space."""
    fn = collapse_whitespace if collapse_internal else strip_whitespace
    text = set(string_columns(df))
    return StepResult(df.select(*[fn(c).alias(c) if c in text else F.col(c) for c in df.columns]))


def remove_special_characters(df: DataFrame, keep_pattern: str = "A-Za-z0-9 .,_@&()\\-/",
                              replacement: str = "", columns: Sequence[str] | None = None) -> StepResult:
    text = set(string_columns(df)) if columns is None else set(_split(df, columns)[0])
    return StepResult(df.select(*[
        keep_characters(c, keep_pattern, replacement).alias(c) if c in text else F.col(c) for c in df.columns]))


def change_case(df: DataFrame, by_column: dict[str, str]) -> StepResult:
    cols, absent = _split(df, by_column)
    warnings = [f"{c} is not text" for c in cols if not _is_text(df, c)]
    fns = {"upper": F.upper, "lower": F.lower, "title": change_case_title}
    exprs = {c: fns[by_column[c]](F.col(c)) for c in cols if _is_text(df, c)}
    if not exprs:
        return StepResult(df, absent, warnings, skipped=not cols)
    return StepResult(df.withColumns(exprs), absent, warnings)


def find_replace(df: DataFrame, columns: Sequence[str], find: str, replace: str, regex: bool = False,
                 case_sensitive: bool = True) -> StepResult:
    if not find:
        raise ValueError("the search text must not be empty")
    cols, absent = _split(df, columns)
    fn = regex_replace if regex else literal_replace
    exprs = {c: fn(c, find, replace, case_sensitive=case_sensitive) for c in cols if _is_text(df, c)}
    if not exprs:
        return StepResult(df, absent, skipped=True)
    return StepResult(df.withColumns(exprs), absent)


def coercion_findings(df: DataFrame, typed: list[tuple[str, Column]], order: Sequence[str],
                      examples: int = 5, blank_fails: bool = True) -> DataFrame:
    """Per typed column: present values, failures and up to ``examples`` failing values.

    ``typed`` pairs each raw column with its typed expression. Examples are the
    distinct failing values that appear first in ``order``; each distinct value
    is reduced to its first position with a partial aggregation before ranking.
    """
    from pyspark.sql.window import Window

    order = [c for c in order if c in df.columns]
    pos = F.struct(*[F.col(c) for c in order]) if order else F.lit(0)
    items = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("raw"),
                 (F.col(name).isNotNull() & expr.isNull()
                  & (F.lit(True) if blank_fails else ~is_blank(name))).alias("failed"),
                 F.col(name).isNotNull().alias("present"))
        for name, expr in typed])
    long = df.select(pos.alias("_pos"), F.inline(items))
    totals = long.groupBy("column_name").agg(F.count_if("present").alias("present"),
                                             F.count_if("failed").alias("failed"))
    firsts = long.filter("failed").groupBy("column_name", "raw").agg(F.min("_pos").alias("_pos"))
    ranked = firsts.withColumn("_r", F.row_number().over(Window.partitionBy("column_name").orderBy("_pos", "raw")))
    ex = ranked.filter(F.col("_r") <= examples).groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "raw"))), lambda s: s["raw"]).alias("examples"))
    names = df.sparkSession.createDataFrame([(n,) for n, _ in typed], "column_name string")
    return (names.join(totals, "column_name", "left").join(ex, "column_name", "left")
            .select("column_name", F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
                    F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
                    F.coalesce("examples", F.array().cast("array<string>")).alias("examples")))


def typed_expression(column: str, spec: dict) -> Column:
    target = spec.get("target_type", "text")
    if target == "numeric":
        return parse_number(column, spec.get("decimal_separator", "."), spec.get("parentheses_are_negative", True))
    if target == "date":
        return parse_date(column, spec.get("date_format") or "%d-%m-%Y")
    if target in ("text", "categorical", "id"):
        return F.col(column).cast("string")
    raise ValueError(f"unknown semantic type {target!r}")


def set_column_types(df: DataFrame, by_column: dict[str, dict], order: Sequence[str] = ("source_file", "row_no"),
                     report: bool = False) -> StepResult:
    """Cast columns to semantic types. Unreadable values become NULL and are reported."""
    cols, absent = _split(df, by_column)
    if not cols:
        return StepResult(df, absent, skipped=True)
    exprs = {}
    checked = []
    for c in cols:
        spec = by_column[c]
        if spec.get("target_type") in ("numeric", "date") and not _is_text(df, c):
            if spec["target_type"] == "numeric":
                exprs[c] = F.col(c).cast("double")
            continue
        e = typed_expression(c, spec)
        exprs[c] = e
        if spec.get("target_type") in ("numeric", "date"):
            checked.append((c, e))
    out = df.withColumns({c: e.alias(c) for c, e in exprs.items()})
    for c in cols:
        meta = {"semantic_type": by_column[c].get("target_type", "text")}
        out = out.withMetadata(c, meta)
    findings = coercion_findings(df, checked, order) if (report and checked) else None
    return StepResult(out, absent, findings=findings)


def fix_numeric_text(df: DataFrame, columns: Sequence[str], decimal_separator: str = ".",
                     parentheses_are_negative: bool = True, order: Sequence[str] = ("source_file", "row_no"),
                     report: bool = False) -> StepResult:
    cols, absent = _split(df, columns)
    spec = {"target_type": "numeric", "decimal_separator": decimal_separator,
            "parentheses_are_negative": parentheses_are_negative}
    res = set_column_types(df, {c: spec for c in cols}, order, report) if cols else StepResult(df, skipped=True)
    res.absent = absent
    return res


def round_numbers(df: DataFrame, columns: Sequence[str], decimals: int = 0, direction: str = "nearest") -> StepResult:
    """Round numeric columns; integer columns are untouched and text columns warn."""
    cols, absent = _split(df, columns)
    warnings, exprs = [], {}
    for c in cols:
        t = df.schema[c].dataType.simpleString()
        if t in ("double", "float") or t.startswith("decimal"):
            exprs[c] = round_number(c, decimals, direction)
        elif t == "string":
            warnings.append(f"{c} is text; round it after typing")
    if not cols:
        return StepResult(df, absent, skipped=True)
    return StepResult(df.withColumns(exprs) if exprs else df, absent, warnings)


def fill_missing(df: DataFrame, by_column: dict[str, dict], order: Sequence[str] = ("source_file", "row_no")) -> StepResult:
    """Fill blanks per column: zero, a literal, mean, median, previous, next; or drop rows.

    Rows blank in a ``drop_rows`` column go first; statistics are taken after.
    """
    cols, absent = _split(df, by_column)
    if not cols:
        return StepResult(df, absent, skipped=True)
    warnings: list[str] = []
    drops = [c for c in cols if by_column[c].get("strategy") == "drop_rows"]
    out = drop_missing_rows(df, drops).frame if drops else df
    exprs: dict[str, Column] = {}
    for c in cols:
        spec = by_column[c]
        strategy = spec.get("strategy")
        text = _is_text(out, c)
        if strategy == "drop_rows":
            continue
        if strategy in ("zero", "custom"):
            value = 0 if strategy == "zero" else spec.get("value")
            if text:
                exprs[c] = F.when(is_blank(c), F.lit(str(value))).otherwise(F.col(c))
            else:
                try:
                    num = float(value)
                    exprs[c] = F.coalesce(F.col(c), F.lit(num).cast(out.schema[c].dataType)
                                          if float(num).is_integer() else F.lit(num))
                except (TypeError, ValueError):
                    warnings.append(f"{c} became text to hold {value!r}")
                    exprs[c] = F.coalesce(F.col(c).cast("string"), F.lit(str(value)))
        elif strategy in ("mean", "median"):
            if text:
                warnings.append(f"{c} is text; {strategy} needs numbers")
                continue
            if strategy == "mean":
                stat = out.agg(F.avg(c)).collect()[0][0]
            else:
                stat = exact_median(out, c)
            if stat is None:
                warnings.append(f"{c} has no values to take the {strategy} of")
                continue
            exprs[c] = F.coalesce(F.col(c), F.lit(float(stat)))
        elif strategy in ("previous", "next"):
            missing = is_blank(c, text=text)
            filled = forward_fill(out, c, missing, order, backward=strategy == "next")
            out = filled.withColumn(c, F.when(missing, F.col("_filled")).otherwise(F.col(c))).drop("_filled")
        else:
            raise ValueError(f"unknown fill strategy {strategy!r}")
    if exprs:
        out = out.withColumns(exprs)
    return StepResult(out, absent, warnings, changes_rows=bool(drops))


ACTIONS = {
    "skip_rows": skip_rows,
    "remove_empty_rows": remove_empty_rows,
    "drop_missing_rows": drop_missing_rows,
    "drop_duplicates": drop_duplicates,
    "delete_columns": delete_columns,
    "rename_columns": rename_columns,
    "trim_whitespace": trim_whitespace,
    "remove_special_characters": remove_special_characters,
    "change_case": change_case,
    "find_replace": find_replace,
    "set_column_types": set_column_types,
    "fix_numeric_text": fix_numeric_text,
    "round_numbers": round_numbers,
    "fill_missing": fill_missing,
}
