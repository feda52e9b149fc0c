"""Aggregations and reshapes: grouped summaries, pivots, unpivot and chart-ready series."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.operators.ordering import grouped_exact_median

AGGREGATES = ("sum", "mean", "median", "min", "max", "count", "count_distinct", "first")
NUMERIC_ONLY = ("sum", "mean", "median")
PIVOT_WIDTH_WARNING = 200


def is_numeric(df: DataFrame, c: str) -> bool:
    t = df.schema[c].dataType.simpleString()
    return t in ("double", "float", "int", "bigint", "smallint", "tinyint") or t.startswith("decimal")


def output_name(column: str, fn: str) -> str:
    return f"{fn}_of_{column}"


def _agg_expr(df: DataFrame, column: str, fn: str, order: Sequence[str]) -> Column:
    c = F.col(column)
    if fn == "sum":
        return F.coalesce(F.sum(c), F.lit(0)).cast("double") if is_numeric(df, column) else None
    if fn == "mean":
        return F.avg(c)
    if fn == "min":
        return F.min(c)
    if fn == "max":
        return F.max(c)
    if fn == "count":
        return F.count(c)
    if fn == "count_distinct":
        return F.count_distinct(c)
    if fn == "first":
        order = [o for o in order if o in df.columns]
        pos = F.struct(*[F.col(o) for o in order]) if order else F.monotonically_increasing_id()
        return F.min_by(c, F.when(c.isNotNull(), pos))
    raise ValueError(f"unknown aggregate {fn!r}")


def group_summarise(df: DataFrame, group_by: Sequence[str], aggregations: Sequence[tuple[str, str]],
                    order: Sequence[str] = ("source_file", "row_no"),
                    output_names: dict[str, str] | None = None) -> DataFrame:
    """Grouped aggregates named ``<fn>_of_<col>``; NULL keys form their own group.

    ``sum``, ``mean`` and ``median`` need numeric columns (others are skipped).
    An all-NULL sum is 0; ``count`` counts non-NULL values; ``first`` is the
    first non-NULL value in ``order``; ``median`` is exact, computed over value
    counts so repeated values collapse before ranking. With no keys the result
    is one totals row, even for an empty table.
    """
    group_by = list(group_by)
    plain, medians = [], []
    for column, fn in aggregations:
        if fn not in AGGREGATES:
            raise ValueError(f"unknown aggregate {fn!r}")
        if column not in df.columns:
            continue
        if fn in NUMERIC_ONLY and not is_numeric(df, column):
            continue
        name = output_name(column, fn)
        if fn == "median":
            medians.append((column, name))
        else:
            plain.append(_agg_expr(df, column, fn, order).alias(name))
    names = [output_name(c, f) for c, f in aggregations
             if c in df.columns and not (f in NUMERIC_ONLY and not is_numeric(df, c))]
    if group_by:
        result = df.groupBy(*group_by).agg(*plain) if plain else df.select(*group_by).distinct()
    else:
        result = df.agg(*plain) if plain else df.sparkSession.range(1).select()
    for column, name in medians:
        if group_by:
            med = grouped_exact_median(df, group_by, column, name)
            cond = [result[g].eqNullSafe(med[g]) for g in group_by]
            result = result.join(med, cond, "left").select(*[result[c] for c in result.columns], med[name])
        else:
            med = grouped_exact_median(df.withColumn("_all", F.lit(1)), ["_all"], column, name).drop("_all")
            result = result.join(F.broadcast(med), F.lit(True), "left")
    result = result.select(*group_by, *names)
    if output_names:
        result = rename_outputs(result, output_names)
    return result


def rename_outputs(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rename produced columns; names not produced are ignored and clashes get a suffix."""
    taken: set[str] = set()
    out = []
    for c in df.columns:
        n = names.get(c, c)
        base, k = n, 1
        while n.lower() in taken:
            n = f"{base}_{k}"
            k += 1
        taken.add(n.lower())
        out.append(n)
    return df.toDF(*out)


BLANK_HEADING = "(blank)"


def summable(df: DataFrame, measures: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """``measures`` without sums of columns that are not numbers, which are warned about."""
    kept = [(c, fn) for c, fn in measures if fn != "sum" or is_numeric(df, c)]
    for c, _ in set(measures) - set(kept):
        warnings.warn(f"{c} is not numeric and has no sum", stacklevel=3)
    return kept


def pivot_values(df: DataFrame, column: str) -> list:
    """Sorted distinct values of the pivot column (a heading-sized collect)."""
    values = [r[0] for r in df.select(column).distinct().collect()]
    return sorted(values, key=lambda v: (v is None, v))


def pivot(df: DataFrame, index: Sequence[str], columns: str, measures: Sequence[tuple[str, str]],
          fill_value=None, values: Sequence | None = None, bare_headings: bool | None = None,
          order: Sequence[str] = ("source_file", "row_no")) -> DataFrame:
    """Spread measures over the sorted values of ``columns``.

    With one measure the headings are the bare values; with several they are
    ``<fn>_of_<col>__<value>``, measure by measure. Only observed index
    combinations appear. ``fill_value`` fills empty cells (a whole number keeps
    integer columns integer). A NULL among the values has the heading ``(blank)``.
    """
    index = list(index)
    values = list(values) if values is not None else pivot_values(df, columns)
    measures = summable(df, measures)
    if None in values:
        df = df.withColumn(columns, F.coalesce(F.col(columns).cast("string"), F.lit(BLANK_HEADING)))
        values = [BLANK_HEADING if v is None else str(v) for v in values]
    if len(values) > PIVOT_WIDTH_WARNING:
        warnings.warn(f"pivot makes {len(values)} columns per measure", stacklevel=2)
    aggs = [_agg_expr(df, c, fn, order).alias(output_name(c, fn)) for c, fn in measures]
    wide = df.groupBy(*index).pivot(columns, values).agg(*aggs)
    bare = len(measures) == 1 if bare_headings is None else bare_headings
    selected = [F.col(i) for i in index]
    for c, fn in measures:
        for v in values:
            src = str(v) if len(measures) == 1 else f"{v}_{output_name(c, fn)}"
            name = str(v) if bare else f"{output_name(c, fn)}__{v}"
            selected.append(F.col(f"`{src}`").alias(name))
    out = wide.select(*selected)
    if fill_value is not None:
        out = fill_cells(out, [c for c in out.columns if c not in index], fill_value)
    return out


def fill_cells(df: DataFrame, columns: Sequence[str], value) -> DataFrame:
    """Fill empty cells; integer columns stay integer for whole numbers and widen otherwise."""
    exprs = {}
    for c in columns:
        t = df.schema[c].dataType.simpleString()
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            if t in ("bigint", "int") and float(value).is_integer():
                exprs[c] = F.coalesce(F.col(c), F.lit(int(value)).cast(t))
            else:
                exprs[c] = F.coalesce(F.col(c).cast("double"), F.lit(float(value)))
        else:
            exprs[c] = F.coalesce(F.col(c).cast("string"), F.lit(str(value)))
    return df.withColumns(exprs)


def unpivot(df: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str] | None = None,
            variable_name: str = "Attribute", value_name: str = "Value") -> DataFrame:
    """Stack columns into ``Attribute`` / ``Value`` rows, keeping NULLs; mixed types become text."""
    ids = list(id_columns)
    values = list(value_columns) if value_columns else [c for c in df.columns if c not in ids]
    types = {df.schema[c].dataType.simpleString() for c in values}
    src = df if len(types) == 1 else df.withColumns({c: F.col(c).cast("string") for c in values})
    return src.unpivot(ids, values, variable_name, value_name)


# -- chart-ready series -----------------------------------------------------

CHART_FUNCTIONS = {"sum": "Sum", "count": "Count", "mean": "Average", "min": "Min", "max": "Max"}
LEGEND_LIMIT = 30


def chart_aggregate(df: DataFrame, axis: str, legend: str | None, measures: Sequence[tuple[str, str]]) -> tuple[DataFrame, dict[str, str], str | None]:
    """Group by the axis and an optional legend; returns (frame, labels, legend used).

    A legend with more than 30 distinct values is dropped (the legend column is
    then NULL). Labels read like ``Sum of amount``.
    """
    measures = summable(df, measures)
    if legend is not None:
        n = df.agg(F.count_distinct(legend)).collect()[0][0]
        if n > LEGEND_LIMIT:
            legend = None
    aggs, labels = [], {}
    for c, fn in measures:
        name = output_name(c, fn)
        aggs.append(_agg_expr(df, c, {"mean": "mean"}.get(fn, fn), ()).alias(name))
        labels[name] = f"{CHART_FUNCTIONS[fn]} of {c}"
    keys = [axis] + ([legend] if legend else [])
    out = df.groupBy(*keys).agg(*aggs)
    return out, labels, legend


def percent_of_total(df: DataFrame, axis: str, measure: str) -> DataFrame:
    """Share of each row in its axis value (100% stack) and in the whole, in percent."""
    by_axis = Window.partitionBy(axis)
    whole = Window.partitionBy()
    return df.withColumns({
        "pct_of_axis": F.try_divide(F.col(measure) * 100, F.sum(measure).over(by_axis)),
        "pct_of_whole": F.try_divide(F.col(measure) * 100, F.sum(measure).over(whole)),
    })


def top_n_rows(df: DataFrame, axis: str, measure: str, n: int = 30) -> DataFrame:
    """The ``n`` rows with the largest measure; ties go to the smaller axis value, NULL last."""
    top = df.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(axis)).limit(n)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(axis))))


def top_n_categories(df: DataFrame, axis: str, measure: str, n: int = 30) -> DataFrame:
    """Rank whole categories by total and keep every row of the top ``n``."""
    totals = df.groupBy(axis).agg(F.sum(measure).alias("_total"))
    keep = totals.orderBy(F.desc_nulls_last("_total"), F.asc_nulls_last(axis)).limit(n).select(axis)
    return df.join(F.broadcast(keep), df[axis].eqNullSafe(keep[axis]), "left_semi")


def sort_categories(df: DataFrame, axis: str, legend: str | None, measure: str, how: str = "largest") -> DataFrame:
    """Number rows so each category stays together, categories ranked by their total."""
    total = F.sum(measure).over(Window.partitionBy(axis))
    d = df.withColumn("_total", total)
    within = [F.asc_nulls_last(legend)] if legend else []
    if how == "largest":
        order = [F.desc_nulls_last("_total"), F.asc_nulls_last(axis), *within]
    elif how == "smallest":
        order = [F.asc_nulls_last("_total"), F.asc_nulls_last(axis), *within]
    elif how == "label":
        order = [F.asc_nulls_last(axis), *within]
    else:
        raise ValueError(f"unknown order {how!r}")
    return d.withColumn("position", F.row_number().over(Window.orderBy(*order))).drop("_total")
