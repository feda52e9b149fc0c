"""Schema contracts: declared types, all-or-nothing typing and contract matching."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.cleaning import coercion_findings, typed_expression
from ledgerloom.operators.profiling import physical_kind


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: dict[str, dict]          # column -> {"target_type": ..., "date_format": ...}


@dataclass(frozen=True)
class SchemaContract:
    tables: list[TableContract] = field(default_factory=list)


def declaration_failures(df: DataFrame, declared: dict[str, dict], order: Sequence[str] = ("source_file", "row_no"),
                         examples: int = 3) -> DataFrame:
    """For declared numeric and date text columns: non-blank values that will not convert.

    Blank values never fail. Columns already of a numeric or date type cannot fail.
    """
    checked = [(c, typed_expression(c, spec)) for c, spec in declared.items()
               if c in df.columns and spec.get("target_type") in ("numeric", "date")
               and physical_kind(df, c) == "string"]
    spark = df.sparkSession
    kinds = spark.createDataFrame([(c, s.get("target_type")) for c, s in declared.items()
                                   if s.get("target_type") in ("numeric", "date")],
                                  "column_name string, declared_type string")
    if not checked:
        return kinds.select("column_name", "declared_type", F.lit(0).cast("bigint").alias("failures"),
                            F.array().cast("array<string>").alias("examples"))
    found = coercion_findings(df, checked, order, examples=examples, blank_fails=False)
    return kinds.join(found, "column_name", "left").select(
        "column_name", "declared_type", F.coalesce("failed", F.lit(0)).cast("bigint").alias("failures"),
        F.coalesce("examples", F.array().cast("array<string>")).alias("examples"))


def remap_columns(df: DataFrame, renames: dict[str, str]) -> tuple[DataFrame, list[str]]:
    """Rename before typing; absent sources and targets that already exist are skipped."""
    notes = []
    mapping = {}
    for src, dst in renames.items():
        if src not in df.columns:
            notes.append(f"{src} is absent")
        elif dst in df.columns:
            notes.append(f"{dst} already exists")
        else:
            mapping[src] = dst
    return df.toDF(*[mapping.get(c, c) for c in df.columns]), notes


def load_declared(df: DataFrame, declared: dict[str, dict], order: Sequence[str] = ("source_file", "row_no")
                  ) -> tuple[DataFrame, DataFrame, bool]:
    """Apply every declared type only if every declared column exists and converts.

    Returns ``(frame, report, applied)``. The report has one row per declared
    column: ``retyped`` / ``kept`` when applied, else ``refused`` for failing
    or missing columns and ``not applied`` for the rest. When applied, columns
    outside the declaration are dropped.
    """
    spark = df.sparkSession
    present = [c for c in declared if c in df.columns]
    missing = [c for c in declared if c not in df.columns]
    fails = declaration_failures(df.select(*present, *[c for c in order if c in df.columns]),
                                 {c: declared[c] for c in present}, order)
    fail_counts = {r.column_name: r.failures for r in fails.collect()}
    refused = {c for c, n in fail_counts.items() if n > 0} | set(missing)
    applied = not refused
    rows = []
    for c, spec in declared.items():
        n = fail_counts.get(c, 0)
        if applied:
            status = "retyped" if spec.get("target_type") in ("numeric", "date") else "kept"
        else:
            status = "refused" if c in refused else "not applied"
        rows.append((c, spec.get("target_type"), status, int(n)))
    report = spark.createDataFrame(rows, "column_name string, declared_type string, status string, failures bigint")
    if not applied:
        return df, report, False
    out = df.select(*[typed_expression(c, declared[c]).alias(c) if declared[c].get("target_type") in ("numeric", "date")
                      and physical_kind(df, c) == "string" else F.col(c) for c in declared])
    return out, report, True


def match_contract(contract: SchemaContract, tables: dict[str, DataFrame],
                   order: Sequence[str] = ("source_file", "row_no")) -> DataFrame:
    """Compare a table set with a contract; names of tables match ignoring case.

    Blocking findings: missing_table, missing_column, refused_column (declared
    numeric or date with values that fail) and type_mismatch (a loaded
    non-string type that differs from the declared one). Notes: extra_table.
    """
    lower = {n.lower(): n for n in tables}
    rows: list[tuple] = []
    spark = next(iter(tables.values())).sparkSession
    wanted = set()
    for t in contract.tables:
        actual = lower.get(t.name.lower())
        wanted.add(t.name.lower())
        if actual is None:
            rows.append((t.name, None, "missing_table", True))
            continue
        df = tables[actual]
        for c, spec in t.columns.items():
            if c not in df.columns:
                rows.append((t.name, c, "missing_column", True))
                continue
            kind = physical_kind(df, c)
            target = spec.get("target_type")
            if kind != "string":
                expected = {"numeric": "numeric", "date": "date"}.get(target, "string")
                if kind != expected:
                    rows.append((t.name, c, "type_mismatch", True))
        fails = declaration_failures(df, {c: s for c, s in t.columns.items() if c in df.columns}, order)
        for r in fails.filter(F.col("failures") > 0).collect():
            rows.append((t.name, r.column_name, "refused_column", True))
    for name in tables:
        if name.lower() not in wanted:
            rows.append((name, None, "extra_table", False))
    return spark.createDataFrame(rows, "table_name string, column_name string, finding string, blocking boolean")
