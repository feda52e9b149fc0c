"""Business-rule checks: read-only rule queries, the result contract and the scorecard.

A rule result has identity columns plus ``criteria_result`` and
``criteria_met`` (Yes / No). Counts are taken over the whole result whatever
the view, and a NULL verdict is neither met nor breached.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import WHITESPACE_CLASS, strip_whitespace

RESULT_COLUMNS = ("criteria_result", "criteria_met")
VERDICTS = ("yes", "no")


class NotReadOnly(ValueError):
    """A saved query that is not a single SELECT or WITH statement."""


def assert_read_only(spark: SparkSession, sql: str) -> None:
    """Accept one SELECT or WITH statement; anything else is refused before it runs.

    Spark's own parser reads the statement, so quoted text and comments cannot mislead the check.
    """
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    except Exception as error:
        raise NotReadOnly(f"not a single readable statement: {error}") from error
    nodes = [plan]
    while nodes:
        node = nodes.pop()
        kinds = node.getClass(), *_ancestors(node.getClass())
        if any(k.getSimpleName() in ("Command", "ParsedStatement") for k in kinds):
            raise NotReadOnly("only SELECT or WITH queries may be run")
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    if plan.getClass().getSimpleName() in ("UnresolvedRelation", "UnresolvedInlineTable"):
        raise NotReadOnly("only SELECT or WITH queries may be run")


def _ancestors(kind) -> list:
    """All classes and interfaces above a Java class."""
    above = [*kind.getInterfaces(), *([kind.getSuperclass()] if kind.getSuperclass() else [])]
    return above + [k for a in above for k in _ancestors(a)]


def run_query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run a saved read-only query over the registered working tables."""
    assert_read_only(spark, sql)
    return spark.sql(sql, args) if args else spark.sql(sql)


@dataclass
class Validation:
    valid: bool
    problems: list[str]
    bad_values: DataFrame | None


def validate_result(df: DataFrame, limit: int = 10) -> Validation:
    """Check the result contract; lists up to ``limit`` offending verdict values in ascending order."""
    problems = [f"missing column {c}" for c in RESULT_COLUMNS if c not in df.columns]
    if problems:
        return Validation(False, problems, None)
    verdict = F.lower(strip_whitespace(F.col("criteria_met").cast("string"), WHITESPACE_CLASS))
    bad = (df.filter(F.col("criteria_met").isNotNull() & ~verdict.isin(*VERDICTS))
           .select(F.col("criteria_met").cast("string").alias("v")).distinct().orderBy("v").limit(limit))
    values = [r.v for r in bad.collect()]
    identity = [c for c in df.columns if c not in RESULT_COLUMNS]
    if not identity and df.limit(1).count() > 0:
        problems.append("a non-empty result needs an identity column")
    if values:
        problems.append("criteria_met must be Yes or No")
    return Validation(not problems, problems, bad)


def failures(df: DataFrame, mode: str = "failures", columns: Sequence[str] | None = None) -> DataFrame:
    """All rows, failures or passes; chosen columns (absent ones ignored) then the two contract columns."""
    verdict = F.lower(strip_whitespace(F.col("criteria_met").cast("string"), WHITESPACE_CLASS))
    if mode == "failures":
        df = df.filter(verdict == "no")
    elif mode == "passes":
        df = df.filter(verdict == "yes")
    chosen = [c for c in (columns or []) if c in df.columns and c not in RESULT_COLUMNS]
    return df.select(*chosen, *RESULT_COLUMNS)


def rule_counts(rule: str, df: DataFrame) -> DataFrame:
    """Met and breached counts over the whole result; NULL verdicts count as neither."""
    verdict = F.lower(strip_whitespace(F.col("criteria_met").cast("string"), WHITESPACE_CLASS))
    return df.agg(F.count_if(verdict == "yes").alias("met"), F.count_if(verdict == "no").alias("breached")).select(
        F.lit(rule).alias("rule"), F.col("met").cast("bigint"), F.col("breached").cast("bigint"))


def scorecard(counts: DataFrame) -> DataFrame:
    records = F.col("met") + F.col("breached")
    def pct(c: str):
        return F.coalesce(F.try_divide(F.col(c) * 100.0, records), F.lit(0.0)).cast("double")

    return counts.select("rule", "met", "breached", records.cast("bigint").alias("records"),
                         pct("met").alias("met_pct"), pct("breached").alias("breached_pct"))


def totals(card: DataFrame) -> DataFrame:
    return card.agg(F.count(F.lit(1)).cast("bigint").alias("rules"),
                    F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce(F.sum("breached"), F.lit(0)).cast("bigint").alias("breaches"))
