"""Rules over every month's payroll at once, each month compared with the one before."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions.numbers import parse_number
from ledgerloom.session import read_table
from ledgerloom.sources.sinks import job_output_dir, publish_set, read_set

MONEY = "decimal(20,6)"
#: Rules of the payroll task: an expression that is true where the rule is met, false where it is breached.
PAYROLL_RULES = {
    "bonus allowed": "bonus <= allowed",
    "employee known": "CASE WHEN emp_id IS NOT NULL THEN known END",
    "grade set": "grade IS NOT NULL",
}


def month_of(file_name: str) -> Column:
    """The ``yyyy-MM`` right before a file name's extension, else NULL."""
    return F.nullif(F.regexp_extract(file_name, r"([0-9]{4}-(0[1-9]|1[0-2]))\.[^./\\]*$", 1), F.lit(""))


def prepare_payroll(payroll: DataFrame, master: DataFrame) -> DataFrame:
    """The columns that the rules read, for every payroll row; departments count for ids that are in the master once."""
    people = master.groupBy("emp_id").agg(F.when(F.count("*") == 1, F.first("department")).alias("department"))
    rows = payroll.select(month_of("source_file").alias("month"), "emp_id", parse_number("basic").cast(MONEY).alias("basic"),
                          parse_number("bonus").cast(MONEY).alias("bonus"))
    joined = rows.join(people.withColumn("known", F.lit(True)), "emp_id", "left").fillna(False, ["known"])
    share = F.when(F.col("department") == "HR", F.lit("0.10")).otherwise("0.01").cast("decimal(3,2)")
    return joined.withColumn("allowed", F.col("basic") * share)


def monthly_rules(rows: DataFrame, rules: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """``(figures, problems)``: every rule's verdicts per ``month`` of ``rows``, and why rules did not run.

    All rules are counted in one pass. ``change`` is the share of breaches less that of the latest earlier
    month; the NULL month stands for itself. A rule that reads a column which is not there fails, and the
    others run.
    """
    counts, entries, problems = [], [], []
    for number, (rule, expression) in enumerate(rules.items()):
        met = breached = F.lit(None).cast("long")
        status = "ok"
        try:
            rows.select(F.expr(expression).cast("boolean")).schema
            counts += [F.count_if(F.expr(expression)).alias(f"met{number}"), F.count_if(~F.expr(expression)).alias(f"breached{number}")]
            met, breached = F.col(f"met{number}"), F.col(f"breached{number}")
        except AnalysisException as error:
            status = "failed"
            problems.append((rule, str(error).splitlines()[0]))
        entries.append(F.struct(F.lit(rule).alias("rule"), F.lit(status).alias("status"), met.alias("met"),
                                breached.alias("breached")))
    found = rows.groupBy("month").agg(F.count("*").alias("_rows"), *counts).select("month", F.inline(F.array(*entries)))
    share = F.coalesce(F.try_divide(F.col("breached") * 100.0, F.col("met") + F.col("breached")), F.lit(0.0))
    found = found.withColumn("breached_pct", F.when(F.col("status") == "ok", share))
    before = F.lag("breached_pct").over(Window.partitionBy("rule", F.col("month").isNull()).orderBy("month"))
    return found.withColumn("change", F.col("breached_pct") - before), rows.sparkSession.createDataFrame(
        problems, "rule string, problem string")


def compare_monthly_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The payroll rules for every month, with the change in breaches; publishes why rules failed with it."""
    rows = prepare_payroll(read_table(spark, folder, "payroll_sheet"), read_table(spark, folder, "employee_master"))
    figures, problems = monthly_rules(rows, PAYROLL_RULES)
    target = job_output_dir(spark, "monthly_rules", folder)
    publish_set(spark, {"figures": figures, "problems": problems}, target)
    return read_set(spark, target)["figures"]
