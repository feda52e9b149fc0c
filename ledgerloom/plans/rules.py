"""Rule checks, saved report queries and task replay over the working tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import parse_number
from ledgerloom.operators import checks as CK
from ledgerloom.operators import columns as XC
from ledgerloom.plans import sqlparts as S
from ledgerloom.session import read_table


def bonus_rule(payroll: DataFrame, master: DataFrame) -> DataFrame:
    """'bonus within 5%': bonus / basic per payroll row, with the department of a unique master id."""
    unique = master.filter(F.col("emp_id").isNotNull()).groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("department").alias("_dept")).filter(F.col("_n") == 1)
    j = payroll.join(unique.select(F.col("emp_id").alias("_k"), "_dept"), payroll.emp_id == F.col("_k"), "left")
    basic, bonus = parse_number("basic"), parse_number("bonus")
    result = F.when(basic.isNull() | bonus.isNull() | (basic == 0), None).otherwise(bonus / basic)
    met = F.when(result.isNull(), None).when(result <= 0.05, "Yes").otherwise("No")
    return j.select("source_file", "row_no", "emp_id", F.col("_dept").alias("department"),
                    result.alias("criteria_result"), met.alias("criteria_met"))


def voucher_rule(register: DataFrame) -> DataFrame:
    """'register has voucher': every register row should carry a voucher number."""
    return register.select("source_file", "row_no", F.lit(None).cast("double").alias("criteria_result"),
                           F.when(F.col("invoice_no").isNotNull(), "Yes").otherwise("No").alias("criteria_met"))


def run_check(spark: SparkSession, folder: str) -> DataFrame:
    return bonus_rule(read_table(spark, folder, "payroll_sheet"), read_table(spark, folder, "employee_master"))


def validate_check_result(spark: SparkSession, folder: str) -> DataFrame:
    result = run_check(spark, folder)
    broken = result.withColumn("criteria_met", F.col("department"))
    rows = []
    for name, df in (("rule", result), ("broken", broken)):
        v = CK.validate_result(df)
        bad = [r.v for r in v.bad_values.collect()] if v.bad_values is not None else []
        rows.append((name, v.valid, bad))
    return spark.createDataFrame(rows, "variant string, valid boolean, bad_values array<string>")


def check_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    return CK.failures(run_check(spark, folder), "failures", ["emp_id", "department", "grade"])


def rule_results(spark: SparkSession, folder: str) -> list[tuple[str, DataFrame]]:
    """The saved rule set; a rule whose result breaks the contract does not run."""
    payroll = read_table(spark, folder, "payroll_sheet")
    rules = [
        ("bonus within 5%", bonus_rule(payroll, read_table(spark, folder, "employee_master"))),
        ("register has voucher", voucher_rule(read_table(spark, folder, "purchase_register"))),
        ("dated", payroll.select("source_file", "row_no", F.lit(None).cast("double").alias("criteria_result"))),
    ]
    return [(name, df) for name, df in rules if all(c in df.columns for c in CK.RESULT_COLUMNS)]


def check_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    counts = None
    for name, df in rule_results(spark, folder):
        c = CK.rule_counts(name, df)
        counts = c if counts is None else counts.unionByName(c)
    return CK.scorecard(counts)


def check_totals(spark: SparkSession, folder: str) -> DataFrame:
    return CK.totals(check_scorecard(spark, folder))


# Trimming removes white space of every kind, the no-break space included.
_SPARK_TRIM = "regexp_replace(@X@, '^[" + S.WS.replace("\\", "\\\\") + "]+|[" + S.WS.replace("\\", "\\\\") + "]+$', '')"

REGISTER_REPORT_SQL = f"""
SELECT source_file,
       count(invoice_no) AS invoices,
       count(DISTINCT upper({_SPARK_TRIM.replace('@X@', 'gst_reg_no')})) AS suppliers,
       sum(CASE WHEN {_SPARK_TRIM.replace('@X@', 'taxable_value')} RLIKE '^[+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+)$'
                THEN CAST({_SPARK_TRIM.replace('@X@', 'taxable_value')} AS DOUBLE) END) AS taxable
FROM purchase_register
GROUP BY source_file
"""


def register_views(spark: SparkSession, folder: str, names) -> None:
    for n in names:
        read_table(spark, folder, n).createOrReplaceTempView(n)


def sql_report_item(spark: SparkSession, folder: str) -> DataFrame:
    """A saved read-only report query over the working tables."""
    register_views(spark, folder, ["purchase_register"])
    return CK.run_query(spark, REGISTER_REPORT_SQL)


# A saved task: column steps and report queries in stored order, then rules.
SAVED_TASK = {
    "steps": [
        {"kind": "column", "table": "gst_return", "name": "total_tax",
         "expression": "coalesce(igst, 0) + coalesce(cgst, 0) + coalesce(sgst, 0)"},
        {"kind": "report", "name": "tax by state",
         "sql": "SELECT place_of_supply, sum(total_tax) AS total_tax, count(*) AS invoices FROM gst_return "
                "GROUP BY place_of_supply"},
        {"kind": "update", "table": "gst_return", "column": "itc_availability", "value": "'Review'",
         "condition": "reverse_charge = 'Y' OR invoice_value > 1000000"},
        {"kind": "report", "name": "review queue",
         "sql": "SELECT itc_availability, count(*) AS rows FROM gst_return GROUP BY itc_availability"},
        {"kind": "report", "name": "register by file", "sql": REGISTER_REPORT_SQL},
        {"kind": "report", "name": "needs a dropped column", "sql": "SELECT salary_band FROM payroll_sheet"},
        {"kind": "report", "name": "writes", "sql": "DROP TABLE gst_return"},
        {"kind": "rule", "name": "register has voucher",
         "sql": "SELECT source_file, row_no, invoice_no AS criteria_result, "
                "if(invoice_no IS NULL, 'No', 'Yes') AS criteria_met FROM purchase_register"},
        {"kind": "rule", "name": "large return is for review",
         "sql": "SELECT source_file, row_no, total_tax AS criteria_result, if(itc_availability = 'Review', 'Yes', 'No') "
                "AS criteria_met FROM gst_return WHERE invoice_value > 1000000"},
        {"kind": "rule", "name": "no verdict", "sql": "SELECT emp_id, status AS criteria_result FROM employee_master"},
    ],
}


def replay_task(spark: SparkSession, folder: str, task: dict = SAVED_TASK) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Replay a task on new tables: steps in stored order, then rules and the scorecard.

    A query sees the working tables as they stand at its position; each step
    is ``ok``, ``failed`` or ``skipped`` and a failure does not stop the run.
    A rule is a query too; those that run and keep to the result contract make
    up the scorecard.
    """
    names = ["gst_return", "purchase_register", "payroll_sheet", "employee_master"]
    views = {n: read_table(spark, folder, n) for n in names}
    for n, df in views.items():
        df.createOrReplaceTempView(n)
    status, outputs, cards = [], {}, []
    for i, step in enumerate(task["steps"], start=1):
        kind, name = step["kind"], step.get("name") or step.get("column")
        try:
            if kind == "column":
                views[step["table"]] = XC.add_calculated_column(views[step["table"]], step["name"], step["expression"])
                views[step["table"]].createOrReplaceTempView(step["table"])
                status.append((i, kind, name, "ok", "", None))
            elif kind == "update":
                views[step["table"]] = XC.update_column_values(views[step["table"]], step["column"], step["value"],
                                                               step.get("condition"))
                views[step["table"]].createOrReplaceTempView(step["table"])
                status.append((i, kind, name, "ok", "", None))
            elif kind == "report":
                df = CK.run_query(spark, step["sql"])
                outputs[name] = df
                status.append((i, kind, name, "ok", "", df.count()))
            elif kind == "rule":
                result = CK.run_query(spark, step["sql"])
                problems = CK.validate_result(result).problems
                if problems:
                    raise ValueError("; ".join(problems))
                counts = CK.rule_counts(name, result).first()
                cards.append(tuple(counts))
                status.append((i, kind, name, "ok", "", counts["met"] + counts["breached"]))
            else:
                status.append((i, kind, name, "skipped", f"unknown step kind {kind}", None))
        except Exception as exc:  # a failing step is recorded and the replay goes on
            status.append((i, kind, name, "failed", str(exc), None))
    outputs["scorecard"] = CK.scorecard(spark.createDataFrame(cards, "rule string, met bigint, breached bigint"))
    frame = spark.createDataFrame(status, "step_no int, kind string, name string, status string, message string, "
                                          "rows bigint")
    return frame, outputs


def replay_saved_task(spark: SparkSession, folder: str) -> DataFrame:
    return replay_task(spark, folder)[0]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

RUN_CHECK_SQL = f"""
WITH m AS (SELECT emp_id, any_value(department) AS department FROM employee_master WHERE emp_id IS NOT NULL
           GROUP BY emp_id HAVING count(*) = 1),
p AS (SELECT source_file, row_no, emp_id, {S.parse_number('basic')} AS basic, {S.parse_number('bonus')} AS bonus
      FROM payroll_sheet),
r AS (SELECT p.source_file, p.row_no, p.emp_id, m.department,
             CASE WHEN basic IS NULL OR bonus IS NULL OR basic = 0 THEN NULL ELSE bonus / basic END AS criteria_result
      FROM p LEFT JOIN m ON p.emp_id = m.emp_id)
SELECT *, CASE WHEN criteria_result IS NULL THEN NULL WHEN criteria_result <= 0.05 THEN 'Yes' ELSE 'No' END
          AS criteria_met FROM r
"""

CHECK_EXCEPTIONS_SQL = f"""
SELECT emp_id, department, criteria_result, criteria_met FROM ({RUN_CHECK_SQL}) WHERE criteria_met = 'No'
"""

CHECK_SCORECARD_SQL = f"""
WITH c AS (
  SELECT 'bonus within 5%' AS rule, count(*) FILTER (WHERE criteria_met = 'Yes') AS met,
         count(*) FILTER (WHERE criteria_met = 'No') AS breached FROM ({RUN_CHECK_SQL})
  UNION ALL
  SELECT 'register has voucher', count(invoice_no), count(*) - count(invoice_no) FROM purchase_register)
SELECT rule, met, breached, met + breached AS records,
       coalesce(100.0 * met / nullif(met + breached, 0), 0.0) AS met_pct,
       coalesce(100.0 * breached / nullif(met + breached, 0), 0.0) AS breached_pct FROM c
"""

CHECK_TOTALS_SQL = f"""
SELECT count(*) AS rules, sum(records) AS records, sum(breached) AS breaches FROM ({CHECK_SCORECARD_SQL})
"""

_DUCK_TRIM = f"regexp_replace(@X@, '^[{S.WS}]+|[{S.WS}]+$', '', 'g')"
SQL_REPORT_ITEM_SQL = f"""
SELECT source_file, count(invoice_no) AS invoices,
       count(DISTINCT upper({_DUCK_TRIM.replace('@X@', 'gst_reg_no')})) AS suppliers,
       sum(CASE WHEN regexp_full_match({_DUCK_TRIM.replace('@X@', 'taxable_value')}, {S.PLAIN_RE})
                THEN CAST({_DUCK_TRIM.replace('@X@', 'taxable_value')} AS DOUBLE) END) AS taxable
FROM purchase_register GROUP BY source_file
"""
