"""Payroll cleaning jobs over the payroll sheets, as read from the uploaded files.

Every sheet row keeps its ``source_file`` and ``row_no``; these two columns
give the sheet order that order-dependent steps need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.numbers import parse_number, round_number
from ledgerloom.functions.text import change_case_title, is_blank, keep_characters, literal_replace, regex_replace
from ledgerloom.operators import cleaning as C
from ledgerloom.operators.ordering import forward_fill
from ledgerloom.plans import recipes
from ledgerloom.plans import sqlparts as S
from ledgerloom.session import read_table
from ledgerloom.sources.sinks import job_output_dir, publish_dataset, publish_set, read_published, read_set

ORDER = ("source_file", "row_no")
COLUMNS = ["source_file", "row_no", "emp_id", "employee_name", "department", "basic", "bonus", "joined_on",
           "remarks"]

# The saved payroll cleaning recipe.
PAYROLL_RECIPE = [
    {"action": "remove_empty_rows",
     "params": {"columns": ["emp_id", "employee_name", "department", "basic", "bonus", "joined_on"]}},
    {"action": "trim_whitespace", "params": {"collapse_internal": True}},
    {"action": "set_column_types", "params": {"by_column": {
        "basic": {"target_type": "numeric", "decimal_separator": ".", "parentheses_are_negative": True},
        "bonus": {"target_type": "numeric", "decimal_separator": ".", "parentheses_are_negative": True},
        "joined_on": {"target_type": "date", "date_format": "%d-%m-%Y"},
    }}},
    {"action": "change_case", "params": {"by_column": {"department": "title"}}},
    {"action": "drop_duplicates", "params": {"columns": [c for c in COLUMNS if c != "row_no"], "keep": "first"}},
]

AUDIT_RECIPE = PAYROLL_RECIPE + [
    {"action": "delete_columns", "params": {"columns": ["salary_band"]}},
    {"action": "round_numbers", "params": {"columns": ["basic", "bonus"], "decimals": 0, "direction": "nearest"}},
]


def payroll(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payroll_sheet")


def skip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the first row and the last two rows of each payroll file."""
    return C.skip_rows(payroll(spark, folder), top=1, bottom=2).frame


def remove_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    return C.remove_empty_rows(payroll(spark, folder), ["emp_id", "employee_name", "basic"]).frame


def drop_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return C.drop_missing_rows(payroll(spark, folder), ["emp_id", "basic"]).frame


def trim_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    return C.trim_whitespace(payroll(spark, folder), collapse_internal=True).frame


def remove_special_characters(spark: SparkSession, folder: str) -> DataFrame:
    df = payroll(spark, folder).select("source_file", "row_no", "employee_name", "remarks")
    return C.remove_special_characters(df, columns=["employee_name", "remarks"]).frame


def change_case(spark: SparkSession, folder: str) -> DataFrame:
    df = payroll(spark, folder).select("source_file", "row_no", "department", "employee_name", "remarks")
    return C.change_case(df, {"department": "title", "employee_name": "upper", "remarks": "lower"}).frame


def find_replace(spark: SparkSession, folder: str) -> DataFrame:
    df = payroll(spark, folder)
    return df.select(
        "source_file", "row_no",
        literal_replace("remarks", "arrears", "ARREARS $1", case_sensitive=False).alias("remarks_fixed"),
        regex_replace("department", "(sales|finance)", "DEPT", case_sensitive=False).alias("dept_code"),
    )


def fill_constant(spark: SparkSession, folder: str) -> DataFrame:
    df = payroll(spark, folder).select("source_file", "row_no", "department",
                                       parse_number("basic").alias("basic"), "remarks")
    return C.fill_missing(df, {"department": {"strategy": "custom", "value": "Unassigned"},
                               "basic": {"strategy": "zero"},
                               "remarks": {"strategy": "custom", "value": "none"}}).frame


def fill_statistic(spark: SparkSession, folder: str) -> DataFrame:
    df = payroll(spark, folder).select("source_file", "row_no", "emp_id", parse_number("basic").alias("basic"),
                                       parse_number("bonus").alias("bonus"))
    return C.fill_missing(df, {"emp_id": {"strategy": "drop_rows"}, "basic": {"strategy": "mean"},
                               "bonus": {"strategy": "median"}}).frame


def drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return C.drop_duplicates(payroll(spark, folder), ["emp_id"], keep="last").frame


def fill_directional(spark: SparkSession, folder: str) -> DataFrame:
    """Carry the previous non-blank department down the whole table in sheet order."""
    df = payroll(spark, folder).select("source_file", "row_no", "department")
    missing = is_blank("department")
    filled = forward_fill(df, "department", missing, ORDER)
    return filled.select(
        "source_file", "row_no",
        F.when(missing, F.col("_filled")).otherwise(F.col("department")).alias("department"),
        (missing & F.col("_filled").isNotNull()).alias("filled"),
    )


def parse_numbers(spark: SparkSession, folder: str) -> DataFrame:
    df = payroll(spark, folder)
    return df.select("source_file", "row_no", F.col("basic").alias("basic_raw"), parse_number("basic").alias("basic"),
                     F.col("bonus").alias("bonus_raw"), parse_number("bonus").alias("bonus"))


def round_numbers(spark: SparkSession, folder: str) -> DataFrame:
    df = payroll(spark, folder)
    basic, bonus = parse_number("basic"), parse_number("bonus")
    return df.select("source_file", "row_no", round_number(basic, 0, "nearest").alias("basic_nearest"),
                     round_number(bonus, 2, "up").alias("bonus_up"), round_number(bonus, 2, "down").alias("bonus_down"))


TYPES = PAYROLL_RECIPE[2]["params"]["by_column"]


def set_column_types(spark: SparkSession, folder: str) -> DataFrame:
    df = payroll(spark, folder).select("source_file", "row_no", "emp_id", "department", "basic", "bonus", "joined_on")
    spec = dict(TYPES, emp_id={"target_type": "id"}, department={"target_type": "categorical"})
    return C.set_column_types(df, spec).frame


def coercion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed column: present values, failures and five failing examples in sheet order."""
    df = payroll(spark, folder)
    typed = [(c, C.typed_expression(c, TYPES[c])) for c in ("basic", "bonus", "joined_on")]
    findings = C.coercion_findings(df, typed, ORDER, examples=5)
    kinds = spark.createDataFrame([(c, TYPES[c]["target_type"]) for c in TYPES], "column_name string, target_type string")
    return findings.join(kinds, "column_name").select("column_name", "target_type", "present", "failed", "examples")


def rename_and_delete_columns(spark: SparkSession, folder: str) -> DataFrame:
    df = C.rename_columns(payroll(spark, folder), {"basic": "bonus", "bonus": "basic", "employee_name": "name"}).frame
    return C.delete_columns(df, ["remarks", "joined_on"]).frame


#: What the payroll recipe goes on with for the pay of each department, one row for each component.
DEPARTMENT_PAY_STEPS = [
    {"action": "group_summarise", "params": {
        "group_by": ["department"], "output_names": {"sum_of_basic": "basic", "sum_of_bonus": "bonus"},
        "measures": [{"column": "basic", "function": "sum"}, {"column": "bonus", "function": "sum"}]}},
    {"action": "unpivot", "params": {"id_columns": ["department"], "variable_name": "component", "value_name": "paid"}},
    {"action": "round_numbers", "params": {"columns": ["paid"], "decimals": 2}},
]


def department_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Basic pay and bonuses of each department, by one recipe that cleans, sums up and unpivots."""
    df, steps = payroll(spark, folder), PAYROLL_RECIPE + DEPARTMENT_PAY_STEPS
    recipes.require_fit(df, steps)
    return recipes.apply_recipe(df, steps)


def cleaned_payroll(df: DataFrame) -> DataFrame:
    return recipes.apply_recipe(df, PAYROLL_RECIPE).select(*COLUMNS)


def quarantine(df: DataFrame) -> DataFrame:
    """Rows whose typed values failed to convert, with the reasons."""
    trimmed = C.trim_whitespace(df).frame
    reasons = []
    for c, spec in TYPES.items():
        failed = ~is_blank(c) & C.typed_expression(c, spec).isNull()
        reasons.append(F.when(failed, F.concat(F.lit(f"{c}: cannot read "), F.col(c), F.lit(f" as {spec['target_type']}"))))
    return trimmed.withColumn("reasons", F.array_compact(F.array(*reasons))).filter(F.size("reasons") > 0)


def publish_clean_payroll(spark: SparkSession, df: DataFrame, target: str) -> dict[str, str]:
    """Write the cleaned table, the per-step log and the quarantined rows under ``target``.

    A table that lacks a column of the recipe is refused before anything is written.
    """
    recipes.require_fit(df, PAYROLL_RECIPE)
    cleaned, log = recipes.apply_recipe_with_audit(df, PAYROLL_RECIPE)
    return {
        "cleaned": publish_dataset(spark, cleaned.select(*COLUMNS), os.path.join(target, "cleaned")),
        "step_log": publish_dataset(spark, recipes.audit_frame(spark, log), os.path.join(target, "step_log")),
        "quarantine": publish_dataset(spark, quarantine(df), os.path.join(target, "quarantine")),
    }


def clean_payroll_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Run the saved recipe over every payroll file, publish cleaned table, log and quarantine."""
    target = job_output_dir(spark, "clean_payroll", folder)
    paths = publish_clean_payroll(spark, payroll(spark, folder), target)
    return read_published(spark, paths["cleaned"]).select(*COLUMNS)


def recipe_audit(spark: SparkSession, folder: str) -> DataFrame:
    _, log = recipes.apply_recipe_with_audit(payroll(spark, folder), AUDIT_RECIPE)
    return recipes.audit_frame(spark, log).drop("message")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

SKIP_ROWS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY row_no) - 1 AS pos,
                  count(*) OVER (PARTITION BY source_file) AS n FROM payroll_sheet)
SELECT source_file, row_no, emp_id, employee_name, department, basic, bonus, joined_on, remarks
FROM r WHERE pos >= 1 AND pos < n - 2
"""

REMOVE_EMPTY_ROWS_SQL = f"""
SELECT * FROM payroll_sheet WHERE NOT ({S.blank('emp_id')} AND {S.blank('employee_name')} AND {S.blank('basic')})
"""

DROP_MISSING_ROWS_SQL = f"""
SELECT * FROM payroll_sheet WHERE NOT ({S.blank('emp_id')} OR {S.blank('basic')})
"""


def _trim(c: str) -> str:
    return f"regexp_replace(regexp_replace({c}, '^[{S.WS}]+|[{S.WS}]+$', '', 'g'), '[{S.WS}]+', ' ', 'g')"


TRIM_WHITESPACE_SQL = "SELECT " + ", ".join(
    [c if c == "row_no" else f"{_trim(c)} AS {c}" for c in COLUMNS]) + " FROM payroll_sheet"

REMOVE_SPECIAL_CHARACTERS_SQL = """
SELECT source_file, row_no, regexp_replace(employee_name, '[^A-Za-z0-9 .,_@&()\\-/]', '', 'g') AS employee_name,
       regexp_replace(remarks, '[^A-Za-z0-9 .,_@&()\\-/]', '', 'g') AS remarks FROM payroll_sheet
"""

FIND_REPLACE_SQL = """
SELECT source_file, row_no, regexp_replace(remarks, '(?i)arrears', 'ARREARS $1', 'g') AS remarks_fixed,
       regexp_replace(department, '(?i)(sales|finance)', 'DEPT', 'g') AS dept_code FROM payroll_sheet
"""

FILL_CONSTANT_SQL = f"""
SELECT source_file, row_no, CASE WHEN {S.blank('department')} THEN 'Unassigned' ELSE department END AS department,
       coalesce({S.parse_number('basic')}, 0) AS basic,
       CASE WHEN {S.blank('remarks')} THEN 'none' ELSE remarks END AS remarks FROM payroll_sheet
"""

FILL_STATISTIC_SQL = f"""
WITH p AS (SELECT source_file, row_no, emp_id, {S.parse_number('basic')} AS basic, {S.parse_number('bonus')} AS bonus
           FROM payroll_sheet WHERE NOT {S.blank('emp_id')}),
s AS (SELECT avg(basic) AS mb, median(bonus) AS md FROM p)
SELECT source_file, row_no, emp_id, coalesce(basic, mb) AS basic, coalesce(bonus, md) AS bonus FROM p, s
"""

DROP_DUPLICATES_SQL = """
SELECT source_file, row_no, emp_id, employee_name, department, basic, bonus, joined_on, remarks FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY source_file DESC, row_no DESC) AS rn FROM payroll_sheet)
WHERE rn = 1
"""

FILL_DIRECTIONAL_SQL = f"""
WITH p AS (SELECT source_file, row_no, department, {S.blank('department')} AS b FROM payroll_sheet),
f AS (SELECT *, last_value(CASE WHEN NOT b THEN department END IGNORE NULLS) OVER (
        ORDER BY source_file, row_no RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lv FROM p)
SELECT source_file, row_no, CASE WHEN b THEN lv ELSE department END AS department, (b AND lv IS NOT NULL) AS filled
FROM f
"""

PARSE_NUMBER_SQL = f"""
SELECT source_file, row_no, basic AS basic_raw, {S.parse_number('basic')} AS basic,
       bonus AS bonus_raw, {S.parse_number('bonus')} AS bonus FROM payroll_sheet
"""

ROUND_NUMBERS_SQL = f"""
WITH p AS (SELECT source_file, row_no, {S.parse_number('basic')} AS basic, {S.parse_number('bonus')} AS bonus
           FROM payroll_sheet)
SELECT source_file, row_no,
       sign(round(basic, 9)) * floor(abs(round(basic, 9)) + 0.5) AS basic_nearest,
       ceil(round(bonus * 100, 9)) / 100 AS bonus_up,
       floor(round(bonus * 100, 9)) / 100 AS bonus_down FROM p
"""

SET_COLUMN_TYPES_SQL = f"""
SELECT source_file, row_no, emp_id, department, {S.parse_number('basic')} AS basic, {S.parse_number('bonus')} AS bonus,
       {S.strict_ddmmyyyy('joined_on')} AS joined_on FROM payroll_sheet
"""

CHANGE_CASE_SQL = f"""
SELECT source_file, row_no, {S.title_case('department')} AS department, upper(employee_name) AS employee_name,
       lower(remarks) AS remarks FROM payroll_sheet
"""

RENAME_AND_DELETE_SQL = """
SELECT source_file, row_no, emp_id, employee_name AS name, department, basic AS bonus, bonus AS basic FROM payroll_sheet
"""

_TRIMMED = "SELECT " + ", ".join([c if c == "row_no" else f"{_trim(c)} AS {c}" for c in COLUMNS]) + f"""
FROM payroll_sheet WHERE NOT ({' AND '.join(S.blank(c) for c in
    ['emp_id', 'employee_name', 'department', 'basic', 'bonus', 'joined_on'])})"""

CLEAN_PAYROLL_SQL = f"""
WITH t AS ({_TRIMMED}),
typed AS (SELECT source_file, row_no, emp_id, employee_name, department AS dept, {S.parse_number('basic')} AS basic,
                 {S.parse_number('bonus')} AS bonus, {S.strict_ddmmyyyy('joined_on')} AS joined_on, remarks FROM t)
SELECT source_file, min(row_no) AS row_no, emp_id, employee_name, {S.title_case('dept')} AS department, basic, bonus,
       joined_on, remarks
FROM typed GROUP BY source_file, emp_id, employee_name, dept, basic, bonus, joined_on, remarks
"""


# ---------------------------------------------------------------------------
# Templates and re-deliveries
# ---------------------------------------------------------------------------

DEPARTMENT_PAY_SQL = f"""
WITH cleaned AS ({CLEAN_PAYROLL_SQL}),
     paid AS (SELECT department, coalesce(sum(basic), 0) AS basic, coalesce(sum(bonus), 0) AS bonus FROM cleaned GROUP BY department)
SELECT department, 'basic' AS component, round(basic, 2) AS paid FROM paid
UNION ALL SELECT department, 'bonus', round(bonus, 2) FROM paid
"""

# A cleaning template: recipes keyed by file stem, plus the derived summary rebuilt on the cleaned parent.
PAYROLL_TEMPLATE = {
    "recipes": {"salary": PAYROLL_RECIPE},
    "derived": {"group_by": ["department"], "aggregations": [("basic", "sum"), ("emp_id", "count")]},
}


def normalise_stem(c):
    return F.regexp_replace(F.lower(c), "[ _\\-]", "")


def match_template(files: DataFrame, stems: list[str]) -> DataFrame:
    """Pair each input file with the first template stem its normalised name starts with."""
    spark = files.sparkSession
    stem_df = spark.createDataFrame([(i, s) for i, s in enumerate(stems)], "stem_no int, stem string")
    pairs = files.join(F.broadcast(stem_df), normalise_stem(F.col("source_file")).startswith(
        normalise_stem(F.col("stem"))), "inner")
    return pairs.groupBy("source_file").agg(F.min_by("stem", "stem_no").alias("stem"))


def unmatched_template_entries(files: DataFrame, stems: list[str]) -> list[str]:
    """Template stems that no input file matches (a stem-sized collect)."""
    matched = {r.stem for r in match_template(files, stems).select("stem").distinct().collect()}
    return [s for s in stems if s not in matched]


def apply_template_frames(df: DataFrame, template: dict = PAYROLL_TEMPLATE) -> DataFrame:
    """Clean every matched file with its recipe and rebuild the per-department summary."""
    from ledgerloom.operators.reshape import group_summarise

    stems = list(template["recipes"])
    files = df.select("source_file").distinct()
    matched = match_template(files, stems)
    parts = []
    for stem in stems:
        rows = df.join(F.broadcast(matched.filter(F.col("stem") == stem)).select("source_file"), "source_file",
                       "left_semi")
        parts.append(cleaned_payroll(rows))
    cleaned = parts[0]
    for p in parts[1:]:
        cleaned = cleaned.unionByName(p)
    derived = template["derived"]
    return group_summarise(cleaned, ["source_file", *derived["group_by"]], derived["aggregations"])


def apply_template(spark: SparkSession, folder: str) -> DataFrame:
    """A month's payroll files cleaned by the template, with the per-department summary rebuilt.

    The summary is published together with the template's entries for which no file came.
    """
    df = payroll(spark, folder)
    missing = unmatched_template_entries(df.select("source_file").distinct(), list(PAYROLL_TEMPLATE["recipes"]))
    target = job_output_dir(spark, "payroll_template", folder)
    publish_set(spark, {"summary": apply_template_frames(df),
                        "missing files": spark.createDataFrame([(m,) for m in missing], "template_entry string")}, target)
    return read_set(spark, target)["summary"]


#: The maintained table; file names stay text even where they look like numbers.
TABLE_SCHEMA = ("row_no long, emp_id string, employee_name string, department string, basic double, bonus double, "
                "joined_on timestamp, remarks string, is_marker boolean, source_file string")


def upsert_files(spark: SparkSession, delivery: DataFrame, target: str) -> None:
    """Merge one delivery into the cleaned table: each delivered file replaces all its earlier rows.

    The target is partitioned by ``source_file`` and written with dynamic
    partition overwrite, so a file's partition is swapped as a whole at commit
    and files not in the delivery are left alone. Each delivered file also gets
    one marker row, so that a file of which no row survives replaces its
    earlier rows too.
    """
    marker = delivery.select("source_file").distinct().withColumn("is_marker", F.lit(True))
    rows = cleaned_payroll(delivery).withColumn("is_marker", F.lit(False)).unionByName(marker, allowMissingColumns=True)
    # A file's rows go to one task for each 200,000 of them, which keeps its partition to few files.
    dealt = rows.repartition("source_file", F.floor(F.coalesce("row_no", F.lit(0)) / 200_000))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(target)


def read_cleaned_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).option("basePath", target).parquet(target).where("NOT is_marker").select(*COLUMNS)


def upsert_cleaned_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver every payroll file, then deliver them all again, and return the maintained
    cleaned table: the second delivery replaces each file's rows, so nothing doubles."""
    df = payroll(spark, folder)
    target = os.path.join(job_output_dir(spark, "payroll_by_file", folder), "table")
    upsert_files(spark, df, target)
    upsert_files(spark, df, target)
    return read_cleaned_table(spark, target)
