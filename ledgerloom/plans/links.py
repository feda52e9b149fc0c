"""Jobs over linked tables: merges, key checks, discovery, lookups and column changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import columns as XC
from ledgerloom.operators import relationships as RL
from ledgerloom.plans.releases import release_tables
from ledgerloom.session import read_table
from ledgerloom.sources.sinks import job_output_dir, publish_set, read_set

ALL_TABLES = ["purchase_register", "gst_return", "upload_lines", "payroll_sheet", "employee_master", "pdf_cells",
              "pdf_lines", "meeting_invitees", "agenda_items", "grid_answers", "meeting_messages", "evaluation_results"]

PAYROLL_LINK = RL.Link("payroll_sheet", "emp_id", "employee_master", "emp_id")
DECLARED_LINKS = [
    PAYROLL_LINK,
    RL.Link("grid_answers", "invitee_id", "meeting_invitees", "invitee_id"),
    RL.Link("meeting_messages", "invitee_id", "meeting_invitees", "invitee_id"),
    RL.Link("evaluation_results", "invitee_id", "meeting_invitees", "invitee_id"),
]
CONTAINMENT_LINKS = DECLARED_LINKS[:3]
MANAGER_LINK = RL.Link("employee_master", "manager_emp_id", "employee_master", "emp_id")


def load(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def merge_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll rows with their employee-master details; NULL ids match each other."""
    t = load(spark, folder, ["payroll_sheet", "employee_master"])
    out = RL.merge(t["payroll_sheet"], t["employee_master"], ["emp_id"], ["emp_id"], "left", "payroll", "master")
    return out.select("emp_id", "source_file", "row_no", "department__payroll", "department__master",
                      "joined_on__payroll", "joined_on__master", "location", "status")


MERGE_STEPS = [
    ("meeting_invitees", ["invitee_id"], ["invitee_id"], "inner"),
    ("evaluation_results", ["invitee_id"], ["invitee_id"], "left"),
]


def merge_chain_frames(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Fold the merge steps, each result becoming the next left side; returns (result, log)."""
    current = read_table(spark, folder, "meeting_messages")
    name = "meeting_messages"
    log = []
    for i, (right_name, lk, rk, how) in enumerate(MERGE_STEPS, start=1):
        current = RL.merge(current, read_table(spark, folder, right_name), lk, rk, how, name, right_name)
        log.append((i, ",".join(lk), ",".join(rk), how, current.count(), len(current.columns)))
    return current, spark.createDataFrame(log, "step int, left_keys string, right_keys string, merge_type string, "
                                                "rows bigint, columns int")


def merge_chain(spark: SparkSession, folder: str) -> DataFrame:
    """The log of the merge steps; publishes the merged table with it."""
    merged, log = merge_chain_frames(spark, folder)
    target = job_output_dir(spark, "merged_messages", folder)
    publish_set(spark, {"merged": merged, "log": log}, target)
    return read_set(spark, target)["log"]


def lookup_column(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with its respondent's name and e-mail read through the invitee link."""
    t = load(spark, folder, ["meeting_messages", "meeting_invitees"])
    child, parent = t["meeting_messages"], t["meeting_invitees"]
    dup = RL.duplicate_parent_rows(parent.select("invitee_id"), "invitee_id").limit(1).count()
    if dup:
        raise XC.ColumnRefused("the parent key repeats; a lookup would multiply rows")
    p = parent.select(F.col("invitee_id").alias("_k"),
                      F.concat(F.upper(F.trim("name")), F.lit(" <"), F.lower("email"), F.lit(">")).alias("respondent"))
    return child.join(p, child.invitee_id == p._k, "left").select("message_id", "respondent")


def key_containment(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["payroll_sheet", "employee_master", "grid_answers", "meeting_invitees", "meeting_messages"])
    return RL.union_all([RL.link_stats(t, link) for link in CONTAINMENT_LINKS])


def approximate_key_containment(spark: SparkSession, folder: str) -> DataFrame:
    """Uniqueness and containment estimated from mergeable sketches: HyperLogLog counts for
    distinct values and theta-sketch intersections for shared values."""
    t = load(spark, folder, ["purchase_register", "gst_return", "payroll_sheet", "employee_master"])
    def norm(c):
        return F.upper(F.trim(c))

    specs = [
        ("upper(trim(purchase_register.gst_reg_no))", norm(F.col("gst_reg_no")), t["purchase_register"],
         "upper(trim(gst_return.gstin_of_supplier))", norm(F.col("gstin_of_supplier")), t["gst_return"]),
        ("payroll_sheet.emp_id", F.col("emp_id"), t["payroll_sheet"],
         "employee_master.emp_id", F.col("emp_id"), t["employee_master"]),
    ]
    out = []
    for child, cexpr, cdf, parent, pexpr, pdf in specs:
        cs = cdf.select(cexpr.alias("v")).agg(F.count("v").alias("cn"), F.theta_sketch_agg("v", 16).alias("cs"))
        ps = pdf.select(pexpr.alias("v")).agg(F.count("v").alias("pn"), F.theta_sketch_agg("v", 16).alias("ps"))
        key = F.lit(child).alias("child")
        both = cs.select(key, "*").join(ps.select(key, "*"), "child")
        cd = F.theta_sketch_estimate("cs")
        pd_ = F.theta_sketch_estimate("ps")
        inter = F.theta_sketch_estimate(F.theta_intersection("cs", "ps"))
        out.append(both.select(
            "child", F.lit(parent).alias("parent"),
            F.coalesce(F.try_divide(cd, F.col("cn")), F.lit(0.0)).cast("double").alias("child_uniqueness"),
            F.coalesce(F.try_divide(pd_, F.col("pn")), F.lit(0.0)).cast("double").alias("parent_uniqueness"),
            F.coalesce(F.try_divide(inter, cd), F.lit(0.0)).cast("double").alias("containment")))
    return RL.union_all(out)


def suggest_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return RL.suggest_links(load(spark, folder, ALL_TABLES))


def duplicate_parent_keys(spark: SparkSession, folder: str) -> DataFrame:
    return RL.duplicate_parent_rows(read_table(spark, folder, "employee_master"), "emp_id")


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll rows whose employee id is not in the master, with their total on every row."""
    t = load(spark, folder, ["payroll_sheet", "employee_master"])
    orphans = RL.orphan_child_rows(t["payroll_sheet"], "emp_id", t["employee_master"], "emp_id")
    totals = orphans.agg(F.count(F.lit(1)).alias("orphan_total")).select(F.lit(1).alias("_j"), "orphan_total")
    return orphans.withColumn("_j", F.lit(1)).join(F.broadcast(totals), "_j").drop("_j")


def _checks(spark: SparkSession, folder: str, links) -> DataFrame:
    names = sorted({x for link in links for x in (link.child_table, link.parent_table)})
    t = load(spark, folder, names)
    return RL.union_all([RL.check_link(t, link) for link in links])


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return _checks(spark, folder, DECLARED_LINKS)


def enforce_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the working tables behind a check of their links; returns which are enforced, and why.

    No link is required here: those that do not hold are published as not enforced.
    """
    links = DECLARED_LINKS + [MANAGER_LINK]
    tables = load(spark, folder, sorted({t for link in links for t in (link.child_table, link.parent_table)}))
    found = release_tables(spark, tables, links, job_output_dir(spark, "working_tables", folder), required=[])
    return found.select("child", "parent", "verdict", "enforced", "reason")


def linked_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Answers, respondents and grids per meeting, joined along the declared links."""
    t = load(spark, folder, ["grid_answers", "meeting_invitees", "agenda_items"])
    inv = t["meeting_invitees"].select("invitee_id", "meeting_id")
    grids = t["agenda_items"].filter(F.col("kind") == "grid").select("table_id").distinct()
    j = t["grid_answers"].join(inv, "invitee_id", "left").join(grids.withColumn("_grid", F.lit(True)), "table_id",
                                                                  "left")
    return j.groupBy("meeting_id").agg(F.count(F.lit(1)).alias("answers"),
                                       F.count_distinct("invitee_id").alias("respondents"),
                                       F.count_distinct("table_id").alias("grids"))


def drop_working_column(spark: SparkSession, folder: str) -> DataFrame:
    link = DECLARED_LINKS[1]
    verdict = _checks(spark, folder, [link]).collect()[0].verdict
    enforced = [link] if verdict == "ok" else []
    df = read_table(spark, folder, "grid_answers")
    rows = []
    for col in ("updated_at", "invitee_id"):
        df, dropped, reason = XC.drop_working_column(df, "grid_answers", col, enforced)
        rows.append((col, dropped, reason))
    return spark.createDataFrame(rows, "column_name string, dropped boolean, reason string")


CALCULATED = [
    ("total_tax", "coalesce(igst, 0) + coalesce(cgst, 0) + coalesce(sgst, 0)"),
    ("tax_rate", "try_divide(total_tax, nullif(taxable_value, 0))"),
    ("is_interstate", "coalesce(igst, 0) > 0"),
]


def add_calculated_column(spark: SparkSession, folder: str) -> DataFrame:
    df = XC.add_calculated_columns(read_table(spark, folder, "gst_return"), CALCULATED)
    return df.select("source_file", "row_no", "total_tax", "tax_rate", "is_interstate")


REVIEW_CONDITION = "reverse_charge = 'Y' OR invoice_value > 1000000"


def update_column_values(spark: SparkSession, folder: str) -> DataFrame:
    df = XC.update_column_values(read_table(spark, folder, "gst_return"), "itc_availability", "'Review'",
                                 REVIEW_CONDITION)
    return df.select("source_file", "row_no", "itc_availability")


def affected_row_count(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "gst_return")
    return XC.affected_row_count(df, REVIEW_CONDITION).select(F.lit("a").alias("condition"), "rows").unionByName(
        XC.affected_row_count(df).select(F.lit("b").alias("condition"), "rows"))


def preview_rows(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """First ``n`` register rows in source order with the table's row count alongside."""
    df = read_table(spark, folder, "purchase_register")
    total = df.agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(1).alias("_j"), "total_rows")
    head = df.orderBy("source_file", "row_no").limit(n).select("source_file", "row_no", "comm_inv_no", "igst")
    return head.withColumn("_j", F.lit(1)).join(F.broadcast(total), "_j").drop("_j")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

MERGE_DATASETS_SQL = """
SELECT p.emp_id, p.source_file, p.row_no, p.department AS department__payroll, m.department AS department__master,
       p.joined_on AS joined_on__payroll, m.joined_on AS joined_on__master, m.location, m.status
FROM payroll_sheet p LEFT JOIN employee_master m ON p.emp_id IS NOT DISTINCT FROM m.emp_id
"""

LOOKUP_COLUMN_SQL = """
SELECT m.message_id, upper(trim(i.name)) || ' <' || lower(i.email) || '>' AS respondent
FROM meeting_messages m LEFT JOIN meeting_invitees i ON m.invitee_id = i.invitee_id
"""


def _containment_sql(child: str, cc: str, parent: str, pc: str) -> str:
    return f"""SELECT '{child}.{cc}' AS child, '{parent}.{pc}' AS parent,
  (SELECT coalesce(count(DISTINCT CAST({cc} AS VARCHAR)) / nullif(count({cc}), 0), 0.0) FROM {child}) AS child_uniqueness,
  (SELECT coalesce(count(DISTINCT CAST({pc} AS VARCHAR)) / nullif(count({pc}), 0), 0.0) FROM {parent}) AS parent_uniqueness,
  (SELECT coalesce(count(*) FILTER (WHERE v IN (SELECT CAST({pc} AS VARCHAR) FROM {parent})) / nullif(count(*), 0), 0.0)
   FROM (SELECT DISTINCT CAST({cc} AS VARCHAR) AS v FROM {child} WHERE {cc} IS NOT NULL)) AS containment,
  (SELECT count(*) FILTER (WHERE v IN (SELECT CAST({pc} AS VARCHAR) FROM {parent}))
   FROM (SELECT DISTINCT CAST({cc} AS VARCHAR) AS v FROM {child} WHERE {cc} IS NOT NULL)) AS matched"""


KEY_CONTAINMENT_SQL = "\nUNION ALL\n".join(
    _containment_sql(link.child_table, link.child_column, link.parent_table, link.parent_column)
    for link in CONTAINMENT_LINKS)

DUPLICATE_PARENT_KEYS_SQL = """
SELECT e.*, c.copies FROM employee_master e
JOIN (SELECT emp_id, count(*) AS copies FROM employee_master WHERE emp_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) c
  ON e.emp_id = c.emp_id
"""

ORPHAN_ROWS_SQL = """
WITH o AS (SELECT * FROM payroll_sheet WHERE emp_id IS NOT NULL
           AND emp_id NOT IN (SELECT emp_id FROM employee_master WHERE emp_id IS NOT NULL))
SELECT *, (SELECT count(*) FROM o) AS orphan_total FROM o
"""


def _check_sql(link: RL.Link) -> str:
    c, cc, p, pc = link.child_table, link.child_column, link.parent_table, link.parent_column
    return f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent,
  CASE WHEN dp > 0 THEN 'duplicate_parents' WHEN orph > 0 THEN 'orphans' ELSE 'ok' END AS verdict,
  dp AS duplicate_parents, orph AS orphans, containment, child_rows
FROM (SELECT
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {p} WHERE {pc} IS NOT NULL GROUP BY {pc} HAVING count(*) > 1)) AS dp,
  (SELECT count(*) FROM {c} WHERE {cc} IS NOT NULL AND CAST({cc} AS VARCHAR) NOT IN
     (SELECT CAST({pc} AS VARCHAR) FROM {p} WHERE {pc} IS NOT NULL)) AS orph,
  (SELECT coalesce(count(*) FILTER (WHERE v IN (SELECT CAST({pc} AS VARCHAR) FROM {p})) / nullif(count(*), 0), 0.0)
   FROM (SELECT DISTINCT CAST({cc} AS VARCHAR) AS v FROM {c} WHERE {cc} IS NOT NULL)) AS containment,
  (SELECT count(*) FROM {c}) AS child_rows)"""


CHECK_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(_check_sql(link) for link in DECLARED_LINKS)

LINKED_TABLE_QUERY_SQL = """
SELECT i.meeting_id, count(*) AS answers, count(DISTINCT g.invitee_id) AS respondents,
       count(DISTINCT g.table_id) AS grids
FROM grid_answers g LEFT JOIN meeting_invitees i ON g.invitee_id = i.invitee_id
GROUP BY i.meeting_id
"""

ADD_CALCULATED_COLUMN_SQL = """
SELECT source_file, row_no, total_tax, CASE WHEN taxable_value = 0 THEN NULL ELSE total_tax / taxable_value END AS tax_rate,
       coalesce(igst, 0) > 0 AS is_interstate
FROM (SELECT *, coalesce(igst, 0) + coalesce(cgst, 0) + coalesce(sgst, 0) AS total_tax FROM gst_return)
"""

UPDATE_COLUMN_VALUES_SQL = """
SELECT source_file, row_no,
       CASE WHEN coalesce(reverse_charge = 'Y' OR invoice_value > 1000000, false) THEN 'Review'
            ELSE itc_availability END AS itc_availability
FROM gst_return
"""

AFFECTED_ROW_COUNT_SQL = """
SELECT 'a' AS condition, count(*) FILTER (WHERE coalesce(reverse_charge = 'Y' OR invoice_value > 1000000, false)) AS rows
FROM gst_return
UNION ALL SELECT 'b', count(*) FROM gst_return
"""

PREVIEW_ROWS_SQL = """
SELECT source_file, row_no, comm_inv_no, igst, (SELECT count(*) FROM purchase_register) AS total_rows
FROM purchase_register ORDER BY source_file, row_no LIMIT 100
"""
