"""Sets of tables are replaced as a whole, and their names and contents are right."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import gst, links, payroll, publishing
from ledgerloom.session import read_table
from ledgerloom.sources.sinks import job_output_dir, publish_set, read_set


@pytest.fixture
def target():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/set"


def test_a_failed_run_leaves_the_old_set(spark, target):
    with pytest.raises(FileNotFoundError):
        read_set(spark, target)
    one = spark.range(3)
    publish_set(spark, {"a b": one, "_hidden": one.limit(0)}, target, {"a b": []})
    broken = spark.range(1).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        publish_set(spark, {"a b": spark.range(9), "_hidden": broken}, target)
    found = read_set(spark, target)
    assert list(found) == ["a b", "_hidden"] and found["a b"].count() == 3 and found["_hidden"].count() == 0
    publish_set(spark, {"a b": spark.range(9)}, target)
    assert {name: df.count() for name, df in read_set(spark, target).items()} == {"a b": 9}


def test_names_fit_and_differ():
    wished = ["Payroll: cleaned", " payroll_ cleaned", "GST reconciliation by tax and side", "History", "", "sheet", "x" * 40, "X" * 31,
              "_cleaning LOG", " 'a\t\n b' "]
    assert publishing.sheet_names(wished) == [
        "Payroll_ cleaned", "payroll_ cleaned_2", "GST reconciliation by tax and s", "Sheet", "Sheet_2", "sheet_3", "x" * 31,
        "X" * 29 + "_2", "_cleaning LOG_2", "a b"]


def test_contents_tell_what_fits_a_sheet(spark, target):
    tables = [("ok", spark.createDataFrame([("a" * 32_767, 1)], "a string, `b.c` int")), ("long", spark.createDataFrame([("a" * 32_768,)], "a string")),
              ("rows", spark.range(1_048_576)), ("none", spark.range(0))]
    publishing.publish_results(spark, tables, spark.range(1), target)
    found = read_set(spark, target)
    assert sorted(tuple(r) for r in found[publishing.CONTENTS].collect()) == [
        (1, "ok", 1, 2, True), (2, "long", 1, 1, False), (3, "rows", 1_048_576, 1, False), (4, "none", 0, 1, True)]
    assert found[publishing.LOG].count() == 1 and found["rows"].count() == 1_048_576


def test_month_end_set(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in publishing.publish_table_set(spark, folder).orderBy("position").collect()]
    assert [r[1] for r in rows] == ["Payroll_ cleaned", "payroll_ cleaned_2", "GST reconciliation by tax and s", "Sheet"]
    assert rows[0][2] == payroll.cleaned_payroll(payroll.payroll(spark, folder)).count() and rows[2][2:] == (3, 12, True)


def test_reconciliation_publishes_all_its_tables(spark, data_root, target):
    folder = f"{data_root}/sf0.001"
    register, filed = gst.load_ledgers(spark, folder)
    gst.write_gst_reconciliation(register, filed, target)
    found = read_set(spark, target)
    kept = register.where("invoice_no IS NOT NULL").count() + filed.where("gstin_of_supplier IS NOT NULL").count()
    assert found["row_sets"].count() == 3 * kept and found["summary"].count() == 3
    assert found["status_counts"].agg(F.sum("rows")).first()[0] == found["updated_return"].where("itc_availability IS NOT NULL").count()
    gst.write_gst_reconciliation(register.limit(0), filed.limit(0), target)
    assert all(df.isEmpty() for df in read_set(spark, target).values())


def test_merged_table_is_published_with_its_log(spark, data_root):
    folder = f"{data_root}/sf0.001"
    last = links.merge_chain(spark, folder).orderBy(F.desc("step")).first()
    merged = read_set(spark, job_output_dir(spark, "merged_messages", folder))["merged"]
    assert (merged.count(), len(merged.columns)) == (last["rows"], last["columns"])
    assert read_table(spark, folder, "meeting_messages").count() <= last["rows"]


def test_empty_delivery_gives_an_empty_table(spark, data_root, target):
    sheet = payroll.payroll(spark, f"{data_root}/sf0.001")
    payroll.upsert_files(spark, sheet.limit(0), target)
    assert payroll.read_cleaned_table(spark, target).count() == 0
    payroll.upsert_files(spark, sheet.withColumn("source_file", F.lit("007")), target)
    assert payroll.read_cleaned_table(spark, target).select("source_file").distinct().collect() == [("007",)]
