"""Streaming jobs end in the same state as their batch counterparts, and reruns add nothing."""

from __future__ import annotations

from conftest import assert_same_rows
from ledgerloom.plans import gst, uploads
from ledgerloom.sources.sinks import read_published
from ledgerloom.streaming import jobs


def test_incremental_reconciliation_equals_batch(spark, sf_dir):
    streamed = jobs.incremental_gst_reconciliation(spark, sf_dir).toPandas()
    assert_same_rows(streamed, gst.gst_itc_reconciliation(spark, sf_dir).toPandas(), ["tax"])
    again = jobs.incremental_gst_reconciliation(spark, sf_dir).toPandas()
    assert_same_rows(again, streamed, ["tax"])


def test_upload_ingest_is_exactly_once(spark, sf_dir):
    first = jobs.streaming_upload_ingest(spark, sf_dir).toPandas()
    keys = ["file_id", "line_no", "column_no"]
    assert_same_rows(first, uploads.read_uploaded_files(spark, sf_dir).toPandas(), keys)
    assert len(jobs.streaming_upload_ingest(spark, sf_dir).toPandas()) == len(first)


def test_ledgers_of_many_part_files_are_reconciled_and_late_filings_added(spark, tmp_path):
    register = spark.range(20).selectExpr(
        "'r.xlsx' source_file", "id row_no", "concat('INV', id) invoice_no", "'29ABCDE1234F1Z5' gst_reg_no",
        "concat('INV', id) comm_inv_no", "'Acme' supplier_name", "'2025-09-01' invoice_date", "'100' taxable_value",
        "'9' igst", "'0' cgst", "'0' sgst", "cast(null as string) remarks")
    filed = spark.range(20).selectExpr(
        "'f.xlsx' source_file", "id row_no", "'29ABCDE1234F1Z5' gstin_of_supplier", "'Acme' trade_name",
        "concat('INV', id) invoice_number", "'R' invoice_type", "'2025-09-01' invoice_date", "100D invoice_value",
        "'29' place_of_supply", "'N' reverse_charge", "100D taxable_value", "9D igst", "0D cgst", "0D sgst", "0D cess",
        "'Yes' itc_availability", "timestamp_ntz'2025-10-01 00:00:00' filed_at")
    folder, target = str(tmp_path / "in"), str(tmp_path / "out")
    register.repartition(3).write.parquet(f"{folder}/purchase_register.parquet")
    filed.where("row_no < 15").repartition(2).write.parquet(f"{folder}/gst_return.parquet")

    def published():
        jobs.incremental_gst_summary(spark, folder, target).awaitTermination()
        return read_published(spark, f"{target}/summary")

    on_time = published()
    assert_same_rows(on_time.toPandas(), gst.gst_summary(register, filed.where("row_no < 15")).toPandas(), ["tax"])
    assert on_time.where("tax = 'IGST'").first()["left_rows_unreconciled"] == 5
    filed.where("row_no >= 15").write.mode("append").parquet(f"{folder}/gst_return.parquet")
    assert_same_rows(published().toPandas(), gst.gst_summary(register, filed).toPandas(), ["tax"])


def test_uploads_are_ingested_when_all_their_lines_are_there(spark, tmp_path):
    folder, target = str(tmp_path / "in"), str(tmp_path / "out")
    lines = spark.createDataFrame(
        [(1, "a.csv", 1, "x,y"), (1, "a.csv", 2, "1,2"), (2, "b.csv", 1, "x;y"), (2, "b.csv", 3, "5;6"),
         (2, "b.csv", 2, "3;4")], jobs.SCHEMAS["upload_lines"])

    def ingested(arrived):
        arrived.write.mode("append").parquet(f"{folder}/upload_lines.parquet")
        jobs.ingest_uploads(spark, folder, target).awaitTermination()
        return jobs.ingested_cells(spark, target).toPandas()

    late = "file_id = 2 AND line_no = 2"
    keys = ["file_id", "line_no", "column_no"]
    assert ingested(lines.where("false")).empty
    assert_same_rows(ingested(lines.where(f"NOT ({late})").repartition(3)),
                     uploads.read_lines_as_cells(lines.where("file_id = 1")).toPandas(), keys)
    assert_same_rows(ingested(lines.where(late)), uploads.read_lines_as_cells(lines).toPandas(), keys)
