"""Streaming versions of the reconciliation and upload jobs.

Both read their inputs as Parquet file streams with declared schemas, so the
stream's checkpoint records which files were consumed: after a stop the job
resumes from the last committed batch and never reads a file twice. Results
are published per batch with :mod:`ledgerloom.sources.sinks`, whose versioned
folders make a replayed batch overwrite, not duplicate, its output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import reconcile as R
from ledgerloom.plans import gst
from ledgerloom.plans.uploads import read_lines_as_cells
from ledgerloom.sources.sinks import job_output_dir, publish_dataset, read_published


#: Columns of the streamed tables; a stream needs them before the first file arrives.
SCHEMAS = {
    "purchase_register": "source_file string, row_no bigint, invoice_no string, gst_reg_no string, comm_inv_no string, "
                         "supplier_name string, invoice_date string, taxable_value string, igst string, cgst string, "
                         "sgst string, remarks string",
    "gst_return": "source_file string, row_no bigint, gstin_of_supplier string, trade_name string, "
                  "invoice_number string, invoice_type string, invoice_date string, invoice_value double, "
                  "place_of_supply string, reverse_charge string, taxable_value double, igst double, cgst double, "
                  "sgst double, cess double, itc_availability string, filed_at timestamp_ntz",
    "upload_lines": "file_id bigint, file_name string, line_no int, line string",
}
#: Staged lines are kept in this many parts, so that a batch reads only those of its own files.
FILE_PARTS = 64


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet data of one table from ``folder`` with the table's declared schema: every
    ``<name>*.parquet``, be it one file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(folder, f"{name}*.parquet"))


def incremental_gst_summary(spark: SparkSession, folder: str, target: str, available_now: bool = True):
    """Keep per-key running totals per tax as both ledgers stream in, and publish the summary
    after every batch. Key statuses may change as late return rows arrive."""
    register = stream_table(spark, folder, "purchase_register")
    gst_return = stream_table(spark, folder, "gst_return")
    left, right, pairs = gst.gst_sides(register, gst_return)
    rows = left.unionByName(right)
    is_left = F.col("side") == "left"
    aggs = [F.count_if(is_left).alias("left_rows"), F.count_if(~is_left).alias("right_rows")]
    for i in range(len(pairs)):
        aggs.append(F.coalesce(F.sum(F.when(is_left, F.col(f"a{i}"))), F.lit(0).cast(R.MONEY)).alias(f"l{i}"))
        aggs.append(F.coalesce(F.sum(F.when(~is_left, F.col(f"a{i}"))), F.lit(0).cast(R.MONEY)).alias(f"r{i}"))
    totals = rows.groupBy("match_key").agg(*aggs)

    def publish(batch: DataFrame, batch_id: int) -> None:
        status = R.pair_key_status(batch, pairs, gst.TOLERANCE)
        publish_dataset(batch.sparkSession, R.summarise_pairs(status, "tax"), os.path.join(target, "summary"))

    query = (totals.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", os.path.join(target, "checkpoint")))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="30 seconds")
    return query.start()


def incremental_gst_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental reconciliation over everything available and read the published summary."""
    target = job_output_dir(spark, "incremental_gst", folder)
    q = incremental_gst_summary(spark, folder, target)
    q.awaitTermination()
    return read_published(spark, os.path.join(target, "summary"))


def ingest_uploads(spark: SparkSession, folder: str, target: str, available_now: bool = True):
    """Stream raw upload lines into the long cell table, each file once all its lines are there.

    Each batch reads the files that it completes or changes anew, from all their lines so far, and notes
    them in ``written``; :func:`ingested_cells` takes a file's cells from the last batch that wrote it.
    A file with a gap in its line numbers waits for the missing lines. A batch that runs again after a
    failure overwrites its own output.
    """
    lines = stream_table(spark, folder, "upload_lines")
    part = F.pmod(F.xxhash64("file_id"), F.lit(FILE_PARTS)).cast("int")

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        staged = os.path.join(target, "staged_lines")
        batch.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(
            os.path.join(staged, f"batch={batch_id}"))
        all_lines = session.read.schema(f"{SCHEMAS['upload_lines']}, batch bigint, part int").parquet(staged)
        new = all_lines.where(F.col("batch") == batch_id)
        parts = [r["part"] for r in new.select("part").distinct().collect()]  # FILE_PARTS rows at most
        so_far = all_lines.where(F.col("part").isin(parts) & (F.col("batch") <= batch_id))
        whole = so_far.join(new.select("file_id").distinct(), "file_id", "left_semi").drop("batch", "part")
        complete = whole.groupBy("file_id").agg(
            F.min("line_no").alias("first"), F.max("line_no").alias("last"), F.count_distinct("line_no").alias("lines"),
        ).where("first = 1 AND lines = last").select("file_id").persist()
        read_lines_as_cells(whole.join(complete, "file_id", "left_semi")).write.mode("overwrite").parquet(
            os.path.join(target, "cells", f"batch={batch_id}"))
        complete.write.mode("overwrite").parquet(os.path.join(target, "written", f"batch={batch_id}"))
        complete.unpersist()

    query = (lines.writeStream.foreachBatch(process)
             .option("checkpointLocation", os.path.join(target, "checkpoint")))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="30 seconds")
    return query.start()


def ingested_cells(spark: SparkSession, target: str) -> DataFrame:
    """The cells of every file as its latest batch left them."""
    latest = spark.read.parquet(os.path.join(target, "written")).groupBy("file_id").agg(F.max("batch").alias("batch"))
    return spark.read.parquet(os.path.join(target, "cells")).join(latest, ["file_id", "batch"]).drop("batch")


def streaming_upload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest everything available and return the cells of all files."""
    target = job_output_dir(spark, "upload_cells", folder)
    ingest_uploads(spark, folder, target).awaitTermination()
    return ingested_cells(spark, target)
