"""Publishing result datasets so that a rerun replaces, never doubles, the output.

Each publish writes a new version folder and then points ``_LATEST`` at it.
A reader follows the pointer, so it sees either the old or the new complete
version, never a half-written one. Old versions are left in place for the
owner of the folder to expire.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.session import checkpoint_dir

POINTER = "_LATEST"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file beside ``path`` and rename it into place, so that readers see the old or the new text."""
    written = f"{path}-{uuid.uuid4().hex}"
    fs, source = _fs(spark, written)
    stream = fs.create(source, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    jvm = spark.sparkContext._jvm
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    target = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(source), target, options)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hp = _fs(spark, path)
    if not fs.exists(hp):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hp)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return None if line is None else str(line)
    finally:
        stream.close()


def job_output_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder for a job's published output under the shared checkpoint folder.

    The folder is keyed by the job and its input location, so reruns over the
    same input land in the same place and replace it.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to publish job output")
    digest = hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:12]
    return os.path.join(base, "ledgerloom-output", job, digest)


def publish_dataset(spark: SparkSession, df: DataFrame, target: str,
                    partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version under ``target`` and make it the current one."""
    version = "v-" + uuid.uuid4().hex
    path = os.path.join(target, version)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    _replace_text(spark, os.path.join(target, POINTER), version)
    return target


def current_version(spark: SparkSession, target: str) -> str | None:
    version = _read_text(spark, os.path.join(target, POINTER))
    return None if version is None else os.path.join(target, version)


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read the current version of a published dataset."""
    path = current_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"nothing published under {target}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def publish_set(spark: SparkSession, tables: Mapping[str, DataFrame], target: str,
                partition_by: Mapping[str, Sequence[str]] | None = None,
                describe: Callable[[dict[str, DataFrame]], Mapping[str, DataFrame]] | None = None) -> None:
    """Write several named tables under ``target`` and make them current together.

    The tables of a new set go to a folder of their own. ``describe`` may add tables that are made from
    those written, such as a list of contents. Only when all are written does one pointer, which lists
    them with their columns, replace that of the set before. Readers see either set as a whole, and a
    run that fails changes nothing for them.
    """
    version, listed = "set-" + uuid.uuid4().hex, {}

    def write(more: Mapping[str, DataFrame]) -> None:
        for name, df in more.items():
            folder = os.path.join(version, f"{len(listed) + 1:02d} {name}")
            df.write.partitionBy(*(partition_by or {}).get(name, ())).parquet(os.path.join(target, folder))
            listed[name] = {"folder": folder, "schema": df.schema.jsonValue()}

    write(tables)
    if describe is not None:
        write(describe(_listed_tables(spark, target, listed)))
    _replace_text(spark, os.path.join(target, POINTER), json.dumps(listed))


def _listed_tables(spark: SparkSession, target: str, listed: Mapping[str, dict]) -> dict[str, DataFrame]:
    return {name: spark.read.schema(StructType.fromJson(table["schema"])).parquet(os.path.join(target, table["folder"]))
            for name, table in listed.items()}


def read_set(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of the current set under ``target``, by name, also those without rows."""
    text = _read_text(spark, os.path.join(target, POINTER))
    if text is None:
        raise FileNotFoundError(f"nothing published under {target}")
    return _listed_tables(spark, target, json.loads(text))
