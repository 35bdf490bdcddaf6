"""Writers for job outputs and the summary a job returns.

A job writes each of its tables under one output folder (Parquet, or JSON
for small reports) and returns one row per written table: its name, path
and row count, read back from the written files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_CONF = "basketlab.output.dir"


def job_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of ``job``.

    Under ``out_dir`` when given, else under the session setting
    ``basketlab.output.dir``, else under the shared checkpoint folder.
    """
    from basketlab.session import checkpoint_dir

    root = out_dir or spark.conf.get(OUTPUT_CONF, None) or os.path.join(checkpoint_dir(spark), "jobs")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", **options) -> tuple[str, str]:
    path = os.path.join(folder, name)
    writer = df.write.mode("errorifexists").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    getattr(writer, fmt)(path)
    return name, path


def summary(spark: SparkSession, written: list[tuple[str, str]], fmt: dict[str, str] | None = None
            ) -> DataFrame:
    """(table, path, rows) of every written table, counted from the files."""
    fmt = fmt or {}
    parts = []
    for name, path in written:
        reader = getattr(spark.read, fmt.get(name, "parquet"))
        parts.append(reader(path).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
