"""Spark session helpers.

Jobs run on whatever session the caller provides. ``local_session`` builds one
for tests and command-line runs with adaptive execution on and the web UI off.
``checkpoint_dir`` returns the cluster's shared checkpoint folder, which
iterative jobs use to cut lineage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "basketlab") -> SparkSession:
    """Session for local runs: AQE with skew-join splitting, no UI, UTC clock."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_FOLDERS: dict[str, str] = {}  # temporary checkpoint folders of local runs, by application
_WRITTEN: set[str] = set()  # tables written by ``materialize`` in this run


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Where the session has none, a local run gets a fresh temporary folder. On
    a cluster, executors do not share such a folder, so this is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    application = spark.sparkContext.applicationId
    if application not in _FOLDERS:
        _FOLDERS[application] = tempfile.mkdtemp(prefix="basketlab-ckpt-")
        spark.sparkContext.setCheckpointDir(_FOLDERS[application])
    return _FOLDERS[application]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where one intermediate feeds several aggregations, and in every
    round of iterative training: the frame is computed once, a lost executor
    recomputes from the written table instead of from the raw tables, and
    the returned frame carries no history of the plan that built it (an
    in-memory checkpoint keeps that history for statistics, which grows with
    every round of a loop). Each call writes a new folder named for this
    run; nothing is overwritten.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    _WRITTEN.add(path)
    return spark.read.parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the table that ``materialize`` wrote for ``df`` in this run; nothing may read it afterwards."""
    folders = {os.path.dirname(file) for file in df.inputFiles()}
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    for path in [p for p in _WRITTEN if any(f.endswith(os.path.basename(p)) for f in folders)]:
        place = jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(conf).delete(place, True)
        _WRITTEN.remove(path)

