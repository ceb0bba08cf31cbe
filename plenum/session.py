"""Session helpers: a shared work folder for lineage cuts and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this setting points at storage every executor can reach, and
    is required. Only a local session without it gets a folder of its own.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="plenum-work-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the work folder for one job's output."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """`frame` written once under the work folder and read back, for steps that read it several times."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table or model was written to `path` to its end."""
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Where the package is installed on every executor this is a no-op in
    effect. Otherwise Spark hands a zip of it, built in a local temporary
    file, to the executors.
    """
    import zipfile

    import plenum

    if spark.conf.get("plenum.package.shipped", "false") == "true":
        return
    base = os.path.dirname(os.path.abspath(plenum.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="plenum-package-"), f"plenum-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w") as z:
        for folder, _, files in os.walk(base):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(base)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set("plenum.package.shipped", "true")
