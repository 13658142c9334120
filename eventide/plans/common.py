"""Helpers shared by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.session import new_work_dir


def write_and_read(spark: SparkSession, df: DataFrame, job: str, name: str,
                   partition_by: list[str] | None = None, work: str | None = None) -> DataFrame:
    """Write ``df`` as a parquet table in ``work``, by default a fresh folder of ``job``, and
    read it back.  The written table also cuts the lineage: later steps start
    from the files, not from a recomputation."""
    path = f"{work or new_work_dir(spark, job)}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def written_once(spark: SparkSession, work: str, name: str, write: Callable[[str], None]) -> str:
    """The folder of a finished step of a job that keeps its state in ``work``.

    ``write`` writes the step to the path it is given, unless an earlier run of the
    job has finished it.  Each attempt has a folder of its own, and an attempt
    counts only once Spark has committed it, so nothing of a broken one is read."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{work}/{name}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    if found:
        return min(str(f.getPath().getParent()) for f in found)
    path = f"{work}/{name}/{uuid.uuid4().hex}"
    write(path)
    return path
