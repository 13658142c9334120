"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc
import time
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import shared_dir

#: Word separators: ASCII white space.  ``bytes.split()`` splits on the same six.
SPACES = " \t\n\r\x0b\x0c"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint folder and read
    it back.  Later steps start from the files: nothing is computed twice, and a
    lost executor costs no more than its running tasks."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/eventide/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null counts as empty."""
    return [b or b"" for b in column.cast(pa.large_binary()).to_pylist()]


def input_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of text in ``docs``: what partition and shard counts are sized by."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def free_shuffles(spark: SparkSession) -> None:
    """Let the cluster delete the shuffle files of finished steps.  It does so when the
    driver's garbage collection finds that nothing refers to them; the second collection
    finds what the first let go of.  Called between the steps of a long job, this bounds
    the disk in use."""
    for _ in range(2):
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.3)
