"""Folders of newline-delimited text files, read as ordered lines.

Spark splits large files into blocks, which different tasks read.  A line's number is its
place in its block plus the lines of the file's earlier blocks, so files of any size keep
exact numbers.  The delimiter is ``\\n``; one carriage return before it is removed, blank
lines are kept and the newline that ends a file adds no empty line.  File names should
sort in arrival order; then ordering by (file, line_no) gives the lines in order.

A stream takes each new file whole, so its files must fit in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import BUCKET, ScanSpec, prefix_scan


def split_lines(files: DataFrame, text: str = "value", file: str = "file") -> DataFrame:
    """One row per line of each whole-file text: ``file``, ``line_no``,
    ``line``."""
    value = F.col(text)
    pieces = F.split(value, "\n", -1)
    pieces = (F.when(value == F.lit(""), F.array().cast("array<string>"))
              .when(value.endswith("\n"), F.slice(pieces, F.lit(1), F.size(pieces) - F.lit(1)))
              .otherwise(pieces))
    exploded = files.select(F.col(file).alias("file"), F.posexplode(pieces).alias("pos", "line"))
    return exploded.select(
        "file", (F.col("pos") + F.lit(1)).cast("long").alias("line_no"),
        F.regexp_replace(F.col("line"), "\r\\z", "").alias("line"))


def read_lines(spark: SparkSession, path: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """(file, line_no, line) of every text file in ``path`` (new files as they appear when
    ``streaming``)."""
    if not streaming:
        return _numbered(spark.read.text(path, lineSep="\n"))
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(path, wholetext=True)
    return split_lines(files.select(F.col("_metadata.file_name").alias("file"), "value"))


def _numbered(lines: DataFrame) -> DataFrame:
    """Lines with their numbers: a running count per file, where each block is a bucket."""
    rows = lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file"),
                        F.col("_metadata.file_block_start").alias(BUCKET), F.monotonically_increasing_id().alias("row"),
                        F.regexp_replace("value", "\r\\z", "").alias("line"))
    counted = prefix_scan(rows.withColumn("block", F.col(BUCKET)), ["path"], ["block", "row"], [ScanSpec("line_no", "count", "line")])
    return counted.select("file", "line_no", "line")
