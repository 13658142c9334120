"""Labelled sinks: several outputs of one job in one folder, one
sub-folder per label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_outputs(outputs: dict[str, DataFrame], label: str = "label") -> DataFrame:
    """Union several results under a label column."""
    frames = [df.withColumn(label, F.lit(name)) for name, df in outputs.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def write_labelled(df: DataFrame, label: str, path: str) -> DataFrame:
    """Write ``df`` partitioned by ``label`` and read the folder back."""
    df.write.partitionBy(label).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
