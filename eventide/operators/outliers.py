"""Values far from what their key has sent before, judged without rounding.

A key's earlier values are summed up by their number, total and total of squares.  Squares
of 64-bit values fill a decimal, so they are summed in two parts of up to 19 digits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import ScanSpec, prefix_scan

#: What a value adds to the sums of its key.
SUMS = ["rows", "total", "square_top", "square_low"]
PART = 10**19


def with_sums(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the columns ``SUMS`` of each single value."""
    exact = F.col(value).cast("decimal(20,0)")
    part = F.lit(str(PART)).cast("decimal(20,0)")
    return (df.withColumn("_square", (exact * exact).cast("decimal(38,0)"))
            .select(*df.columns, F.lit(1).cast("long").alias("rows"), exact.cast("decimal(38,0)").alias("total"),
                    F.call_function("div", F.col("_square"), part).cast("decimal(38,0)").alias("square_top"),
                    (F.col("_square") % part).cast("decimal(38,0)").alias("square_low")))


def sums_before(df: DataFrame, keys: list[str], order: str = "seq", dedup: list[str] | None = None, **sizes) -> DataFrame:
    """Add ``<sum>_before`` for each of ``SUMS``: that of the key's earlier rows."""
    return prefix_scan(df, keys, [order], [ScanSpec(f"{c}_before", "sum", c, inclusive=False) for c in SUMS],
                       dedup=dedup, **sizes)


def far_values(df: DataFrame, keys: list[str], value: str = "value", order: str = "seq", min_rows: int = 10,
               deviations: int = 3) -> DataFrame:
    """Rows of :func:`sums_before` with at least ``min_rows`` earlier values that lie more than
    ``deviations`` population standard deviations from their mean: order, keys, value,
    ``earlier`` (the number of earlier values), ``mean`` and ``deviation``.

    With n values of total s and squares q, that is (n * value - s)^2 > d^2 * (n * q - s^2).
    Doubles drop the rows for which it is false beyond any rounding error, which are nearly
    all; the few others are judged in whole numbers of any length."""
    n, s = F.col("rows_before").cast("double"), F.col("total_before").cast("double")
    q = F.col("square_top_before").cast("double") * float(PART) + F.col("square_low_before").cast("double")
    off = (F.col(value).cast("decimal(20,0)") * F.col("rows_before").cast("decimal(18,0)") - F.col("total_before")).cast("double")
    # Each product is right to a few parts in 10^16 of n * q, which is never less than s^2.
    near = off * off < (n * q - s * s) * deviations**2 - n * q * (1e-14 * deviations**2)
    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in (order, *keys, value))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for i, (v, n, s, top, low) in enumerate(zip(rows[value], *(rows[f"{c}_before"] for c in SUMS), strict=True)):
                v, n, s, q = int(v), int(n), int(s), int(top) * PART + int(low)
                spread = n * q - s * s
                if (n * v - s) ** 2 > deviations**2 * spread:
                    found.append((i, n, s / n, math.sqrt(spread) / n))
            at, *facts = zip(*found, strict=True) if found else ((), (), (), ())
            out = rows[[order, *keys, value]].iloc[list(at)].reset_index(drop=True)
            yield out.assign(**dict(zip(("earlier", "mean", "deviation"), facts, strict=True)))

    doubtful = df.where((F.col("rows_before") >= min_rows) & ~near)
    return doubtful.select(order, *keys, value, *[f"{c}_before" for c in SUMS]).mapInPandas(
        judge, schema + ", earlier long, mean double, deviation double")
