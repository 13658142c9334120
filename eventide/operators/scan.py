"""Ordered prefix scans that split hot keys.

A running total over ``Window.partitionBy(keys).orderBy(seq)`` sends every
row of a key to one task.  When one key holds a third of the data, that task
holds a third of the data.  The scans here use two passes instead:

1. Rows get a *bucket*, a non-decreasing function of the order column
   (``seq div width``), chosen so that a bucket holds about
   ``rows_per_bucket`` rows.  A window partitioned by ``(keys, bucket)``
   computes the prefix within each bucket; a hot key is spread over as many
   tasks as it has buckets.
2. A small per-(keys, bucket) summary is reduced per key in bucket order to
   the value carried in from all earlier buckets, joined back on
   ``(keys, bucket)`` and combined with the in-bucket prefix.

The summary has one row per (keys, bucket) that holds data, so it never
exceeds the input and is usually far smaller.  Correctness needs only that
the bucket never decreases as the order rises; the width only affects
balance.  The bucket width comes from a scalar subquery over the input
(minimum, maximum and count of the order column), so no action runs while
the plan is built.

Supported scans (``ScanSpec.op``):

``sum``, ``count``, ``max``
    running aggregates; ``sum`` and ``count`` give 0 for an empty prefix.
``last``
    the latest non-null value (forward fill), used for as-of lookups.
``collect``
    all values in order, duplicates kept (output grows quadratically).
``tail``
    the last ``n`` values in order; needs a non-null value on every row.

Each spec is ``inclusive`` (rows up to and including this one) or not (only
earlier rows).  Null keys form a group of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1 << 20
BUCKET = "_bucket"


@dataclass(frozen=True)
class ScanSpec:
    name: str
    op: str
    value: str
    inclusive: bool = True
    n: int = 0


def bucket_width(df: DataFrame, order_value: Column, rows_per_bucket: int) -> Column:
    """Scalar subquery: the bucket width giving about ``rows_per_bucket``
    rows per bucket when the order values are spread evenly."""
    stats = df.agg(F.min(order_value).alias("lo"), F.max(order_value).alias("hi"),
                   F.count(order_value).alias("n"))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(rows_per_bucket)))
    span = F.coalesce(F.col("hi") - F.col("lo"), F.lit(0)).cast("double")
    width = F.greatest(F.lit(1), F.ceil(span / buckets) + F.lit(1)).cast("long")
    return stats.select(width).scalar()


def with_bucket(df: DataFrame, order_value: Column, rows_per_bucket: int,
                name: str = BUCKET) -> DataFrame:
    """Add a bucket column that never decreases as ``order_value`` rises."""
    width = bucket_width(df, order_value, rows_per_bucket)
    return df.withColumn(name, F.call_function("div", order_value, width))


def add_bucket(df: DataFrame, order_value: Column, stats_from: DataFrame,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add the bucket column ahead of a scan, taking the width from
    ``stats_from``, a one-column DataFrame of order values (typically the
    raw ``seq`` column of the feed, which costs one narrow column read
    instead of a second pass over a parsed input).  A scan over ``df`` uses
    this bucket."""
    width = bucket_width(stats_from, F.col(stats_from.columns[0]), rows_per_bucket)
    return df.withColumn(BUCKET, F.call_function("div", order_value, width))


def _frame(window: Window, inclusive: bool, n: int = 0):
    if n:
        return window.rowsBetween(-(n - 1), 0) if inclusive else window.rowsBetween(-n, -1)
    end = Window.currentRow if inclusive else -1
    return window.rowsBetween(Window.unboundedPreceding, end)


def _zero(data_type) -> Column:
    """A stand-in value for a null key of the given type; the is-null flag
    keeps it apart from a real value equal to it."""
    name = data_type.typeName()
    if name == "string":
        return F.lit("")
    if name == "boolean":
        return F.lit(False)
    if name == "date":
        return F.date_from_unix_date(F.lit(0))
    if name == "timestamp":
        return F.timestamp_seconds(F.lit(0))
    return F.lit(0).cast(data_type)


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def prefix_scan(df: DataFrame, keys: list[str], order: list[str], specs: list[ScanSpec],
                bucket_of: Column | None = None,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                dedup: list[str] | None = None,
                keep_bucket: bool = False,
                stats_from: DataFrame | None = None) -> DataFrame:
    """Add one column per spec holding the running result in ``order``
    within ``keys``.

    ``order`` must be unique within a key.  ``bucket_of`` is a numeric
    expression that never decreases along ``order``; by default the first
    order column (timestamps as epoch microseconds).

    ``dedup`` names the columns that identify one delivery; copies are then
    dropped inside the same exchange that groups ``(keys, bucket)``.  With
    ``keep_bucket`` the bucket and key-encoding columns stay on the output,
    and a following scan over the same keys reuses them and their
    partitioning instead of shuffling the rows again.

    ``stats_from`` is a one-column DataFrame of order values (for example the
    raw ``seq`` column of the feed) from which the bucket width is taken, so
    that the width subquery reads one narrow column instead of recomputing
    the input; it only affects balance.
    """
    if BUCKET in df.columns:
        data = df
    else:
        if bucket_of is None:
            first = df.schema[order[0]].dataType.typeName()
            bucket_of = (F.unix_micros(F.col(order[0])) if first == "timestamp"
                         else F.col(order[0]).cast("long"))
        if stats_from is not None:
            data = add_bucket(df, bucket_of, stats_from, rows_per_bucket)
        else:
            data = with_bucket(df, bucket_of, rows_per_bucket)
    # Keys are grouped and joined through (value, is-null) pairs, so that a
    # null key is a group of its own while every join stays a plain
    # equi-join on the columns the rows are already partitioned by.
    key_cols, key_types = [], {}
    for i, k in enumerate(keys):
        value, isnull = f"_kv{i}", f"_kn{i}"
        key_types[k] = data.schema[k].dataType
        if value not in data.columns:
            data = (data.withColumn(value, F.coalesce(F.col(k), _zero(key_types[k])))
                    .withColumn(isnull, F.col(k).isNull()))
        key_cols += [value, isnull]
    # The rows carry only the encoded keys; the key columns are rebuilt at
    # the end.  Both branches then read the same columns.
    used = {sp.value for sp in specs} | set(order) | set(dedup or [])
    dropped = [k for k in keys if k not in used]
    data = data.drop(*dropped)
    part = key_cols + [BUCKET]
    # Copies of a delivery cannot change a maximum or a forward fill, so the
    # summary of such scans reads the rows as they come and combines them
    # map-side; other scans summarise the deduplicated rows, which then share
    # the exchange of the row branch.
    summary_source = data
    if dedup:
        data = data.repartition(*part).dropDuplicates(part + dedup)
        if any(s.op not in ("max", "last") for s in specs):
            summary_source = data
    local_w = Window.partitionBy(*part).orderBy(*order)
    order_struct = F.struct(*[F.col(c) for c in order])
    # Buckets follow the order, so the carry runs over buckets in the order
    # of their greatest order value.  Reading the order columns here also
    # keeps the summary on the same columns as the row branch, so the two
    # share one exchange of the rows.
    summary_aggs, local_cols = [F.max(order_struct).alias("_s_order")], []
    for s in specs:
        v = F.col(s.value)
        lw = _frame(local_w, s.inclusive, s.n if s.op == "tail" else 0)
        if s.op in ("sum", "count"):
            local = F.sum(v) if s.op == "sum" else F.count(v)
            local_cols.append(local.over(lw).alias(f"_l_{s.name}"))
            summary_aggs.append((F.sum(v) if s.op == "sum" else F.count(v)).alias(f"_s_{s.name}"))
        elif s.op == "max":
            local_cols.append(F.max(v).over(lw).alias(f"_l_{s.name}"))
            summary_aggs.append(F.max(v).alias(f"_s_{s.name}"))
        elif s.op == "last":
            local_cols.append(F.last(v, ignorenulls=True).over(lw).alias(f"_l_{s.name}"))
            summary_aggs.append(F.max_by(v, F.when(v.isNotNull(), order_struct)).alias(f"_s_{s.name}"))
        elif s.op in ("collect", "tail"):
            local_cols.append(F.collect_list(v).over(lw).alias(f"_l_{s.name}"))
            pairs = F.collect_list(F.when(v.isNotNull(), F.struct(order_struct.alias("o"), v.alias("v"))))
            ordered = F.transform(F.array_sort(pairs), lambda x: x["v"])
            if s.op == "tail":
                ordered = _last_n(ordered, s.n)
            summary_aggs.append(ordered.alias(f"_s_{s.name}"))
        else:
            raise ValueError(f"unknown scan op {s.op!r}")

    local = data.select("*", *local_cols)

    summary = summary_source.groupBy(*part).agg(*summary_aggs)
    carry_w = Window.partitionBy(*key_cols).orderBy("_s_order")
    before = carry_w.rowsBetween(Window.unboundedPreceding, -1)
    carried_cols = []
    for s in specs:
        c = F.col(f"_s_{s.name}")
        if s.op in ("sum", "count"):
            carried = F.sum(c).over(before)
        elif s.op == "max":
            carried = F.max(c).over(before)
        elif s.op == "last":
            carried = F.last(c, ignorenulls=True).over(before)
        elif s.op == "collect":
            carried = F.flatten(F.collect_list(c).over(before))
        else:  # tail: n non-empty earlier buckets always hold the last n values
            carried = _last_n(F.flatten(F.collect_list(c).over(carry_w.rowsBetween(-s.n, -1))), s.n)
        carried_cols.append(carried.alias(f"_c_{s.name}"))
    carried = summary.select(*part, *carried_cols)
    joined = local.join(carried, on=part, how="left")

    out = []
    for s in specs:
        lc, cc = F.col(f"_l_{s.name}"), F.col(f"_c_{s.name}")
        if s.op in ("sum", "count"):
            res = F.coalesce(cc, F.lit(0)) + F.coalesce(lc, F.lit(0))
        elif s.op == "max":
            res = F.greatest(cc, lc)
        elif s.op == "last":
            res = F.coalesce(lc, cc)
        elif s.op == "collect":
            res = F.when(cc.isNull(), lc).otherwise(F.concat(cc, lc))
        else:
            res = _last_n(F.when(cc.isNull(), lc).otherwise(F.concat(cc, lc)), s.n)
        out.append(res.alias(s.name))
    rebuilt = [F.when(F.col(f"_kn{i}"), F.lit(None).cast(key_types[k])).otherwise(F.col(f"_kv{i}")).alias(k)
               for i, k in enumerate(keys) if k in dropped]
    extra = (key_cols + [BUCKET]) if keep_bucket else []
    result = joined.select("*", *rebuilt, *out)
    return result.select(*df.columns, *[c for c in extra if c not in df.columns],
                         *[s.name for s in specs])
