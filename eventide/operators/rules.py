"""Rules that change while data flows.

A rule log is a table of rule rows sharing one ``seq`` domain with the data
it governs.  A data row meets the newest rule that arrived before it: an
as-of join.  Instead of broadcasting the rule log (it grows with the data)
or joining on a low-cardinality category (one task per category), the rule
and data rows are merged and the newest rule is carried forward with a
bucketed ``last`` scan; a hot category is spread over its seq buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, ScanSpec, prefix_scan


def latest_rules(rules: DataFrame, keys: list[str], value: str, order: str = "seq") -> DataFrame:
    """The rule now in force per key: the value of the row with the
    greatest ``order``.  Copies of a delivery do not change the result, so
    no deduplication is needed; partial aggregation keeps the shuffle small.
    """
    return (rules.groupBy(*keys)
            .agg(F.max_by(F.col(value), F.col(order)).alias(value),
                 F.max(order).alias(order)))


def rule_versions(rules: DataFrame, keys: list[str], order: str = "seq",
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each rule row with ``valid_to``, the ``order`` of the next rule of
    the same keys (null for the rule still in force).  A data row with
    order ``s`` meets the version with ``seq < s < valid_to``."""
    rev = rules.withColumn("_rev", -F.col(order))
    out = prefix_scan(rev, keys, ["_rev"],
                      [ScanSpec("valid_to", "last", order, inclusive=False)],
                      rows_per_bucket=rows_per_bucket)
    return out.drop("_rev")


def asof_rule(data: DataFrame, rules: DataFrame, keys: list[str], rule_cols: list[str],
              order: str = "seq", dedup: bool = True,
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
              stats_from: DataFrame | None = None) -> DataFrame:
    """Attach to each data row the rule of the same ``keys`` with the
    greatest ``order`` strictly below the row's (all ``rule_cols`` null when
    there is none).  ``rule_cols`` are rule columns to carry; ``rule_seq``
    is added.  Rules arriving later never apply to earlier rows.

    With ``dedup`` the copies of a delivery in either input are dropped in
    the exchange that the scan needs anyway.  ``stats_from`` (one column of
    raw order values) sizes the seq buckets without a second pass over the
    inputs.
    """
    rule_struct = F.struct(F.col(order).alias("rule_seq"), *[F.col(c) for c in rule_cols])
    tagged_rules = rules.select(*keys, order, F.lit(1).alias("_kind"), rule_struct.alias("_rule"))
    tagged_data = (data.withColumn("_kind", F.lit(0))
                   .withColumn("_rule", F.lit(None).cast(tagged_rules.schema["_rule"].dataType)))
    merged = tagged_data.unionByName(tagged_rules, allowMissingColumns=True)
    # At an equal order the data row sorts first, so a rule never applies to
    # a row with its own order value.
    scanned = prefix_scan(merged, keys, [order, "_kind"],
                          [ScanSpec("_in_force", "last", "_rule")],
                          bucket_of=F.col(order), rows_per_bucket=rows_per_bucket,
                          dedup=[order, "_kind"] if dedup else None, stats_from=stats_from)
    out = scanned.filter(F.col("_kind") == 0)
    out = out.select(*[c for c in data.columns],
                     *[F.col("_in_force")[c].alias(c) for c in rule_cols],
                     F.col("_in_force")["rule_seq"].alias("rule_seq"))
    return out


def route_by_substring(lines: DataFrame, patterns: DataFrame, line: str = "line",
                       rule: str = "rule", order: str = "seq",
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                       stats_from: DataFrame | None = None) -> DataFrame:
    """Route each line by the one substring rule in force when it arrived.

    There is a single rule slot: the pattern row with the greatest ``order``
    below the line's.  A line matches when the rule occurs in it as a
    literal, case-sensitive substring (an empty rule matches every line).
    Adds ``rule``, ``rule_seq``, ``route`` ('matched' or 'rejected'),
    ``reason`` (null, 'no_rule' or 'no_match') and ``output`` (rule, a tab
    and the line when matched, else the line unchanged).  Copies of a
    delivery are dropped.
    """
    in_force = asof_rule(lines.select(order, line), patterns.select(order, rule),
                         [], [rule], order=order, rows_per_bucket=rows_per_bucket,
                         stats_from=stats_from)
    matched = F.col(rule).isNotNull() & F.col(line).contains(F.col(rule))
    return (in_force
            .withColumn("route", F.when(matched, F.lit("matched")).otherwise(F.lit("rejected")))
            .withColumn("reason", F.when(F.col(rule).isNull(), F.lit("no_rule"))
                        .when(~matched, F.lit("no_match")))
            .withColumn("output", F.when(matched, F.concat(F.col(rule), F.lit("\t"), F.col(line)))
                        .otherwise(F.col(line))))


def merge_rules(table: DataFrame | None, seen: DataFrame | None, batch: DataFrame, keys: list[str], value: str,
                order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of distinct rule rows into a rules table keyed by ``keys``.
    Returns the new table and the rows of ``batch`` that were new.

    The table holds, per key, the rule with the greatest ``order`` and
    ``versions``, the number of rules merged so far.  ``seen`` has the ``order`` of
    rules merged before, at least of those in the batch's range.  A row is
    replaced only by a rule with a greater order, so batches may arrive in any
    order, and merging a batch twice changes nothing.
    """
    fresh = batch if seen is None else batch.join(seen.select(order), order, "left_anti")
    newest = F.max_by(F.col(value), F.col(order)).alias(value), F.max(order).alias(order)
    merged = fresh.groupBy(*keys).agg(*newest, F.count(F.lit(1)).alias("versions"))
    if table is not None:
        merged = merged.unionByName(table).groupBy(*keys).agg(*newest, F.sum("versions").alias("versions"))
    return merged, fresh
