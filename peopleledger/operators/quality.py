"""Data-quality checks: row rules and duplicate-key rules share one aggregate pass per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_date_or_null, lit_date
from ..functions.text import strip_whitespace, title_case, trim_spaces


class QualityGateError(RuntimeError):
    """Raised when a load must stop because data checks failed."""


def table_checks(df: DataFrame, row_rules: Mapping[str, Column], duplicate_rules: Mapping[str, str] | None = None) -> DataFrame:
    """Violation counts for every rule on ``df`` in one pass.

    ``row_rules`` map a check name to a Column that is true on a violating
    row. ``duplicate_rules`` map a check name to a key column; every row
    whose key occurs more than once violates it (NULL keys equal each other).
    With one duplicate rule the table is grouped once by that key (a partial
    aggregate) and the row rules ride along in the same aggregation.
    """
    duplicate_rules = dict(duplicate_rules or {})
    names = list(row_rules) + list(duplicate_rules)
    if len(duplicate_rules) > 1:
        parts = [table_checks(df, row_rules)] + [table_checks(df, {}, {n: k}) for n, k in duplicate_rules.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    if duplicate_rules:
        (dname, key), = duplicate_rules.items()
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(rule).alias(n) for n, rule in row_rules.items()])
        totals = per_key.agg(
            *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in row_rules],
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias(dname),
        )
    else:
        totals = df.agg(*[F.count_if(rule).alias(n) for n, rule in row_rules.items()])
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations")) for n in names
    ])).alias("r")).select("r.*")
    return stacked.withColumn("status", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL")).select("check_name", "status", "violations")


def not_null_rule(*cols: str) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def accepted_values_rule(col: str, values) -> Column:
    """NULL or outside ``values`` (exact text)."""
    return ~F.coalesce(F.col(col).isin(list(values)), F.lit(False))


def future_date_rule(date_col: Column, as_of) -> Column:
    """A date after as_of; NULL passes."""
    return F.coalesce(date_col > lit_date(as_of), F.lit(False))


def range_rule(col: str, lo, hi) -> Column:
    """Outside [lo, hi]; NULL passes."""
    return F.coalesce(~F.col(col).between(lo, hi), F.lit(False))


def summarize_checks(results: DataFrame) -> DataFrame:
    """Total, passed and failed counts of a result set."""
    return results.agg(
        F.count(F.lit(1)).alias("checks_total"),
        F.count_if(F.col("status") == "PASS").alias("checks_passed"),
        F.count_if(F.col("status") == "FAIL").alias("checks_failed"),
    )


def quality_gate(results: DataFrame) -> DataFrame:
    """One row: checks run, checks failed, and whether the load may proceed."""
    s = summarize_checks(results)
    return s.select("checks_total", "checks_failed", (F.col("checks_failed") == 0).alias("load_allowed"))


def enforce_gate(results: DataFrame) -> None:
    """Raise ``QualityGateError`` naming the failed checks, if any; call before any write."""
    failed = [r["check_name"] for r in results.where(F.col("status") == "FAIL").select("check_name").collect()]
    if failed:
        raise QualityGateError("data checks failed: " + ", ".join(sorted(failed)))


def tag_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``violations``: the names of broken rules, sorted ascending."""
    tags = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return df.withColumn("violations", F.array_sort(tags))


def split_by_rules(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with their violations, clean rows)."""
    tagged = tag_violations(df, rules)
    bad = tagged.where(F.size("violations") > 0)
    good = tagged.where(F.size("violations") == 0).drop("violations")
    return bad, good


def orphan_rows(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key (trimmed) matches no parent key (trimmed)."""
    keys = parent.select(trim_spaces(F.col(parent_col)).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    ch = child.select(trim_spaces(F.col(child_col)).alias("_k")).where(F.col("_k").isNotNull())
    return ch.join(keys, "_k", "left_anti")
