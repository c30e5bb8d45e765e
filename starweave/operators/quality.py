"""Validation as data: column rules, first-failing reasons, key checks, audits."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named check on one column; ``broken`` is true when the row violates it."""

    column: str
    rule: str
    broken: Column


def required(column: str) -> Rule:
    return Rule(column, "required", F.col(column).isNull())


def max_length(column: str, limit: int) -> Rule:
    """Text longer than ``limit`` characters (not bytes)."""
    return Rule(column, "too_long", F.coalesce(F.char_length(F.col(column)) > limit, F.lit(False)))


def fits_decimal(column: str | Column, precision: int, scale: int, name: str) -> Rule:
    """A number that does not fit ``decimal(precision, scale)`` after rounding."""
    c = F.col(column) if isinstance(column, str) else column
    overflow = c.isNotNull() & ~F.isnan(c.cast("double")) & c.try_cast(f"decimal({precision},{scale})").isNull()
    nan = c.isNotNull() & F.isnan(c.cast("double"))
    return Rule(name, "overflow", overflow | nan)


def rule_violations(df: DataFrame, rules: list[Rule], keep: list[str]) -> DataFrame:
    """One output row per (input row, broken rule), in one projection and explode."""
    flags = [F.when(r.broken, F.struct(F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule")))
             for r in rules]
    broken = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (df.select(*keep, F.explode(broken).alias("_sw_v"))
            .select(*keep, "_sw_v.column_name", "_sw_v.rule"))


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check that fails, or null when all pass."""
    expr = None
    for name, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Business keys that occur more than once, with their count."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("members"))
            .where(F.col("members") > 1))


def orphan_rows(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Fact rows whose key has no dimension row (a left anti join)."""
    keys = dim.select(F.col(dim_key).alias(fact_key)).distinct()
    return fact.join(keys, fact_key, "left_anti")


def require_foreign_keys(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> None:
    """Stop when a key of ``fact`` has no dimension row.

    ``dims`` maps each key column to its dimension and that one's key.  Only
    distinct keys are compared, and one orphan is enough to stop.
    """
    orphans = [orphan_rows(fact.select(key).distinct(), dim, key, dim_key).select(
        F.lit(key).alias("key"), F.col(key).cast("string").alias("value")) for key, (dim, dim_key) in dims.items()]
    found = reduce(DataFrame.unionByName, orphans).first()
    if found:
        raise ValueError(f"the fact's {found.key} {found.value} has no dimension row")


def key_audit(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per foreign key of ``fact``: its null and orphan rows, and the members it never names.

    ``dims`` maps each key column to its dimension and that one's key.  The
    fact is read once and counted per key; these counts then meet the members in
    one aggregate, which shows orphans on one side and unused members on the other.
    """
    def side(column: Column, key: Column, rows: Column, members: Column) -> list[Column]:
        return [column.alias("key_column"), key.cast("string").alias("key"), rows.cast("bigint").alias("rows"), members.cast("bigint").alias("members")]

    none = F.lit(0)
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).cast("string").alias("key")) for name in dims]))
    named = fact.select(pairs.alias("of")).groupBy("of").agg(F.count("*").alias("n")).select(
        *side(F.col("of.name"), F.col("of.key"), F.col("n"), none))
    known = [dim.select(*side(F.lit(name), F.col(key), none, F.lit(1))) for name, (dim, key) in dims.items()]
    # A row without key, fact or member keeps a key in the result when both its tables are empty.
    empty = fact.sparkSession.createDataFrame([(name,) for name in dims], "name string").select(*side(F.col("name"), F.lit(None), none, none))
    met = reduce(DataFrame.unionByName, [named, *known, empty]).groupBy("key_column", "key").agg(
        F.sum("rows").alias("rows"), F.sum("members").alias("members"))
    has_key = F.col("key").isNotNull()
    return met.groupBy("key_column").agg(
        F.sum("rows").alias("fact_rows"), F.sum(F.when(~has_key, F.col("rows")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(has_key & (F.col("members") == 0), F.col("rows")).otherwise(0)).alias("orphan_rows"),
        F.sum("members").alias("members"), F.sum(F.when(F.col("rows") == 0, F.col("members")).otherwise(0)).alias("unused_members"))


def reason_counts(tagged: DataFrame, reason: str, reasons: list[str]) -> DataFrame:
    """One row: rows read, rows passed (null reason) and one count per reason."""
    aggs = [F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col(reason).isNull()).alias("rows_loaded")]
    aggs += [F.count_if(F.col(reason) == r).alias(f"skipped_{r}") for r in reasons]
    aggs.append(F.count_if(F.col(reason).isNotNull()).alias("rows_skipped"))
    return tagged.agg(*aggs)
