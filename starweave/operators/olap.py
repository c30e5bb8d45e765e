"""Cube operations: hierarchy rollups, cross-dimension cubes, drill-down,
attribute members.  All run as Spark's Expand + partial/final aggregate, so
hot members are pre-aggregated before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hierarchy_rollup(df: DataFrame, levels: list[tuple[str, ...]], measures: list[Column],
                     grouping_name: str = "grouping_id") -> DataFrame:
    """Subtotals down a hierarchy: full path, each prefix, and the grand total.

    Each level is a tuple whose first column names the level; further columns
    ride along (e.g. a month number for ordering a month name).
    ``grouping_name`` carries one bit per level, highest bit for the top level,
    set when that level is rolled up, so a null member differs from a subtotal.
    """
    flat = [c for level in levels for c in level]
    sets = []
    for depth in range(len(levels), -1, -1):
        sets.append([F.col(c) for level in levels[:depth] for c in level])
    n = len(levels)
    gid = sum((F.grouping(level[0]) * (1 << (n - 1 - i)) for i, level in enumerate(levels)), F.lit(0))
    return df.groupingSets(sets, *flat).agg(*measures, gid.cast("int").alias(grouping_name))


def cube_measures(df: DataFrame, attributes: list[str], measures: list[Column],
                  grouping_name: str = "grouping_id") -> DataFrame:
    """Measures over every combination of ``attributes`` with all subtotals."""
    return df.cube(*attributes).agg(*measures, F.grouping_id().cast("int").alias(grouping_name))


def grouping_sets_measures(df: DataFrame, sets: list[list[str]], attributes: list[str],
                           measures: list[Column], grouping_name: str = "grouping_id") -> DataFrame:
    """Measures for the requested grouping sets only (not the whole cube)."""
    n = len(attributes)
    gid = sum((F.grouping(a) * (1 << (n - 1 - i)) for i, a in enumerate(attributes)), F.lit(0))
    return df.groupingSets([[F.col(c) for c in s] for s in sets], *attributes).agg(
        *measures, gid.cast("int").alias(grouping_name))


def drill_down(df: DataFrame, path: dict[str, object], child: str, measures: list[Column]) -> DataFrame:
    """Slice to one member path and return its children with their measures."""
    cond = F.lit(True)
    for column, value in path.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond).groupBy(child).agg(*measures)


def attribute_members(sources: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Distinct members of each attribute as (attribute, member text)."""
    frames = []
    for df, attributes in sources:
        pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("member"))
                          for a in attributes])
        frames.append(df.select(F.inline(pairs)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()
