"""Projections, unions, ordered limits and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_mapped(df: DataFrame, mapping: list[tuple[Column | str, str, str | None]]) -> DataFrame:
    """Select, rename and retype: each entry is (source, target name, target type)."""
    cols = []
    for src, name, typ in mapping:
        c = F.col(src) if isinstance(src, str) else src
        cols.append((c.cast(typ) if typ else c).alias(name))
    return df.select(*cols)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; missing columns are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def top_k(df: DataFrame, k: int, order: list[Column], rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (ties need a key in ``order``), ranked 1..k.

    Spark plans this as a per-partition top-k and a merge of k rows per
    partition; the rank window then sees only k rows.
    """
    limited = df.orderBy(*order).limit(k)
    if rank is None:
        return limited
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
