"""Row cleaning: repeats, missing values, placeholder tokens and recoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.text import normalize_null_tokens, strip_spaces


def drop_duplicates(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove rows equal in every column (or in ``subset``); nulls compare equal.

    Runs as a partial and a final aggregate, so heavily repeated rows are
    collapsed on the map side before the shuffle.
    """
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def fill_constant(df: DataFrame, value, columns: list[str]) -> DataFrame:
    """Set missing values of ``columns`` to a constant."""
    present = [c for c in columns if c in df.columns]
    return df.fillna(value, subset=present) if present else df


def impute_mean(df: DataFrame, column: str, as_type: str | None = None) -> DataFrame:
    """Replace nulls of ``column`` with the column mean over all rows.

    The mean is a scalar subquery: a partial-then-final aggregate computed
    once and used as a constant, with no join.  ``as_type='int'`` truncates
    the whole column toward zero after filling, as an integer column would.
    A column with no values stays null.
    """
    mean = df.agg(F.avg(F.col(column).cast("double"))).scalar()
    filled = df.withColumn(column, F.coalesce(F.col(column).cast("double"), mean))
    if as_type:
        filled = filled.withColumn(column, F.col(column).cast(as_type))
    return filled.select(df.columns)


def normalize_text_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Strip text and null placeholder tokens; absent columns are ignored."""
    present = {c: normalize_null_tokens(c) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df


def upper_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Upper-case the given text columns."""
    present = {c: F.upper(c) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df


def recode_values(df: DataFrame, column: str, mapping: dict[str, str],
                  strip_and_upper: bool = True) -> DataFrame:
    """Map whole values through ``mapping``; other values pass through.

    With ``strip_and_upper`` the value is stripped and upper-cased before the
    lookup (and stays so when unmapped).
    """
    value = F.upper(strip_spaces(column)) if strip_and_upper else F.col(column)
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(value == src, F.lit(dst)) if expr is None
                else expr.when(value == src, F.lit(dst)))
    out = value if expr is None else expr.otherwise(value)
    return df.withColumn(column, out)
