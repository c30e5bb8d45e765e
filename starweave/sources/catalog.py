"""Publish stored tables in the session catalog, so SQL users query them by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_tables(spark: SparkSession, database: str, tables: dict[str, str],
                   file_format: str = "parquet") -> list[str]:
    """Create ``database`` if absent, then (re)define each table over its stored files.

    Each entry maps a table name to the folder a job wrote; an earlier
    definition of the same name is dropped first (the files are not touched,
    the tables are external).  Returns the qualified names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    names = []
    for name, path in tables.items():
        qualified = f"{_quote(database)}.{_quote(name)}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {qualified} USING {file_format} LOCATION '{location}'")
        names.append(f"{database}.{name}")
    return names


def column_dictionary(tables: dict[str, DataFrame], required: set[str]) -> DataFrame:
    """One row per column of ``tables``: place, type, whether it is required, the table's rows and the column's nulls."""
    parts = []
    for name, df in tables.items():
        nulls = [F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)]
        counts = df.agg(F.count("*").alias("table_rows"), *nulls)
        columns = F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.lit(i + 1).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"), F.lit(field.name in required).alias("required"),
            F.col("table_rows"), F.col(f"c{i}").alias("missing_values")) for i, field in enumerate(df.schema)])
        parts.append(counts.select(F.inline(columns)))
    return reduce(DataFrame.unionByName, parts)


def publish_checked(spark: SparkSession, database: str, tables: dict[str, str], required: set[str]) -> DataFrame:
    """Publish stored tables after their required columns are checked; returns the published tables' dictionary.

    A null in a required column stops the job before anything is published,
    so other tools keep the earlier versions.
    """
    stored = column_dictionary({name: spark.read.parquet(path) for name, path in tables.items()}, required)
    broken = stored.where("required and missing_values > 0").first()
    if broken:
        raise ValueError(f"{broken.table_name}.{broken.column_name} is required and has {broken.missing_values} nulls")
    publish_tables(spark, database, tables)
    return column_dictionary({name: spark.table(f"{_quote(database)}.{_quote(name)}") for name in tables}, required)
