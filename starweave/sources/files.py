"""File sources and sinks: Parquet tables, CSV, day-partitioned layouts, run exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    """Location of a named Parquet table in a folder of tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(base, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, line_breaks: bool = True) -> DataFrame:
    """Read a headed CSV file or folder; a missing path is an error.

    Without a schema the columns are read as text, which is what the cleaning
    steps expect; inference would need an extra pass over the data.  As quoted
    values may hold line breaks, a file is read by one task; say
    ``line_breaks=False`` if none do, and large files are read by several.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", line_breaks)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV with no index column (one file per partition)."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_run_export(df: DataFrame, base: str, key: str, value: str, run: str,
                     single_file: bool = True) -> str:
    """Overwrite the output of one run under ``key=value/run=stamp``; other runs stay.

    ``single_file`` compacts to one file, meant for small outputs only.
    """
    path = f"{base.rstrip('/')}/{key}={value}/run={run}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").parquet(path)
    return path


def count_rows(df: DataFrame) -> DataFrame:
    """One-row count; on Parquet Spark answers from footers without reading columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))
