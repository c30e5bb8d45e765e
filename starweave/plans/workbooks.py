"""Branch workbooks: the sales rows of a detail sheet against the totals on a control sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starweave.functions.numbers import round_half_up_cents
from starweave.sources.workbook import read_workbook_folder

CONTROL_COLUMNS = "source_file string, sheet_row int, stated_lines bigint, stated_net string"


def control_check(spark: SparkSession, folder: str, detail: str = "Detail", control: str = "Control") -> DataFrame:
    """Per workbook: lines and net amount as its control sheet states them and as its detail sheet adds up.

    A missing amount counts as 0.  A workbook without one of the sheets stops
    the job with an error that names it.
    """
    money = lambda column: F.coalesce(column, F.lit(0)).cast("decimal(38,2)")
    stated = read_workbook_folder(spark, folder, StructType.fromDDL(CONTROL_COLUMNS), sheet=control).select(
        "source_file", "stated_lines", money(F.col("stated_net").try_cast("decimal(38,2)")).alias("stated_net"))
    lines = read_workbook_folder(spark, folder, StructType.fromDDL("source_file string, sheet_row int, net_amount double"), sheet=detail)
    found = lines.groupBy("source_file").agg(F.count("*").alias("detail_lines"), money(F.sum(round_half_up_cents("net_amount"))).alias("detail_net"))
    rows = stated.join(found, "source_file", "left")
    net: Column = money(F.col("detail_net"))
    return rows.select("source_file", "stated_lines", F.coalesce("detail_lines", F.lit(0)).alias("detail_lines"), "stated_net",
                       net.alias("detail_net"), (F.col("stated_net") - net).cast("decimal(38,2)").alias("difference"))
