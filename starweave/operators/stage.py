"""Materialise an intermediate result as a Parquet table in the shared folder.

Writing to ``spark.checkpoint.dir`` cuts the lineage, so a lost executor
re-reads the stored files instead of recomputing the whole upstream plan,
and unlike an RDD checkpoint the stored table is columnar: later steps that
need a few columns read only those.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starweave.session import checkpoint_root


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once under the shared folder and return the stored table."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/starweave/stages/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
