"""A sales star that grows batch by batch.

Each batch adds members for the customers and products that no earlier batch
had, then its facts; their surrogate keys continue from the highest one.
Nothing that an earlier batch wrote is written again.  A ledger names the
folder of every finished batch.  It is written last, so a stopped batch is
simply not there, and a batch that is sent again finds its entry.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import date_key
from starweave.operators.joins import hot_keys, insert_if_absent, join_dimension, require_member
from starweave.operators.keys import with_dense_key
from starweave.operators.stage import materialize
from starweave.plans.sales import database_lines, tag_reject_reason
from starweave.sources.files import write_parquet

FACT_COLUMNS = ["batch", "transaction_id", "date_sk", "customer_sk", "product_sk", "quantity", "unit_price", "net_amount"]
#: Business key and surrogate key of each dimension.
MEMBERS = {"dim_customer": ("customer_id", "customer_sk"), "dim_product": ("product_sku", "product_sk")}


@dataclass(frozen=True)
class Entry:
    """A finished batch.  ``version`` names its rows and those of all batches before it."""

    version: str
    batch: str
    folder: str
    customers: int
    products: int


_LEDGER = "version string, batch string, folder string, customers bigint, products bigint"


def read_ledger(spark: SparkSession, out_dir: str) -> dict[str, Entry]:
    try:
        return {r.version: Entry(*r) for r in spark.read.schema(_LEDGER).parquet(f"{out_dir}/ledger").collect()}
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def _read(spark: SparkSession, entries: list[Entry], name: str) -> DataFrame:
    return spark.read.parquet(*[f"{e.folder}/{name}" for e in entries])


def _append_batch(spark: SparkSession, lines: DataFrame, before: list[Entry], version: str, batch: str, out_dir: str) -> Entry:
    """Write a batch's new members, rejected rows and facts to a folder of its own, then its ledger entry."""
    folder = f"{out_dir}/batches/{uuid.uuid4().hex}"
    tagged = tag_reject_reason(lines)
    write_parquet(tagged.where("reject_reason is not null").select(F.lit(batch).alias("batch"), "*"), f"{folder}/rejected_lines")
    accepted, counts = tagged.where("reject_reason is null"), []
    keyed = accepted
    for name, (key, sk) in MEMBERS.items():
        members = accepted.select(key).distinct()
        if before:
            members = insert_if_absent(members, _read(spark, before, name), [key])
        known = sum(e.customers if sk == "customer_sk" else e.products for e in before)
        numbered = with_dense_key(members, sk, [key]).withColumn(sk, (F.col(sk) + known).cast("int"))
        write_parquet(numbered, f"{folder}/{name}")
        counts.append(spark.read.parquet(f"{folder}/{name}").count())
        every = spark.read.parquet(f"{folder}/{name}", *[f"{e.folder}/{name}" for e in before])
        keyed = require_member(join_dimension(keyed, every, key, "left", hot=hot_keys(accepted, key)), key, sk)
    facts = keyed.withColumns({"date_sk": date_key("sale_date"), "batch": F.lit(batch)}).select(*FACT_COLUMNS)
    write_parquet(facts, f"{folder}/fact_sales")
    entry = Entry(version, batch, folder, *counts)
    spark.createDataFrame([astuple(entry)], _LEDGER).coalesce(1).write.mode("append").parquet(f"{out_dir}/ledger")
    return entry


def append_sales(spark: SparkSession, db: DataFrame, batch: Column, out_dir: str) -> list[Entry]:
    """Add the batches of ``db`` that the star in ``out_dir`` lacks, in ascending order of ``batch``.

    A checksum of its rows and of the batches before it names a batch.  If rows
    of a loaded batch were corrected, it and those after it are loaded again
    into new folders.  Returns the entries of all batches of ``db``.
    """
    sums = db.groupBy(batch.alias("batch")).agg(F.count("*").alias("n"), F.sum(F.xxhash64(*db.columns).cast("decimal(20,0)")).alias("sum"))
    ledger, entries, version, missing = read_ledger(spark, out_dir), [], "", []
    for found in sums.orderBy("batch").collect():
        version = hashlib.sha256(f"{version}/{tuple(found)}".encode()).hexdigest()
        if version in ledger:
            entries.append(ledger[version])
        else:
            missing.append((found.batch, version))
    if missing:
        # One pass over the source deals the missing batches to folders, so each load reads only its own rows.
        dealt = f"{out_dir}/arrived/{uuid.uuid4().hex}"
        rows = db.withColumn("batch", batch).where(F.col("batch").isin([name for name, _ in missing]))
        rows.write.partitionBy("batch").parquet(dealt)
        for name, version in missing:
            own = spark.read.schema(rows.schema).parquet(dealt).where(F.col("batch") == name)
            entries.append(_append_batch(spark, materialize(database_lines(own), "sales-batch"), list(entries), version, name, out_dir))
    return entries


def appended_facts(spark: SparkSession, entries: list[Entry]) -> DataFrame:
    """The facts of the given batches."""
    return _read(spark, entries, "fact_sales").select(*FACT_COLUMNS)
