"""A star that grows by batches: what is loaded stays, and a stopped or repeated load does no harm."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starweave.plans import sales_append
from starweave.plans.sales_append import append_sales, appended_facts
from starweave.sources.files import read_table
from tests.conftest import tables

YEAR = "substr(registered_utc, 1, 4)"


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def lines(spark):
    return read_table(spark, tables("sf0.001"), "retail_lines")


def test_later_batches_change_nothing_of_earlier_ones(spark, lines, scratch):
    first = append_sales(spark, lines.where(F.expr(YEAR) <= "2023"), F.expr(YEAR), scratch)
    before = rows(appended_facts(spark, first))
    every = append_sales(spark, lines, F.expr(YEAR), scratch)
    assert every[:len(first)] == first and len(every) > len(first)
    assert rows(appended_facts(spark, every).where(F.col("batch") <= "2023")) == before
    assert append_sales(spark, lines, F.expr(YEAR), scratch) == every  # sent again
    members = spark.read.parquet(*[f"{e.folder}/dim_customer" for e in every])
    assert sorted(r.customer_sk for r in members.collect()) == list(range(1, 1 + members.select("customer_id").distinct().count()))
    kept = sum(spark.read.parquet(f"{e.folder}/{name}").count() for e in every for name in ("fact_sales", "rejected_lines"))
    assert kept == lines.count()


def test_a_stopped_batch_is_loaded_again(spark, lines, scratch, monkeypatch):
    def stops(df, path):
        if path.endswith("fact_sales"):
            raise RuntimeError("stopped")
        df.write.parquet(path)

    with monkeypatch.context() as patch:
        patch.setattr(sales_append, "write_parquet", stops)
        with pytest.raises(RuntimeError):
            append_sales(spark, lines, F.expr(YEAR), scratch)
    assert not sales_append.read_ledger(spark, scratch)
    found = rows(appended_facts(spark, append_sales(spark, lines, F.expr(YEAR), scratch)))
    assert found == rows(appended_facts(spark, append_sales(spark, lines, F.expr(YEAR), f"{scratch}/other")))


def test_a_corrected_batch_takes_the_place_of_its_old_rows(spark, lines, scratch):
    old = append_sales(spark, lines, F.expr(YEAR), scratch)
    last = old[-1].batch
    corrected = lines.withColumn("quantity_sold", F.when(F.expr(YEAR) == last, 7).otherwise(F.col("quantity_sold")))
    new = append_sales(spark, corrected, F.expr(YEAR), scratch)
    assert new[:-1] == old[:-1] and new[-1].folder != old[-1].folder
    assert {r.quantity for r in appended_facts(spark, new[-1:]).collect()} == {7}
