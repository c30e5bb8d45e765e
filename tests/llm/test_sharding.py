"""Shards are even, their slots have no gaps, and linked rows stay together where they can."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starweave.llm.sharding import assign_shards


def placed(rows, links, **options):
    found = assign_shards(rows, links, **options).toPandas()
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    sizes = found.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1
    return found


def test_copies_share_a_shard(spark):
    rows = spark.range(1600).select("id", F.when(F.col("id") < 600, F.floor(F.col("id") / 3)).alias("copy"), F.lit("x").alias("shard"))
    found = placed(rows, ["copy"])
    assert len(found) == 1600 and found.id.is_unique and found["shard"].nunique() == 16
    assert found.groupby("copy")["shard"].nunique().max() == 1


def test_a_group_larger_than_a_shard_fills_several(spark):
    rows = spark.range(960).select("id", F.when(F.col("id") % 3 == 0, F.lit("hot")).alias("group"))
    found = placed(rows, ["group"])
    assert found[found.group == "hot"]["shard"].nunique() <= 7  # 320 rows in shards of 60


def test_rows_linked_in_two_ways_gather(spark):
    """Pairs by one column, and pairs of these pairs by another."""
    rows = spark.range(800).select("id", F.floor(F.col("id") / 2).alias("a"), F.floor((F.col("id") + 1) / 2).alias("b"))
    found = placed(rows, ["a", "b"], shards=4, rounds=6)
    apart = found.groupby("a")["shard"].nunique().gt(1).mean()
    assert apart < 0.5  # a draw alone parts three of four pairs


@pytest.mark.parametrize("many", [0, 1, 5])
def test_few_and_repeated_rows(spark, many):
    rows = spark.range(many).select(F.lit(None).cast("long").alias("id"), F.lit("same").alias("group"))
    assert len(placed(rows, ["group"], shards=3)) == many if many else assign_shards(rows, ["group"]).count() == 0
