"""Items that occur together: pair counts within baskets and how strongly pairs go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items of one basket that a task pairs with the whole basket.  Larger baskets are split.
BASKET_PART = 256


def pair_strength(items: DataFrame, basket: str, item: str, part: int = BASKET_PART) -> DataFrame:
    """Pairs of different items that share a basket, with confidence and lift.

    Repeated and null items count once and not at all.  A large basket's items
    are dealt into parts, each paired with all its items by a task of its own,
    so one basket is never the work of one task.
    """
    items = items.select(basket, item).dropna().distinct()
    sized = items.withColumn("_sw_parts", F.ceil(F.count("*").over(Window.partitionBy(basket)) / part).cast("int"))
    first = sized.select(basket, F.col(item).alias("product_a"), F.pmod(F.xxhash64(item), F.col("_sw_parts")).cast("int").alias("_sw_part"))
    second = sized.select(basket, F.col(item).alias("product_b"),
                          F.explode(F.sequence(F.lit(0), F.col("_sw_parts") - 1)).alias("_sw_part"))
    pairs = first.join(second, [basket, "_sw_part"]).where(F.col("product_a") < F.col("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together"))
    holding = items.groupBy(item).agg(F.count("*").alias("_sw_n"))
    held_by = lambda side: holding.select(F.col(item).alias(f"product_{side}"), F.col("_sw_n").cast("double").alias(f"_sw_{side}"))
    baskets = items.agg(F.count_distinct(basket)).scalar()
    n, a, b = F.col("baskets_together"), F.col("_sw_a"), F.col("_sw_b")
    return together.join(held_by("a"), "product_a").join(held_by("b"), "product_b").select(
        "product_a", "product_b", "baskets_together", (n / a).alias("confidence_a_b"), (n / b).alias("confidence_b_a"),
        (n * baskets / (a * b)).alias("lift"))
