"""Watch catalogue: parse scraped price and review text, then brand KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.numbers import parse_count_with_suffix, parse_price_text
from starweave.functions.text import strip_spaces
from starweave.sources.files import read_table


def read_watch_listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "watch_listings")


def clean_listings(raw: DataFrame) -> DataFrame:
    """Parse reviews (``1.1K`` is 1100) and price text; drop rows missing rating or reviews."""
    parsed = raw.select(
        strip_spaces("brand").alias("brand"), "model_name", F.col("rating").cast("double").alias("rating"),
        parse_count_with_suffix("reviews").alias("reviews"),
        parse_price_text("price", 12, 2).alias("price"))
    return parsed.dropna(how="any", subset=["rating", "reviews"])


def catalogue_kpis(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count(F.lit(1)).alias("listings"),
                     F.avg("rating").alias("mean_rating"),
                     F.avg(F.col("price").cast("double")).alias("mean_price"),
                     F.sum("reviews").cast("bigint").alias("total_reviews"))


def brand_dominance(clean: DataFrame) -> DataFrame:
    """Review volume and mean rating per brand, brand case ignored."""
    return clean.groupBy(F.upper("brand").alias("brand")).agg(
        F.count(F.lit(1)).alias("listings"), F.sum("reviews").cast("bigint").alias("total_reviews"),
        F.avg("rating").alias("mean_rating"))
