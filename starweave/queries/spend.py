"""Spend survey and watch catalogue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.queries import job
from starweave.plans import catalogue as ct
from starweave.plans import spend as sp
from starweave.session import job_dir


@job
def spend_clean(spark: SparkSession, base: str) -> DataFrame:
    """The spend survey deduplicated and cleaned, written as a headed CSV and read back."""
    path = job_dir(spark, "spend_clean_csv", base)
    return sp.clean_and_export(spark, sp.read_spend_records(spark, base), path)


@job
def spend_mean_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Rows and mean cleaned spend per city."""
    return sp.mean_by_city(sp.clean_spend(sp.read_spend_records(spark, base)))


@job
def spend_city_gender_pivot(spark: SparkSession, base: str) -> DataFrame:
    """City by gender (F, M, N/A) matrix of mean cleaned spend."""
    return sp.city_gender_pivot(sp.clean_spend(sp.read_spend_records(spark, base)))


@job
def catalogue_clean(spark: SparkSession, base: str) -> DataFrame:
    """Watch listings with parsed price and review counts; rows without rating or reviews dropped.
    """
    return ct.clean_listings(ct.read_watch_listings(spark, base))


@job
def catalogue_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline catalogue figures: listings, mean rating, mean price, total reviews."""
    return ct.catalogue_kpis(ct.clean_listings(ct.read_watch_listings(spark, base)))


@job
def brand_dominance(spark: SparkSession, base: str) -> DataFrame:
    """Listings, review volume and mean rating per brand (case ignored)."""
    return ct.brand_dominance(ct.clean_listings(ct.read_watch_listings(spark, base)))
