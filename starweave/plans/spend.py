"""Spend survey: deduplicate, normalise, impute and pivot mean spend.

Order matters: exact repeats are dropped on the raw text first, then each
row is cleaned, then missing spend takes the mean of the deduplicated rows.
Rows that become equal only after cleaning all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from starweave.functions.dates import parse_date
from starweave.functions.numbers import parse_decimal_comma
from starweave.functions.text import blank_to_null, strip_spaces, title_case_words
from starweave.operators.clean import drop_duplicates, impute_mean
from starweave.sources.files import read_csv, read_table, write_csv

RAW_COLUMNS = ["full_name", "city", "category", "spend", "gender", "signup_date"]
TITLE_COLUMNS = ["full_name", "city", "category"]

# Gender spellings folded to one code; missing or blank gender is "N/A".
GENDER_CODES = {"MALE": "M", "FEMALE": "F"}
GENDER_MISSING = "N/A"

# Pivot columns: gender code -> output column.
PIVOT_GENDERS = {"F": "mean_spend_f", "M": "mean_spend_m", "N/A": "mean_spend_na"}

# Accepted date layouts, tried in order: ISO, then day-first.
DATE_FORMATS = ["yyyy-MM-dd", "d/M/yyyy"]
DATE_GUARDS = [r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"]

CLEAN_SCHEMA = StructType([
    StructField("full_name", StringType()), StructField("city", StringType()),
    StructField("category", StringType()), StructField("spend", DoubleType()),
    StructField("gender", StringType()), StructField("signup_date", DateType()),
])


def read_spend_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "spend_records")


def clean_spend(raw: DataFrame) -> DataFrame:
    """Drop exact repeats, then clean names, spend, gender and dates."""
    unique = drop_duplicates(raw.select(*RAW_COLUMNS))
    g = F.upper(strip_spaces("gender"))
    gender = F.when(F.col("gender").isNull() | (g == ""), F.lit(GENDER_MISSING))
    for src, dst in GENDER_CODES.items():
        gender = gender.when(g == src, F.lit(dst))
    gender = gender.otherwise(g)
    cleaned = unique.select(
        *[title_case_words(blank_to_null(c)).alias(c) for c in TITLE_COLUMNS],
        parse_decimal_comma("spend", signed=False).alias("spend"),
        gender.alias("gender"),
        parse_date("signup_date", DATE_FORMATS, DATE_GUARDS).alias("signup_date"))
    return impute_mean(cleaned, "spend")


def clean_and_export(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write the clean rows as a headed CSV (no index column) and read them back."""
    write_csv(clean_spend(raw), path)
    return read_csv(spark, path, CLEAN_SCHEMA)


def mean_by_city(clean: DataFrame) -> DataFrame:
    return clean.groupBy("city").agg(F.count(F.lit(1)).alias("rows"),
                                     F.avg("spend").alias("mean_spend"))


def city_gender_pivot(clean: DataFrame) -> DataFrame:
    """City by gender mean spend; a city with no row of a gender gets null there.

    The pivot values are fixed, so Spark needs no extra pass to find them.
    """
    pivoted = clean.groupBy("city").pivot("gender", list(PIVOT_GENDERS)).agg(F.avg("spend"))
    return pivoted.select("city", *[F.col(f"`{g}`").alias(name) for g, name in PIVOT_GENDERS.items()])
