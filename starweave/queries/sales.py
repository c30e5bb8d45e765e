"""Sales jobs over the ``retail_lines`` and ``workbook_lines`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.baskets import pair_strength
from starweave.operators.history import daily_value, dated_versions
from starweave.queries import job
from starweave.plans import sales as sl
from starweave.plans.sales_append import append_sales, appended_facts
from starweave.session import job_dir
from starweave.sources.catalog import publish_checked
from starweave.sources.files import read_table, table_path
from starweave.sources.jdbc import derby_url, read_in_ranges, replace_rows


def _stored(spark: SparkSession, base: str, force: bool = False) -> sl.StoredSalesStar:
    """The stored star for this folder's sources, loaded once and shared by cube reads."""
    paths = [table_path(base, t) for t in sl.SOURCE_TABLES]
    return sl.current_star(spark, paths, job_dir(spark, "sales_star", base), force=force)


@job
def sales_sources_union(spark: SparkSession, base: str) -> DataFrame:
    """Database and workbook sales lines mapped to one shape and concatenated, repeats kept."""
    return sl.sources_union(*sl.read_sources(spark, base))


@job
def sales_customer_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customer id, name and segment combinations of both sources, numbered in sorted
    order.
    """
    return _stored(spark, base).customer


@job
def sales_product_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Distinct product SKU, name, category and brand combinations, numbered in sorted order."""
    return _stored(spark, base).product


@job
def sales_star_load(spark: SparkSession, base: str) -> DataFrame:
    """Full refresh of the sales star (dimensions first, rejects quarantined); returns the stored
    fact.
    """
    return _stored(spark, base, force=True).fact


@job
def sales_rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines the star load rejects, each with the first reason that applies."""
    return _stored(spark, base).rejected


@job
def sales_reconcile_totals(spark: SparkSession, base: str) -> DataFrame:
    """Source net amount against the stored star's loaded plus rejected amounts (the difference must be zero)."""
    stored = _stored(spark, base)
    return sl.reconcile_totals(sl.sources_union(*sl.read_sources(spark, base)), stored.fact, stored.rejected)


@job
def sales_duplicate_dimension_keys(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids and product SKUs that map to more than one dimension member."""
    return sl.duplicate_dimension_keys(_stored(spark, base))


@job
def sales_star_join(spark: SparkSession, base: str) -> DataFrame:
    """Every sales fact row with the calendar, customer and product attributes its keys name."""
    return _stored(spark, base).joined()


@job
def sales_cube_totals(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows and the three summed cube measures."""
    return sl.cube_totals(_stored(spark, base).fact)


@job
def sales_rollup_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Cube measures by year, month name and day with monthly, yearly and grand subtotals."""
    star = _stored(spark, base)
    return sl.rollup_calendar(sl.summed_by(star.fact, {"date_sk": star.calendar}))


@job
def sales_rollup_product(spark: SparkSession, base: str) -> DataFrame:
    """Cube measures by category, brand and product name with all subtotals."""
    star = _stored(spark, base)
    return sl.rollup_product(sl.summed_by(star.fact, {"product_sk": star.product}))


@job
def sales_rollup_customer(spark: SparkSession, base: str) -> DataFrame:
    """Cube measures by customer segment and name with all subtotals."""
    star = _stored(spark, base)
    return sl.rollup_customer(sl.summed_by(star.fact, {"customer_sk": star.customer}))


@job
def sales_monthly_net_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Net sales amount per customer segment and month.

    The fact is summed by customer and month before the customer's segment is
    joined, so the join sees members and not sales lines.
    """
    star = _stored(spark, base)
    sums = star.fact.groupBy("customer_sk", F.floor(F.col("date_sk") / 100).alias("month_key")).agg(F.sum("net_amount").alias("net"))
    rows = sums.join(star.customer.select("customer_sk", "customer_segment"), "customer_sk")
    return rows.groupBy("customer_segment", F.floor(F.col("month_key") / 100).cast("int").alias("year"),
                        (F.col("month_key") % 100).cast("int").alias("month")).agg(
        F.sum("net").cast("decimal(28,2)").alias("net_amount"))


@job
def sales_cube_cross(spark: SparkSession, base: str) -> DataFrame:
    """Cube measures for every combination of category, customer segment and year."""
    star = _stored(spark, base)
    yearly = star.fact.withColumn("year", F.floor(F.col("date_sk") / 10000).cast("int"))
    return sl.cube_cross(sl.summed_by(yearly, {"customer_sk": star.customer, "product_sk": star.product}, "year"))


@job
def sales_drill_down(spark: SparkSession, base: str) -> DataFrame:
    """The days of March 2024 with their cube measures."""
    star = _stored(spark, base)
    march = star.fact.where(F.col("date_sk").between(20240301, 20240331))
    return sl.drill_down_month(sl.summed_by(march, {"date_sk": star.calendar}), 2024, "March")


@job
def sales_dimension_members(spark: SparkSession, base: str) -> DataFrame:
    """Distinct members of every cube attribute."""
    return sl.dimension_members(_stored(spark, base))


@job
def sales_cube_summary(spark: SparkSession, base: str) -> DataFrame:
    """The three hierarchy rollups stored as one summary table split by hierarchy and grouping id.
    """
    path = job_dir(spark, "sales_cube_summary", base)
    return sl.store_cube_summary(spark, _stored(spark, base), path)


@job
def calendar_insert_missing(spark: SparkSession, base: str) -> DataFrame:
    """The stored calendar after adding only the sale dates it lacked; a second call adds nothing."""
    path = job_dir(spark, "sales_calendar", base)
    sl.ensure_calendar(spark, path)
    return sl.insert_missing_dates(spark, sl.sources_union(*sl.read_sources(spark, base)), path)


@job
def customer_segment_history(spark: SparkSession, base: str) -> DataFrame:
    """Every customer's segment over time with validity dates, from the sale days of both sources."""
    union = sl.sources_union(*sl.read_sources(spark, base))
    daily = daily_value(union, "customer_id", "sale_date", "customer_segment")
    return dated_versions(daily, "customer_id", "sale_date", "customer_segment")


@job
def sales_star_append(spark: SparkSession, base: str) -> DataFrame:
    """The facts of a star that takes database sales year by year of registration, each year once."""
    entries = append_sales(spark, read_table(spark, base, "retail_lines"), F.substring("registered_utc", 1, 4), job_dir(spark, "sales_append", base))
    return appended_facts(spark, entries)


#: Columns that other tools may rely on to be filled.
REQUIRED_COLUMNS = {"customer_sk", "customer_id", "product_sk", "product_sku", "date_sk", "full_date", "sale_sk", "transaction_id"}


@job
def sales_warehouse_tables(spark: SparkSession, base: str) -> DataFrame:
    """Publish the stored star as tables of the database ``sales_warehouse``; returns the dictionary of their columns."""
    star = _stored(spark, base)
    tables = {name: f"{star.folder}/{name}" for name in ("dim_customer", "dim_product", "dim_calendar", "fact_sales")}
    return publish_checked(spark, "sales_warehouse", tables, REQUIRED_COLUMNS)


@job
def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products in the same transactions, with confidence both ways and lift; returns don't count."""
    lines = sl.database_lines(read_table(spark, base, "retail_lines")).where("quantity > 0")
    return pair_strength(lines, "transaction_id", "product_sku")


@job
def inventory_stock_variance(spark: SparkSession, base: str) -> DataFrame:
    """Products whose recorded stock moves differ from the units sold, with the cost of the difference."""
    return sl.stock_variance(*sl.read_sources(spark, base))


@job
def sales_customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Customers who keep buying in the months after their first purchase, and what they spend."""
    return sl.customer_retention(_stored(spark, base))


# Declared column types of the exported fact table (None keeps the JDBC driver's default types).
FACT_DB_TYPES = None


@job
def sales_fact_db_export(spark: SparkSession, base: str) -> DataFrame:
    """The sales fact written to a database table in batches (replacing earlier rows) and read
    back.
    """
    url = derby_url(f"{job_dir(spark, 'sales_db', base)}/warehouse")
    replace_rows(_stored(spark, base).fact, url, "FACT_SALES", FACT_DB_TYPES)
    return read_in_ranges(spark, url, "FACT_SALES", "sale_sk")
