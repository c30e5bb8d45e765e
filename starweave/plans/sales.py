"""Sales: two differently shaped sources -> one union -> star schema -> cube.

The database lines and the branch workbook lines are mapped to one shape and
concatenated.  Customer and product dimensions hold every distinct attribute
combination, numbered in sorted order; the calendar is generated for a fixed
range.  A line is loaded when it has a customer, a product and a date inside
the calendar; the rest is quarantined with the first reason that applies.
Cube reads (rollups along the three hierarchies, a cross-dimension cube,
drill-down) run over the fact joined to its dimensions.
"""

from __future__ import annotations

from functools import reduce

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions.dates import date_key, parse_date
from starweave.functions.numbers import round_half_up_cents
from starweave.functions.text import blank_to_null
from starweave.operators.dimensions import (
    calendar_dimension, missing_calendar_rows, sorted_distinct_dimension,
)
from starweave.operators.joins import broadcast_if_small, hot_keys, join_dimension, require_member
from starweave.operators.keys import with_dense_key
from starweave.operators.olap import attribute_members, cube_measures, drill_down, hierarchy_rollup
from starweave.operators.quality import duplicate_keys, first_failure, require_foreign_keys
from starweave.operators.relational import union_all
from starweave.operators.stage import materialize as stage
from starweave.sources import manifest
from starweave.sources.catalog import publish_tables
from starweave.sources.files import read_table, write_parquet

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "customer_segment"]
PRODUCT_COLUMNS = ["product_sku", "product_name", "category", "brand"]
TEXT_COLUMNS = CUSTOMER_COLUMNS + PRODUCT_COLUMNS

# Range of the generated calendar; sales outside it cannot be loaded.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

UNION_COLUMNS = ["source", "transaction_id", "sale_date", *TEXT_COLUMNS, "quantity",
                 "unit_price", "net_amount"]

FACT_COLUMNS = ["sale_sk", "transaction_id", "date_sk", "customer_sk", "product_sk", "quantity",
                "unit_price", "net_amount"]

REJECT_REASONS = ["bad_date", "outside_calendar", "missing_customer", "missing_product"]

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


SOURCE_TABLES = ["retail_lines", "workbook_lines"]


def read_sources(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "retail_lines"), read_table(spark, base, "workbook_lines")


def database_lines(db: DataFrame) -> DataFrame:
    """Map database lines to the union shape."""
    return db.select(
        F.lit("database").alias("source"),
        F.col("transaction_id").cast("string").alias("transaction_id"),
        parse_date("transaction_date", ["yyyy-MM-dd"], [ISO_DATE]).alias("sale_date"),
        *[blank_to_null(c).alias(c) for c in TEXT_COLUMNS],
        F.col("quantity_sold").cast("int").alias("quantity"),
        F.col("unit_price").cast("decimal(18,2)").alias("unit_price"),
        F.col("line_total").try_cast("decimal(18,2)").alias("net_amount"))


def workbook_lines(wb: DataFrame) -> DataFrame:
    """Map workbook lines to the union shape; money is rounded half up to cents."""
    qty = F.col("quantity_sold")
    return wb.select(
        F.lit("workbook").alias("source"),
        F.concat(F.col("source_file"), F.lit(":"), F.col("sheet_row").cast("string")).alias("transaction_id"),
        F.col("sale_date").cast("date").alias("sale_date"),
        *[blank_to_null(c).alias(c) for c in TEXT_COLUMNS],
        F.when(~F.isnan(qty), qty).try_cast("int").alias("quantity"),
        round_half_up_cents("unit_price").alias("unit_price"),
        round_half_up_cents("net_amount").alias("net_amount"))


def sources_union(db: DataFrame, wb: DataFrame) -> DataFrame:
    """Both sources in one shape, every row kept."""
    return union_all([database_lines(db), workbook_lines(wb)]).select(*UNION_COLUMNS)


def customer_dimension(union: DataFrame) -> DataFrame:
    return sorted_distinct_dimension(union, CUSTOMER_COLUMNS, "customer_sk", required="customer_id")


def product_dimension(union: DataFrame) -> DataFrame:
    return sorted_distinct_dimension(union, PRODUCT_COLUMNS, "product_sk", required="product_sku")


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    return calendar_dimension(spark, start, end)


def tag_reject_reason(union: DataFrame, start: dt.date = CALENDAR_START,
                      end: dt.date = CALENDAR_END) -> DataFrame:
    d = F.col("sale_date")
    reason = first_failure([
        ("bad_date", d.isNull()),
        ("outside_calendar", (d < F.lit(start)) | (d > F.lit(end))),
        ("missing_customer", F.col("customer_id").isNull()),
        ("missing_product", F.col("product_sku").isNull()),
    ])
    return union.withColumn("reject_reason", reason)


def _resolved(dim: DataFrame, key: str, sk: str, attributes: list[str]) -> DataFrame:
    """Per business key: the lowest surrogate key and that member's attributes."""
    best = F.min_by(F.struct(F.col(sk), *[F.col(a) for a in attributes]), F.col(sk)).alias("_sw_m")
    return dim.groupBy(key).agg(best).select(key, F.col(f"_sw_m.{sk}").alias(sk),
                                             *[F.col(f"_sw_m.{a}").alias(a) for a in attributes])


class SalesStar:
    """The union (read once), its reject tags, and lazily built dimensions."""

    def __init__(self, spark: SparkSession, union: DataFrame, dims: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.union = union
        self.tagged = tag_reject_reason(union)
        self.accepted = self.tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
        self.rejected = self.tagged.where(F.col("reject_reason").isNotNull())
        self._dims = dict(dims or {})

    def _dim(self, name, build):
        if name not in self._dims:
            self._dims[name] = build()
        return self._dims[name]

    @property
    def customer(self) -> DataFrame:
        return self._dim("customer", lambda: customer_dimension(self.union))

    @property
    def product(self) -> DataFrame:
        return self._dim("product", lambda: product_dimension(self.union))

    @property
    def calendar(self) -> DataFrame:
        return self._dim("calendar", lambda: calendar(self.spark))


def build_star(spark: SparkSession, db: DataFrame, wb: DataFrame, materialize: bool = True) -> SalesStar:
    """Map and union the sources once (stored in the shared folder), then derive the star lazily."""
    union = sources_union(db, wb)
    if materialize:
        union = stage(union, "sales-union")
    return SalesStar(spark, union)


def rejected_lines(star: SalesStar) -> DataFrame:
    return star.rejected.select("source", "transaction_id", F.col("reject_reason").alias("reason"),
                                "net_amount")


def keyed_lines(star: SalesStar, attributes: bool = False) -> DataFrame:
    """Accepted lines with their customer, product and date keys.

    With ``attributes`` the customer and product attributes of the member the
    key names ride along, so cube reads need no second join.  A line whose
    customer or product has no member stops the job.
    """
    cust_attrs = ["customer_name", "customer_segment"] if attributes else []
    prod_attrs = ["product_name", "category", "brand"] if attributes else []
    customers = _resolved(star.customer, "customer_id", "customer_sk", cust_attrs)
    products = _resolved(star.product, "product_sku", "product_sk", prod_attrs)
    rows = star.accepted.drop(*(cust_attrs + prod_attrs))
    # Hot keys come from the stored lines, so the chained joins never
    # recompute one another to count keys.
    with_customer = join_dimension(rows, customers, "customer_id", "left", hot=hot_keys(rows, "customer_id"))
    keyed = join_dimension(with_customer, products, "product_sku", "left", hot=hot_keys(rows, "product_sku"))
    keyed = require_member(require_member(keyed, "customer_id", "customer_sk"), "product_sku", "product_sk")
    return keyed.withColumn("date_sk", date_key("sale_date"))


def fact_table(star: SalesStar) -> DataFrame:
    """One fact row per accepted line, numbered in the order of all its columns."""
    keyed = keyed_lines(star).select(*FACT_COLUMNS[1:])
    order = [F.col(c).asc_nulls_first() for c in FACT_COLUMNS[1:]]
    return with_dense_key(keyed, "sale_sk", order).select(*FACT_COLUMNS)


def load_star(spark: SparkSession, db: DataFrame, wb: DataFrame, out_dir: str,
              database: str | None = None) -> dict[str, DataFrame]:
    """Full refresh: dimensions first, quarantine, then the fact.

    Each source is read once (the union is stored in the shared folder).
    Keys restart at 1 and a rerun on the same input writes identical tables.
    With ``database`` the tables are also published in the catalog.
    """
    star = build_star(spark, db, wb)
    base = out_dir.rstrip("/")
    dims = {"dim_customer": star.customer, "dim_product": star.product, "dim_calendar": star.calendar}
    for name, df in dims.items():
        write_parquet(df, f"{base}/{name}")
    stored = {name: spark.read.parquet(f"{base}/{name}") for name in dims}
    write_parquet(rejected_lines(star), f"{base}/rejected_lines")
    stored_star = SalesStar(spark, star.union, {
        "customer": stored["dim_customer"], "product": stored["dim_product"],
        "calendar": stored["dim_calendar"]})
    write_parquet(fact_table(stored_star), f"{base}/fact_sales")
    stored["rejected_lines"] = spark.read.parquet(f"{base}/rejected_lines")
    stored["fact_sales"] = spark.read.parquet(f"{base}/fact_sales")
    require_foreign_keys(stored["fact_sales"], {
        "customer_sk": (stored["dim_customer"], "customer_sk"), "product_sk": (stored["dim_product"], "product_sk"),
        "date_sk": (stored["dim_calendar"], "date_sk")})
    if database:
        publish_tables(spark, database, {name: f"{base}/{name}" for name in stored})
    return stored


#: Raise this when the cleaning rules change, so stored stars are loaded again.
RULES_VERSION = 1
STAR_TABLES = ["dim_customer", "dim_product", "dim_calendar", "rejected_lines", "fact_sales"]


class StoredSalesStar:
    """The tables a sales star load wrote, read back; cube reads run over these."""

    def __init__(self, spark: SparkSession, out_dir: str):
        base = self.folder = out_dir.rstrip("/")
        read = {name: spark.read.parquet(f"{base}/{name}") for name in STAR_TABLES}
        self.customer = read["dim_customer"]
        self.product = read["dim_product"]
        self.calendar = read["dim_calendar"]
        self.rejected = read["rejected_lines"]
        self.fact = read["fact_sales"]

    def joined(self) -> DataFrame:
        """Fact rows with all their attributes (see ``star_join``)."""
        return star_join(self.fact, self.calendar, self.customer, self.product)


def current_star(spark: SparkSession, source_paths: list[str], out_dir: str,
                 force: bool = False) -> StoredSalesStar:
    """The stored sales star for these exact sources, loading it first when needed.

    Cube reads share one load: a manifest of the sources' file listings
    tells whether the stored star is current.
    """
    def load(folder: str) -> None:
        load_star(spark, *(spark.read.parquet(p) for p in source_paths), folder)

    return StoredSalesStar(spark, manifest.current_folder(spark, out_dir, source_paths, RULES_VERSION, load, force))


def star_join(fact: DataFrame, calendar_dim: DataFrame, customer_dim: DataFrame,
              product_dim: DataFrame) -> DataFrame:
    """Every fact row with the attributes of the members its keys name."""
    cal = broadcast_if_small(calendar_dim)
    with_customer = join_dimension(fact.join(cal, "date_sk"), customer_dim, "customer_sk",
                                   hot=hot_keys(fact, "customer_sk"))
    joined = join_dimension(with_customer, product_dim, "product_sk", hot=hot_keys(fact, "product_sk"))
    return joined.select("sale_sk", "transaction_id", "full_date", "year", "month", "month_name",
                         "day", *CUSTOMER_COLUMNS, *PRODUCT_COLUMNS, "quantity", "unit_price",
                         "net_amount")


def summed_by(fact: DataFrame, dims: dict[str, DataFrame], *others: str) -> DataFrame:
    """The fact's measures summed by the keys of ``dims`` (and ``others``), with those dimensions' attributes.

    Rollups of few attributes start from here: the sums are joined, not the
    sales lines, and only to the dimensions that the rollup names.
    """
    rows = fact.groupBy(*dims, *others).agg(*(F.sum(c).alias(c) for c in ("quantity", "unit_price", "net_amount")))
    for key, dim in dims.items():
        rows = join_dimension(rows, dim, key)
    return rows


def cube_rows(star: SalesStar) -> DataFrame:
    """Fact-grain rows with every cube attribute, without numbering the fact."""
    keyed = keyed_lines(star, attributes=True)
    cal = broadcast_if_small(star.calendar)
    return keyed.join(cal, "date_sk")


def cube_measure_columns() -> list[Column]:
    """The three cube measures: every one is a sum (unit prices are summed too)."""
    return [F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sum("unit_price").cast("decimal(28,2)").alias("total_unit_price"),
            F.sum("net_amount").cast("decimal(28,2)").alias("total_net_amount")]


def cube_totals(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).alias("fact_rows"), *cube_measure_columns())


def _calendar_levels(rows: DataFrame) -> DataFrame:
    return hierarchy_rollup(rows, [("year",), ("month_name", "month"), ("day",)], cube_measure_columns())


def rollup_calendar(rows: DataFrame) -> DataFrame:
    ordered = _calendar_levels(rows).orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last(),
                                             F.col("day").asc_nulls_last())
    return ordered.select("year", "month_name", "day", "grouping_id", "total_quantity",
                          "total_unit_price", "total_net_amount")


def rollup_product(rows: DataFrame) -> DataFrame:
    rolled = hierarchy_rollup(rows, [("category",), ("brand",), ("product_name",)],
                              cube_measure_columns())
    return rolled.select("category", "brand", "product_name", "grouping_id", "total_quantity",
                         "total_unit_price", "total_net_amount")


def rollup_customer(rows: DataFrame) -> DataFrame:
    rolled = hierarchy_rollup(rows, [("customer_segment",), ("customer_name",)],
                              cube_measure_columns())
    return rolled.select("customer_segment", "customer_name", "grouping_id", "total_quantity",
                         "total_unit_price", "total_net_amount")


def cube_cross(rows: DataFrame) -> DataFrame:
    cubed = cube_measures(rows, ["category", "customer_segment", "year"], cube_measure_columns())
    return cubed.select("category", "customer_segment", "year", "grouping_id", "total_quantity",
                        "total_unit_price", "total_net_amount")


def drill_down_month(rows: DataFrame, year: int = 2024, month: str = "March") -> DataFrame:
    return drill_down(rows, {"year": year, "month_name": month}, "day", cube_measure_columns())


def dimension_members(star: SalesStar) -> DataFrame:
    return attribute_members([
        (star.product, ["category", "brand", "product_name"]),
        (star.customer, ["customer_segment", "customer_name"]),
        (star.calendar, ["year", "month_name"]),
    ])


def duplicate_dimension_keys(star: SalesStar) -> DataFrame:
    cust = duplicate_keys(star.customer, "customer_id").select(
        F.lit("customer").alias("entity"), F.col("customer_id").alias("business_key"), "members")
    prod = duplicate_keys(star.product, "product_sku").select(
        F.lit("product").alias("entity"), F.col("product_sku").alias("business_key"), "members")
    return cust.unionByName(prod)


def reconcile_totals(source: DataFrame, loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """Source total against loaded plus rejected, each summed over its own table."""
    zero = F.lit(0).cast("decimal(38,2)")
    parts = {"s": source, "l": loaded, "r": rejected}
    rows = reduce(DataFrame.unionByName, (
        df.select(F.lit(part).alias("part"), F.col("net_amount").cast("decimal(38,2)").alias("net")) for part, df in parts.items()))
    own = {part: F.col("part") == part for part in parts}
    sums = rows.agg(
        F.count_if(own["s"]).alias("source_rows"), F.count_if(own["l"]).alias("loaded_rows"),
        F.count_if(own["r"]).alias("rejected_rows"),
        *(F.coalesce(F.sum(F.when(flag, F.col("net"))), zero).alias(part) for part, flag in own.items()))
    return sums.select(
        "source_rows", "loaded_rows", "rejected_rows",
        F.col("s").cast("decimal(38,2)").alias("source_net_amount"),
        F.col("l").cast("decimal(38,2)").alias("loaded_net_amount"),
        F.col("r").cast("decimal(38,2)").alias("rejected_net_amount"),
        (F.col("s") - F.col("l") - F.col("r")).cast("decimal(38,2)").alias("difference"))


def cube_summary(fact: DataFrame, calendar_dim: DataFrame, customer_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """The three hierarchy rollups in one table shape, each from the fact summed by its dimension's key."""
    measures = ["grouping_id", "total_quantity", "total_unit_price", "total_net_amount"]
    cal = _calendar_levels(summed_by(fact, {"date_sk": calendar_dim})).select(
        F.lit("calendar").alias("hierarchy"), F.col("year").cast("string").alias("level1"),
        F.col("month_name").alias("level2"), F.col("day").cast("string").alias("level3"), *measures)
    prod = rollup_product(summed_by(fact, {"product_sk": product_dim})).select(
        F.lit("product").alias("hierarchy"), F.col("category").alias("level1"),
        F.col("brand").alias("level2"), F.col("product_name").alias("level3"), *measures)
    cust = rollup_customer(summed_by(fact, {"customer_sk": customer_dim})).select(
        F.lit("customer").alias("hierarchy"), F.col("customer_segment").alias("level1"),
        F.col("customer_name").alias("level2"), F.lit(None).cast("string").alias("level3"), *measures)
    return cal.unionByName(prod).unionByName(cust)


def store_cube_summary(spark: SparkSession, star: StoredSalesStar, path: str) -> DataFrame:
    """Rebuild the stored summary whole, split by hierarchy and grouping id."""
    summary = cube_summary(star.fact, star.calendar, star.customer, star.product)
    summary.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "hierarchy", "grouping_id").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("hierarchy", "level1", "level2", "level3",
                         F.col("grouping_id").cast("int").alias("grouping_id"),
                         "total_quantity", "total_unit_price", "total_net_amount")


def ensure_calendar(spark: SparkSession, path: str) -> None:
    """Store the generated calendar unless the path already holds one."""
    try:
        spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        store_calendar(spark, path)


def store_calendar(spark: SparkSession, path: str, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> None:
    """Write the generated calendar, replacing what the path held."""
    write_parquet(calendar(spark, start, end), path)


def insert_missing_dates(spark: SparkSession, union: DataFrame, path: str) -> DataFrame:
    """Append to the stored calendar only the sale dates it lacks.

    Running it again on its own output appends nothing.
    """
    current = spark.read.parquet(path)
    missing = stage(missing_calendar_rows(current, union, "sale_date"), "calendar-missing")
    write_parquet(missing, path, mode="append")
    return spark.read.parquet(path)


def customer_retention(star: StoredSalesStar) -> DataFrame:
    """Per month of first purchase and month since: customers still buying and what they spend.

    Sales are summed per customer and month first; windows hold one customer's
    months.  Every month from a cohort's first to the latest has a row.
    """
    bought = star.fact.where("quantity > 0").groupBy("customer_sk", F.floor(F.col("date_sk") / 100).cast("int").alias("month")).agg(
        F.sum("net_amount").alias("net"))
    month = F.make_date(F.floor(F.col("month") / 100).cast("int"), (F.col("month") % 100).cast("int"), F.lit(1))
    monthly = join_dimension(bought, star.customer.select("customer_sk", "customer_id"), "customer_sk").groupBy(
        "customer_id", month.alias("active_month")).agg(F.sum("net").alias("net"))
    monthly = stage(monthly.withColumn("cohort_month", F.min("active_month").over(Window.partitionBy("customer_id"))), "retention-months")
    cohorts = monthly.where("active_month = cohort_month").groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    latest = monthly.agg(F.max("active_month")).scalar()
    grid = cohorts.select("*", F.explode(F.sequence("cohort_month", latest, F.expr("interval 1 month"))).alias("active_month"))
    active = monthly.groupBy("cohort_month", "active_month").agg(F.count("*").alias("active"), F.sum("net").alias("net"))
    customers = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort_month", "active_month"], "left").select(
        "cohort_month", "active_month", F.months_between("active_month", "cohort_month").cast("int").alias("months_since"), "cohort_customers",
        customers.alias("active_customers"), (customers / F.col("cohort_customers")).alias("retention"),
        F.coalesce("net", F.lit(0)).cast("decimal(28,2)").alias("net_amount"))


def stock_variance(db: DataFrame, wb: DataFrame) -> DataFrame:
    """Per product: stock that left the shelves against units sold, and the cost of the difference.

    Lines with an unknown stock or quantity are counted and enter nothing else.
    """
    whole = lambda name: F.when(~F.isnan(name), F.col(name)).try_cast("bigint")
    lines = union_all([
        db.select(blank_to_null("product_sku").alias("product_sku"), F.col("stock_before").cast("bigint").alias("opening"),
                  F.col("stock_after").cast("bigint").alias("closing"), F.col("quantity_sold").cast("bigint").alias("sold"), "unit_cost"),
        wb.select(blank_to_null("product_sku").alias("product_sku"), whole("stock_start").alias("opening"),
                  whole("stock_end").alias("closing"), whole("quantity_sold").alias("sold"), round_half_up_cents("unit_cost").alias("unit_cost"))])
    drop = F.col("opening") - F.col("closing")
    gap = drop - F.col("sold")
    sums = lines.groupBy("product_sku").agg(
        F.count("*").alias("lines"), F.count_if(gap.isNull()).alias("unknown_lines"),
        F.sum(F.when(gap.isNotNull(), F.col("sold"))).alias("sold"), F.sum(F.when(gap.isNotNull(), drop)).alias("dropped"),
        F.count_if(gap != 0).alias("variance_lines"), F.sum(gap * F.coalesce("unit_cost", F.lit(0))).alias("cost"))
    none = lambda name: F.coalesce(name, F.lit(0))
    return sums.select("product_sku", "lines", "unknown_lines", none("sold").alias("units_sold"), none("dropped").alias("stock_drop"),
                       (none("dropped") - none("sold")).alias("unexplained_units"), "variance_lines",
                       none("cost").cast("decimal(38,2)").alias("unexplained_cost"))
