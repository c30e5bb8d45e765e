"""Jobs over the stored flight and sales stars together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.quality import key_audit
from starweave.plans import flights as fl
from starweave.plans import sales as sl
from starweave.queries import job
from starweave.session import job_dir
from starweave.sources.files import table_path


def audit_stars(flights: fl.StoredFlightStar, sales: sl.StoredSalesStar) -> DataFrame:
    """One row per foreign key of the two facts; both airport keys point to one dimension."""
    airport = (flights.airport, "airport_sk")
    keys = {
        "flights": (flights.fact, {"passenger_sk": (flights.passenger, "passenger_sk"), "airline_sk": (flights.airline, "airline_sk"),
                                   "origin_airport_sk": airport, "destination_airport_sk": airport, "date_sk": (flights.dates, "date_sk")}),
        "sales": (sales.fact, {"date_sk": (sales.calendar, "date_sk"), "customer_sk": (sales.customer, "customer_sk"),
                               "product_sk": (sales.product, "product_sk")}),
    }
    one, two = (key_audit(fact, dims).select(F.lit(star).alias("star"), "*") for star, (fact, dims) in keys.items())
    return one.unionByName(two)


@job
def warehouse_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows without a dimension member, and members without fact rows, for every key of the stored stars."""
    flights = fl.current_star(spark, table_path(base, "flight_records"), job_dir(spark, "flights_star", base))
    sales = sl.current_star(spark, [table_path(base, t) for t in sl.SOURCE_TABLES], job_dir(spark, "sales_star", base))
    return audit_stars(flights, sales)
