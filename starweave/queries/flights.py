"""Flight jobs over the raw ``flight_records`` table of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.queries import job
from starweave.plans import flights as fl
from starweave.session import job_dir
from starweave.sources.files import table_path


def _star(spark: SparkSession, base: str) -> fl.StoredFlightStar:
    return fl.current_star(spark, table_path(base, "flight_records"), job_dir(spark, "flights_star", base))


@job
def flights_clean_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw flight rows cleaned one for one: text stripped and nulled, codes upper-cased, gender
    written out, both date layouts parsed, age imputed, counts zero-filled.
    """
    return fl.clean_flights(fl.read_flight_records(spark, base))


@job
def flights_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """One row counting flight rows read, loaded and skipped for each reason (bad date, missing
    field, insert error).
    """
    return fl.load_audit(fl.tag_skip_reason(fl.clean_flights(fl.read_flight_records(spark, base))))


@job
def flights_error_sample(spark: SparkSession, base: str) -> DataFrame:
    """The fifteen lowest record ids skipped for an insert error, naming the first over-long
    column.
    """
    return fl.error_sample(fl.tag_skip_reason(fl.clean_flights(fl.read_flight_records(spark, base))))


@job
def flight_column_rule_violations(spark: SparkSession, base: str) -> DataFrame:
    """One row per cleaned flight row and target-column rule it breaks (required, too long, decimal
    overflow).
    """
    clean = fl.clean_flights(fl.read_flight_records(spark, base), keep_raw_price=True)
    return fl.column_rule_violations(clean)


@job
def airline_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Airlines of the loaded rows; the earliest row names each airline; keys follow first
    appearance.
    """
    return _star(spark, base).airline


@job
def passenger_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Passengers of the loaded rows; the earliest row fixes gender, age and nationality."""
    return _star(spark, base).passenger


@job
def airport_dimension(spark: SparkSession, base: str) -> DataFrame:
    """One airport dimension for both route ends, numbered by first appearance (origin before
    destination).
    """
    return _star(spark, base).airport


@job
def flight_date_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Departure dates seen in the loaded rows, keyed yyyymmdd, with parts and weekday name."""
    return _star(spark, base).dates


@job
def flights_star_load(spark: SparkSession, base: str) -> DataFrame:
    """Full refresh of the flight star (dimensions, then the fact, then the audit); returns the
    stored fact.
    """
    star = fl.current_star(spark, table_path(base, "flight_records"), job_dir(spark, "flights_star", base),
                           force=True)
    return star.fact


@job
def flights_total(spark: SparkSession, base: str) -> DataFrame:
    """Number of flights loaded into the star."""
    return fl.total_flights(_star(spark, base))


@job
def top_airlines(spark: SparkSession, base: str) -> DataFrame:
    """The five airline names with the most loaded flights (codes sharing a name merge)."""
    return fl.top_airlines(_star(spark, base))


@job
def passenger_gender_counts(spark: SparkSession, base: str) -> DataFrame:
    """Passengers of the dimension per gender."""
    return fl.passenger_gender_counts(_star(spark, base))


@job
def top_destinations(spark: SparkSession, base: str) -> DataFrame:
    """The five destination airports with the most loaded flights."""
    return fl.top_destinations(_star(spark, base))


@job
def flights_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Loaded flights per status, largest first."""
    return fl.flights_by_status(_star(spark, base))


@job
def flights_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Loaded flights per departure year and month, in date order."""
    return fl.flights_by_month(_star(spark, base))


@job
def route_flight_counts(spark: SparkSession, base: str) -> DataFrame:
    """Loaded flights per origin and destination airport pair."""
    return fl.route_flight_counts(_star(spark, base))


@job
def revenue_by_airline_month(spark: SparkSession, base: str) -> DataFrame:
    """Flights and exact decimal USD revenue per airline and departure month."""
    return fl.revenue_by_airline_month(_star(spark, base))


@job
def airline_punctuality_band(spark: SparkSession, base: str) -> DataFrame:
    """Mean delay per airline with its punctuality band (1 up to 15 minutes, 2 up to 30, else 3)."""
    return fl.airline_punctuality_band(_star(spark, base))


@job
def revenue_delay_trend(spark: SparkSession, base: str) -> DataFrame:
    """Flights, revenue and mean delay by year, month and day, with every subtotal and the grand
    total.
    """
    return fl.revenue_delay_trend(_star(spark, base))


@job
def airline_delay_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Airlines ranked by mean delay, worst first."""
    return fl.airline_delay_ranking(_star(spark, base))


@job
def airline_kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    """One dashboard row per airline: flights, share, revenue, mean delay and band."""
    return fl.airline_kpi_summary(_star(spark, base))


@job
def airline_monthly_punctuality(spark: SparkSession, base: str) -> DataFrame:
    """Flights, mean delay and punctuality band per airline and departure month."""
    return fl.airline_monthly_punctuality(_star(spark, base))


@job
def airport_season_peaks(spark: SparkSession, base: str) -> DataFrame:
    """Movements, mean delay and rank of each airport's months, to plan staff for the high season."""
    return fl.airport_season_peaks(_star(spark, base))


@job
def passenger_double_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of flights that are booked for one passenger and overlap in time."""
    return fl.double_bookings(_star(spark, base))
