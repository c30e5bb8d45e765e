"""Flights: dirty booking rows -> validated star schema -> reports and KPIs.

The job cleans raw rows, tags every row with the first reason it cannot be
loaded, builds four dimensions from the loaded rows (airline and passenger by
first appearance, one airport dimension for both route ends, observed dates),
numbers the fact, and answers the reporting questions over it.

Reports read the stored star (loaded once per raw source) and aggregate the
fact by surrogate key before joining the small aggregates to the
dimensions, which gives the same answer as joining every fact row to its
dimension row but moves far less data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions.dates import date_key
from starweave.functions.numbers import parse_decimal_comma
from starweave.functions.dates import parse_timestamp, run_id, utc_stamp_text
from starweave.operators.clean import (
    fill_constant, impute_mean, normalize_text_columns, recode_values, upper_columns,
)
from starweave.operators.dimensions import (
    first_seen_dimension, observed_dates_dimension, shared_dimension,
)
from starweave.operators.joins import broadcast_if_small, hot_keys, join_dimension, join_role, require_member
from starweave.operators.keys import rank_rows, with_dense_key
from starweave.operators.olap import hierarchy_rollup
from starweave.operators.quality import (
    Rule, first_failure, fits_decimal, max_length, reason_counts, require_foreign_keys, required, rule_violations,
)
from starweave.operators.relational import top_k
from starweave.operators.stage import materialize as stage
from starweave.sources import manifest
from starweave.sources.catalog import publish_tables
from starweave.sources.files import read_table, write_parquet

# Raw text columns that are stripped and whose placeholder tokens become null.
TEXT_COLUMNS = [
    "airline_code", "airline_name", "flight_number", "origin_airport", "destination_airport",
    "departure_datetime", "arrival_datetime", "aircraft_type", "cabin_class", "seat",
    "passenger_id", "passenger_gender", "passenger_nationality", "sales_channel",
    "payment_method", "ticket_price", "status",
]

# Text columns stored in upper case (airline_name and passenger_id keep case).
UPPER_COLUMNS = [
    "airline_code", "origin_airport", "destination_airport", "flight_number", "aircraft_type",
    "cabin_class", "seat", "sales_channel", "payment_method", "status", "passenger_gender",
    "passenger_nationality",
]

# Gender codes written out in full in the passenger dimension.
GENDER_CODES = {"M": "MASCULINO", "F": "FEMENINO"}

# The two departure/arrival layouts found in the export: day-first 24-hour and
# month-first 12-hour with AM/PM.
DATETIME_FORMATS = ["d/M/yyyy H:mm", "M-d-yyyy h:mm a"]

#: Raise this when the cleaning rules change, so stored stars are loaded again.
RULES_VERSION = 2

# Counts that default to zero when missing.
ZERO_FILLED = ["duration_min", "delay_min", "bags_total", "bags_checked"]

# Column width limits of the target tables, in characters, in checking order.
LENGTH_LIMITS = [
    ("airline_code", 10), ("origin_airport", 10), ("destination_airport", 10),
    ("passenger_id", 50), ("airline_name", 100), ("passenger_gender", 15),
    ("passenger_nationality", 5), ("flight_number", 20), ("aircraft_type", 20),
    ("status", 20), ("seat", 10), ("cabin_class", 30), ("sales_channel", 30),
    ("payment_method", 30),
]

# Values every loaded row must have.
REQUIRED_FIELDS = ["airline_code", "passenger_id", "origin_airport", "destination_airport"]

SKIP_REASONS = ["bad_date", "missing_field", "insert_error"]

CLEAN_COLUMNS = [
    "record_id", "airline_code", "airline_name", "flight_number", "origin_airport",
    "destination_airport", "departure_ts", "arrival_ts", "duration_min", "delay_min",
    "aircraft_type", "cabin_class", "seat", "passenger_id", "passenger_gender", "passenger_age",
    "passenger_nationality", "sales_channel", "payment_method", "ticket_price",
    "ticket_price_usd_est", "bags_total", "bags_checked", "status",
]

FACT_COLUMNS = [
    "flight_sk", "record_id", "passenger_sk", "airline_sk", "origin_airport_sk",
    "destination_airport_sk", "date_sk", "flight_number", "aircraft_type", "cabin_class", "seat",
    "sales_channel", "payment_method", "status", "departure_ts", "arrival_ts", "duration_min",
    "delay_min", "ticket_price_usd_est", "bags_total", "bags_checked",
]

_RAW_PRICE = "_usd_raw"


def read_flight_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flight_records")


def clean_flights(raw: DataFrame, keep_raw_price: bool = False) -> DataFrame:
    """Clean raw flight rows, one output row per input row (repeats kept).

    Text is stripped and placeholder tokens nulled; codes and categories are
    upper-cased; gender letters are written out; both datetime layouts are
    parsed; missing ages take the truncated mean age of the input; missing
    counts become 0; the local price has its commas read as decimal points.
    """
    df = normalize_text_columns(raw, TEXT_COLUMNS)
    df = upper_columns(df, UPPER_COLUMNS)
    df = recode_values(df, "passenger_gender", GENDER_CODES, strip_and_upper=False)
    df = impute_mean(df, "passenger_age", as_type="int")
    df = fill_constant(df, 0, ZERO_FILLED)
    df = df.withColumns({
        "departure_ts": parse_timestamp("departure_datetime", DATETIME_FORMATS),
        "arrival_ts": parse_timestamp("arrival_datetime", DATETIME_FORMATS),
        "ticket_price": parse_decimal_comma("ticket_price"),
        _RAW_PRICE: F.col("ticket_price_usd_est").cast("double"),
        "ticket_price_usd_est": F.col("ticket_price_usd_est").try_cast("decimal(10,2)"),
        "record_id": F.col("record_id").cast("bigint"),
    })
    for c in ["duration_min", "delay_min", "passenger_age", "bags_total", "bags_checked"]:
        df = df.withColumn(c, F.col(c).cast("int"))
    cols = CLEAN_COLUMNS + ([_RAW_PRICE] if keep_raw_price else [])
    return df.select(*cols)


def _too_long(column: str, limit: int) -> Column:
    return F.char_length(F.col(column)) > limit


def tag_skip_reason(clean: DataFrame) -> DataFrame:
    """Add ``skip_reason`` (first failing check, null when loadable) and
    ``error_column`` (first over-long column for insert errors)."""
    missing = None
    for c in REQUIRED_FIELDS:
        missing = F.col(c).isNull() if missing is None else (missing | F.col(c).isNull())
    too_long_any = None
    for c, n in LENGTH_LIMITS:
        cond = F.coalesce(_too_long(c, n), F.lit(False))
        too_long_any = cond if too_long_any is None else (too_long_any | cond)
    reason = first_failure([
        ("bad_date", F.col("departure_ts").isNull()),
        ("missing_field", missing),
        ("insert_error", too_long_any),
    ])
    error_column = first_failure([(c, _too_long(c, n)) for c, n in LENGTH_LIMITS])
    return clean.withColumns({"skip_reason": reason, "error_column": error_column})


def load_audit(tagged: DataFrame) -> DataFrame:
    """Rows read, loaded and skipped per reason (one row)."""
    return reason_counts(tagged, "skip_reason", SKIP_REASONS)


def error_sample(tagged: DataFrame, limit: int = 15) -> DataFrame:
    """The first ``limit`` insert errors by record id, naming the broken column."""
    errors = tagged.where(F.col("skip_reason") == "insert_error").select(
        "record_id", F.concat(F.lit("value too long for column "), F.col("error_column")).alias("message"))
    return top_k(errors, limit, [F.col("record_id").asc(), F.col("message").asc()], rank=None)


def column_rule_violations(clean_with_raw: DataFrame) -> DataFrame:
    """Every broken target-column rule of every cleaned row."""
    rules: list[Rule] = [required(c) for c in ["departure_ts", *REQUIRED_FIELDS]]
    # Order the length rules like the target table's columns.
    rules += [max_length(c, n) for c, n in LENGTH_LIMITS]
    rules.append(fits_decimal(_RAW_PRICE, 10, 2, "ticket_price_usd_est"))
    return rule_violations(clean_with_raw, rules, ["record_id"])


def loaded(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("skip_reason").isNull()).drop("skip_reason", "error_column")


def airline_dimension(rows: DataFrame) -> DataFrame:
    return first_seen_dimension(rows, "airline_code", ["airline_name"], "record_id", "airline_sk")


def passenger_dimension(rows: DataFrame) -> DataFrame:
    return first_seen_dimension(
        rows, "passenger_id", ["passenger_gender", "passenger_age", "passenger_nationality"],
        "record_id", "passenger_sk")


def airport_dimension(rows: DataFrame) -> DataFrame:
    return shared_dimension(rows, ["origin_airport", "destination_airport"], "record_id",
                            "airport_sk", "airport_code")


def date_dimension(rows: DataFrame) -> DataFrame:
    return observed_dates_dimension(rows, "departure_ts")


class FlightStar:
    """The validated rows and the four dimensions built from the loaded ones.

    Dimensions are built on first use, so a report that needs none of them
    runs no dimension job.
    """

    def __init__(self, tagged: DataFrame, dims: dict[str, DataFrame] | None = None):
        self.tagged = tagged
        self.loaded = loaded(tagged)
        self._dims = dict(dims or {})

    def _dim(self, name: str, build) -> DataFrame:
        if name not in self._dims:
            self._dims[name] = build(self.loaded)
        return self._dims[name]

    @property
    def airline(self) -> DataFrame:
        return self._dim("airline", airline_dimension)

    @property
    def passenger(self) -> DataFrame:
        return self._dim("passenger", passenger_dimension)

    @property
    def airport(self) -> DataFrame:
        return self._dim("airport", airport_dimension)

    @property
    def dates(self) -> DataFrame:
        return self._dim("dates", date_dimension)

    @property
    def fact(self) -> DataFrame:
        return self._dim("fact", lambda _: fact_table(self))


def build_star(raw: DataFrame, materialize: bool = True) -> FlightStar:
    """Clean and validate once; dimensions derive from the loaded rows.

    With ``materialize`` the validated rows are stored once as Parquet in the
    shared folder, so each dimension and the fact read the columns they need
    instead of recleaning the raw rows.
    """
    tagged = tag_skip_reason(clean_flights(raw))
    if materialize:
        tagged = stage(tagged, "flights-validated")
    return FlightStar(tagged)


def fact_table(star: FlightStar) -> DataFrame:
    """One fact row per loaded row with its dimension keys, numbered by record id.

    A row whose airline, passenger or airport has no member stops the job.
    """
    rows = star.loaded
    airline = broadcast_if_small(star.airline.select("airline_code", "airline_sk"))
    airport = broadcast_if_small(star.airport)
    passenger = star.passenger.select("passenger_id", "passenger_sk")
    joined = join_dimension(rows.join(airline, "airline_code", "left"), passenger, "passenger_id", "left",
                            hot=hot_keys(rows, "passenger_id"))
    for role in ("origin_airport", "destination_airport"):
        joined = join_role(joined, airport, "airport_code", "airport_sk", role, f"{role}_sk")
    for key, sk in (("airline_code", "airline_sk"), ("passenger_id", "passenger_sk"),
                    ("origin_airport", "origin_airport_sk"), ("destination_airport", "destination_airport_sk")):
        joined = require_member(joined, key, sk)
    joined = joined.withColumn("date_sk", date_key(F.to_date("departure_ts")))
    numbered = with_dense_key(joined.select(*FACT_COLUMNS[1:]), "flight_sk", [F.col("record_id").asc()])
    return numbered.select(*FACT_COLUMNS)


def load_star(spark: SparkSession, raw: DataFrame, out_dir: str,
              database: str | None = None) -> dict[str, DataFrame]:
    """Full refresh of the flight star under ``out_dir``.

    Every row is validated before any table is replaced; dimensions are
    written before the fact, then the audit.  Keys restart at 1 and a rerun
    on the same input writes identical tables.  With ``database`` the tables
    are also published in the catalog under that database.
    """
    star = build_star(raw)
    base = out_dir.rstrip("/")
    tables = {
        "dim_passenger": star.passenger, "dim_airline": star.airline,
        "dim_airport": star.airport, "dim_date": star.dates,
    }
    for name, df in tables.items():
        write_parquet(df, f"{base}/{name}")
    stored = {name: spark.read.parquet(f"{base}/{name}") for name in tables}
    stored_star = FlightStar(star.tagged, {
        "airline": stored["dim_airline"], "passenger": stored["dim_passenger"],
        "airport": stored["dim_airport"], "dates": stored["dim_date"]})
    write_parquet(fact_table(stored_star), f"{base}/fact_flights")
    write_parquet(load_audit(star.tagged), f"{base}/load_audit")
    stored["fact_flights"] = spark.read.parquet(f"{base}/fact_flights")
    stored["load_audit"] = spark.read.parquet(f"{base}/load_audit")
    airport = (stored["dim_airport"], "airport_sk")
    require_foreign_keys(stored["fact_flights"], {
        "airline_sk": (stored["dim_airline"], "airline_sk"), "passenger_sk": (stored["dim_passenger"], "passenger_sk"),
        "origin_airport_sk": airport, "destination_airport_sk": airport, "date_sk": (stored["dim_date"], "date_sk")})
    if database:
        publish_tables(spark, database, {name: f"{base}/{name}" for name in stored})
    return stored


# ---------------------------------------------------------------- stored star


STAR_TABLES = ["dim_passenger", "dim_airline", "dim_airport", "dim_date", "fact_flights", "load_audit"]


class StoredFlightStar:
    """The tables a star load wrote, read back; reports run over these."""

    def __init__(self, spark: SparkSession, out_dir: str):
        base = out_dir.rstrip("/")
        read = {name: spark.read.parquet(f"{base}/{name}") for name in STAR_TABLES}
        self.fact = read["fact_flights"]
        self.airline = read["dim_airline"]
        self.passenger = read["dim_passenger"]
        self.airport = read["dim_airport"]
        self.dates = read["dim_date"]
        self.audit = read["load_audit"]


def current_star(spark: SparkSession, raw_path: str, out_dir: str, force: bool = False) -> StoredFlightStar:
    """The stored star for this exact raw source, loading it first when needed.

    Reports read the stored fact and dimensions, so many reports share one
    load instead of each revalidating every raw row.  A manifest of the raw
    source's file listing tells whether the stored star is current.
    """
    def load(folder: str) -> None:
        load_star(spark, spark.read.parquet(raw_path), folder)

    return StoredFlightStar(spark, manifest.current_folder(spark, out_dir, [raw_path], RULES_VERSION, load, force))


# ---------------------------------------------------------------- reports
#
# Reports take a star with ``fact``, ``airline``, ``passenger``, ``airport``
# and ``dates`` (a stored star, or a FlightStar built in memory).  They
# aggregate the fact by surrogate key first and join the small aggregates to
# the dimensions afterwards, which moves far less data than joining every
# fact row.


def _year_month_day(rows: DataFrame) -> DataFrame:
    d = F.to_date("departure_ts")
    return rows.withColumns({"year": F.year(d).cast("int"), "month": F.month(d).cast("int"),
                             "day": F.dayofmonth(d).cast("int")})


def _count() -> Column:
    return F.count(F.lit(1)).alias("flights")


def total_flights(star) -> DataFrame:
    return star.fact.agg(F.count(F.lit(1)).alias("total_flights"))


def top_airlines(star, k: int = 5) -> DataFrame:
    """Airline names with the most flights; codes sharing a name merge."""
    per_key = star.fact.groupBy("airline_sk").agg(_count())
    names = per_key.join(star.airline.select("airline_sk", "airline_name"), "airline_sk")
    per_name = names.groupBy("airline_name").agg(F.sum("flights").cast("bigint").alias("flights"))
    ranked = top_k(per_name, k, [F.col("flights").desc(), F.col("airline_name").asc_nulls_first()])
    return ranked.select("rank", "airline_name", "flights")


def passenger_gender_counts(star) -> DataFrame:
    return star.passenger.groupBy("passenger_gender").agg(F.count(F.lit(1)).alias("passengers"))


def _airport_codes(star, role: str) -> DataFrame:
    return star.airport.select(F.col("airport_sk").alias(f"{role}_airport_sk"),
                               F.col("airport_code").alias(f"{role}_code"))


def top_destinations(star, k: int = 5) -> DataFrame:
    per_key = star.fact.groupBy("destination_airport_sk").agg(_count())
    coded = per_key.join(_airport_codes(star, "destination"), "destination_airport_sk")
    ranked = top_k(coded, k, [F.col("flights").desc(), F.col("destination_code").asc()])
    return ranked.select("rank", "destination_code", "flights")


def flights_by_status(star) -> DataFrame:
    counts = star.fact.groupBy("status").agg(_count())
    return counts.orderBy(F.col("flights").desc(), F.col("status").asc_nulls_first())


def flights_by_month(star) -> DataFrame:
    counts = _year_month_day(star.fact).groupBy("year", "month").agg(_count())
    return counts.orderBy("year", "month")


def route_flight_counts(star) -> DataFrame:
    """Both route ends resolved against the one airport dimension."""
    per_pair = star.fact.groupBy("origin_airport_sk", "destination_airport_sk").agg(_count())
    coded = (per_pair.join(_airport_codes(star, "origin"), "origin_airport_sk")
             .join(_airport_codes(star, "destination"), "destination_airport_sk"))
    return coded.select("origin_code", "destination_code", "flights")


def _revenue() -> Column:
    return F.sum("ticket_price_usd_est").cast("decimal(20,2)").alias("revenue")


def _avg_delay() -> Column:
    return F.avg(F.col("delay_min").cast("double")).alias("avg_delay")


def _airline_codes(star) -> DataFrame:
    return star.airline.select("airline_sk", "airline_code", "airline_name")


def revenue_by_airline_month(star) -> DataFrame:
    per_key = _year_month_day(star.fact).groupBy("airline_sk", "year", "month").agg(_count(), _revenue())
    coded = per_key.join(_airline_codes(star), "airline_sk")
    return coded.select("airline_code", "year", "month", "flights", "revenue")


def punctuality_band(avg_delay: Column) -> Column:
    """1 up to 15 minutes, 2 up to 30, else 3; null without a mean."""
    return (F.when(avg_delay.isNull(), F.lit(None))
            .when(avg_delay <= 15, 1).when(avg_delay <= 30, 2).otherwise(3).cast("int"))


def _airline_stats(star) -> DataFrame:
    stats = star.fact.groupBy("airline_sk").agg(_count(), _revenue(), _avg_delay())
    return stats.join(_airline_codes(star), "airline_sk")


def airline_punctuality_band(star) -> DataFrame:
    s = _airline_stats(star)
    return s.select("airline_code", "airline_name", "avg_delay",
                    punctuality_band(F.col("avg_delay")).alias("band"))


def airline_delay_ranking(star) -> DataFrame:
    s = _airline_stats(star).select("airline_code", "airline_name", "avg_delay")
    ranked = rank_rows(s, "rank", [F.col("avg_delay").desc_nulls_last(), F.col("airline_code").asc()])
    return ranked.select("rank", "airline_code", "airline_name", "avg_delay")


def airline_kpi_summary(star) -> DataFrame:
    s = _airline_stats(star)
    total = star.fact.agg(F.count(F.lit(1))).scalar()
    return s.select("airline_code", "airline_name", "flights", (F.col("flights") / total).alias("share"),
                    "revenue", "avg_delay", punctuality_band(F.col("avg_delay")).alias("band"))


def revenue_delay_trend(star) -> DataFrame:
    rows = _year_month_day(star.fact)
    rolled = hierarchy_rollup(rows, [("year",), ("month",), ("day",)], [_count(), _revenue(), _avg_delay()],
                              "_gid")
    level = (F.col("_gid").bitwiseAND(1) + F.shiftright("_gid", 1).bitwiseAND(1)
             + F.shiftright("_gid", 2).bitwiseAND(1)).cast("int")
    return rolled.select("year", "month", "day", level.alias("level"), "flights", "revenue",
                         "avg_delay")


def airline_monthly_punctuality(star) -> DataFrame:
    """Flights, mean delay and punctuality band per airline and departure month,
    so a band can be followed over time rather than only overall."""
    stats = _year_month_day(star.fact).groupBy("airline_sk", "year", "month").agg(_count(), _avg_delay())
    coded = stats.join(_airline_codes(star), "airline_sk")
    return coded.select("airline_code", "year", "month", "flights", "avg_delay",
                        punctuality_band(F.col("avg_delay")).alias("band"))


def airport_season_peaks(star) -> DataFrame:
    """Movements, mean delay and rank of every month of every airport.

    A flight is a departure of its origin and an arrival of its destination, in
    its departure month.  The fact is summed per airport pair and month before
    its two roles are counted, and the windows hold an airport's months only.
    """
    sums = _year_month_day(star.fact).groupBy("origin_airport_sk", "destination_airport_sk", "year", "month").agg(
        _count(), F.sum("delay_min").alias("delay"), F.count("delay_min").alias("delays"))
    role = lambda name, departs: F.struct(F.col(f"{name}_airport_sk").alias("airport_sk"), F.lit(departs).alias("departs"))
    roles = sums.select("*", F.inline(F.array(role("origin", 1), role("destination", 0))))
    months = roles.groupBy("airport_sk", "year", "month").agg(
        F.sum(F.col("flights") * F.col("departs")).alias("departures"), F.sum(F.col("flights") * (1 - F.col("departs"))).alias("arrivals"),
        F.sum("flights").alias("movements"), F.try_divide(F.sum("delay"), F.sum("delays")).alias("avg_delay"))
    airport = Window.partitionBy("airport_code")
    return months.join(star.airport, "airport_sk").select(
        "airport_code", "year", "month", "departures", "arrivals", "movements", "avg_delay", punctuality_band(F.col("avg_delay")).alias("band"),
        (F.col("movements") / F.avg("movements").over(airport)).alias("load_index"),
        F.row_number().over(airport.orderBy(F.col("movements").desc(), "year", "month")).alias("busy_rank"))


def export_run(summary: DataFrame, folder: str, instant: Column) -> str:
    """Write ``summary`` as one file in ``run=<UTC stamp>`` below ``folder``; only an export of the same stamp is replaced."""
    stamped = summary.sparkSession.range(1).select(run_id(instant), utc_stamp_text(instant, "+00:00")).first()
    path = f"{folder.rstrip('/')}/run={stamped[0]}Z"
    write_parquet(summary.withColumn("created_at_utc", F.lit(stamped[1])).coalesce(1), path)
    return path


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """All exported runs; ``run`` is the stamp of each."""
    stored = spark.read.option("basePath", folder).parquet(f"{folder}/run=*")
    return stored.withColumn("run", F.col("run").cast("string")).select("run", "created_at_utc", *[c for c in stored.columns if c not in ("run", "created_at_utc")])


def double_bookings(star) -> DataFrame:
    """Pairs of flights that occupy one passenger at the same time.

    The later departure lies in the earlier flight, so flights meet on that
    day only: a passenger's flights are never all compared with each other.
    """
    flies = (F.col("arrival_ts") > F.col("departure_ts")) & (F.coalesce("status", F.lit("")) != "CANCELLED")
    flights = star.fact.where(flies).select("record_id", "passenger_sk", "departure_ts", "arrival_ts").dropDuplicates(["record_id"])
    place = F.struct("departure_ts", "record_id")
    departs = flights.select("passenger_sk", F.to_date("departure_ts").alias("day"), place.alias("late"), F.col("arrival_ts").alias("late_arrival"))
    days = F.sequence(F.to_date("departure_ts"), F.to_date("arrival_ts"))
    under_way = flights.select("passenger_sk", F.explode(days).alias("day"), place.alias("early"), F.col("arrival_ts").alias("early_arrival"))
    pairs = departs.join(under_way, ["passenger_sk", "day"]).where((F.col("early") < F.col("late")) & (F.col("early_arrival") > F.col("late.departure_ts")))
    ids = [F.col("early.record_id"), F.col("late.record_id")]
    overlap = F.timestamp_diff("MINUTE", F.col("late.departure_ts"), F.least("early_arrival", "late_arrival"))
    return join_dimension(pairs, star.passenger.select("passenger_sk", "passenger_id"), "passenger_sk").select(
        F.least(*ids).alias("record_id"), F.greatest(*ids).alias("other_record_id"), "passenger_id",
        F.col("late.departure_ts").alias("overlap_start"), overlap.alias("overlap_min"))
