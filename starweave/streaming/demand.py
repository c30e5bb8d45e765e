"""Hourly trip demand kept current as trip files arrive.

Trip files land in a folder one after another; a file may hold trips of an
earlier month (late rows).  The stream keeps one running count and revenue
per pickup date and hour.  There is deliberately no watermark: a late trip
must still update the hour it belongs to, and the state stays small because
it holds one entry per hour of the kept range (8,760 for a year), however
many trips arrive.

Progress lives in the checkpoint folder: after a stop, a restart picks up at
the first unprocessed file and never counts a file twice.  Each micro-batch
rewrites the whole (small) result table, so replaying a batch after a crash
writes the same table again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starweave.plans.trips import RANGE_END, RANGE_START, in_range


def hourly_demand(trips: DataFrame, start: dt.datetime = RANGE_START,
                  end: dt.datetime = RANGE_END) -> DataFrame:
    """Streaming or batch: trips and revenue per pickup date and hour in the kept range."""
    kept = in_range(trips, start, end)
    return kept.groupBy(F.to_date("pickup_datetime").alias("trip_date"),
                        F.hour("pickup_datetime").cast("int").alias("trip_hour")).agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue"))


def start_demand_stream(spark: SparkSession, landing: str, schema: StructType, checkpoint: str,
                        output: str, files_per_batch: int = 1, available_now: bool = True,
                        state_partitions: int = 16) -> StreamingQuery:
    """Start the stream over Parquet trip files under ``landing``.

    ``files_per_batch`` bounds each micro-batch; with ``available_now`` the
    query processes every file present and stops, otherwise it keeps polling.
    The state holds one entry per hour, so ``state_partitions`` state stores
    suffice whatever the trip volume; the count is fixed in the checkpoint at
    the first start (the session setting is restored afterwards).
    """
    trips = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing))
    demand = hourly_demand(trips)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (demand.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def catch_up(spark: SparkSession, landing: str, schema: StructType, checkpoint: str,
             output: str, files_per_batch: int = 1) -> DataFrame:
    """Process every file that has arrived, then return the current demand table."""
    query = start_demand_stream(spark, landing, schema, checkpoint, output, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(output)
