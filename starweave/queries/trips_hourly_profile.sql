-- Demand by hour of day over the kept trips.
WITH kept AS (
  SELECT * FROM taxi_trips
  WHERE pickup_datetime BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2022-12-31 00:00:00'
)
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS trip_hour, CAST(count(*) AS BIGINT) AS total_trips,
       sum(total_amount) AS total_revenue, avg(total_amount) AS mean_amount,
       count(*) / (SELECT count(*) FROM kept) AS trip_share
FROM kept GROUP BY 1
