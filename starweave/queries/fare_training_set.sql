-- Autumn trips with a plausible amount and positive distance; November is held out.
SELECT total_amount, trip_distance, pickup_location_id, dropoff_location_id,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_day,
       month(pickup_datetime) = 11 AS is_eval
FROM taxi_trips
WHERE pickup_datetime BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2022-12-31 00:00:00'
  AND total_amount BETWEEN 1 AND 300 AND trip_distance > 0
  AND month(pickup_datetime) IN (9, 10, 11)
