-- Rows of each monthly file by what is wrong with them.
WITH files AS (
  SELECT data_file_year, data_file_month, count(*) AS trips,
         count(*) FILTER (pickup_datetime NOT BETWEEN TIMESTAMP '2022-01-01' AND TIMESTAMP '2022-12-31') AS outside_range,
         count(*) FILTER (year(pickup_datetime) <> data_file_year OR month(pickup_datetime) <> data_file_month) AS other_month,
         count(*) FILTER (dropoff_datetime < pickup_datetime) AS backwards,
         count(*) FILTER (trip_distance <= 0) AS no_distance, count(*) FILTER (total_amount < 0) AS refunds
  FROM taxi_trips GROUP BY ALL
), kept AS (SELECT data_file_year, data_file_month, count(*) AS n FROM (SELECT DISTINCT * FROM taxi_trips) GROUP BY ALL)
SELECT data_file_year, data_file_month, trips, trips - n AS repeated_trips, outside_range, other_month, backwards, no_distance, refunds
FROM files JOIN kept USING (data_file_year, data_file_month)
