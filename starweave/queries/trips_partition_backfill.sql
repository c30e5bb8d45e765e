-- Trips per pickup day of the day-split table after every file is loaded once.
SELECT CAST(pickup_datetime AS DATE) AS pickup_day, CAST(count(*) AS BIGINT) AS trips
FROM taxi_trips
WHERE pickup_datetime BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2022-12-31 00:00:00'
GROUP BY 1
